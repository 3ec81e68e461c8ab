"""Text helpers, intermediate tables and skew-safe joins shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir
from ledgerflow.sources import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A group is hot when it holds more than this share of all rows; so there are at most 4,096 of
# them, and a table with one row for each can be broadcast at any scale.
HOT_SHARE = 4096


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was.

    Text of single-byte characters only takes Spark's fast ``lower``, which then does the same.
    """
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    What follows then starts from files that survive the loss of any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with one row per group, where a few groups may hold most rows.

    ``groups`` has the number of its rows in column ``size``. Hot groups, of which there can be
    no more than ``HOT_SHARE``, are broadcast, so their rows stay where they are; the rows of all
    other groups are shuffled by ``key``.
    """
    hot = F.col(size) * HOT_SHARE > F.lit(total)
    few = F.broadcast(groups.where(hot))
    rest = rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(groups.where(~hot), key))
