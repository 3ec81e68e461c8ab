"""Table readers with fixed schemas and early column pruning.

Every reader takes a location (a folder of parquet files or a single file) and an optional
format, so other connectors can stand in for the default parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import HISTORY_COLUMNS, LABEL_SCHEMA, MESSAGE_SCHEMA

MESSAGES = "tx_messages"
HISTORY = "chain_transactions"
LABELS = "address_labels"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one parquet file per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw message feed: ``item_id, publish_time, payload``."""
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def stream_messages(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The message feed as an unbounded stream with the fixed message schema.

    ``path`` is normally a folder that the bus writer keeps adding files to. A single file is
    streamed as its folder restricted to that file name.
    """
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def read_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The address-label table, only its two columns."""
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LABEL_SCHEMA.fields])


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The warehouse transaction history, all columns."""
    return spark.read.format(fmt).load(path)


def read_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Only ``value`` and ``block_timestamp`` of the history, the columns a threshold needs."""
    df = spark.read.format(fmt).load(path)
    return df.select(
        F.col("value").cast("decimal(38,0)").alias("value"),
        F.col("block_timestamp").cast("timestamp").alias("block_timestamp"),
    ).select(*HISTORY_COLUMNS)
