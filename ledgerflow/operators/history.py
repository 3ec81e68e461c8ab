"""Feed transactions as rows of the warehouse history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.ingest import MAX_EPOCH_SECOND, MIN_EPOCH_SECOND
from ledgerflow.schemas import AMOUNT

KEYS = ["block_hash", "hash"]
REQUIRED = ["hash", "nonce", "transaction_index", "from_address", "gas", "gas_price", "block_timestamp", "block_number", "block_hash"]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", AMOUNT),
        T.StructField("gas", T.LongType()),
        T.StructField("gas_price", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("receipt_cumulative_gas_used", T.LongType()),
        T.StructField("receipt_gas_used", T.LongType()),
        T.StructField("receipt_contract_address", T.StringType()),
        T.StructField("receipt_root", T.StringType()),
        T.StructField("receipt_status", T.LongType()),
        T.StructField("block_timestamp", T.TimestampType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
    ]
)


def as_history(accepted: DataFrame) -> DataFrame:
    """Accepted feed rows with the history's columns, the message they came in, and ``usable``.

    A row is usable if every column that the history needs is there and fits.
    """
    seconds = F.col("block_timestamp")
    typed = {
        "nonce": F.when(F.col("nonce").rlike(r"\A[0-9]+\z"), F.col("nonce").try_cast("bigint")),
        "block_timestamp": F.when(seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.timestamp_seconds(seconds)),
    }
    rows = accepted.select("publish_time", "payload", *[typed.get(n, F.col(n)).alias(n) for n in HISTORY_SCHEMA.names])
    usable = F.lit(True)
    for name in REQUIRED:
        usable = usable & F.col(name).isNotNull()
    return rows.withColumn("usable", usable)


def once_per_block(rows: DataFrame) -> DataFrame:
    """Of rows with equal block and hash, the one published first (ties: smallest payload)."""
    first = F.min(F.struct("publish_time", "payload", F.struct(*HISTORY_SCHEMA.names).alias("row"))).alias("first")
    return rows.groupBy(*[F.col(k).alias(f"key_{k}") for k in KEYS]).agg(first).select("first.row.*")


def missing_from(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` whose transaction the history doesn't have; of it, only the two key columns are read."""
    known = history.select(*KEYS).join(rows.select(*KEYS), KEYS, "left_semi").distinct()
    return rows.join(known, KEYS, "left_anti").select(*rows.columns)
