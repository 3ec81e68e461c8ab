"""Continuous ingest of the feed into one table partitioned by outcome.

``outcome=accepted`` holds the typed transactions and ``outcome=rejected`` the set-aside
messages with their reason. A single query does both, so the feed is deduplicated once. Each
micro-batch is written aside and its folder then gets its name in one step, so downstream streams
see it whole or not at all, and a replayed micro-batch finds its folder and leaves it alone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.ingest import DEFAULT_ALLOWED_SKEW, parse_messages
from ledgerflow.schemas import INGESTED_SCHEMA, TRANSACTION_COLUMNS
from ledgerflow.sources import stream_messages
from ledgerflow.sources.day_table import exists, publish_folder
from ledgerflow.streaming.dedup import first_deliveries, mark_new_ids

ACCEPTED = "accepted"
REJECTED = "rejected"

# The stored table: message columns, typed fields, reason, and the batch and outcome partitions.
JUDGED_SCHEMA = T.StructType(
    list(INGESTED_SCHEMA.fields)
    + [
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def write_batch(marked: DataFrame, batch_id: int, table_dir: str, allowed_skew: str = DEFAULT_ALLOWED_SKEW) -> None:
    """Deduplicate, parse and judge one micro-batch, and add it to the table once."""
    target = f"{table_dir}/batch_id={batch_id}"
    if exists(target):
        # Spark still has to bring the state of seen ids to where this micro-batch leaves it.
        marked.write.format("noop").mode("overwrite").save()
        return
    parsed = parse_messages(first_deliveries(marked), allowed_skew)
    outcome = F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    staged = f"{table_dir}/_unfinished/{batch_id}-{uuid.uuid4().hex[:8]}"
    columns = [name for name in JUDGED_SCHEMA.names if name not in ("batch_id", "outcome")]
    parsed.select(*columns, outcome.alias("outcome")).write.partitionBy("outcome").parquet(staged)
    publish_folder(staged, target)


def start_ingest_stream(
    spark: SparkSession,
    messages: str | DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    dedup_horizon_seconds: int | None = None,
) -> StreamingQuery:
    """Start the ingest query; ``trigger`` is passed to ``DataStreamWriter.trigger``.

    ``messages`` is the feed's folder, or a stream with the columns ``item_id``, ``publish_time``
    and ``payload``, such as :func:`ledgerflow.sources.messages_from_bus` makes of bus records.
    Ids are remembered for the whole stream, or for ``dedup_horizon_seconds`` after they arrived.
    """
    source = stream_messages(spark, messages, fmt, max_files_per_trigger) if isinstance(messages, str) else messages
    return (
        mark_new_ids(source, dedup_horizon_seconds)
        .writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, table_dir))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "ingest"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_accepted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed transaction table written by the ingest stream."""
    table = spark.read.schema(JUDGED_SCHEMA).parquet(table_dir)
    return table.where(F.col("outcome") == ACCEPTED).select(*INGESTED_SCHEMA.fieldNames())


def read_rejected(spark: SparkSession, table_dir: str) -> DataFrame:
    """The reject table written by the ingest stream."""
    table = spark.read.schema(JUDGED_SCHEMA).parquet(table_dir)
    return table.where(F.col("outcome") == REJECTED).select("item_id", "publish_time", "payload", "reason")


def stream_judged(spark: SparkSession, table_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every deduplicated message, accepted or rejected, as a stream: the feed's own clock."""
    reader = spark.readStream.schema(JUDGED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_dir)


def accepted_only(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("outcome") == ACCEPTED).select(
        "item_id", "publish_time", "event_time", *TRANSACTION_COLUMNS
    )


def stream_accepted(spark: SparkSession, table_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed transaction table as a stream, for downstream queries.

    Leave ``max_files_per_trigger`` unset in production: each ingest batch commits many files
    at once, and a downstream batch should take whole commits so that its publish-time order
    follows the feed's.
    """
    return accepted_only(stream_judged(spark, table_dir, max_files_per_trigger))


def read_deduplicated(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every message that survived deduplication, accepted or not, as read."""
    table = spark.read.schema(JUDGED_SCHEMA).parquet(table_dir)
    return table.select("item_id", "publish_time", "payload")
