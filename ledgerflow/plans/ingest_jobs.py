"""Ingest reports over the message feed and the label table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as ops
from ledgerflow.operators import labels as label_ops
from ledgerflow.session import use_job_settings
from ledgerflow.sources import read_labels, read_messages, table_path
from ledgerflow.sources.tables import LABELS, MESSAGES


def load_ingested(spark: SparkSession, tables_dir: str) -> ops.IngestResult:
    use_job_settings(spark)
    return ops.ingest(read_messages(spark, table_path(tables_dir, MESSAGES)))


def load_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return label_ops.label_dimension(read_labels(spark, table_path(tables_dir, LABELS)))


def lookup_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension for joins: broadcast when its measured size is within the limit."""
    return label_ops.sized_dimension(load_dimension(spark, tables_dir))


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without redeliveries: one row per item_id (earliest), all id-less rows."""
    use_job_settings(spark)
    return ops.dedup_messages(read_messages(spark, table_path(tables_dir, MESSAGES)))


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as typed transaction rows with item_id, publish_time and event_time."""
    return load_ingested(spark, tables_dir).accepted


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the ingest set aside, as read, with the first failed check."""
    return load_ingested(spark, tables_dir).rejects


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label rows with a non-empty address and label."""
    use_job_settings(spark)
    return label_ops.clean_labels(read_labels(spark, table_path(tables_dir, LABELS)))


def label_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per address; fails on an address with two different labels."""
    return load_dimension(spark, tables_dir)


def labeled_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested transactions with sender and receiver labels from the dimension."""
    accepted = load_ingested(spark, tables_dir).accepted
    enriched = label_ops.enrich_labels(accepted, lookup_dimension(spark, tables_dir))
    return enriched.select(
        "item_id",
        "publish_time",
        "event_time",
        "hash",
        "from_address",
        "from_address_label",
        "to_address",
        "to_address_label",
        "value",
        "block_number",
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per publish hour and reason, to watch the feed's health."""
    rejects = load_ingested(spark, tables_dir).rejects
    return rejects.groupBy(F.date_trunc("hour", "publish_time").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def run_ingest_job(spark: SparkSession, messages_path: str, output_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Batch ingest: writes the typed transaction table (by event date) and the reject table."""
    use_job_settings(spark)
    parsed = ops.parse_messages(ops.dedup_messages(read_messages(spark, messages_path, fmt))).persist()
    try:
        paths = {"transactions": os.path.join(output_dir, "transactions"), "rejects": os.path.join(output_dir, "rejects")}
        ops.accepted_rows(parsed).withColumn("day", F.to_date("event_time")).write.mode("overwrite").partitionBy(
            "day"
        ).parquet(paths["transactions"])
        ops.rejected_rows(parsed).write.mode("overwrite").parquet(paths["rejects"])
        return paths
    finally:
        parsed.unpersist()
