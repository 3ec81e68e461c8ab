"""Streaming reports over a folder of tables: each runs its queries over the whole feed with an
``availableNow`` trigger, waits for them, and returns the resulting table.

State, checkpoints and outputs go to a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so a lost executor or a restarted driver resumes from the
checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.alerts import ThresholdSource
from ledgerflow.session import new_work_dir, use_job_settings
from ledgerflow.sources import messages_from_bus, read_published, table_path
from ledgerflow.sources.tables import HISTORY, LABELS, MESSAGES
from ledgerflow.streaming import alert_stream, flow_stream, ingest_stream

# What alerts on bus records are judged by unless the caller has another source.
DEFAULT_THRESHOLD = 10**20


class _Run:
    def __init__(self, spark: SparkSession, tables_dir: str, name: str):
        use_job_settings(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.work = new_work_dir(spark, name)
        self.table = os.path.join(self.work, "ingested")
        self.checkpoints = os.path.join(self.work, "checkpoints")
        self.output = os.path.join(self.work, "output")

    def ingest(self) -> None:
        q = ingest_stream.start_ingest_stream(
            self.spark, table_path(self.tables_dir, MESSAGES), self.table, self.checkpoints
        )
        q.awaitTermination()

    @property
    def labels(self) -> str:
        return table_path(self.tables_dir, LABELS)


def ingest_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transaction table written by the continuous ingest."""
    run = _Run(spark, tables_dir, "ingest")
    run.ingest()
    return ingest_stream.read_accepted(spark, run.table)


def dedup_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages kept by the streaming deduplication, as read."""
    run = _Run(spark, tables_dir, "dedup")
    run.ingest()
    return ingest_stream.read_deduplicated(spark, run.table)


def _flows(spark: SparkSession, tables_dir: str, name: str) -> _Run:
    run = _Run(spark, tables_dir, name)
    run.ingest()
    flow_stream.start_flow_stream(spark, run.table, run.labels, run.output, run.checkpoints).awaitTermination()
    return run


def flow_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table of the live flow job: the last total per window and label pair."""
    run = _flows(spark, tables_dir, "flows")
    return flow_stream.read_flow_result(spark, run.output)


def flow_volume_final_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window and label pair once, with its final total."""
    run = _Run(spark, tables_dir, "final")
    run.ingest()
    flow_stream.start_final_flow_stream(
        spark, run.table, run.labels, run.output, run.checkpoints
    ).awaitTermination()
    return flow_stream.read_once_per_group(spark, run.output, "final")


def flow_first_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window and label pair reported once, five minutes after its first transaction."""
    run = _Run(spark, tables_dir, "first")
    run.ingest()
    flow_stream.start_first_report_stream(
        spark, run.table, run.labels, run.output, run.checkpoints
    ).awaitTermination()
    return flow_stream.read_once_per_group(spark, run.output, "first_reports")


def large_transaction_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the live job, each message judged by the threshold in force when published."""
    run = _Run(spark, tables_dir, "alerts")
    run.ingest()
    alert_stream.start_alert_stream(
        spark, run.table, table_path(tables_dir, HISTORY), run.output, run.checkpoints
    ).awaitTermination()
    return alert_stream.read_alerts(spark, run.output)


def run_bus_jobs(
    spark: SparkSession, records: DataFrame, labels_path: str, output_dir: str, state_dir: str, threshold: ThresholdSource = DEFAULT_THRESHOLD
) -> None:
    """Run both live jobs on a stream of bus records until all records so far are processed.

    Alerts are judged by the caller's ``threshold``, and no history is read. Run again with the same
    folders, the jobs go on where they stopped.
    """
    use_job_settings(spark)
    table = os.path.join(output_dir, "ingested")
    ingest_stream.start_ingest_stream(spark, messages_from_bus(records), table, state_dir).awaitTermination()
    flow_stream.start_flow_stream(spark, table, labels_path, output_dir, state_dir).awaitTermination()
    alert_stream.start_alert_stream(spark, table, None, output_dir, state_dir, threshold=threshold).awaitTermination()


def last_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """``topic, payload``: the last message of each window and label pair, and every alert."""
    messages = read_published(spark, output_dir)
    key = F.from_json("payload", "timestamp string, from_address_label string, to_address_label string")
    flows = messages.where(F.col("topic") == flow_stream.TOPIC).withColumn("key", key).groupBy("topic", "key")
    last = flows.agg(F.max_by("payload", "batch_id").alias("payload")).select("topic", "payload")
    return last.unionByName(messages.where(F.col("topic") != flow_stream.TOPIC).select("topic", "payload"))


def live_jobs_from_bus(spark: SparkSession, records: DataFrame, labels_path: str, threshold: ThresholdSource = DEFAULT_THRESHOLD) -> DataFrame:
    """What both live jobs publish for a stream of bus records."""
    work = new_work_dir(spark, "bus")
    run_bus_jobs(spark, records, labels_path, os.path.join(work, "output"), os.path.join(work, "checkpoints"), threshold)
    return last_published(spark, os.path.join(work, "output"))
