"""Streaming large-transaction alerts with a threshold refreshed every 12 hours.

Each micro-batch of accepted transactions first makes sure the threshold table holds the
refresh instant in force for every publish time in the batch (the latest 00:00 or 12:00 UTC at
or before it), computing and appending the missing ones from the history; only then are the
batch's rows joined to their thresholds and filtered. The threshold table has one row per
refresh instant, so the join broadcasts a table bounded by the feed's time span.

Outputs per batch id, overwritten when a batch is replayed: ``alerts/batch_id=N`` (records),
``messages/topic=NAME/batch_id=N`` (JSON lines), the audit lines with their count, and
``used/batch_id=N`` (the thresholds that batch used).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.columns import floor_div
from ledgerflow.operators import alerts as alert_ops
from ledgerflow.operators.audit import write_audit
from ledgerflow.plans import threshold_jobs as th
from ledgerflow.schemas import THRESHOLD_TABLE_SCHEMA
from ledgerflow.sources import publish, read_history, topic_dir
from ledgerflow.streaming.ingest_stream import stream_accepted

TOPIC = "large_transaction_alerts"


def start_alert_stream(
    spark: SparkSession,
    table_dir: str,
    history_path: str,
    output_dir: str,
    checkpoint_dir: str,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
    blocks: int = alert_ops.DEFAULT_PERIOD_BLOCKS,
    period_seconds: int = th.REFRESH_SECONDS,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    sink_format: str = "text",
    sink_options: dict | None = None,
    threshold: alert_ops.ThresholdSource | None = None,
) -> StreamingQuery:
    """Judge each micro-batch by the percentile in force when its messages were published.

    With ``threshold``, that source gives the amounts to judge by, and no history is read. It is
    asked once for each refresh instant, when the first message published since then arrives, and
    its answer is kept in the threshold table, so a restart doesn't ask again.
    """
    threshold_table = os.path.join(output_dir, "thresholds")
    accepted = stream_accepted(spark, table_dir, max_files_per_trigger)

    def write_alerts(judged: DataFrame, batch_id: int) -> None:
        alerts = alert_ops.alert_records(judged, F.col("percentile_value"), percentile, days, blocks).persist()
        try:
            alerts.write.mode("overwrite").parquet(os.path.join(output_dir, "alerts", f"batch_id={batch_id}"))
            payloads = alert_ops.alert_json(alerts)
            publish(payloads, topic_dir(output_dir, TOPIC, batch_id), sink_format, sink_options)
            write_audit(payloads, TOPIC, alert_ops.ALERT_AUDIT_PREFIX, output_dir, batch_id)
        finally:
            alerts.unpersist()

    def judge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn(
            "effective_at",
            F.timestamp_seconds(floor_div(F.unix_seconds("publish_time"), period_seconds) * F.lit(period_seconds)),
        ).persist()
        try:
            needed = {r[0] for r in keyed.select(F.unix_seconds("effective_at")).distinct().collect()}
            known_df = th.read_threshold_table(spark, threshold_table)
            known = set()
            if known_df is not None:
                known = {r[0] for r in known_df.select(F.unix_seconds("effective_at")).collect()}
            missing = sorted(needed - known)
            if missing:
                instants = [dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in missing]
                if threshold is None:
                    history = read_history(spark, history_path, fmt)
                    fresh = th.refresh_thresholds(spark, history, instants, percentile, days, period_seconds)
                else:
                    asked = [(instant, alert_ops.ask_threshold(threshold, percentile, days)) for instant in instants]
                    fresh = spark.createDataFrame(asked, THRESHOLD_TABLE_SCHEMA)
                fresh.coalesce(1).write.mode("append").parquet(threshold_table)
            if not needed:
                return
            thresholds = spark.read.schema(THRESHOLD_TABLE_SCHEMA).parquet(threshold_table)
            thresholds = thresholds.groupBy("effective_at").agg(F.min("percentile_value").alias("percentile_value"))
            used = thresholds.where(F.unix_seconds("effective_at").isin(sorted(needed)))
            used.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                os.path.join(output_dir, "used", f"batch_id={batch_id}")
            )
            write_alerts(keyed.join(F.broadcast(used), "effective_at"), batch_id)
        finally:
            keyed.unpersist()

    return (
        accepted.writeStream.foreachBatch(judge)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "alerts"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    path = os.path.join(output_dir, "alerts")
    return spark.read.parquet(path).drop("batch_id")
