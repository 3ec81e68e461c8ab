"""The deployable jobs write what the reports return."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerflow.plans import alert_jobs, flow_jobs, ingest_jobs, threshold_jobs
from ledgerflow.streaming import alert_stream, ingest_stream
from tests.conftest import tables

SCALE = "sf0.001"


def path(name):
    return os.path.join(tables(SCALE), f"{name}.parquet")


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_flow_job_outputs(spark, scratch):
    out = flow_jobs.run_flow_volume_job(spark, path("tx_messages"), path("address_labels"), scratch, by_address=True)
    messages = spark.read.text(out["messages"])
    expected = flow_jobs.flow_volume_json(spark, tables(SCALE))
    assert rows(messages) == rows(expected)
    audit = spark.read.parquet(out["audit"])
    assert audit.count() == messages.count()
    assert audit.where(~F.col("line").startswith("Window: ")).count() == 0
    assert spark.read.parquet(out["rejects"]).count() == ingest_jobs.message_rejects(spark, tables(SCALE)).count()
    split = spark.read.parquet(out["flows_by_address"]).drop("day")
    assert rows(split) == rows(flow_jobs.flow_volume_by_address(spark, tables(SCALE)))


def test_alert_job_outputs(spark, scratch):
    out = alert_jobs.run_alert_job(spark, path("tx_messages"), path("chain_transactions"), scratch)
    lines = [json.loads(r[0]) for r in spark.read.text(out["messages"]).collect()]
    expected = alert_jobs.large_transaction_alerts(spark, tables(SCALE)).count()
    assert len(lines) == expected
    audit = spark.read.parquet(out["audit"])
    assert audit.where(~F.col("line").startswith("LargeTransactionMessage: ")).count() == 0


def test_threshold_refresh_job_skips_written_instants(spark, scratch):
    table = os.path.join(scratch, "thresholds")
    since = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)
    first = threshold_jobs.run_threshold_refresh_job(
        spark, path("chain_transactions"), table, dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc), since=since
    )
    assert first.count() == 3
    again = threshold_jobs.run_threshold_refresh_job(
        spark, path("chain_transactions"), table, dt.datetime(2025, 7, 1, 6, tzinfo=dt.timezone.utc)
    )
    assert again.count() == 2
    stored = spark.read.parquet(table)
    assert stored.count() == 5 == stored.select("effective_at").distinct().count()


def test_backfill_writers(spark, scratch):
    history = flow_jobs.run_history_flow_job(spark, path("chain_transactions"), path("address_labels"), scratch)
    assert rows(spark.read.parquet(history).drop("day")) == rows(flow_jobs.history_flow_volume(spark, tables(SCALE)))
    replay = flow_jobs.run_flow_replay_job(spark, path("tx_messages"), path("address_labels"), scratch)
    assert rows(spark.read.parquet(replay).drop("day")) == rows(flow_jobs.flow_volume_replay(spark, tables(SCALE)))
    alerts = alert_jobs.run_replayed_alerts_job(spark, path("tx_messages"), path("chain_transactions"), scratch)
    assert spark.read.text(alerts["messages"]).count() == alert_jobs.replayed_large_transaction_alerts(
        spark, tables(SCALE)
    ).count()
    exported = alert_jobs.run_export_job(spark, path("chain_transactions"), scratch)
    assert spark.read.text(exported).count() == spark.read.parquet(path("chain_transactions")).count()


def test_ingest_job(spark, scratch):
    out = ingest_jobs.run_ingest_job(spark, path("tx_messages"), scratch)
    typed = spark.read.parquet(out["transactions"]).drop("day")
    assert typed.count() == ingest_jobs.ingest_transactions(spark, tables(SCALE)).count()


def test_callers_threshold_needs_no_history(spark, scratch):
    missing = os.path.join(scratch, "no-history")
    out = alert_jobs.run_alert_job(spark, path("tx_messages"), missing, os.path.join(scratch, "batch"), threshold=10**18)
    expected = alert_jobs.alerts_fixed_threshold(spark, tables(SCALE), threshold=10**18).count()
    assert spark.read.text(out["messages"]).count() == expected > 0
    table, state, live = (os.path.join(scratch, n) for n in ("table", "state", "live"))
    ingest_stream.start_ingest_stream(spark, path("tx_messages"), table, state).awaitTermination()
    alert_stream.start_alert_stream(spark, table, missing, live, state, threshold=10**18).awaitTermination()
    assert alert_stream.read_alerts(spark, live).count() == expected


def test_live_updates_end_in_the_final_totals(spark):
    updates = flow_jobs.flow_volume_live_panes(spark, tables(SCALE)).collect()
    shown = {}
    for row in sorted(updates, key=lambda r: r.updated_at):
        shown.setdefault((row.timestamp, row.from_address_label, row.to_address_label), []).append(row.volume)
    assert max(len(v) for v in shown.values()) > 1 and all(v == sorted(v) for v in shown.values())
    final = flow_jobs.flow_volume_replay(spark, tables(SCALE)).collect()
    assert {k: v[-1] for k, v in shown.items()} == {(r.timestamp, r.from_address_label, r.to_address_label): r.volume for r in final}
