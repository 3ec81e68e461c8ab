"""Streaming jobs over a feed delivered in several files, with a stop and restart midway.

The sf0.001 feed is cut by publish time into files written one after another, as a bus writer
would. Each query runs with ``availableNow`` on the first half of the files, stops, and resumes
from its checkpoint once the rest has arrived. The final tables must equal the batch reports.
"""

import os
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.audit import read_audit_counts
from ledgerflow.plans import alert_jobs, flow_jobs, ingest_jobs
from ledgerflow.schemas import FLOW_SCHEMA
from ledgerflow.sources import read_published
from ledgerflow.sources.day_table import DayTable, read_state
from ledgerflow.streaming import alert_stream, flow_stream, ingest_stream
from tests.conftest import tables
from tests.helpers import A, B, epoch, labels_df, message, messages_df, tx

SCALE = "sf0.001"
PIECES = 6


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    base = tmp_path_factory.mktemp("feed")
    source = base / "incoming"
    source.mkdir()
    table = pq.read_table(os.path.join(tables(SCALE), "tx_messages.parquet")).to_pandas()
    table = table.sort_values("publish_time", kind="stable").reset_index(drop=True)
    bounds = [round(i * len(table) / PIECES) for i in range(PIECES + 1)]
    pieces = [table.iloc[bounds[i]:bounds[i + 1]] for i in range(PIECES)]
    return base, source, pieces


def deliver(source, pieces, start, stop):
    for i in range(start, stop):
        pieces[i].to_parquet(source / f"part-{i:03d}.parquet", index=False)
        time.sleep(0.05)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def streamed(spark, feed):
    base, source, pieces = feed
    table_dir = str(base / "ingested")
    checkpoints = str(base / "checkpoints")
    output = str(base / "output")
    labels = os.path.join(tables(SCALE), "address_labels.parquet")
    history = os.path.join(tables(SCALE), "chain_transactions.parquet")

    def all_queries():
        run(ingest_stream.start_ingest_stream(spark, str(source), table_dir, checkpoints))
        run(flow_stream.start_flow_stream(spark, table_dir, labels, output, checkpoints))
        run(flow_stream.start_final_flow_stream(spark, table_dir, labels, output, checkpoints))
        run(flow_stream.start_first_report_stream(spark, table_dir, labels, output, checkpoints))
        run(alert_stream.start_alert_stream(spark, table_dir, history, output, checkpoints))

    deliver(source, pieces, 0, PIECES // 2)
    all_queries()
    deliver(source, pieces, PIECES // 2, PIECES)
    all_queries()
    return table_dir, output


def test_ingest_stream_equals_batch(spark, streamed):
    table_dir, _ = streamed
    assert rows(ingest_stream.read_accepted(spark, table_dir)) == rows(
        ingest_jobs.ingest_transactions(spark, tables(SCALE))
    )
    assert rows(ingest_stream.read_rejected(spark, table_dir)) == rows(
        ingest_jobs.message_rejects(spark, tables(SCALE))
    )


def test_dedup_across_batches(spark, streamed):
    table_dir, _ = streamed
    assert rows(ingest_stream.read_deduplicated(spark, table_dir)) == rows(
        ingest_jobs.dedup_messages(spark, tables(SCALE))
    )


def test_flow_stream_result_equals_replay(spark, streamed):
    _, output = streamed
    expected = rows(flow_jobs.flow_volume_replay(spark, tables(SCALE)))
    assert rows(flow_stream.read_flow_result(spark, output)) == expected
    updates = flow_stream.read_flow_updates(spark, output)
    assert updates.select("batch_id").distinct().count() > 1


def test_final_stream_emits_each_key_once(spark, streamed):
    _, output = streamed
    final = flow_stream.read_once_per_group(spark, output, "final")
    assert final.count() == final.select("timestamp", "from_address_label", "to_address_label").distinct().count()
    # A window is final once the feed's publish clock has passed its end plus the lateness; the
    # windows of the feed's last hour are still open when the input ends.
    clock = spark.read.parquet(os.path.join(tables(SCALE), "tx_messages.parquet")).agg(
        F.max("publish_time")
    ).first()[0]
    closed = flow_jobs.flow_volume_replay(spark, tables(SCALE)).where(
        F.to_timestamp("timestamp") + F.expr("INTERVAL 3601 SECONDS") <= F.lit(clock)
    )
    assert final.count() > 0
    assert rows(final) == rows(closed)


def test_first_report_stream_equals_batch(spark, streamed):
    _, output = streamed
    reports = flow_stream.read_once_per_group(spark, output, "first_reports")
    assert rows(reports) == rows(flow_jobs.flow_first_report(spark, tables(SCALE)))


def test_alert_stream_equals_replay(spark, streamed):
    _, output = streamed
    assert rows(alert_stream.read_alerts(spark, output)) == rows(
        alert_jobs.replayed_large_transaction_alerts(spark, tables(SCALE))
    )
    thresholds = spark.read.parquet(os.path.join(output, "thresholds"))
    assert thresholds.count() == thresholds.select("effective_at").distinct().count()


def test_one_micro_batch_keeps_the_earliest_delivery(spark, streamed, feed):
    base, source, pieces = feed
    table_dir = str(base / "ingested_at_once")
    run(ingest_stream.start_ingest_stream(spark, str(source), table_dir, str(base / "checkpoints_at_once")))
    assert rows(ingest_stream.read_deduplicated(spark, table_dir)) == rows(ingest_jobs.dedup_messages(spark, tables(SCALE)))


def test_audit_counts_equal_the_published_lines(spark, streamed):
    _, output = streamed
    counts = {r.batch_id: r.messages for r in read_audit_counts(spark, output).where("job = 'flow_volume'").collect()}
    lines = read_published(spark, output).where("topic = 'flow_volume'")
    assert counts and {r.batch_id: r["count"] for r in lines.groupBy("batch_id").count().collect()} == {k: n for k, n in counts.items() if n}


def test_flow_stream_with_labels_read_each_batch(spark, streamed, feed):
    table_dir, _ = streamed
    base, _, _ = feed
    output = str(base / "output_refresh")
    checkpoints = str(base / "checkpoints_refresh")
    labels = os.path.join(tables(SCALE), "address_labels.parquet")
    run(flow_stream.start_flow_stream(spark, table_dir, labels, output, checkpoints, refresh_labels=True))
    assert rows(flow_stream.read_flow_result(spark, output)) == rows(flow_jobs.flow_volume_replay(spark, tables(SCALE)))


def test_a_threshold_source_is_asked_again_every_twelve_hours(spark, tmp_path):
    source, table, state, output = (str(tmp_path / n) for n in ("in", "table", "state", "out"))
    asked = []

    def threshold(percentile, days):
        asked.append((str(percentile), days))
        return 10 * len(asked)

    for i, at in enumerate(["T01:00:00Z", "T11:59:59Z", "T12:00:00Z", "T13:00:00Z"]):
        when = "2025-06-29" + at
        feed = [message(f"{i}-{value}", when, tx(f"{i}{value}", A, B, value, epoch(when))) for value in (15, 25)]
        messages_df(spark, feed).coalesce(1).write.mode("append").parquet(source)
        run(ingest_stream.start_ingest_stream(spark, source, table, state))
        run(alert_stream.start_alert_stream(spark, table, None, output, state, threshold=threshold))
    assert asked == [("99.99", 7)] * 2
    alerts = alert_stream.read_alerts(spark, output).collect()
    assert sorted((int(r.percentile_value), int(r.value)) for r in alerts) == [(10, 15), (10, 15), (10, 25), (10, 25), (20, 25), (20, 25)]


def test_result_table_ignores_a_batch_it_has(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"), FLOW_SCHEMA, F.substring("timestamp", 1, 10))

    def merge(version, *rows):
        table.merge(spark.createDataFrame([(t, Decimal(v), "a", "b") for t, v in rows], FLOW_SCHEMA), flow_stream.KEYS, version)
        return {r.timestamp: int(r.volume) for r in table.read().collect()}

    first = merge(0, ("2025-06-29T10:00:00Z", 1), ("2025-06-30T10:00:00Z", 1))
    assert first == {"2025-06-29T10:00:00Z": 1, "2025-06-30T10:00:00Z": 1}
    untouched = read_state(table.folder)["days"]["2025-06-29"]
    second = merge(1, ("2025-06-30T10:00:00Z", 5), ("2025-06-30T10:00:15Z", 2))
    assert second == {**first, "2025-06-30T10:00:00Z": 5, "2025-06-30T10:00:15Z": 2}
    assert merge(1, ("2025-06-30T10:00:00Z", 9)) == second and merge(0, ("2025-06-28T10:00:00Z", 9)) == second
    for version in range(2, 6):
        merge(version, ("2025-06-30T10:00:00Z", version))
    assert read_state(table.folder)["days"]["2025-06-29"] == untouched
    assert len(os.listdir(os.path.join(table.folder, "data"))) == 3  # the untouched day, the current and the last state


@pytest.mark.parametrize("horizon", [None, 3600])
def test_messages_out_of_order_are_counted(spark, tmp_path, horizon):
    start = epoch("2025-06-29T10:00:00Z")
    published = ["10:01:40", "10:01:30", "10:00:50", "10:01:30", "18:00:00", "18:00:01"]
    source, table, labels, output, state = (str(tmp_path / n) for n in ("in", "table", "labels", "out", "state"))
    labels_df(spark, [(A, "a"), (B, "b")]).write.parquet(labels)
    for i, at in enumerate(published):
        number = 1 if i == 3 else i  # the fourth message is a redelivery of the second
        messages_df(spark, [message(str(number), f"2025-06-29T{at}Z", tx(str(number), A, B, 20, start + 45))]).coalesce(1).write.mode("append").parquet(source)
        run(ingest_stream.start_ingest_stream(spark, source, table, state, dedup_horizon_seconds=horizon))
        run(flow_stream.start_final_flow_stream(spark, table, labels, output, state))
    final = flow_stream.read_once_per_group(spark, output, "final").collect()
    assert len(final) == 20 and {int(r.volume) for r in final} == {60}
