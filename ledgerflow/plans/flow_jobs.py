"""Flow-volume reports and the deployable flow job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import compact_json
from ledgerflow.functions.columns import floor_div
from ledgerflow.operators import flows
from ledgerflow.operators import ingest as ingest_ops
from ledgerflow.operators import labels as label_ops
from ledgerflow.operators.audit import write_audit
from ledgerflow.plans.ingest_jobs import load_ingested, lookup_dimension
from ledgerflow.session import use_job_settings
from ledgerflow.sources import publish, read_labels, read_messages, read_transactions, table_path
from ledgerflow.sources.tables import HISTORY, LABELS

FLOW_AUDIT_PREFIX = "Window: "
# How often the live job publishes its updates.
TRIGGER_SECONDS = 5 * 60
# Grouping of the address split: sender address, then the label pair.
ADDRESS_KEYS = ["from_address", "from_address_label", "to_address_label"]


def labeled_feed(spark: SparkSession, tables_dir: str, keep_null_values: bool = False) -> DataFrame:
    """Countable feed rows with labels looked up, only the columns the flows need."""
    accepted = load_ingested(spark, tables_dir).accepted.select(
        "publish_time", "event_time", "from_address", "to_address", "value"
    )
    enriched = label_ops.enrich_labels(accepted, lookup_dimension(spark, tables_dir))
    return flows.countable_rows(enriched, keep_null_values=keep_null_values)


def flow_volume(
    spark: SparkSession,
    tables_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
) -> DataFrame:
    """Exact value between each ordered label pair per sliding window (5 min every 15 s)."""
    windowed = flows.window_volume(labeled_feed(spark, tables_dir), size_seconds, slide_seconds)
    return flows.flow_records(windowed, size_seconds)


def flow_volume_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow volume in fixed 5-minute windows: each transaction in exactly one window."""
    return flow_volume(spark, tables_dir, 5 * 60, 5 * 60)


def flow_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow volume in one-day windows sliding every six hours, for daily dashboards."""
    return flow_volume(spark, tables_dir, 24 * 3600, 6 * 3600)


def flow_volume_strict_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow volume where any null value in a window and pair suppresses that row."""
    rows = labeled_feed(spark, tables_dir, keep_null_values=True)
    windowed = flows.window_volume(rows, drop_groups_with_nulls=True)
    return flows.flow_records(windowed)


def flow_volume_replay(
    spark: SparkSession, tables_dir: str, lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS
) -> DataFrame:
    """Final totals the live job reaches: rows published an hour past a window's end miss it."""
    windowed = flows.window_volume(labeled_feed(spark, tables_dir), lateness_seconds=lateness_seconds)
    return flows.flow_records(windowed)


def live_updates(rows: DataFrame, trigger_seconds: int = TRIGGER_SECONDS, lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Each total that a live job shows, with the trigger instant ``updated_at`` that shows it.

    Messages published between two instants are added at the second one. A window and pair has
    an update only where it changed, so its running total is over a few rows.
    """
    instant = (floor_div(F.unix_seconds("publish_time"), trigger_seconds) + 1) * trigger_seconds
    keys = ["updated_at", *flows.PAIR]
    added = flows.window_volume(rows.withColumn("updated_at", F.timestamp_seconds(instant)), lateness_seconds=lateness_seconds, keys=keys)
    so_far = Window.partitionBy("window_start", *flows.PAIR).orderBy("updated_at")
    return flows.flow_records(added.withColumn("volume", F.sum("volume").over(so_far).cast("decimal(38,0)")), keys=keys)


def flow_volume_live_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live flow job's updates under a five-minute trigger, in the order users see them."""
    return live_updates(labeled_feed(spark, tables_dir)).select("updated_at", "timestamp", "volume", *flows.PAIR)


def flow_first_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume reported once per window and pair, five minutes after its first publish time."""
    windowed = flows.first_report_volume(labeled_feed(spark, tables_dir))
    return flows.flow_records(windowed)


def label_pair_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total value per ordered label pair over the whole feed."""
    totals = flows.pair_totals(labeled_feed(spark, tables_dir))
    return totals.select("from_address_label", "to_address_label", "volume")


def label_history(history: DataFrame, dimension: DataFrame) -> DataFrame:
    """Warehouse rows with non-null value, labelled, with block time as event time."""
    rows = history.select(
        F.col("block_timestamp").cast("timestamp").alias("event_time"),
        "from_address",
        "to_address",
        F.col("value").cast("decimal(38,0)").alias("value"),
    )
    enriched = label_ops.enrich_labels(rows, dimension)
    return flows.countable_rows(enriched, future_tolerance_seconds=None)


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse history, labelled from the label table."""
    dimension = lookup_dimension(spark, tables_dir)
    return label_history(read_transactions(spark, table_path(tables_dir, HISTORY)), dimension)


def history_flow_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window label-pair volume over the whole warehouse history, copies included."""
    windowed = flows.window_volume(history_rows(spark, tables_dir))
    return flows.flow_records(windowed)


def flow_json(records: DataFrame) -> DataFrame:
    """Flow rows as compact JSON messages: timestamp, volume, from and to label, in that order."""
    return records.select(
        compact_json(
            F.col("timestamp"), F.col("volume"), F.col("from_address_label"), F.col("to_address_label")
        ).alias("payload")
    )


def flow_volume_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow job's published messages."""
    return flow_json(flow_volume(spark, tables_dir))


def run_flow_volume_job(
    spark: SparkSession,
    messages_path: str,
    labels_path: str,
    output_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
    fmt: str = "parquet",
    sink_format: str = "text",
    sink_options: dict | None = None,
    by_address: bool = False,
) -> dict[str, str]:
    """Batch flow job: ingest, quarantine, label, window, sum; writes messages, audit and rejects.

    Outputs under ``output_dir``: ``messages`` (one JSON line per flow row, or records sent to
    a bus with ``sink_format``/``sink_options``), ``audit`` (each line prefixed ``Window: ``),
    ``rejects`` (parquet) and ``flows`` (parquet, by day). With ``by_address`` the same windows
    split by sender address go to ``flows_by_address`` (parquet, by day), from the same ingest.
    """

    use_job_settings(spark)
    parsed = ingest_ops.parse_messages(ingest_ops.dedup_messages(read_messages(spark, messages_path, fmt)))
    parsed = parsed.persist()
    try:
        rejects = ingest_ops.rejected_rows(parsed)
        accepted = ingest_ops.accepted_rows(parsed)
        dimension = label_ops.sized_dimension(label_ops.label_dimension(read_labels(spark, labels_path, fmt)))
        rows = flows.countable_rows(label_ops.enrich_labels(accepted, dimension))
        records = flows.flow_records(flows.window_volume(rows, size_seconds, slide_seconds), size_seconds)
        paths = {name: os.path.join(output_dir, name) for name in ("flows", "messages", "audit", "rejects")}
        rejects.write.mode("overwrite").parquet(paths["rejects"])
        records.withColumn("day", F.substring("timestamp", 1, 10)).write.mode("overwrite").partitionBy(
            "day"
        ).parquet(paths["flows"])
        stored = spark.read.parquet(paths["flows"]).drop("day")
        messages = flow_json(stored)
        publish(messages, paths["messages"], sink_format, sink_options)
        write_audit(messages, "flow_volume", FLOW_AUDIT_PREFIX, output_dir)
        if by_address:
            split = flows.window_volume(rows, size_seconds, slide_seconds, keys=ADDRESS_KEYS)
            records = flows.flow_records(split, size_seconds, keys=ADDRESS_KEYS)
            paths["flows_by_address"] = _write_by_day(records, os.path.join(output_dir, "flows_by_address"))
        return paths
    finally:
        parsed.unpersist()


def unlabelled_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event date, counted transactions and value, and the part with an unlabelled
    sender or receiver, to show where labelling work would add the most."""
    rows = labeled_feed(spark, tables_dir)
    unlabelled = (F.col("from_address_label") == F.lit(label_ops.UNKNOWN_LABEL)) | (
        F.col("to_address_label") == F.lit(label_ops.UNKNOWN_LABEL)
    )
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("value").cast("decimal(38,0)").alias("volume"),
        F.count_if(unlabelled).alias("unlabelled_transactions"),
        F.coalesce(F.sum(F.when(unlabelled, F.col("value"))), F.lit(0)).cast("decimal(38,0)").alias("unlabelled_volume"),
    )


def _write_by_day(records: DataFrame, path: str) -> str:
    records.withColumn("day", F.substring("timestamp", 1, 10)).write.mode("overwrite").partitionBy("day").parquet(path)
    return path


def run_history_flow_job(
    spark: SparkSession,
    history_path: str,
    labels_path: str,
    output_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
    fmt: str = "parquet",
) -> str:
    """Backfill sliding-window label-pair volume over the warehouse history, written by day."""
    use_job_settings(spark)
    history = spark.read.format(fmt).load(history_path).select(
        F.col("block_timestamp").cast("timestamp").alias("event_time"),
        "from_address",
        "to_address",
        F.col("value").cast("decimal(38,0)").alias("value"),
    )
    dimension = label_ops.sized_dimension(label_ops.label_dimension(read_labels(spark, labels_path, fmt)))
    rows = flows.countable_rows(label_ops.enrich_labels(history, dimension), future_tolerance_seconds=None)
    records = flows.flow_records(flows.window_volume(rows, size_seconds, slide_seconds), size_seconds)
    return _write_by_day(records, os.path.join(output_dir, "history_flows"))


def run_flow_replay_job(
    spark: SparkSession,
    messages_path: str,
    labels_path: str,
    output_dir: str,
    lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS,
    fmt: str = "parquet",
) -> str:
    """Backfill the live job's final totals, keyed by timestamp and label pair, written by day."""

    use_job_settings(spark)
    accepted = ingest_ops.ingest(read_messages(spark, messages_path, fmt)).accepted
    dimension = label_ops.sized_dimension(label_ops.label_dimension(read_labels(spark, labels_path, fmt)))
    rows = flows.countable_rows(label_ops.enrich_labels(accepted, dimension))
    records = flows.flow_records(flows.window_volume(rows, lateness_seconds=lateness_seconds))
    return _write_by_day(records, os.path.join(output_dir, "flow_replay"))


def label_pair_daily_top(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per UTC event date, the ``top`` label pairs by value moved (ties: by labels), with rank.

    Pair totals per day are a map-side combined aggregate, so the ranking window only sees one
    row per day and pair.
    """
    daily = labeled_feed(spark, tables_dir).groupBy(F.to_date("event_time").alias("day"), *flows.PAIR).agg(
        F.sum("value").cast("decimal(38,0)").alias("volume")
    )
    order = Window.partitionBy("day").orderBy(F.desc("volume"), *flows.PAIR)
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("day", "rank", *flows.PAIR, "volume")
    )


def late_message_report(
    spark: SparkSession,
    tables_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Per publish hour, countable messages that arrived too late for some of their windows.

    A message misses a window when published at or after the window's end plus the lateness.
    Columns: ``late_messages`` (missed at least one window), ``dropped_messages`` (missed all),
    ``missed_volume`` (value times windows missed: what the live totals could not include).
    """
    per_row = size_seconds // slide_seconds
    rows = labeled_feed(spark, tables_dir)
    slice_ix = floor_div(F.unix_seconds("event_time"), slide_seconds)
    cutoff = F.unix_micros("publish_time") - F.lit((size_seconds + lateness_seconds) * flows.MICROS)
    first_counted = floor_div(cutoff, slide_seconds * flows.MICROS) + 1
    missed = F.least(F.greatest(first_counted - (slice_ix - F.lit(per_row - 1)), F.lit(0)), F.lit(per_row))
    return (
        rows.select(F.date_trunc("hour", "publish_time").alias("hour"), missed.alias("missed"), "value")
        .where(F.col("missed") > 0)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("late_messages"),
            F.count_if(F.col("missed") == per_row).alias("dropped_messages"),
            F.sum(F.col("value") * F.col("missed")).cast("decimal(38,0)").alias("missed_volume"),
        )
    )


def flow_volume_by_address(
    spark: SparkSession,
    tables_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
) -> DataFrame:
    """Flow volume split by sender address: per sliding window, sender address and label pair.

    Summing these rows over ``from_address`` gives ``flow_volume``; a label-pair spike can then be
    traced to the wallets that moved the value. The windows reuse the slice pre-aggregation, so a
    hot sender is combined per slice and map task before the shuffle and the window fan-out.
    """
    rows = labeled_feed(spark, tables_dir)
    windowed = flows.window_volume(rows, size_seconds, slide_seconds, keys=ADDRESS_KEYS)
    return flows.flow_records(windowed, size_seconds, keys=ADDRESS_KEYS)
