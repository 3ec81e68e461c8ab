"""Large-transaction alert reports and the deployable batch alert job."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import floor_div
from ledgerflow.operators import alerts as alert_ops
from ledgerflow.operators import ingest as ingest_ops
from ledgerflow.operators import labels as label_ops
from ledgerflow.operators import percentiles as pct
from ledgerflow.operators.audit import audit_lines, write_audit
from ledgerflow.plans import threshold_jobs as th
from ledgerflow.plans.flow_jobs import FLOW_AUDIT_PREFIX, flow_volume, flow_volume_json, history_flow_volume
from ledgerflow.plans.ingest_jobs import load_ingested, lookup_dimension
from ledgerflow.schemas import TRANSACTION_COLUMNS
from ledgerflow.session import materialize, use_job_settings
from ledgerflow.sources import publish, read_history, read_messages, read_transactions, table_path
from ledgerflow.sources.tables import HISTORY, MESSAGES

DEFAULT_FIXED_THRESHOLD = Decimal(10) ** 21
BACKTEST_PERCENTILES = (Decimal("99"), Decimal("99.9"), Decimal("99.99"))
BACKTEST_DAYS = (3, 7, 14)


def _threshold(spark, tables_dir, percentile, days, as_of, rank_error=None) -> Decimal:
    return pct.trailing_percentile(
        spark, th.history(spark, tables_dir), pct.utc_instant(as_of), percentile, days, rank_error
    )


def large_transaction_alerts(
    spark: SparkSession,
    tables_dir: str,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
    blocks: int = alert_ops.DEFAULT_PERIOD_BLOCKS,
    as_of=th.DEFAULT_AS_OF,
    rank_error=None,
) -> DataFrame:
    """Ingested transactions above the trailing percentile; the threshold is computed first."""
    threshold = _threshold(spark, tables_dir, percentile, days, as_of, rank_error)
    accepted = load_ingested(spark, tables_dir).accepted
    return alert_ops.alert_records(accepted, F.lit(threshold).cast("decimal(38,0)"), percentile, days, blocks)


def alerts_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts at the 99th percentile, a wider net."""
    return large_transaction_alerts(spark, tables_dir, percentile=Decimal("99"))


def approximate_large_transaction_alerts(
    spark: SparkSession, tables_dir: str, rank_error=th.DEFAULT_RANK_ERROR
) -> DataFrame:
    """Alerts against a threshold chosen within a rank error of the 99.99th percentile."""
    return large_transaction_alerts(spark, tables_dir, rank_error=rank_error)


def alerts_fixed_threshold(
    spark: SparkSession,
    tables_dir: str,
    threshold=DEFAULT_FIXED_THRESHOLD,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
    blocks: int = alert_ops.DEFAULT_PERIOD_BLOCKS,
) -> DataFrame:
    """Alerts against a caller-supplied threshold; no history is read."""
    accepted = load_ingested(spark, tables_dir).accepted
    value = F.lit(Decimal(threshold)).cast("decimal(38,0)")
    return alert_ops.alert_records(accepted, value, percentile, days, blocks)


def labeled_large_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with sender and receiver labels looked up in the label dimension."""
    threshold = _threshold(spark, tables_dir, alert_ops.DEFAULT_PERCENTILE, alert_ops.DEFAULT_PERIOD_DAYS, th.DEFAULT_AS_OF)
    accepted = load_ingested(spark, tables_dir).accepted
    alerts = alert_ops.alert_records(accepted, F.lit(threshold).cast("decimal(38,0)"))
    return label_ops.enrich_labels(alerts, lookup_dimension(spark, tables_dir))


def replayed_large_transaction_alerts(
    spark: SparkSession,
    tables_dir: str,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
    period_seconds: int = th.REFRESH_SECONDS,
) -> DataFrame:
    """Backfill of the live job: each message judged by the threshold in force when published.

    Thresholds are one row per refresh instant, a table bounded by the feed's time span, so it
    is broadcast to the equi-join on the instant of each row's publish time.
    """
    accepted = load_ingested(spark, tables_dir).accepted
    messages = read_messages(spark, table_path(tables_dir, MESSAGES))
    instants = th.refresh_instants(spark, messages, period_seconds)
    thresholds = th.refresh_thresholds(spark, th.history(spark, tables_dir), instants, percentile, days, period_seconds)
    keyed = accepted.withColumn(
        "effective_at",
        F.timestamp_seconds(floor_div(F.unix_seconds("publish_time"), period_seconds) * F.lit(period_seconds)),
    )
    joined = keyed.join(F.broadcast(thresholds), "effective_at")
    return alert_ops.alert_records(joined, F.col("percentile_value"), percentile, days)


def historical_large_transactions(
    spark: SparkSession,
    tables_dir: str,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
) -> DataFrame:
    """History rows above the threshold as of the start of their own block date.

    One threshold per date, a table bounded by the history's span in days, broadcast to the
    equi-join on the row's date.
    """
    hist = th.history(spark, tables_dir)
    span = th.date_span(hist, "block_timestamp")
    if span is None:
        return hist.select("block_timestamp", "value").limit(0)
    as_ofs = [th.midnight(span[0] + dt.timedelta(days=i)) for i in range((span[1] - span[0]).days + 1)]
    found = pct.scheduled_percentiles(spark, hist, as_ofs, pct.DAY_SECONDS, percentile, days, on_empty="skip")
    thresholds = spark.createDataFrame(
        [(a.date(), v) for a, v in sorted(found.items())], "day date, percentile_value decimal(38,0)"
    )
    rows = read_transactions(spark, table_path(tables_dir, HISTORY)).select(
        "hash",
        F.col("block_timestamp").cast("timestamp").alias("block_timestamp"),
        F.col("value").cast("decimal(38,0)").alias("value"),
    )
    return (
        rows.where(F.col("value").isNotNull())
        .withColumn("day", F.to_date("block_timestamp"))
        .join(F.broadcast(thresholds), "day")
        .where(F.col("value") > F.col("percentile_value"))
        .select("hash", "block_timestamp", "value", "percentile_value")
    )


def alert_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job's published messages, nulls included."""
    return alert_ops.alert_json(large_transaction_alerts(spark, tables_dir))


def output_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message both jobs publish, prefixed with its job's tag."""
    flows = audit_lines(flow_volume_json(spark, tables_dir), "flow_volume", FLOW_AUDIT_PREFIX)
    alerts = audit_lines(alert_json(spark, tables_dir), "large_transaction_alerts", alert_ops.ALERT_AUDIT_PREFIX)
    return flows.unionByName(alerts)


def export_transactions(history: DataFrame, *more: str) -> DataFrame:
    """Warehouse rows as feed payloads with every key present, in the shape the ingest reads.

    Returns ``hash``, columns named in ``more``, and ``payload``.
    """
    fields = []
    for name in TRANSACTION_COLUMNS:
        if name == "type":
            fields.append(F.lit("transaction").alias(name))
        elif name in ("from_address_label", "to_address_label"):
            fields.append(F.lit(None).cast("string").alias(name))
        elif name == "nonce":
            fields.append(F.col("nonce").cast("string").alias(name))
        elif name == "block_timestamp":
            fields.append(F.unix_seconds(F.col("block_timestamp").cast("timestamp")).alias(name))
        elif name == "value":
            fields.append(F.col("value").cast("decimal(38,0)").alias(name))
        else:
            fields.append(F.col(name).alias(name))
    return history.select("hash", *more, F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"))


def export_transaction_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every warehouse row, copies kept, as a feed message for replays and backfills."""
    use_job_settings(spark)
    return export_transactions(read_transactions(spark, table_path(tables_dir, HISTORY)))


def run_alert_job(
    spark: SparkSession,
    messages_path: str,
    history_path: str,
    output_dir: str,
    as_of=th.DEFAULT_AS_OF,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
    blocks: int = alert_ops.DEFAULT_PERIOD_BLOCKS,
    fmt: str = "parquet",
    sink_format: str = "text",
    sink_options: dict | None = None,
    threshold: alert_ops.ThresholdSource | None = None,
) -> dict[str, str]:
    """Batch alert job: threshold first, then ingest, filter and publish.

    With ``threshold``, messages are judged by what that source gives, and no history is read.

    Outputs under ``output_dir``: ``messages`` (JSON lines, or bus records with
    ``sink_format``/``sink_options``), ``audit`` (lines prefixed ``LargeTransactionMessage: ``)
    and ``rejects``.
    """

    use_job_settings(spark)
    if threshold is not None:
        threshold = alert_ops.ask_threshold(threshold, percentile, days)
    else:
        threshold = pct.trailing_percentile(spark, read_history(spark, history_path, fmt), pct.utc_instant(as_of), percentile, days)
    parsed = ingest_ops.parse_messages(ingest_ops.dedup_messages(read_messages(spark, messages_path, fmt))).persist()
    try:
        paths = {name: os.path.join(output_dir, name) for name in ("messages", "audit", "rejects")}
        ingest_ops.rejected_rows(parsed).write.mode("overwrite").parquet(paths["rejects"])
        alerts = alert_ops.alert_records(
            ingest_ops.accepted_rows(parsed), F.lit(Decimal(threshold)).cast("decimal(38,0)"), percentile, days, blocks
        )
        payloads = alert_ops.alert_json(alerts)
        publish(payloads, paths["messages"], sink_format, sink_options)
        write_audit(payloads, "large_transaction_alerts", alert_ops.ALERT_AUDIT_PREFIX, output_dir)
        return paths
    finally:
        parsed.unpersist()


def alert_counts_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block date and sender label, how many alerts the default job raised and their value."""
    alerts = labeled_large_transactions(spark, tables_dir)
    return alerts.groupBy(
        F.to_date(F.timestamp_seconds("block_timestamp")).alias("day"), "from_address_label"
    ).agg(F.count(F.lit(1)).alias("alerts"), F.sum("value").cast("decimal(38,0)").alias("volume"))


def alert_sender_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert of the default job, what its sender moved in the 24 hours before, by label pair."""
    threshold = _threshold(spark, tables_dir, alert_ops.DEFAULT_PERCENTILE, alert_ops.DEFAULT_PERIOD_DAYS, th.DEFAULT_AS_OF)
    alerts = load_ingested(spark, tables_dir).accepted.where(F.col("value") > F.lit(threshold).cast("decimal(38,0)"))
    history = read_transactions(spark, table_path(tables_dir, HISTORY))
    found = materialize(alerts.select("hash", "event_time", "from_address", "value"))
    return alert_ops.sender_context(found, history, lookup_dimension(spark, tables_dir))


def run_replayed_alerts_job(
    spark: SparkSession,
    messages_path: str,
    history_path: str,
    output_dir: str,
    percentile=alert_ops.DEFAULT_PERCENTILE,
    days: int = alert_ops.DEFAULT_PERIOD_DAYS,
    period_seconds: int = th.REFRESH_SECONDS,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Backfill of the live alert job: writes the thresholds used and the alert JSON lines."""

    use_job_settings(spark)
    messages = read_messages(spark, messages_path, fmt)
    instants = th.refresh_instants(spark, messages, period_seconds)
    thresholds = th.refresh_thresholds(
        spark, read_history(spark, history_path, fmt), instants, percentile, days, period_seconds
    )
    paths = {name: os.path.join(output_dir, name) for name in ("thresholds", "messages")}
    thresholds.write.mode("overwrite").parquet(paths["thresholds"])
    stored = spark.read.parquet(paths["thresholds"])
    accepted = ingest_ops.ingest(messages).accepted.withColumn(
        "effective_at",
        F.timestamp_seconds(floor_div(F.unix_seconds("publish_time"), period_seconds) * F.lit(period_seconds)),
    )
    alerts = alert_ops.alert_records(accepted.join(F.broadcast(stored), "effective_at"), F.col("percentile_value"), percentile, days)
    alert_ops.alert_json(alerts).write.mode("overwrite").text(paths["messages"])
    return paths


def run_export_job(spark: SparkSession, history_path: str, output_dir: str, fmt: str = "parquet") -> str:
    """Write every warehouse row as one feed message per line, for replays and backfills."""
    use_job_settings(spark)
    path = os.path.join(output_dir, "messages")
    export_transactions(read_transactions(spark, history_path, fmt)).select("payload").write.mode(
        "overwrite"
    ).text(path)
    return path


def flow_volume_alerts(
    spark: SparkSession, tables_dir: str, percentile=alert_ops.DEFAULT_PERCENTILE, days: int = alert_ops.DEFAULT_PERIOD_DAYS
) -> DataFrame:
    """Windows in which a label pair moved more than the trailing percentile of its own history.

    The threshold is that of the start of the window's day. A pair has one history row per window,
    so its group stays small however much it moves, and all pairs and days share one pass.
    """
    return alert_ops.unusual_flows(flow_volume(spark, tables_dir), history_flow_volume(spark, tables_dir), percentile, days)


def alert_backtest(
    spark: SparkSession, tables_dir: str, percentiles: tuple[Decimal, ...] = BACKTEST_PERCENTILES, periods: tuple[int, ...] = BACKTEST_DAYS
) -> DataFrame:
    """How many alerts each percentile and look-back period would have raised on every day of history."""
    hist = th.history(spark, tables_dir)
    dates = [r[0] for r in hist.select(F.to_date("block_timestamp")).distinct().collect()]
    found = pct.backtest_percentiles(spark, hist, dates, list(percentiles), list(periods))
    schema = "block_date date, percentile decimal(4,2), percentile_period_days long, percentile_value decimal(38,0)"
    return alert_ops.count_alerts(hist, spark.createDataFrame([(*k, v) for k, v in sorted(found.items())], schema))


def split_transfer_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders that moved more than the alert threshold within 24 hours, in transfers too small for an alert."""
    threshold = _threshold(spark, tables_dir, alert_ops.DEFAULT_PERCENTILE, alert_ops.DEFAULT_PERIOD_DAYS, th.DEFAULT_AS_OF)
    value = F.lit(threshold).cast("decimal(38,0)")
    return alert_ops.split_transfers(load_ingested(spark, tables_dir).accepted, value).withColumn("percentile_value", value)
