"""Threshold reports over the warehouse history: trailing percentiles and their schedules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import percentiles as pct
from ledgerflow.schemas import AMOUNT, THRESHOLD_TABLE_SCHEMA
from ledgerflow.session import use_job_settings
from ledgerflow.sources import read_history, read_messages, table_path
from ledgerflow.sources.tables import HISTORY, MESSAGES

# The as-of instant reports use unless told otherwise: the end of the history's last day.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_PERCENTILE = Decimal("99.99")
DEFAULT_DAYS = 7
# Thresholds are refreshed every 12 hours, at 00:00 and 12:00 UTC.
REFRESH_SECONDS = 12 * 3600
DEFAULT_RANK_ERROR = Decimal("0.00001")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return read_history(spark, table_path(tables_dir, HISTORY))


def _threshold_frame(spark: SparkSession, rows: list[tuple], percentile, days: int) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("as_of", T.TimestampType()),
            T.StructField("percentile", pct.percentile_type(percentile)),
            T.StructField("percentile_period_days", T.LongType()),
            T.StructField("percentile_value", AMOUNT),
        ]
    )
    p = Decimal(str(percentile))
    return spark.createDataFrame([(a, p, days, v) for a, v in rows], schema)


def trailing_history(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """History rows a threshold is computed over: ``value`` and ``block_timestamp`` only."""
    return pct.trailing_rows(history(spark, tables_dir), pct.utc_instant(as_of), days)


def percentile_threshold(
    spark: SparkSession,
    tables_dir: str,
    percentile=DEFAULT_PERCENTILE,
    days: int = DEFAULT_DAYS,
    as_of=DEFAULT_AS_OF,
    rank_error=None,
) -> DataFrame:
    """Exact trailing percentile of value, the large-transaction threshold, as one row."""
    as_of = pct.utc_instant(as_of)
    value = pct.trailing_percentile(spark, history(spark, tables_dir), as_of, percentile, days, rank_error)
    return _threshold_frame(spark, [(as_of, value)], percentile, days)


def trailing_median_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median value over the trailing 7 days."""
    return percentile_threshold(spark, tables_dir, percentile=Decimal("50"))


def approximate_threshold(
    spark: SparkSession, tables_dir: str, rank_error=DEFAULT_RANK_ERROR
) -> DataFrame:
    """Trailing 99.99th percentile within a rank error, usually in a single pass."""
    return percentile_threshold(spark, tables_dir, rank_error=rank_error)


def date_span(frame: DataFrame, column: str) -> tuple[dt.date, dt.date] | None:
    row = frame.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def daily_as_ofs(spark: SparkSession, hist: DataFrame, days: int) -> list[dt.datetime]:
    """00:00 UTC of every date from the first block date plus ``days`` to the last plus one."""
    span = date_span(hist, "block_timestamp")
    if span is None:
        return []
    first = span[0] + dt.timedelta(days=days)
    last = span[1] + dt.timedelta(days=1)
    return [midnight(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]


def daily_thresholds(
    spark: SparkSession,
    tables_dir: str,
    percentile=DEFAULT_PERCENTILE,
    days: int = DEFAULT_DAYS,
    rank_error=None,
) -> DataFrame:
    """Backfill: the trailing threshold as of 00:00 UTC of every day; empty days give no row."""
    hist = history(spark, tables_dir)
    as_ofs = daily_as_ofs(spark, hist, days)
    found = pct.scheduled_percentiles(
        spark, hist, as_ofs, pct.DAY_SECONDS, percentile, days, rank_error, on_empty="skip"
    )
    return _threshold_frame(spark, sorted(found.items()), percentile, days)


def approximate_daily_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily backfill with a rank error of 0.00001."""
    return daily_thresholds(spark, tables_dir, rank_error=DEFAULT_RANK_ERROR)


def refresh_instants(spark: SparkSession, messages: DataFrame, period_seconds: int = REFRESH_SECONDS) -> list[dt.datetime]:
    """Refresh instants from the last one at or before the earliest publish time to the last one
    at or before the latest."""
    row = messages.agg(
        F.min(F.unix_seconds("publish_time")).alias("lo"), F.max(F.unix_seconds("publish_time")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return []
    first = row["lo"] // period_seconds * period_seconds
    last = row["hi"] // period_seconds * period_seconds
    return [
        dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in range(first, last + 1, period_seconds)
    ]


def refresh_thresholds(
    spark: SparkSession,
    hist: DataFrame,
    instants: list[dt.datetime],
    percentile=DEFAULT_PERCENTILE,
    days: int = DEFAULT_DAYS,
    period_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """``effective_at, percentile_value`` per instant; an instant with empty history fails."""
    found = pct.scheduled_percentiles(spark, hist, instants, period_seconds, percentile, days, on_empty="error")
    return spark.createDataFrame(sorted(found.items()), THRESHOLD_TABLE_SCHEMA)


def threshold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold at every 12-hour refresh instant across the feed's publish-time span."""
    hist = history(spark, tables_dir)
    instants = refresh_instants(spark, read_messages(spark, table_path(tables_dir, MESSAGES)))
    return refresh_thresholds(spark, hist, instants)


def read_threshold_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The threshold table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(THRESHOLD_TABLE_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def run_threshold_refresh_job(
    spark: SparkSession,
    history_path: str,
    threshold_table: str,
    until: dt.datetime,
    percentile=DEFAULT_PERCENTILE,
    days: int = DEFAULT_DAYS,
    period_seconds: int = REFRESH_SECONDS,
    since: dt.datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Append thresholds for refresh instants up to ``until`` that the table does not hold yet.

    Restarting is safe: instants already written are skipped. The first run starts at
    ``since`` (default: ``until``'s own instant).
    """
    use_job_settings(spark)
    hist = read_history(spark, history_path, fmt)
    last = int(pct.utc_instant(until).timestamp()) // period_seconds * period_seconds
    done: set[int] = set()
    existing = read_threshold_table(spark, threshold_table)
    if existing is not None:
        done = {int(r[0]) for r in existing.select(F.unix_seconds("effective_at")).collect()}
    if since is not None:
        start = int(pct.utc_instant(since).timestamp()) // period_seconds * period_seconds
    elif done:
        start = min(done)
    else:
        start = last
    wanted = [s for s in range(start, last + 1, period_seconds) if s not in done]
    instants = [dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in wanted]
    fresh = refresh_thresholds(spark, hist, instants, percentile, days, period_seconds)
    if instants:
        fresh.write.mode("append").parquet(threshold_table)
    return fresh
