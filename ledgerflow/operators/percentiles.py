"""Exact and rank-bounded trailing percentiles of DECIMAL(38,0) amounts.

Spark's ``percentile`` and ``percentile_approx`` go through doubles and lose the low digits of
wei amounts, and a global sort or an unpartitioned window would put every value in one task.
Instead the value at a given rank is found by distributed selection over an order-preserving
text key of each amount:

1. Histogram: count, min and max per key bucket (sign, digit count and leading digits), summed
   with map-side combining. Its size is bounded by the number of buckets, not by the data.
2. Locate: a running count over the buckets of each group finds the bucket holding the wanted
   rank. If that rank is the bucket's first or last, or the bucket holds one distinct value,
   the value is known.
3. Refine: otherwise only rows of that bucket are histogrammed again on a longer key prefix,
   with the rank made relative to the bucket. Each pass adds four digits, so at most ten passes
   are ever needed; on real amounts one or two suffice.

Only the located bucket per wanted rank (two per group) reaches the driver between passes.
Many groups, such as the trailing windows of every day of a backfill, share the passes: rows are
first counted per time segment, and each segment's histogram is added to every group covering it.

With a rank tolerance the same selection stops as soon as a bucket edge falls inside the allowed
rank range, which makes the approximate threshold a single pass in practice.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from decimal import ROUND_HALF_DOWN, Decimal, localcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import floor_div, order_key

# Key length of the first histogram: sign, two-digit length and three leading digits.
FIRST_BUCKET_CHARS = 6
# Characters added by each refining pass.
REFINE_CHARS = 4
# Longest order key: '0' or '1', two length digits and up to 38 digits.
KEY_CHARS = 41

DAY_SECONDS = 86400


def fraction_of(percentile: Decimal | float | int | str) -> Decimal:
    """The percentile as a fraction: percent / 100 rounded half down to 10 decimal places."""
    with localcontext() as ctx:
        ctx.prec = 60
        return (Decimal(str(percentile)) / Decimal(100)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_DOWN)


def percentile_type(percentile: Decimal | float | int | str) -> T.DecimalType:
    """DECIMAL type that prints the percentile as given: 99.99 is (4,2), 99 is (2,0)."""
    d = Decimal(str(percentile))
    sign, digits, exponent = d.as_tuple()
    scale = max(0, -int(exponent))
    precision = max(len(digits), scale + 1)
    return T.DecimalType(precision, scale)


def utc_instant(instant: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and ISO strings are read as UTC."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def trailing_rows(history: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """History rows before ``as_of`` whose UTC date is after ``date(as_of) - days``.

    For 7 days that is six whole days plus the as-of date up to the as-of instant. The bounds
    are plain comparisons on ``block_timestamp`` so they reach the parquet scan as pushed
    filters (and prune date partitions when the table is partitioned by day).
    """
    as_of_ts = F.lit(utc_instant(as_of)).cast("timestamp")
    start = F.to_timestamp(F.date_sub(F.to_date(as_of_ts), days - 1))
    return history.where((F.col("block_timestamp") < as_of_ts) & (F.col("block_timestamp") >= start))


@dataclass(frozen=True)
class _Target:
    group: int
    name: str
    rank_min: int
    rank_max: int


def _ranks(n: int, fraction: Decimal, rank_error: Decimal | None) -> dict[str, tuple[int, int]]:
    """Wanted zero-based rank ranges: ``lo`` and ``hi`` for exact, ``any`` with a tolerance."""
    with localcontext() as ctx:
        ctx.prec = 80
        if rank_error is None:
            h = (n - 1) * fraction
            lo = int(math.floor(h))
            hi = int(math.ceil(h))
            return {"lo": (lo, lo), "hi": (hi, hi)}
        low = max(0, int(math.floor((fraction - rank_error) * (n - 1))))
        high = min(n - 1, int(math.ceil((fraction + rank_error) * (n - 1))))
        return {"any": (low, high)}


def _interpolate(n: int, fraction: Decimal, lo: Decimal, hi: Decimal) -> Decimal:
    """``lo + (hi - lo) * (h - floor(h))`` with ``h = (n - 1) * fraction``, truncated toward zero."""
    with localcontext() as ctx:
        ctx.prec = 120
        h = (n - 1) * fraction
        frac = h - Decimal(math.floor(h))
        exact = Decimal(lo) + (Decimal(hi) - Decimal(lo)) * frac
        return Decimal(int(exact))


def _first_histogram(keyed: DataFrame) -> DataFrame:
    """Count, min and max per time segment and first-level bucket; small and reused."""
    return keyed.groupBy("seg", F.lit("").alias("prefix"), F.substring("key", 1, FIRST_BUCKET_CHARS).alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("value").alias("low"), F.max("value").alias("high")
    )


def _select(
    spark: SparkSession,
    keyed: DataFrame,
    membership: DataFrame | None,
    targets: list[_Target],
    first_histogram: DataFrame | None = None,
) -> dict[tuple[int, str], Decimal]:
    """Values at the wanted ranks, by histogram passes over ``keyed(seg, key, value)``.

    ``membership(seg, grp)`` maps time segments to the groups covering them; without it every
    row belongs to group 0.
    """
    found: dict[tuple[int, str], Decimal] = {}
    # Candidates: (group, name, key prefix, rank_min, rank_max), ranks relative to the prefix.
    pending = [(t.group, t.name, "", t.rank_min, t.rank_max) for t in targets]
    prefix_len = 0
    bucket_len = FIRST_BUCKET_CHARS
    cand_schema = "grp long, name string, prefix string, rank_min long, rank_max long"
    while pending:
        cands = spark.createDataFrame(pending, cand_schema)
        rows = keyed.select(
            "seg",
            F.substring("key", 1, prefix_len).alias("prefix") if prefix_len else F.lit("").alias("prefix"),
            F.substring("key", 1, bucket_len).alias("bucket"),
            "value",
        )
        if prefix_len:
            prefixes = cands.select("prefix").distinct()
            rows = rows.join(F.broadcast(prefixes), "prefix")
        if prefix_len == 0 and first_histogram is not None:
            per_segment = first_histogram
        else:
            per_segment = rows.groupBy("seg", "prefix", "bucket").agg(
                F.count(F.lit(1)).alias("cnt"), F.min("value").alias("low"), F.max("value").alias("high")
            )
        if membership is not None:
            per_group = per_segment.join(F.broadcast(membership), "seg")
        else:
            per_group = per_segment.withColumn("grp", F.lit(0).cast("long"))
        hist = (
            per_group.groupBy("grp", "prefix", "bucket")
            .agg(F.sum("cnt").alias("cnt"), F.min("low").alias("low"), F.max("high").alias("high"))
            .join(F.broadcast(cands), ["grp", "prefix"])
        )
        running = Window.partitionBy("grp", "name").orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        located = (
            hist.withColumn("cum_end", F.sum("cnt").over(running))
            .withColumn("cum_start", F.col("cum_end") - F.col("cnt"))
            .where((F.col("cum_start") <= F.col("rank_max")) & (F.col("cum_end") - 1 >= F.col("rank_min")))
            .withColumn(
                "first",
                F.row_number().over(Window.partitionBy("grp", "name").orderBy("bucket")),
            )
            .where(F.col("first") == 1)
            .select("grp", "name", "bucket", "cnt", "low", "high", "cum_start", "rank_min", "rank_max")
        )
        nxt = []
        for r in located.collect():
            start, end = r["cum_start"], r["cum_start"] + r["cnt"] - 1
            if r["rank_min"] <= start <= r["rank_max"] or r["low"] == r["high"]:
                found[(r["grp"], r["name"])] = r["low"]
            elif r["rank_min"] <= end <= r["rank_max"]:
                found[(r["grp"], r["name"])] = r["high"]
            else:
                nxt.append((r["grp"], r["name"], r["bucket"], r["rank_min"] - start, r["rank_max"] - start))
        missing = {(g, n) for g, n, *_ in pending} - set(found) - {(g, n) for g, n, *_ in nxt}
        if missing:
            raise RuntimeError(f"percentile selection lost ranks for {sorted(missing)[:3]}")
        pending = nxt
        prefix_len = bucket_len
        bucket_len = min(bucket_len + REFINE_CHARS, KEY_CHARS)
    return found


def _counts(spark: SparkSession, histogram: DataFrame, membership: DataFrame | None) -> dict[int, int]:
    per_segment = histogram.groupBy("seg").agg(F.sum("cnt").alias("cnt"))
    if membership is None:
        return {0: sum(r["cnt"] for r in per_segment.collect())}
    rows = per_segment.join(F.broadcast(membership), "seg").groupBy("grp").agg(F.sum("cnt").alias("cnt"))
    return {r["grp"]: r["cnt"] for r in rows.collect()}


def _percentiles(
    spark: SparkSession,
    keyed: DataFrame,
    histogram: DataFrame,
    membership: DataFrame | None,
    groups: list[int],
    percentile,
    rank_error,
    on_empty: str,
) -> dict[int, Decimal]:
    fraction = fraction_of(percentile)
    tolerance = None if rank_error is None else Decimal(str(rank_error))
    counts = _counts(spark, histogram, membership)
    targets = []
    for g in groups:
        n = counts.get(g, 0)
        if n == 0:
            if on_empty == "error":
                raise ValueError("no non-null history value in the trailing range")
            continue
        for name, (a, b) in _ranks(n, fraction, tolerance).items():
            targets.append(_Target(g, name, a, b))
    values = _select(spark, keyed, membership, targets, histogram)
    out = {}
    for g in groups:
        n = counts.get(g, 0)
        if n == 0:
            continue
        if tolerance is None:
            out[g] = _interpolate(n, fraction, values[(g, "lo")], values[(g, "hi")])
        else:
            out[g] = values[(g, "any")]
    return out


def _keyed(values: DataFrame, seg) -> DataFrame:
    return values.where(F.col("value").isNotNull()).select(
        seg.alias("seg"), order_key(F.col("value")).alias("key"), "value"
    )


def trailing_percentile(
    spark: SparkSession,
    history: DataFrame,
    as_of: dt.datetime,
    percentile=Decimal("99.99"),
    days: int = 7,
    rank_error=None,
) -> Decimal:
    """The threshold for one as-of instant; raises when the range has no non-null value.

    With ``rank_error`` e the result is an actual value whose rank lies within
    ``[floor((f - e)(n - 1)), ceil((f + e)(n - 1))]`` instead of the exact interpolation.
    """
    keyed = _keyed(trailing_rows(history, as_of, days), F.lit(0).cast("long"))
    histogram = _first_histogram(keyed).persist()
    try:
        return _percentiles(spark, keyed, histogram, None, [0], percentile, rank_error, "error")[0]
    finally:
        histogram.unpersist()


def scheduled_percentiles(
    spark: SparkSession,
    history: DataFrame,
    as_ofs: list[dt.datetime],
    period_seconds: int,
    percentile=Decimal("99.99"),
    days: int = 7,
    rank_error=None,
    on_empty: str = "error",
) -> dict[dt.datetime, Decimal]:
    """Thresholds for many as-of instants on one schedule, computed in shared passes.

    Every as-of must be a whole multiple of ``period_seconds`` since the epoch, and the period
    must divide a day. Rows are counted per period-long segment; a segment belongs to an as-of
    when it ends by the as-of and its date is after ``date(as_of) - days``. Instants without
    any non-null value raise (``on_empty="error"``) or are left out (``"skip"``).
    """
    if DAY_SECONDS % period_seconds:
        raise ValueError("the schedule period must divide a day")
    if not as_ofs:
        return {}
    seconds = sorted({int(utc_instant(a).timestamp()) for a in as_ofs})
    if any(s % period_seconds for s in seconds):
        raise ValueError("as-of instants must fall on the schedule")
    index = {s: i for i, s in enumerate(seconds)}
    first, last = seconds[0], seconds[-1]

    sec = F.unix_seconds(F.col("block_timestamp"))
    seg = floor_div(sec, period_seconds) * F.lit(period_seconds)
    lower = F.lit(first - days * DAY_SECONDS)
    rows = history.where(
        (F.col("block_timestamp") < F.timestamp_seconds(F.lit(last)))
        & (F.col("block_timestamp") >= F.timestamp_seconds(lower))
    )
    keyed = _keyed(rows, seg)

    # Segments to the as-ofs covering them: a >= seg + period and a < start of (date(seg) + days).
    asof_rows = spark.createDataFrame([(s, i) for s, i in index.items()], "as_of_sec long, grp long")
    histogram = _first_histogram(keyed).persist()
    segs = histogram.select("seg").distinct()
    day_start = floor_div(F.col("seg"), DAY_SECONDS) * F.lit(DAY_SECONDS)
    lo = F.greatest(F.col("seg") + F.lit(period_seconds), F.lit(first))
    hi = F.least(day_start + F.lit(days * DAY_SECONDS - period_seconds), F.lit(last))
    membership = (
        segs.where(lo <= hi)
        .select("seg", F.explode(F.sequence(lo, hi, F.lit(period_seconds).cast("long"))).alias("as_of_sec"))
        .join(F.broadcast(asof_rows), "as_of_sec")
        .select("seg", "grp")
    )
    try:
        membership = spark.createDataFrame(membership.collect(), "seg long, grp long")
        found = _percentiles(
            spark, keyed, histogram, membership, list(index.values()), percentile, rank_error, on_empty
        )
    finally:
        histogram.unpersist()
    return {
        dt.datetime.fromtimestamp(s, dt.timezone.utc): found[i]
        for s, i in index.items()
        if i in found
    }


def backtest_percentiles(
    spark: SparkSession, history: DataFrame, dates: list[dt.date], percentiles: list[Decimal], periods: list[int]
) -> dict[tuple[dt.date, Decimal, int], Decimal]:
    """Thresholds as of 00:00 UTC of every date, for each percentile and look-back period in days.

    All share the same passes: history is counted by day, and a day's histogram is added to every date and
    period that covers it. Dates and periods without any non-null value are left out.
    """
    epoch = dt.date(1970, 1, 1)
    groups = [(date, days) for date in dates for days in periods]
    covered = [((date - epoch).days - back, i) for i, (date, days) in enumerate(groups) for back in range(1, days)]
    if not covered:
        return {}
    membership = spark.createDataFrame(covered, "seg long, grp long")
    keyed = _keyed(history, F.unix_date(F.to_date("block_timestamp")).cast("long"))
    histogram = _first_histogram(keyed).persist()
    try:
        counts = _counts(spark, histogram, membership)
        targets = [
            _Target(i, f"{p} {end}", *ranks)
            for i, n in counts.items()
            for p in percentiles
            for end, ranks in _ranks(n, fraction_of(p), None).items()
        ]
        at = _select(spark, keyed, membership, targets, histogram)
    finally:
        histogram.unpersist()
    return {
        (groups[i][0], p, groups[i][1]): _interpolate(n, fraction_of(p), at[i, f"{p} lo"], at[i, f"{p} hi"])
        for i, n in counts.items()
        for p in percentiles
    }


def grouped_percentiles(rows: DataFrame, keys: list[str], value: str, percentile=Decimal("99.99")) -> DataFrame:
    """The exact percentile of every group, in one pass: ``keys`` and ``percentile_value``.

    Each group is sorted in one task, so use this for many groups of bounded size, such as one row
    for each window. For few groups of any size there is :func:`scheduled_percentiles`.

    Interpolated like the threshold, in whole numbers: ranks and the share between two values are
    counted in units of 10^-10, and the gap between the values is split so that no product exceeds
    38 digits.
    """
    unit = 10**10
    fraction = int(fraction_of(percentile) * unit)
    group = Window.partitionBy(*keys)
    ranked = rows.where(F.col(value).isNotNull()).select(
        *keys,
        F.col(value).cast("decimal(38,0)").alias("v"),
        (F.row_number().over(group.orderBy(value)) - 1).alias("at"),
        F.expr(f"cast({fraction} as decimal(11,0))").alias("fraction"),
        (F.count(F.lit(1)).over(group) - 1).cast("decimal(18,0)").alias("last"),
    )
    near = ranked.withColumns(
        {"low": F.expr(f"(fraction * last) div {unit}"), "share": F.expr(f"cast((fraction * last) % {unit} as decimal(10,0))")}
    ).where("at = low OR at = low + 1")
    # At the last rank there is no next value, and the share is 0.
    ends = near.groupBy(*keys, "share").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn("gap", F.expr("cast(hi - lo as decimal(38,0))"))
    parts = ends.withColumns(
        {"rest": F.expr(f"cast(gap % {unit} as decimal(10,0))"), "units": F.expr(f"cast((gap - gap % {unit}) / {unit} as decimal(28,0))")}
    )
    exact = parts.withColumn("whole", F.expr(f"cast(lo + units * share + (rest * share) div {unit} as decimal(38,0))"))
    # Towards zero, as everywhere: a negative result with a fraction is one too low.
    up = F.expr(f"CASE WHEN whole < 0 AND (rest * share) % {unit} > 0 THEN 1 ELSE 0 END")
    return exact.select(*keys, (F.col("whole") + up).cast("decimal(38,0)").alias("percentile_value"))
