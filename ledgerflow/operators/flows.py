"""Windowed flow volume between ordered pairs of labels.

Windows are half-open ``[start, start + size)`` with starts at whole multiples of ``slide``
since the epoch, so a row falls in ``size / slide`` windows. Instead of copying every row into
each of its windows, rows are first summed per slide-long slice and label pair (a map-side
combined aggregate), and only those partial sums fan out to the windows. The result is the same
and the fan-out no longer grows with the number of rows; a hot label pair collapses to one
partial sum per slice and map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import floor_div, iso_second
from ledgerflow.session import materialize

DEFAULT_SIZE_SECONDS = 5 * 60
DEFAULT_SLIDE_SECONDS = 15
DEFAULT_LATENESS_SECONDS = 60 * 60
DEFAULT_FIRST_REPORT_DELAY_SECONDS = 5 * 60
# Rows whose event time is further than this ahead of publish time are not counted.
DEFAULT_FUTURE_TOLERANCE_SECONDS = 15 * 60

PAIR = ["from_address_label", "to_address_label"]
MICROS = 1_000_000


def countable_rows(labeled: DataFrame, future_tolerance_seconds: int | None = DEFAULT_FUTURE_TOLERANCE_SECONDS,
                   keep_null_values: bool = False) -> DataFrame:
    """Rows a flow counts: non-null value and event time not too far ahead of publish time."""
    df = labeled
    if not keep_null_values:
        df = df.where(F.col("value").isNotNull())
    if future_tolerance_seconds is not None and "publish_time" in df.columns:
        df = df.where(
            F.col("event_time")
            <= F.col("publish_time") + F.expr(f"INTERVAL {int(future_tolerance_seconds)} SECONDS")
        )
    return df


def _check_window(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds <= 0 or slide_seconds <= 0:
        raise ValueError("window size and slide must be positive")
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a whole multiple of the slide")
    return size_seconds // slide_seconds


def slice_sums(
    rows: DataFrame, keys: list[str], size_seconds: int, slide_seconds: int, lateness_seconds: int | None = None
) -> DataFrame:
    """``volume`` and ``nulls`` per slide-long slice (``slice_ix``), first window that counts it, and ``keys``.

    A slice's rows count in the windows from ``first_ix`` to ``slice_ix``.
    """
    per_row = _check_window(size_seconds, slide_seconds)
    slice_ix = floor_div(F.unix_seconds(F.col("event_time")), slide_seconds)
    first_ix = slice_ix - F.lit(per_row - 1)
    if lateness_seconds is not None:
        # The row counts in window j iff publish_us < (j * slide + size + lateness) * 1e6.
        cutoff = F.unix_micros(F.col("publish_time")) - F.lit((size_seconds + lateness_seconds) * MICROS)
        first_ix = F.greatest(first_ix, floor_div(cutoff, slide_seconds * MICROS) + 1)
    return (
        rows.select(slice_ix.alias("slice_ix"), first_ix.alias("first_ix"), *keys, "value")
        .where(F.col("first_ix") <= F.col("slice_ix"))
        .groupBy("slice_ix", "first_ix", *keys)
        .agg(F.sum("value").alias("volume"), F.count_if(F.col("value").isNull()).alias("nulls"))
    )


def sum_windows(slices: DataFrame, keys: list[str]) -> DataFrame:
    """Slices fanned out to their windows (``window_ix``) and summed there."""
    windows = slices.select(F.explode(F.sequence("first_ix", "slice_ix")).alias("window_ix"), *keys, "volume", "nulls")
    return windows.groupBy("window_ix", *keys).agg(F.sum("volume").alias("volume"), F.sum("nulls").alias("nulls"))


def window_volume(
    rows: DataFrame,
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int | None = None,
    drop_groups_with_nulls: bool = False,
    keys: list[str] | None = None,
) -> DataFrame:
    """Sum ``value`` per window and ordered label pair (or per window and ``keys``).

    ``rows`` needs ``event_time, value, from_address_label, to_address_label`` and, when
    ``lateness_seconds`` is given, ``publish_time``: a row then counts in a window only if it was
    published before the window's end plus the lateness. With ``drop_groups_with_nulls`` a
    window and pair holding any null value yields no row, in each of its windows.

    Returns ``window_start`` (epoch seconds), the pair (or ``keys``) and ``volume``.
    """
    keys = list(keys or PAIR)
    windowed = sum_windows(slice_sums(rows, keys, size_seconds, slide_seconds, lateness_seconds), keys)
    if drop_groups_with_nulls:
        windowed = windowed.where(F.col("nulls") == 0)
    else:
        windowed = windowed.where(F.col("volume").isNotNull())
    return windowed.select(
        (F.col("window_ix") * F.lit(slide_seconds)).alias("window_start"),
        *keys,
        F.col("volume").cast("decimal(38,0)").alias("volume"),
    )


def flow_records(windowed: DataFrame, size_seconds: int = DEFAULT_SIZE_SECONDS,
                 keys: list[str] | None = None) -> DataFrame:
    """Published flow rows: the last whole second inside the window, then volume and labels."""
    return windowed.select(
        iso_second(F.col("window_start") + F.lit(size_seconds - 1)).alias("timestamp"),
        F.col("volume"),
        *(keys or PAIR),
    )


def publish_sums(rows: DataFrame, slide_seconds: int = DEFAULT_SLIDE_SECONDS) -> DataFrame:
    """Value per slice, label pair and publish instant (``publish_us``), summed before any shuffle."""
    return (
        rows.select(
            floor_div(F.unix_seconds(F.col("event_time")), slide_seconds).alias("slice_ix"),
            F.unix_micros(F.col("publish_time")).alias("publish_us"),
            *PAIR,
            "value",
        )
        .groupBy("slice_ix", *PAIR, "publish_us")
        .agg(F.sum("value").cast("decimal(38,0)").alias("value"))
    )


def first_reports(
    sums: DataFrame,
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    delay_seconds: int = DEFAULT_FIRST_REPORT_DELAY_SECONDS,
    heard: Column | None = None,
) -> DataFrame:
    """The one report of each window and pair: ``window_ix``, the pair, ``volume`` and ``due_us``.

    ``sums`` come from :func:`publish_sums`; several branches read them, so pass them written. A row
    counts in window ``j`` of its pair when published before the window's end plus the lateness
    (``close_j``) and before the window's earliest such publish time plus the delay. Both conditions
    are one bound on the row's publish time, ``cut_j = min(first_j + delay, close_j)``, so:

    1. the earliest publish time per slice and pair fans out to the slice's windows, giving
       ``first_j`` and ``cut_j`` per window and pair;
    2. each window asks each of its slices for the sum of values published before ``cut_j``. Whole
       seconds before the cut come from a running sum over the slice's seconds, of which there are
       few however many rows it has. Only in the second that holds the cut are single instants read,
       by a join on slice, pair and second, so that a busy slice is spread over many tasks;
    3. the answers are summed per window and pair.

    A report is due ``delay`` after the window was first heard of: by the publish time, or by
    ``heard`` where messages may arrive later than that.
    """
    per_row = _check_window(size_seconds, slide_seconds)
    slide_us, delay_us = slide_seconds * MICROS, delay_seconds * MICROS
    slice_keys = ["slice_ix", *PAIR]
    earliest = sums.groupBy(*slice_keys).agg(
        F.min("publish_us").alias("slice_first_us"), F.min(F.col("publish_us") if heard is None else heard).alias("slice_heard_us")
    )
    close_us = (F.col("window_ix") * F.lit(slide_us)) + F.lit((size_seconds + lateness_seconds) * MICROS)
    spans = earliest.select(
        "*", F.explode(F.sequence(F.col("slice_ix") - F.lit(per_row - 1), F.col("slice_ix"))).alias("window_ix")
    ).where(F.col("slice_heard_us") < close_us)
    cuts = (
        spans.groupBy("window_ix", *PAIR)
        .agg(F.min("slice_first_us").alias("first_us"), F.min("slice_heard_us").alias("heard_us"))
        .select(
            "window_ix",
            *PAIR,
            F.least(F.col("first_us") + F.lit(delay_us), close_us).alias("cut_us"),
            (F.col("heard_us") + F.lit(delay_us)).alias("due_us"),
        )
    )
    asked = spans.select(*slice_keys, "window_ix").join(cuts, ["window_ix", *PAIR]).withColumn("second", floor_div(F.col("cut_us"), MICROS))

    second = floor_div(F.col("publish_us"), MICROS)
    seconds = sums.groupBy(*slice_keys, second.alias("second")).agg(F.sum("value").cast("decimal(38,0)").alias("value"))
    nothing = F.lit(None).cast("bigint")
    # A question comes before the rows of its own second, so the running sum ends at the second before.
    merged = seconds.select(*slice_keys, "second", F.lit(1).alias("kind"), "value", nothing.alias("window_ix")).unionByName(
        asked.select(*slice_keys, "second", F.lit(0).alias("kind"), F.lit(None).cast("decimal(38,0)").alias("value"), "window_ix")
    )
    before = Window.partitionBy(*slice_keys).orderBy("second", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = merged.withColumn("value", F.sum("value").over(before)).where("kind = 0").select("window_ix", *PAIR, "value")
    broken = (
        sums.withColumn("second", second)
        .join(asked.select(*slice_keys, "second", "window_ix", "cut_us"), [*slice_keys, "second"])
        .where(F.col("publish_us") < F.col("cut_us"))
        .select("window_ix", *PAIR, "value")
    )
    answers = whole.unionByName(broken).groupBy("window_ix", *PAIR).agg(F.sum("value").cast("decimal(38,0)").alias("volume"))
    return answers.where(F.col("volume").isNotNull()).join(cuts.select("window_ix", *PAIR, "due_us"), ["window_ix", *PAIR])


def first_report_volume(
    rows: DataFrame,
    size_seconds: int = DEFAULT_SIZE_SECONDS,
    slide_seconds: int = DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    delay_seconds: int = DEFAULT_FIRST_REPORT_DELAY_SECONDS,
) -> DataFrame:
    """Volume each window and pair would report once, ``delay`` after its first publish time.

    See :func:`first_reports`. The sums are written once to the shared checkpoint folder.
    """
    reports = first_reports(materialize(publish_sums(rows, slide_seconds)), size_seconds, slide_seconds, lateness_seconds, delay_seconds)
    return reports.select((F.col("window_ix") * F.lit(slide_seconds)).alias("window_start"), *PAIR, "volume")


def pair_totals(rows: DataFrame) -> DataFrame:
    """Total value per ordered label pair over the whole input, without windows."""
    return rows.groupBy(*PAIR).agg(F.sum("value").cast("decimal(38,0)").alias("volume"))
