"""Large-transaction alerts: transactions strictly above a threshold, wrapped with its context."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import floor_div
from ledgerflow.functions.encode import json_with_nulls
from ledgerflow.operators.labels import enrich_labels
from ledgerflow.operators.percentiles import grouped_percentiles, percentile_type
from ledgerflow.schemas import TRANSACTION_COLUMNS
from ledgerflow.session import materialize

# Reported alongside every alert: the trailing period expressed in blocks. Never used to filter.
DEFAULT_PERIOD_BLOCKS = 38261
DEFAULT_PERIOD_DAYS = 7
DEFAULT_PERCENTILE = Decimal("99.99")

ALERT_AUDIT_PREFIX = "LargeTransactionMessage: "

# Where a caller's threshold comes from: an amount, a function of percentile and days that returns
# one, or a table whose first row and column hold it.
ThresholdSource = int | str | Decimal | DataFrame | Callable[[Decimal, int], int | str | Decimal]


def ask_threshold(source: ThresholdSource, percentile=DEFAULT_PERCENTILE, days: int = DEFAULT_PERIOD_DAYS) -> Decimal:
    """The amount that the source gives now; a table is read again each time."""
    if isinstance(source, DataFrame):
        row = source.first()
        value = None if row is None else row[0]
    else:
        value = source(percentile, days) if callable(source) else source
    if value is None:
        raise ValueError("the threshold source gives no value")
    return Decimal(value)


def alert_records(
    transactions: DataFrame,
    threshold: Column,
    percentile=DEFAULT_PERCENTILE,
    days: int = DEFAULT_PERIOD_DAYS,
    blocks: int = DEFAULT_PERIOD_BLOCKS,
) -> DataFrame:
    """Rows whose non-null value is strictly greater than ``threshold``, as alert records.

    ``threshold`` is a column, so it can be a literal computed beforehand or a per-row
    threshold joined in from a threshold table. Failed and zero-value transactions are treated
    like any other.
    """
    kind = percentile_type(percentile)
    return transactions.where(F.col("value").isNotNull() & (F.col("value") > threshold)).select(
        *TRANSACTION_COLUMNS,
        F.lit(Decimal(str(percentile))).cast(kind).alias("percentile"),
        threshold.cast("decimal(38,0)").alias("percentile_value"),
        F.lit(days).cast("bigint").alias("percentile_period_days"),
        F.lit(blocks).cast("bigint").alias("percentile_period_blocks"),
    )


def alert_json(alerts: DataFrame) -> DataFrame:
    """Alerts as JSON messages: the transaction nested with every key present, nulls included."""
    record = F.struct(
        F.struct(*TRANSACTION_COLUMNS).alias("transaction"),
        "percentile",
        "percentile_value",
        "percentile_period_days",
        "percentile_period_blocks",
    )
    return alerts.select(json_with_nulls(record).alias("payload"))


def unusual_flows(flows: DataFrame, history: DataFrame, percentile=DEFAULT_PERCENTILE, days: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    """Flow rows above the percentile of their label pair's flows on the ``days - 1`` dates before.

    ``flows`` and ``history`` have one row per window and pair. A pair without history in that time
    has no threshold and raises no alert.
    """
    pair = ["from_address_label", "to_address_label"]
    flows = materialize(flows.withColumn("day", F.to_date(F.substring("timestamp", 1, 10))))
    asked = flows.select(*pair, "day").distinct()
    past = history.select(*pair, "volume", F.to_date(F.substring("timestamp", 1, 10)).alias("date"))
    # Each date of history counts for the days after it.
    past = past.withColumn("day", F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days - 1))))
    thresholds = grouped_percentiles(past.join(asked, [*pair, "day"], "left_semi"), [*pair, "day"], "volume", percentile)
    found = flows.join(thresholds, [*pair, "day"]).where(F.col("volume") > F.col("percentile_value"))
    return found.select("timestamp", *pair, "volume", "percentile_value")


def sender_context(alerts: DataFrame, history: DataFrame, dimension: DataFrame) -> DataFrame:
    """What each alert's sender moved in the 24 hours before it, per ordered label pair.

    ``alerts`` has ``hash, event_time, from_address, value`` and is read several times, so pass it
    materialized. Another transaction of the sender
    counts if its value isn't null and its block time lies in the 24 hours before ``event_time``;
    rows with equal block and hash count once. An alert without any gives one row with null labels
    and volume 0.

    Only the alerts' senders are read from history. Their transfers are summed per block time and
    per hour first, and each alert adds up whole hours and the blocks of its two broken ones. So
    a busy sender with many alerts costs hours and blocks, never pairs of transactions.
    """
    pair = ["from_address_label", "to_address_label"]
    senders = alerts.select("from_address").where("from_address is not null").distinct()
    # As literals, the bounds reach the history scan and skip files and row groups.
    low, high = alerts.agg(F.unix_micros(F.expr("min(event_time) - interval 24 hours")), F.unix_micros(F.max("event_time"))).first()
    low, high = (F.timestamp_micros(F.lit(t).cast("long")) for t in (low, high))
    transfers = (
        history.where("value is not null")
        .select("hash", "block_hash", "from_address", "to_address", "value", "block_timestamp")
        .where((F.col("block_timestamp") >= low) & (F.col("block_timestamp") < high))
        .join(senders, "from_address", "left_semi")
        .groupBy("block_hash", "hash", "from_address")
        .agg(F.min(F.struct("block_timestamp", "to_address", "value")).alias("row"))
        .select("hash", "from_address", "row.*")
    )
    labelled = enrich_labels(transfers, dimension).withColumn("hour", F.expr("unix_seconds(block_timestamp) div 3600"))
    sums = [F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")]
    blocks = labelled.groupBy("from_address", *pair, "hour", "block_timestamp").agg(*sums)
    hours = blocks.groupBy("from_address", *pair, "hour").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))

    in_range = (F.col("block_timestamp") >= F.expr("event_time - interval 24 hours")) & (F.col("block_timestamp") < F.col("event_time"))
    last = F.expr("unix_seconds(event_time) div 3600")
    asked = alerts.select("from_address", "event_time").distinct()
    broken = asked.withColumn("hour", F.explode(F.array(last - 24, last))).join(blocks, ["from_address", "hour"]).where(in_range)
    whole = asked.withColumn("hour", F.explode(F.sequence(last - 23, last - 1))).join(hours, ["from_address", "hour"])
    columns = ["from_address", "event_time", *pair, "value", "n"]

    def per_pair(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        totals = rows.groupBy(*keys, *pair).agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
        return totals.groupBy(*keys).agg(F.collect_list(F.struct(*pair, "value", "n")).alias(name))

    moved = per_pair(broken.select(columns).unionByName(whole.select(columns)), ["from_address", "event_time"], "moved")
    keys = ["hash", "from_address", "event_time"]
    itself = alerts.select(*keys).distinct().join(labelled.withColumn("n", F.lit(1)), ["hash", "from_address"]).where(in_range)
    found = alerts.join(moved, ["from_address", "event_time"], "left").join(per_pair(itself, keys, "own"), keys, "left")

    def without_own(total):
        own = F.filter(F.coalesce("own", F.array()), lambda o: (o[pair[0]] == total[pair[0]]) & (o[pair[1]] == total[pair[1]]))
        value = F.when(F.size(own) > 0, total["value"] - own[0]["value"]).otherwise(total["value"])
        n = F.when(F.size(own) > 0, total["n"] - own[0]["n"]).otherwise(total["n"])
        return F.struct(total[pair[0]].alias(pair[0]), total[pair[1]].alias(pair[1]), value.cast("decimal(38,0)").alias("volume"), n.alias("n"))

    others = F.filter(F.transform("moved", without_own), lambda total: total["n"] > 0)
    return found.select("hash", "event_time", "from_address", "value", F.explode_outer(others).alias("pair")).select(
        "hash", "event_time", "from_address", "value", *[f"pair.{c}" for c in pair],
        F.coalesce("pair.volume", F.lit(0)).cast("decimal(38,0)").alias("volume"),
    )


def count_alerts(history: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``thresholds`` with ``alerts``: how many rows of its ``block_date`` each one lets through.

    There is one threshold for each date and setting, so they are broadcast, gathered by date; only rows
    above a threshold go on from there.
    """
    keys = [c for c in thresholds.columns if c != "percentile_value"]
    settings = [c for c in keys if c != "block_date"]
    by_date = thresholds.groupBy("block_date").agg(F.collect_list(F.struct("percentile_value", *settings)).alias("tried"))
    rows = history.where("value IS NOT NULL").select(F.to_date("block_timestamp").alias("block_date"), "value")
    raised = rows.join(F.broadcast(by_date), "block_date").select(
        "block_date", F.inline(F.filter("tried", lambda t: F.col("value") > t["percentile_value"]))
    )
    counts = raised.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"))
    return thresholds.join(counts, keys, "left").select(*thresholds.columns, F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"))


def split_transfers(accepted: DataFrame, threshold: Column) -> DataFrame:
    """Moments at which a sender's small transfers of the last 24 hours rise above ``threshold`` together.

    Only transfers that raise no alert themselves count, each hash once per sender. Returns
    ``from_address, event_time, volume, transactions``.

    A transfer adds its value when it happens and takes it back 24 hours later, so a running sum is the
    total of any moment. Transfers are first summed by moment, and a sender's days are separate groups
    that start with the day before. So even the busiest sender's group has at most two days' moments.
    """
    day_us = 24 * 3600 * 10**6
    small = accepted.where("from_address IS NOT NULL AND event_time <= publish_time + INTERVAL 15 MINUTES").where(F.col("value") <= threshold)
    # Transfers without a hash are all different.
    numbered = small.withColumn("row", F.when(F.col("hash").isNull(), F.monotonically_increasing_id()))
    first = F.min(F.struct(F.unix_micros("event_time").alias("at"), (-F.col("value")).alias("less"))).alias("first")
    once = numbered.groupBy("from_address", "hash", "row").agg(first)
    moments = once.groupBy("from_address", F.col("first.at").alias("at")).agg(F.sum(-F.col("first.less")).alias("v"), F.count(F.lit(1)).alias("n"))

    def step(day: Column, at: Column, sign: int) -> Column:
        v, n = (F.col("v"), F.col("n")) if sign > 0 else (-F.col("v"), -F.col("n"))
        return F.struct(day.alias("day"), at.alias("at"), v.alias("v"), n.alias("n"), F.lit(sign > 0).alias("arrives"))

    at = F.col("at")
    day = floor_div(at, day_us)
    steps = moments.select("from_address", F.inline(F.array(step(day, at, 1), step(day + 1, at, 1), step(day + 1, at + day_us, -1))))
    steps = steps.groupBy("from_address", "day", "at").agg(F.sum("v").alias("v"), F.sum("n").alias("n"), F.max("arrives").alias("arrives"))
    order = Window.partitionBy("from_address", "day").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.withColumns({"volume": F.sum("v").over(so_far), "transactions": F.sum("n").over(so_far)})
    totals = totals.withColumn("before", F.coalesce(F.lag("volume").over(order), F.lit(0)))
    risen = totals.where((floor_div(at, day_us) == F.col("day")) & F.col("arrives") & (F.col("volume") > threshold) & (F.col("before") <= threshold))
    return risen.select("from_address", F.timestamp_micros("at").alias("event_time"), F.col("volume").cast("decimal(38,0)").alias("volume"), "transactions")
