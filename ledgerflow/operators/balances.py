"""What addresses hold: values and fees of transactions booked by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_hash(history: DataFrame) -> DataFrame:
    """One row of each transaction: that in the highest block (ties: smallest block hash).

    A reorganised chain leaves a transaction in several blocks, and only the last one stands.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in history.columns])
    place = F.struct((-F.col("block_number")).alias("number"), "block_hash")
    return history.groupBy(F.col("hash").alias("key")).agg(F.min_by(row, place).alias("row")).select("row.*")


def daily_balances(history: DataFrame) -> DataFrame:
    """Per address and day with a transaction: value received and sent, fees, and the balance's change so far.

    A failed transaction moves nothing, but its sender pays the fee. Whatever was created by a transaction
    without a receiver receives its value. A busy address is summed by day before its rows meet, so
    the running balance sorts one row for each of its days.
    """
    narrow = history.select(
        "hash", "block_number", "block_hash", "block_timestamp", "from_address", "to_address", "receipt_contract_address",
        "value", "receipt_status", "receipt_gas_used", "gas_price",
    )
    amount = "decimal(38,0)"
    nothing = F.lit(0).cast(amount)
    moved = F.when(F.coalesce("receipt_status", F.lit(1)) != 0, F.coalesce(F.col("value").cast(amount), nothing)).otherwise(nothing)
    fee = F.coalesce(F.col("receipt_gas_used").cast("decimal(19,0)") * F.col("gas_price").cast("decimal(19,0)"), nothing).cast(amount)
    booked = latest_per_hash(narrow).select(
        F.to_date("block_timestamp").alias("block_date"), "from_address",
        F.coalesce("to_address", "receipt_contract_address").alias("receiver"), moved.alias("moved"), fee.alias("fee"),
    )
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), nothing.alias("received"), F.col("moved").alias("sent"), F.col("fee").alias("fees")),
        F.struct(F.col("receiver").alias("address"), F.col("moved").alias("received"), nothing.alias("sent"), nothing.alias("fees")),
    )
    entries = booked.select("block_date", F.inline(sides)).where("address IS NOT NULL")
    days = entries.groupBy("address", "block_date").agg(*[F.sum(c).cast(amount).alias(c) for c in ("received", "sent", "fees")])
    so_far = Window.partitionBy("address").orderBy("block_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance_change", F.sum(F.expr("received - sent - fees")).over(so_far).cast(amount))
