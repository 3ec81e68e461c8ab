"""Where funds could have gone: transfers followed in the order in which they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.labels import UNKNOWN_LABEL
from ledgerflow.session import new_work_dir


def transfers(history: DataFrame) -> DataFrame:
    """Transfers that moved value: ``from_address, to_address, at``, where ``at`` orders them in time.

    Failed and zero-value transactions and contract creations move nothing. Repeated rows count once.
    """
    moved = history.where("value > 0 AND to_address IS NOT NULL AND from_address IS NOT NULL AND (receipt_status IS NULL OR receipt_status <> 0)")
    at = F.struct(F.col("block_timestamp").cast("timestamp").alias("time"), F.col("transaction_index").alias("place"))
    return moved.select("from_address", "to_address", at.alias("at")).distinct()


def follow_funds(history: DataFrame, dimension: DataFrame, source_label: str) -> DataFrame:
    """Every address that funds sent from ``source_label`` could have reached.

    A trail starts with a transfer from an address of that label. It goes on with any later transfer
    of the receiver, as long as the receiver has no label. Returns ``address, label, first_reached,
    hops``: the earliest arrival over all trails, and the fewest transfers of any.

    Each round follows trails by one transfer, but only from addresses that were reached for the
    first time or earlier than before, since nothing else can lead anywhere new. So cycles end, and
    no trail is ever listed. What a round finds is written to the shared folder, and the transfers are
    kept there once, narrow and without those of labelled wallets, which no trail passes through.
    """
    spark = history.sparkSession
    work = new_work_dir(spark, "trails")
    senders = dimension.select(F.col("address").alias("from_address"), F.col("label").alias("from_label"))
    usable = transfers(history).join(senders, "from_address", "left").where((F.col("from_label") == source_label) | F.col("from_label").isNull())
    usable.write.parquet(f"{work}/transfers")
    moves = spark.read.parquet(f"{work}/transfers")

    arrivals = moves.where(F.col("from_label").isNotNull()).groupBy(F.col("to_address").alias("address")).agg(F.min("at").alias("at"))
    hops = 1
    while True:
        arrivals.withColumn("hops", F.lit(hops).cast("long")).write.parquet(f"{work}/reached/round={hops}")
        found = spark.read.parquet(f"{work}/reached/round={hops}")
        if found.isEmpty():
            break
        reached = spark.read.schema(found.schema).parquet(f"{work}/reached").groupBy("address").agg(F.min("at").alias("before"))
        # Moves of addresses with a label aren't here, so trails end at them.
        onward = moves.where(F.col("from_label").isNull()).withColumnRenamed("at", "moved_at")
        steps = onward.join(found, onward["from_address"] == found["address"]).where(F.col("moved_at") > F.col("at"))
        arrivals = steps.groupBy(F.col("to_address").alias("address")).agg(F.min("moved_at").alias("at"))
        arrivals = arrivals.join(reached, "address", "left").where("before IS NULL OR at < before").select("address", "at")
        hops += 1
    every = spark.read.schema(found.schema).parquet(f"{work}/reached")
    ends = every.groupBy("address").agg(F.min("at")["time"].alias("first_reached"), F.min("hops").alias("hops"))
    return ends.join(dimension, "address", "left").select("address", F.coalesce("label", F.lit(UNKNOWN_LABEL)).alias("label"), "first_reached", "hops")
