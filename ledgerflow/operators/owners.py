"""Wallets with one owner, told by the exchange deposit addresses they pay into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def smallest_connected(links: DataFrame) -> DataFrame:
    """``address, owner`` for linked addresses (``a, b``): the smallest one reachable, but not for itself.

    Each round hangs every address's neighbours on the smallest of them, first the larger neighbours and
    then the smaller ones. That at least halves long chains, and it ends when each group is one star.
    Each round is kept in the shared folder.
    """
    links, before = materialize(links.where("a <> b").distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        near = hung.join(hung.groupBy("a").agg(F.min("b").alias("least")), "a")
        ends = F.explode(F.array("a", "b")).alias("a")
        links = materialize(near.select(ends, F.col("least").alias("b")).where("a <> b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("address"), F.col("b").alias("owner"))
        before = state


def wallet_owners(history: DataFrame, dimension: DataFrame, deposit_label: str, most_payers: int) -> DataFrame:
    """Every unlabelled wallet that paid into a deposit address: ``address, owner, wallets``.

    Those that pay into the same deposit address have one owner, named by the smallest of all the
    wallets this connects. An address with more than ``most_payers`` payers is shared by customers and
    connects nobody, so no deposit address yields more links than that.
    """
    labels = dimension.select("address", "label")
    payers, deposits = labels.toDF("from_address", "from_label"), labels.toDF("to_address", "to_label")
    paid = history.where("value > 0 AND coalesce(receipt_status, 1) <> 0").select("from_address", "to_address")
    paid = paid.join(deposits, "to_address").where(F.col("to_label") == deposit_label)
    paid = paid.join(payers, "from_address", "left").where("from_label IS NULL AND from_address IS NOT NULL")
    pairs = materialize(paid.select("from_address", "to_address").distinct())

    private = pairs.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"), F.min("from_address").alias("b")).where(F.col("n") <= most_payers)
    groups = smallest_connected(pairs.join(private, "to_address").select(F.col("from_address").alias("a"), "b"))
    wallets = pairs.select(F.col("from_address").alias("address")).distinct().join(groups, "address", "left")
    wallets = wallets.select("address", F.coalesce("owner", "address").alias("owner"))
    return wallets.join(wallets.groupBy("owner").agg(F.count(F.lit(1)).alias("wallets")), "owner").select("address", "owner", "wallets")
