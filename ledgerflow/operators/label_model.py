"""Suggested labels for addresses, learned from how labelled addresses transact."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 60
DEPTH = 8
SEED = 7
# A label of fewer examples than one in so many would fill less than half of a tree's average leaf.
# Such labels are rare, but for the commonest ones.
RARE = 2 ** (DEPTH + 1)
COMMONEST = 64


def _side(history: DataFrame, address: str, other: str, prefix: str) -> DataFrame:
    """Each transaction as its ``address`` sees it."""
    return history.select(
        F.col(address).alias("address"), F.col(other).alias("other"), F.lit(prefix).alias("side"), "value", "input", "gas", "receipt_gas_used", "receipt_status", "block_timestamp"
    ).where(F.col("address").isNotNull())


def address_traits(history: DataFrame) -> DataFrame:
    """One row per address that sent or received: numbers that describe its transactions.

    Both directions are summed in one aggregation, before the shuffle, so a busy wallet costs no
    task more than others.
    """
    rows = _side(history, "from_address", "to_address", "out").unionByName(_side(history, "to_address", "from_address", "in"))
    amount = F.log10(F.col("value").cast("double") + 1)
    traits: list[Column] = []
    for side in ("out", "in"):
        here = F.col("side") == side

        def mean(of: Column, here: Column = here) -> Column:
            return F.avg(F.when(here, of.cast("double")))

        measures = {
            "count": F.log1p(F.count_if(here)),
            "others": F.log1p(F.approx_count_distinct(F.when(here, F.col("other")))),
            "amount": mean(amount),
            "spread": F.stddev_pop(F.when(here, amount)),
            "largest": F.max(F.when(here, amount)),
            "empty": mean(F.col("value") == 0),
            "calls": mean(F.length("input") > 2),
            "data": mean(F.log1p(F.length("input"))),
            "gas": mean(F.log1p("gas")),
            "gas_used": mean(F.log1p("receipt_gas_used")),
            "failed": mean(F.col("receipt_status") == 0),
            "hour": mean(F.hour("block_timestamp")),
        }
        traits += [F.coalesce(measure, F.lit(-1.0)).alias(f"{side}_{name}") for name, measure in measures.items()]
    return rows.groupBy("address").agg(*traits)


def suggest_labels(traits: DataFrame, known: DataFrame, learn: Column, candidate: Column) -> DataFrame:
    """The likeliest label of every candidate: ``address, known_label, suggested_label, confidence``.

    ``known`` has one label per address. ``learn`` and ``candidate`` choose among rows with ``address``
    and ``known_label``; labels of addresses not learned from play no part. Fails if there are none.
    The confidence is the share of the forest's votes. Rare labels, of which large tables have ever
    more, are learned as one class; each of them gets its share of that class's votes.
    """
    rows = traits.join(known.select("address", F.col("label").alias("known_label")), "address", "left")
    examples = rows.where(F.col("known_label").isNotNull() & learn)
    if examples.isEmpty():
        raise ValueError("no labelled address to learn from")
    # The forest draws its samples by partition and row, so these must be the same on every run.
    parts = int(traits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = examples.repartition(parts, "address").sortWithinPartitions("address")
    names = [c for c in traits.columns if c != "address"]
    counts = examples.groupBy("known_label").count()
    total = counts.agg(F.sum("count")).first()[0]
    first = counts.orderBy(F.desc("count"), "known_label").limit(RARE + 1).collect()
    common = [r for i, r in enumerate(first) if i < COMMONEST or r["count"] * RARE >= total]
    # Of the rare labels, only the commonest can be the likeliest.
    labels = [r["known_label"] for r in first[: len(common) + 1]]
    share = first[len(common)]["count"] / (total - sum(r["count"] for r in common)) if len(labels) > len(common) else 1.0
    indexer = StringIndexerModel.from_labels(labels[: len(common)], "known_label", "label", "keep" if len(labels) > len(common) else "error")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=2, seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(indexer.transform(examples).select("label", *names))

    def by_label(votes: str) -> Column:
        return F.transform(vector_to_array(votes), lambda v, i: F.when(i < len(common), v).otherwise(v * share))

    judged = model.transform(rows.where(candidate)).withColumn("votes", by_label("rawPrediction"))
    likeliest = F.element_at(F.array(*map(F.lit, labels)), F.array_position("votes", F.array_max("votes")).cast("int"))
    return judged.select("address", "known_label", likeliest.alias("suggested_label"), F.array_max(by_label("probability")).alias("confidence"))


def evaluate(suggested: DataFrame) -> DataFrame:
    """Per known label, how many suggestions were made for it and which share was right."""
    checked = suggested.where(F.col("known_label").isNotNull())
    right = F.avg((F.col("suggested_label") == F.col("known_label")).cast("double"))
    return checked.groupBy("known_label").agg(F.count(F.lit(1)).alias("addresses"), right.alias("right_share"))
