"""Address labels: clean the table, build a one-label-per-address dimension, enrich transactions.

The dimension is joined, never collected. Batch jobs first measure it (rows and string bytes,
one small aggregate) and broadcast it only when that measured size is within a limit; beyond
it the joins stay sort-merge joins, whose hot keys (an exchange wallet sending a large share of
all transactions) adaptive execution splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_LABEL = "unknown"

# Largest measured dimension that is broadcast to every executor.
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Per-row allowance on top of the string bytes for the in-memory row layout.
ROW_OVERHEAD_BYTES = 48


def clean_labels(labels: DataFrame) -> DataFrame:
    """Rows whose address and label are both non-null and non-empty.

    Nothing is trimmed or case-folded: a label of one space stays, a mixed-case address stays
    as written, and repeated rows stay repeated.
    """
    return labels.where(
        F.col("address").isNotNull()
        & (F.col("address") != "")
        & F.col("label").isNotNull()
        & (F.col("label") != "")
    ).select("address", "label")


def label_dimension(labels: DataFrame) -> DataFrame:
    """One row per distinct cleaned address with its label.

    Identical repeated rows collapse. An address carrying two different labels (exact
    comparison) makes the query fail with an error naming that address.
    """
    grouped = clean_labels(labels).groupBy("address").agg(
        F.min("label").alias("label"), (F.min("label") != F.max("label")).alias("conflict")
    )
    # The check is a filter, not a projected column, so it runs even when a query reads no
    # label at all (a count, or a join that only needs the addresses). It reads a column of its own:
    # where a query wants one label, Spark puts that label in place of the column in other filters.
    consistent = F.when(
        F.col("conflict"),
        F.raise_error(F.concat(F.lit("conflicting labels for address "), F.col("address"))),
    ).otherwise(F.lit(True))
    return grouped.where(consistent.cast("boolean")).select("address", "label")


def measured_bytes(dimension: DataFrame) -> int:
    """Size of the dimension in memory: string bytes plus a fixed allowance per row."""
    row = dimension.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length("address") + F.octet_length("label")), F.lit(0)).alias("text"),
    ).first()
    return int(row["text"]) + ROW_OVERHEAD_BYTES * int(row["rows"])


def sized_dimension(dimension: DataFrame, limit_bytes: int | None = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """The dimension marked for broadcast when its measured size is within ``limit_bytes``."""
    if limit_bytes is None or measured_bytes(dimension) > limit_bytes:
        return dimension
    return F.broadcast(dimension)


def enrich_labels(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace ``from_address_label`` and ``to_address_label`` by dimension lookups.

    Matching is exact and case-sensitive; a null or unlabelled address gives ``unknown``. The
    row count never changes because the dimension has one row per address. Both lookups join
    the same dimension under two aliases, so Spark builds and ships it once.
    """
    senders = dimension.alias("sender")
    receivers = dimension.alias("receiver")
    columns = transactions.columns
    joined = transactions.join(
        senders, transactions["from_address"] == F.col("sender.address"), "left"
    ).join(receivers, F.col("to_address") == F.col("receiver.address"), "left")
    from_label = F.coalesce(F.col("sender.label"), F.lit(UNKNOWN_LABEL)).alias("from_address_label")
    to_label = F.coalesce(F.col("receiver.label"), F.lit(UNKNOWN_LABEL)).alias("to_address_label")
    out = []
    for name in columns:
        if name == "from_address_label":
            out.append(from_label)
        elif name == "to_address_label":
            out.append(to_label)
        else:
            out.append(transactions[name])
    if "from_address_label" not in columns:
        out.append(from_label)
    if "to_address_label" not in columns:
        out.append(to_label)
    return joined.select(*out)
