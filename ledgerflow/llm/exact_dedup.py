"""Exact deduplication of documents: a Bloom filter finds the texts that may repeat.

First pass: every text's hash sets bits of a fixed-size filter, and only bits that two or more
rows set are kept. Second pass: a row whose bits are all among those may be a copy. Only these
rows are shuffled; all others pass straight through. A wrong hit of the filter costs a little
shuffling and never changes the result, since groups are formed on the SHA-256 itself.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. Of
equal texts the row with the largest id stays (a null id is smaller than any other). Rows that
repeat an id and a text are copies like any others, and exactly one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import join_groups, keep, lower_ascii

# Bits of the filter. It is broadcast as words of 64 bits, so 2**26 bits are 2**20 small rows at
# most, whatever the number of documents.
FILTER_BITS = 2**26
PROBES = 2


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


def _slots(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def repeat_filter(digests: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The filter's words (``word``, ``mask``): bits set by at least two rows of ``digests``."""
    slots = digests.select(F.explode(F.array(*_slots(F.col("digest"), bits))).alias("slot"))
    twice = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return twice.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("mask")
    )


def mark_repeats(rows: DataFrame, words: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Add ``may_repeat``: false only where the row's ``digest`` certainly occurs once."""
    hit = F.lit(True)
    for i, slot in enumerate(_slots(F.col("digest"), bits)):
        named = F.broadcast(words.select(F.col("word").alias(f"word_{i}"), F.col("mask").alias(f"mask_{i}")))
        rows = rows.withColumn(f"slot_{i}", slot).withColumn(f"word_{i}", F.expr(f"slot_{i} div 64"))
        rows = rows.join(named, f"word_{i}", "left")
        bit = F.expr(f"shiftright(mask_{i}, cast(slot_{i} % 64 as int)) & 1L")
        hit = hit & (F.coalesce(bit, F.lit(0)) == 1)
    return rows.withColumn("may_repeat", hit).drop(*[f"{c}_{i}" for c in ("slot", "word", "mask") for i in range(PROBES)])


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, digest``."""
    rows = keep(
        docs.select(
            F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), F.monotonically_increasing_id().alias("row")
        ),
        "digests",
    )
    marked = mark_repeats(rows, repeat_filter(rows, bits), bits)
    once = marked.where(~F.col("may_repeat")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    copies = marked.where("may_repeat").drop("may_repeat")
    groups = keep(
        copies.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("best")), "copy-groups"
    )
    grouped = join_groups(copies, groups, "digest", "group_size", rows.count()).select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest"
    )
    return once.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each text, the one with the largest id, and all its columns.

    Rows of texts that occur once are not shuffled. Copies are reduced in the tasks that read
    them before the shuffle, so a group of any size ends as one row from each task.
    """
    whole = docs.select(text_digest(F.col(text_col)).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    digests = keep(whole.select("digest"), "digests")
    marked = mark_repeats(whole, repeat_filter(digests, bits), bits)
    best = F.max_by("doc", F.struct(F.col(f"doc.`{id_col}`"))).alias("doc")
    copies = marked.where("may_repeat").groupBy("digest").agg(best)
    return marked.where(~F.col("may_repeat")).select("doc.*").unionByName(copies.select("doc.*"))
