"""Hard negatives by exact integer similarity: rows of another label that score close to a positive.

Vectors are turned into integers. Their inner products are found by matrix products in float32,
one for each of several small primes: residues are so small that every sum stays exact. The scores
come back, sign included, by Chinese remaindering, so equal scores are ties on every machine.

The anchors are written once, in blocks. Each task holds a part of all rows and reads the anchors
block by block, so neither side has to fit in memory and no row is shuffled. A task returns only
its own best rows for each anchor; window functions then select the best of all tasks.

Defined results: rows with a null label or vector, or with a null or non-finite component, take no
part. Missing components of shorter vectors count as zero. Where an id repeats, the row with the
smallest label, then the smallest vector counts. Columns other than the named ones are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep
from ledgerflow.session import new_work_dir

# Every sum of products of residues must stay below this for float32 to hold it exactly.
EXACT_FLOAT = 2**24
# Components multiplied at once; sums of longer vectors are reduced in between.
CHUNK = 1_024
# Bytes of component matrices that a task holds at once, and cells of one score matrix.
HELD_BYTES = 32_000_000
SCORE_CELLS = 2_000_000
ANCHOR_BLOCK = 256
NO_SCORE = np.iinfo(np.int64).min


def pick_primes(dimensions: int, largest: int) -> list[int]:
    """Primes whose residues multiply exactly and whose product tells all possible scores apart."""
    half = min(1_000, math.isqrt((EXACT_FLOAT - 1) // max(1, min(dimensions, CHUNK)) // 2))
    wanted, product, primes = 2 * dimensions * largest * largest + 1, 1, []
    for n in range(2 * half + 1, 2, -2):
        if product >= wanted:
            break
        if all(n % d for d in range(3, math.isqrt(n) + 1, 2)):
            primes.append(n)
            product *= n
    return primes or [3]


def _reduce(values: np.ndarray, prime: int) -> np.ndarray:
    """The residue nearest to zero, in place where the type allows."""
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


def residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Integers' residues nearest to zero, as float32."""
    found = np.remainder(vectors, prime)
    return np.where(found > prime // 2, found - prime, found).astype(np.float32)


def multiply(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two tables, given by their residues for each prime."""
    digits: list[np.ndarray] = []
    total = np.zeros((len(left[0]), len(right[0])), np.int64)
    weight = 1
    for i, prime in enumerate(primes):
        score = np.zeros(total.shape, np.float32)
        for k in range(0, left[i].shape[1], CHUNK):
            score = _reduce(score + left[i][:, k : k + CHUNK] @ right[i][:, k : k + CHUNK].T, prime)
        # The number so far, by its digits in the mixed base of the earlier primes.
        known = np.zeros(total.shape, np.float32)
        for digit, base in zip(reversed(digits), reversed(primes[:i]), strict=True):
            known = _reduce(known * np.float32(base % prime) + digit, prime)
        inverse = pow(weight, -1, prime)
        inverse -= prime if inverse > prime // 2 else 0
        digit = _reduce(_reduce(score - known, prime) * np.float32(inverse), prime)
        digits.append(digit)
        total += digit.astype(np.int64) * weight
        weight *= prime
    return total


def _best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Up to ``k`` times, each row's largest score and its first column; clears what it returns."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        columns = scores.argmax(axis=1)
        found = scores[rows, columns]
        if (found == NO_SCORE).all():
            return
        yield found, columns
        scores[rows, columns] = NO_SCORE


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """Lists of integers as rows of a matrix, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return values.reshape(len(column), dimensions)
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = values
    return out


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _read_blocks(folder: str, dimensions: int) -> Iterator[pa.RecordBatch]:
    """The rows of a folder of Parquet files, a block at a time."""
    store, path = fs.FileSystem.from_uri(folder)
    for info in sorted(store.get_file_info(fs.FileSelector(path)), key=lambda i: i.path):
        if info.path.endswith(".parquet"):
            with store.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(batch_size=ANCHOR_BLOCK)


Select = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, ...]]]


def _score_all(rows: DataFrame, anchors: str, dimensions: int, primes: list[int], select: Select, schema: str) -> DataFrame:
    """What ``select`` finds among the scores of each block of anchors with each part of ``rows``.

    ``select`` gets the anchors, their scores, and the rows' ids and labels, ordered by id.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    held_rows = max(1, HELD_BYTES // (4 * max(1, dimensions) * len(primes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, held_rows):
            table = table.sort_by("id").combine_chunks()
            ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
            vectors = _matrix(table.column("vector").combine_chunks(), dimensions)
            held = [residues(vectors, p) for p in primes]
            step = max(1, SCORE_CELLS // ANCHOR_BLOCK)
            for block in _read_blocks(anchors, dimensions):
                asked = [residues(_matrix(block.column("vector"), dimensions), p) for p in primes]
                for at in range(0, len(ids), step):
                    part = slice(at, at + step)
                    scores = multiply(asked, [h[part] for h in held], primes)
                    for columns in select(block, scores, ids[part], labels[part]):
                        if len(columns[0]):
                            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return rows.mapInArrow(score, schema)


def _first(rows: DataFrame, keys: list[str], id_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest score of each group (ties: smallest id), with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), id_col)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def as_integers(vectors: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """Usable rows as ``id, label, anchor, vector``, each component ``floor(scale * x)``."""
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("anchor"), numbers.alias("x")
    ).dropna(subset=["id", "label", "x"])
    infinite = float("inf")
    usable = F.forall("x", lambda x: F.coalesce((x > -infinite) & (x < infinite), F.lit(False)))
    return rows.where(usable).select("id", "label", "anchor", F.transform("x", lambda x: F.floor(x * float(scale))).alias("vector"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    lowest_percent: int = 50,
    highest_percent: int = 95,
) -> DataFrame:
    """Negatives of every anchor, for each of its positives.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    For each of them, the first ``negatives`` rows of other labels are returned that score at least
    ``lowest_percent`` and at most ``highest_percent`` of the positive's score: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. Ties go to the smaller id.
    """
    rows = keep(as_integers(vectors, is_anchor, id_col, label_col, vector_col, scale), "vectors")
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        smallest = F.min(F.struct("label", "vector", "anchor")).alias("row")
        rows = keep(rows.groupBy("id").agg(smallest).select("id", "row.label", "row.anchor", "row.vector"), "vectors")
    size = rows.agg(F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    dimensions, largest = size[0] or 0, size[1] or 0
    if 2 * dimensions * largest * largest >= 2**63:
        raise ValueError("scores don't fit in 64 bits: choose a smaller scale")
    primes = pick_primes(dimensions, largest)
    spark = rows.sparkSession
    anchors = new_work_dir(spark, "anchors")
    rows.where("anchor").select("id", "label", "vector").write.parquet(anchors)
    candidates = rows.select("id", "label", "vector")

    def same_label(block, scores, ids, labels):
        anchor_ids, anchor_labels = (block.column(c).to_numpy() for c in ("id", "label"))
        scores[(anchor_labels[:, None] != labels) | (anchor_ids[:, None] == ids)] = NO_SCORE
        for found, columns in _best(scores, positives):
            hit = found != NO_SCORE
            yield anchor_ids[hit], ids[columns[hit]], found[hit]

    near = _score_all(candidates, anchors, dimensions, primes, same_label, "anchor_id long, positive_id long, score long")
    chosen = _first(near, ["anchor_id"], "positive_id", positives)
    # Exact bounds of the window: the smallest and the largest whole score within it.
    low, high = F.expr(f"-((-{lowest_percent} * score - pmod(-{lowest_percent} * score, 100)) div 100)"), F.expr(
        f"({highest_percent} * score - pmod({highest_percent} * score, 100)) div 100"
    )
    bounds = chosen.select("anchor_id", F.struct("rank", "positive_id", "score", low.alias("low"), high.alias("high")).alias("positive"))
    wanted = bounds.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive")).alias("positives"))
    with_windows = new_work_dir(spark, "anchor-windows")
    spark.read.parquet(anchors).join(wanted, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives").write.parquet(with_windows)

    def in_window(block, scores, ids, labels):
        anchor_ids, anchor_labels = (block.column(c).to_numpy() for c in ("id", "label"))
        scores[anchor_labels[:, None] == labels] = NO_SCORE
        windows = block.column("positives").to_pylist()
        for i in range(positives):
            having = np.array([r for r, w in enumerate(windows) if len(w) > i], np.int64)
            if not len(having):
                return
            positive, score, low, high = (np.array([windows[r][i][c] for r in having]) for c in ("positive_id", "score", "low", "high"))
            inside = scores[having]
            inside[(inside < low[:, None]) | (inside > high[:, None])] = NO_SCORE
            for found, columns in _best(inside, negatives):
                hit = found != NO_SCORE
                yield anchor_ids[having[hit]], positive[hit], score[hit], ids[columns[hit]], found[hit]

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, score long"
    found = _first(_score_all(candidates, with_windows, dimensions, primes, in_window, schema), ["anchor_id", "positive_id"], "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
