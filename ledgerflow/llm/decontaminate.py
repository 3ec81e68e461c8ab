"""Benchmark decontamination: find passages of test items in training documents.

The items' windows of consecutive words form a hash set that every task holds. A document's words
become numbers of the items' vocabulary; only where a whole window of known words stands is its
hash looked up, and each hit is verified word by word. The documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. An item
of fewer words than a window is one window of its own length; an item or document without words
(null, empty, punctuation only) matches nothing. Repeated items count by their distinct ids, and
an item without an id still marks words but isn't listed.

The set's size is bounded: items are taken in blocks of at most ``BLOCK_BYTES`` of text, each
matched against all documents, and the blocks' hits are merged by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import keep
from ledgerflow.llm.words import ascii_words

WINDOW = 10
BLOCK_BYTES = 8 * 1024 * 1024
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Windows:
    """The windows of some items, looked up by hash and verified by their words."""

    def __init__(self, items: list[tuple[object, str | None]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item_id for item_id, _ in items]
        texts = [[self.vocabulary.setdefault(w, len(self.vocabulary)) for w in ascii_words(t)] for _, t in items]
        self.first = np.cumsum([0] + [len(t) for t in texts])
        self.words = np.array([w for t in texts for w in t], dtype=np.int64)
        self.by_width = []
        widths = np.minimum(np.diff(self.first), window)
        for width in sorted(set(widths.tolist()) - {0}):
            spans = [np.arange(self.first[i], self.first[i + 1] - width + 1) for i in np.flatnonzero(widths == width)]
            starts = np.concatenate(spans)
            hashes = window_hashes(self.words, starts, width)
            order = np.argsort(hashes, kind="stable")
            self.by_width.append((width, hashes[order], starts[order]))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of hit words (first, after the last; merged) and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unknown = np.concatenate(([0], np.cumsum(ids < 0)))
        spans: list[tuple[int, int]] = []
        items: set = set()
        for width, hashes, starts in self.by_width:
            at = np.flatnonzero(unknown[width:] == unknown[:-width]) if len(ids) >= width else ()
            if not len(at):
                continue
            keys = window_hashes(ids, at, width)
            low, high = np.searchsorted(hashes, keys, "left"), np.searchsorted(hashes, keys, "right")
            for k in np.flatnonzero(high > low).tolist():
                i = int(at[k])
                same = [s for s in starts[low[k] : high[k]].tolist() if (self.words[s : s + width] == ids[i : i + width]).all()]
                if same:
                    spans.append((i, i + width))
                    items.update(self.items[n - 1] for n in np.searchsorted(self.first, same, "right").tolist())
        return merge_spans(spans), items


def window_hashes(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` numbers from each start."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for i in range(width):
        total = (total + ids[starts + i].astype(np.uint64) + np.uint64(1)) * FACTOR
        total ^= total >> np.uint64(29)
    return total


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[object, str | None]]]:
    """The items in blocks of bounded size; a longer item is a block of its own."""
    items = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    block: list[tuple[object, str | None]] = []
    size = 0
    for row in items.toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.item, row.text))
        size += len(row.text)
    yield block


HITS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("row", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: ``id, n_words, spans`` (of hit words) and ``items`` (ids as text)."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))

    def scan_with(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = shared.value
            for batch in batches:
                counts, spans, items = [], [], []
                for text in batch.column("text"):
                    words = ascii_words(text.as_py())
                    hit, owners = windows.scan(words)
                    counts.append(len(words))
                    spans.append([list(s) for s in hit])
                    items.append(sorted(str(i) for i in owners if i is not None))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        batch.column("row"),
                        pa.array(counts, pa.int64()),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=HITS.fieldNames(),
                )

        return scan

    found: list[DataFrame] = []
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        if found:
            found[-1] = keep(found[-1], "passages")
        found.append(rows.mapInArrow(scan_with(spark.sparkContext.broadcast(Windows(block, window))), HITS))
    if len(found) == 1:
        return found[0].drop("row")
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    return together.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("row")


def _merged(spans):
    """Sorted spans with overlapping and touching ones joined."""
    empty = F.array().cast("array<array<bigint>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.array(last[0], F.greatest(last[1], span[1]))
        before = F.slice(done, 1, F.size(done) - 1)
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))[1] < span[0])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(before, F.array(joined)))

    return F.aggregate(spans, empty, add)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs``, all columns, without the documents that hold a window of any item."""
    spark = docs.sparkSession

    def clean_with(shared):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = shared.value
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col))
                yield batch.filter(pa.array([not windows.scan(ascii_words(t.as_py()))[0] for t in texts], pa.bool_()))

        return clean

    items = benchmark.select(F.lit(0).alias("item"), F.col(item_text_col).alias("text"))
    for block in _blocks(items, "item", "text", block_bytes):
        docs = docs.mapInArrow(clean_with(spark.sparkContext.broadcast(Windows(block, window))), docs.schema)
    return docs
