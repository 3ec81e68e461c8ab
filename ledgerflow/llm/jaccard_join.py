"""Jaccard join of documents on word shingles, with a method for each size of set.

Two documents link when the sets of their distinct shingles (``WIDTH`` words) have a Jaccard
similarity of at least 0.8. Candidates come from keys that any two linked sets must share:

* small sets enumerate pairs: all subsets of two among their first shingles in hash order, as
  many as a linked set can't miss;
* medium sets are cut by hash into many more parts than two linked sets can have differences;
  each part is a subset of about the same size, and one key, and most keys are equal;
* large sets would need most keys. They are put in inverted lists instead, which every set of a
  similar size scans to count its overlaps. The boundary is the size from which on all longer
  documents together fit in lists of bounded size, so the more text there is, the fewer they are.

First, only the number of keys is counted that each set shares with any other: a set with fewer
than a link needs is done, as most are. The others form families by their rarest shingles, of which
two linked sets have one in common; passages that stand in many texts join nothing. Within families,
similarities are counted exactly, and linked sets are joined to components. Equal sets are
compared once. Keys that occur often in one task leave it once. They are put in buckets, more of
them for more text, and a task holds the keys of one bucket at a time. Families are worked on in
blocks, so no task holds a whole large group.
The links found are exact up to collisions of 64-bit hashes.

A document of fewer words than a shingle is one shingle; one without words (null, empty or white
space) has an empty set and no links. Rows that repeat an id are one document with several
texts. Rows without an id are no one's partner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep
from ledgerflow.llm.components import LINKS, Forest, components, link_batch, packed, unpacked

WIDTH = 5
SMALL = 32
# Mean shingles in a part of the largest sets that are cut in the same way.
PART_SIZE = 2.5

# Shingles in the inverted lists of large sets, each of 16 bytes in every task.
LIST_SHINGLES = 1_000_000
# Documents' numbers and components are broadcast up to this many, else joined by a shuffle.
BROADCAST_ROWS = 2_000_000
# Sets and shingles of one family that a task compares at once.
BLOCK_SETS = 2_000
BLOCK_SHINGLES = 2_000_000
# Shingles are counted in cells of one byte, half as many as there are shingles, within these limits.
PART_LOG2 = 16
MOST_CELLS_LOG2 = 26
FLUSHED_KEYS = 800_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
BASE = np.uint64(0x27D4EB2F165667C5)
WORD_FACTORS = mix(np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word between white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    data, starts = data[starts[0] :], starts - starts[0]
    inside = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(lengths.max()) + 1, BASE))
    codes = np.where(IS_SPACE[data], np.uint64(0), BYTE_CODES[data]) * powers[np.minimum(inside, len(powers) - 1)]
    return mix(np.add.reduceat(codes, starts) + lengths.astype(np.uint64))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * WORD_FACTORS[i]
    return np.unique(mix(total))


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    """Subsets of two among the first shingles; two linked sets have one in common."""
    n = len(hashes)
    if n == 1:
        return mix(hashes)
    first = hashes[: n - -(-4 * n // 5) + 2]
    a, b = np.triu_indices(len(first), 1)
    return mix(first[a] * WORD_FACTORS[0] + mix(first[b]))


def _part_keys(hashes: np.ndarray, octave: int) -> np.ndarray:
    """A key for each non-empty part of the hash range, for sets of under 2 ** (octave + 1).

    Two linked sets whose larger one has n shingles differ in at most 2n/9. The parts are so many
    that more than this number have shingles, but for odds of under 1 in 10**11.
    """
    parts = np.uint64(2 ** (octave + 1) / PART_SIZE)
    part = (hashes >> np.uint64(32)) * parts >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(2**40)))
    sums = np.add.reduceat(mix(hashes + np.uint64(octave)), starts)
    return mix(sums + part[starts] * BASE)


def candidate_keys(hashes: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """A set's keys, by the sizes of partners they are for: (number, least shared keys, keys).

    A set that links has, with one of its partners alone, at least so many keys in common: a
    smaller set of n shingles differs from a larger one in at most n/4.
    """
    n = len(hashes)
    keys = [(0, 1, _pair_keys(hashes))] if 0 < 4 * n < 5 * SMALL else []
    if n >= SMALL:
        octave = n.bit_length() - 1
        octaves = [octave, octave + 1] if 5 * n >= 4 * 2 ** (octave + 1) else [octave]
        for number, same in enumerate(octaves, 1):
            parts = _part_keys(hashes, same)
            keys.append((number, max(1, len(parts) - n // 4), parts))
    return keys


def rarest(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """A set's first shingles by rank, then hash; two linked sets have one in common.

    ``ranks`` has one rank for each value of a hash's first bits. Any ranks give the same links, but
    with those of rare shingles first, few other sets have one in common.
    """
    cells = hashes >> np.uint64(65 - len(ranks).bit_length())
    return hashes[np.argsort(ranks[cells], kind="stable")[: len(hashes) - -(-4 * len(hashes) // 5) + 1]]


def stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with its smallest id, and links from that to the key's other ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.diff(keys, prepend=~keys[:1]) != 0
    centre = ids[first][np.cumsum(first) - 1]
    other = ids != centre
    links = np.unique(np.stack([ids[other], centre[other]], axis=1), axis=0)
    return keys[first], ids[first], links[:, 0], links[:, 1]


KEY_ROWS = "bucket int, keys binary, owners binary, ids binary"
TALLIES = "id long, number int, shared long"
# Keys are put in at least 64 buckets; a byte of text makes a tenth of a key, and one at most.
LEAST_LOG2 = 6
BUCKET_BYTES = 8_000_000
# Rows with counts or links instead of keys have one of so many negative bucket numbers.
OTHER_BUCKETS = 4_096
BATCH_ROWS = 16


def _batch(schema: str, *columns) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def buckets_log2(text_bytes: int) -> int:
    """Leading bits of a key that number its bucket, for documents of so many bytes together."""
    return max(LEAST_LOG2, math.ceil(math.log2(max(1, text_bytes / BUCKET_BYTES))))


def _key_rows(keys: np.ndarray, owners: np.ndarray, ids: np.ndarray, log2: int, marks: int = 0) -> Iterator[pa.RecordBatch]:
    """Sorted keys as 48 bits each, by bucket of their first bits.

    Owners are places in ``ids``, before ``marks`` bits of other content. A row has its own ids only.
    """
    buckets = (keys >> np.uint64(64 - log2)).astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
    rows = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
        some = owners[start:end]
        used, at = np.unique(some >> marks, return_inverse=True)
        own = (at << marks) + (some & (1 << marks) - 1)
        rows.append((int(buckets[start]), short[start:end].tobytes(), own.astype("<u4").tobytes(), ids[used].astype("<i8").tobytes()))
        if len(rows) == BATCH_ROWS or end == len(keys):
            yield _batch(KEY_ROWS, *zip(*rows, strict=True))
            rows = []


def _other_row(owners: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A row without keys, in a bucket that depends on its content."""
    bucket = -1 - int(mix(ids[:1].astype(np.uint64))[0] % np.uint64(OTHER_BUCKETS))
    return _batch(KEY_ROWS, [bucket], [b""], [owners.astype("<u4").tobytes()], [ids.astype("<i8").tobytes()])


def _read_keys(batches: Iterator[pa.RecordBatch], log2: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for bucket, short, owners, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            keys = np.zeros((len(short) // 6, 8), dtype=np.uint8)
            keys[:, :6] = np.frombuffer(short, dtype=np.uint8).reshape(-1, 6)
            # With over 16 bits, the bucket repeats some of the 48, which are the same.
            first = np.uint64(max(bucket, 0)) << np.uint64(64 - log2)
            yield bucket, keys.view("<u8")[:, 0] | first, np.frombuffer(owners, dtype="<u4"), np.frombuffer(ids, dtype="<i8")


def _by_bucket(rows: DataFrame, tasks: int) -> DataFrame:
    """Each bucket's rows one after the other in one task."""
    return rows.repartition(tasks, "bucket").sortWithinPartitions("bucket")


def _tally_keys(large: int, log2: int):
    """Documents to their keys, each once from a task, and to what is known of their counts.

    An owner is eight times the document's place plus twice the keys' number, plus one if the key
    was found to be shared already. Rows of negative buckets have counts instead of keys.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        groups: list[tuple[int, int, int]] = []
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            owners = np.repeat(np.arange(len(held)), [len(k) for k in held])
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            times = np.diff(first, append=len(keys))
            ids, numbers, least = (np.array(c, dtype=np.int64) for c in zip(*groups, strict=True))
            shared = np.bincount(owners[np.repeat(times > 1, times)], minlength=len(held)) - least
            places = owners[first]
            distinct, at = np.unique(ids, return_inverse=True)
            yield from _key_rows(keys[first], 8 * at[places] + 2 * numbers[places] + (times > 1), distinct, log2, marks=3)
            yield _other_row(8 * at + 2 * numbers, np.concatenate([distinct, shared]))

        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                hashes = shingles(text.as_py())
                for number, least, keys in candidate_keys(hashes) if len(hashes) <= large else []:
                    held.append(keys)
                    groups.append((doc_id, number, least))
                    size += len(keys)
                if size > FLUSHED_KEYS:
                    yield from flush()
                    held, groups, size = [], [], 0
        if held:
            yield from flush()

    return send


def _count_shared(log2: int):
    """How many keys each document shares with others, less the number that a link needs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_read_keys(batches, log2), lambda row: row[0]):
            if bucket < 0:
                for _, _, owners, ids in rows:
                    yield _batch(TALLIES, ids[owners >> 3], owners >> 1 & 3, ids[len(ids) - len(owners) :])
                continue
            parts = [(keys, owners & 7, ids[owners >> 3]) for _, keys, owners, ids in rows]
            keys, owners, ids = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.argsort(keys, kind="stable")
            same = np.diff(keys[order], prepend=~keys[order[:1]]) == 0
            shared = order[(same | np.append(same[1:], False)) & (owners[order] & 1 == 0)]
            found, counts = np.unique(np.stack([ids[shared], owners[shared] >> 1], axis=1), axis=0, return_counts=True)
            yield _batch(TALLIES, found[:, 0], found[:, 1], counts)

    return count


def _send_cells(log2: int):
    """The cells of all shingles of sets (``hashes``), by the first bits of a cell's number."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(unpacked, batch.column("hashes").to_pylist())])) >> np.uint64(64 - log2)
            parts = (cells >> np.uint64(PART_LOG2)).astype(np.int64)
            starts = np.flatnonzero(np.diff(parts, prepend=-1))
            rows = [(part[0], c.astype("<u2").tobytes()) for part, c in zip(np.split(parts, starts)[1:], np.split(cells, starts)[1:], strict=True)]
            if rows:
                yield _batch("bucket int, cells binary", *zip(*rows, strict=True))

    return send


def _rank_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each cell's rank: eight times the binary logarithm of its number of shingles."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for bucket, found in groupby(rows, lambda row: row[0]):
        counts = np.bincount(np.frombuffer(b"".join(cells for _, cells in found), dtype="<u2"), minlength=2**PART_LOG2)
        yield _batch("bucket int, ranks binary", [bucket], [np.minimum(8 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8).tobytes()])


def shingle_ranks(sets: DataFrame) -> np.ndarray:
    """How common the shingles of distinct sets (``n, hashes``) are, by the first bits of their hash."""
    total = sets.agg(F.sum("n")).first()[0] or 0
    log2 = min(MOST_CELLS_LOG2, max(PART_LOG2, math.ceil(math.log2(max(1, total / 2)))))
    ranks = np.zeros((2 ** (log2 - PART_LOG2), 2**PART_LOG2), dtype=np.uint8)
    cells = _by_bucket(sets.select("hashes").mapInArrow(_send_cells(log2), "bucket int, cells binary"), _tasks(sets))
    for row in cells.mapInArrow(_rank_cells, "bucket int, ranks binary").collect():
        ranks[row["bucket"]] = np.frombuffer(row["ranks"], dtype=np.uint8)
    return ranks.reshape(-1)


def _send_stars(log2: int, ranks):
    """Sets (``id, hashes``) to their rarest shingles as keys with one owner each, and links between owners of equal keys.

    Rows of negative buckets have links instead of keys.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, rarest(unpacked(h), ranks.value)) for i, h in zip(*(c.to_pylist() for c in batch.columns), strict=True) if h]
            if rows:
                ids, places = np.unique(np.array([i for i, _ in rows], dtype=np.int64), return_inverse=True)
                keys, owners, a, b = stars(np.concatenate([k for _, k in rows]), np.repeat(places, [len(k) for _, k in rows]))
                yield from _key_rows(keys, owners, ids, log2)
                yield _other_row(np.concatenate([a, b]), ids)

    return send


def _join_stars(log2: int):
    """Links between sets with equal keys, as stars."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_read_keys(batches, log2), lambda row: row[0]):
            if bucket < 0:
                for _, _, owners, ids in rows:
                    yield link_batch(ids[owners[: len(owners) // 2]], ids[owners[len(owners) // 2 :]])
                continue
            keys, ids = (np.concatenate(column) for column in zip(*((keys, ids[owners]) for _, keys, owners, ids in rows), strict=True))
            _, _, a, b = stars(keys, ids)
            yield link_batch(a, b)

    return join


class InvertedLists:
    """Sets by shingle, scanned to count the overlaps of one set with all of them."""

    def __init__(self, sets: list[np.ndarray], ids: list[int]) -> None:
        self.ids = np.array(ids, dtype=np.int64)
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(hashes, kind="stable")
        self.hashes, starts = np.unique(hashes[order], return_index=True)
        self.starts = np.append(starts, len(hashes))
        self.owners = owners[order]

    def linked(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the sets with a similarity of 0.8 or more."""
        n = len(hashes)
        if not len(self.hashes) or not n or not ((4 * n <= 5 * self.sizes) & (4 * self.sizes <= 5 * n)).any():
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = at[self.hashes[at] == hashes]
        lengths = self.starts[at + 1] - self.starts[at]
        places = np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero((100 * common >= 80 * (n + self.sizes - common)) & (common > 0))


def large_boundary(docs: DataFrame, list_shingles: int = LIST_SHINGLES) -> int:
    """The size above which sets are scanned for: all larger ones fit in the inverted lists.

    Estimated from a histogram of the texts' numbers of white space characters, in steps of an
    eighth octave.
    """
    joined = F.col("text")
    for space in " \t\n\v\f\r":
        joined = F.replace(joined, F.lit(space), F.lit(""))
    spaces = F.length("text") - F.length(joined)
    step = F.floor(8 * F.log2(F.greatest(spaces, F.lit(1)).cast("double"))).cast("int")
    counts = docs.groupBy(step.alias("step")).agg(F.sum(spaces).alias("words")).where("step is not null").collect()
    total, boundary = 0, max((r["step"] for r in counts), default=0) + 1
    for row in sorted(counts, key=lambda r: -r["step"]):
        total += row["words"]
        if total > list_shingles or row["step"] < 8 * 10:
            break
        boundary = row["step"]
    return int(2 ** (boundary / 8))


def _large_sets(docs: DataFrame, large: int, list_shingles: int) -> Iterator[InvertedLists]:
    """Distinct sets of over ``large`` shingles, in lists of bounded size."""

    def only_large(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                hashes = shingles(text.as_py())
                if len(hashes) > large:
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([packed(hashes)], pa.binary())], names=["id", "hashes"])

    # n shingles need n words, and as many characters between them.
    found = docs.where(F.length("text") >= 2 * large).mapInArrow(only_large, "id long, hashes binary")
    sets, ids, size = [], [], 0
    for row in found.groupBy("hashes").agg(F.min("id").alias("id")).toLocalIterator():
        sets.append(unpacked(bytes(row["hashes"])))
        ids.append(row["id"])
        size += len(sets[-1])
        if size > 2 * list_shingles:
            yield InvertedLists(sets, ids)
            sets, ids, size = [], [], 0
    yield InvertedLists(sets, ids)


SETS = "id long, n long, digest binary, hashes binary, links array<long>"


def _describe(shared):
    """Size of every set, the hashes of those that may link, and links with large sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = shared.value
        sent: set[bytes] = set()
        for batch in batches:
            rows = []
            for doc_id, may_link, text in zip(batch.column("id").to_pylist(), batch.column("may_link").to_pylist(), batch.column("text"), strict=True):
                hashes = shingles(text.as_py())
                digest = whole = None
                if may_link:
                    digest = packed(np.array([len(hashes), hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)]))
                    whole = None if digest in sent else packed(hashes)
                    sent.add(digest)
                links = lists.ids[lists.linked(hashes)].tolist() if doc_id is not None else []
                rows.append((doc_id, len(hashes), digest, whole, links))
            yield _batch(SETS, *(zip(*rows, strict=True) if rows else [[]] * 5))

    return describe


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Spanning links of the similar sets among those of one block."""
    sets = [unpacked(h) for h in block["hashes"]]
    ids = block["id"].tolist()
    lists = InvertedLists(sets, ids)
    forest = Forest()
    links = [(ids[i], ids[j]) for i, s in enumerate(sets) for j in lists.linked(s).tolist() if j != i and forest.join(ids[i], ids[j])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _family_links(sets: DataFrame, log2: int) -> DataFrame:
    """Links among distinct sets (``id, n, hashes``), compared within families that share rare shingles.

    A large family is cut by size first, since linked sets differ by a quarter at most: each set
    is compared with those of its own range and of the next one. A range that is still large is
    compared in pairs of blocks.
    """
    ranks = sets.sparkSession.sparkContext.broadcast(shingle_ranks(sets))
    shared_keys = _by_bucket(sets.select("id", "hashes").mapInArrow(_send_stars(log2, ranks), KEY_ROWS), _tasks(sets))
    stars_of = components(shared_keys.mapInArrow(_join_stars(log2), LINKS))
    families = stars_of.select("id", F.col("component").alias("family")).unionByName(
        stars_of.select(F.col("component").alias("id"), F.col("component").alias("family")).distinct()
    )
    members = sets.select("id", "n").join(families, "id")
    total = members.groupBy("family").agg(_blocks().alias("blocks"))
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.26))).cast("int")
    ranges = F.when(F.col("blocks") == 1, F.array(F.lit(-1))).otherwise(F.array(step, step + 1))
    ranged = keep(members.join(total, "family").select("id", "n", "family", F.explode(ranges).alias("range")), "families")
    sizes = ranged.groupBy("family", "range").agg(_blocks().alias("blocks"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    placed = ranged.join(sizes, ["family", "range"]).select("id", "family", "range", "blocks")
    cut = _join_small(sets.select("id", "hashes"), keep(placed, "blocks"), "id", "inner")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    several = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    spread = cut.select("family", "range", "id", "hashes", F.inline(several))
    return spread.groupBy("family", "range", "low", "high").applyInPandas(_link_block, LINKS)


def _blocks() -> Column:
    """Blocks that the sets of a group need."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")


def _tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _join_small(rows: DataFrame, table: DataFrame, key: str | list[str], how: str) -> DataFrame:
    """Join with a table that is broadcast only if it has few rows."""
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, key, how)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", list_shingles: int = LIST_SHINGLES) -> DataFrame:
    """One row per document: ``id, n`` (shingles), ``component`` (smallest id reachable by links)."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = rows.where("id is not null")
    large = large_boundary(named, list_shingles)
    log2 = buckets_log2(named.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    tallies = _by_bucket(named.mapInArrow(_tally_keys(large, log2), KEY_ROWS), _tasks(docs)).mapInArrow(_count_shared(log2), TALLIES)
    likely = tallies.groupBy("id", "number").agg(F.sum("shared").alias("shared")).where("shared >= 0").select("id").distinct()
    # Counts of several texts with one id would be mixed up.
    repeated = named.groupBy("id").count().where("count > 1").select("id")
    likely = keep(likely.union(repeated).distinct().withColumn("may_link", F.lit(True)), "likely")
    described = None
    for lists in _large_sets(named, large, list_shingles):
        shared = spark.sparkContext.broadcast(lists)
        more = keep(_join_small(rows, likely, "id", "left").select("id", "may_link", "text").mapInArrow(_describe(shared), SETS), "sets")
        links = more.select(F.col("id").alias("a"), F.explode("links").alias("b"))
        described, large_links = (more, links) if described is None else (described, large_links.unionByName(links))
    sets = described.where("hashes is not null")
    distinct = keep(sets.groupBy("digest").agg(F.min("id").alias("id")), "distinct-sets")
    copies = described.where("digest is not null").select("digest", F.col("id").alias("a")).join(distinct.select("digest", F.col("id").alias("b")), "digest")
    compared = _join_small(sets.select("digest", "id", "n", "hashes"), distinct, ["digest", "id"], "inner")
    found = components(copies.select("a", "b").unionByName(large_links).unionByName(_family_links(compared, log2)))
    return described.select("id", "n").join(found, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with the smallest id of each group of similar documents."""
    groups = similar_groups(docs, id_col, text_col)
    dropped = keep(groups.where("component != id").select(F.col("id").alias(id_col)).distinct(), "similar")
    return _join_small(docs, dropped, id_col, "left_anti")
