"""Phrases whose words stand together more often than apart, by dynamic itemset counting.

The documents are dealt to a few shards, which are scanned in turn, round and round. Words are
counted from the first scan on. A longer phrase is counted as soon as both its parts (all words but
the last, and all but the first) have reached the threshold, in the middle of a round if need be,
and until each shard has been scanned once since. So the lengths overlap instead of waiting for each
other, every count is exact, and phrases with a rare part are never counted at all.

Which phrases have reached the threshold, and since which scan, is kept in a table of bytes that the
tasks look phrases up in by hash. Its size follows the corpus up to a limit. Two phrases in the same
places of it are taken for each other: that starts a count too early or in vain, and changes no
result. The counts themselves stay in tables of words, never in the driver.

Defined results: a null text is empty; a null language is ``und``; repeated rows are counted like
others. Columns other than the two named ones are ignored, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep
from ledgerflow.session import new_work_dir
from ledgerflow.sources.day_table import delete_folder

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
SHARDS = 3
# Places of the table of reached phrases: one for this many bytes of text, within limits.
BYTES_PER_PLACE = 64
MIN_PLACES, MAX_PLACES = 2**20, 2**26
NEVER = 255
# Shards and counts are written once and stay on disk during the scans.
COMPRESSION = "zstd"

# Text that is cut into words at once, and words that a Python worker remembers.
CHUNK_BYTES = 4_000_000
KNOWN_WORDS = 500_000

# Ends of a piece become full stops and tabs become spaces; full stops can't be in a word.
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"." * 10 + b" ")
MIX = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "lang string, length int, phrase binary, n long"


def phrase_hash(lang: str, words: list[bytes]) -> int:
    """The same hash as :meth:`_Words.scan` finds for the phrase."""
    found = 0
    for word in words:
        found = (found * int(MIX) + word_hash(lang, word)) % 2**64
    return found


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang.encode()))


def places_of(hashes: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the table for each hash."""
    spread = (hashes ^ (hashes >> np.uint64(32))) * MIX
    spread ^= spread >> np.uint64(29)
    size = np.uint64(places)
    return (spread % size).astype(np.int64), ((spread >> np.uint64(20)) * MIX % size).astype(np.int64)


def reached_at(reached: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The scan after which each phrase had reached the threshold, or ``NEVER``."""
    first, second = places_of(hashes, len(reached))
    return np.maximum(reached[first], reached[second])


def _chunks(texts: Iterator[bytes]) -> Iterator[bytes]:
    """Texts joined or cut to chunks of about ``CHUNK_BYTES``, without cutting any piece."""
    held, size = [], 0
    for text in texts:
        text = text.lower().translate(PIECES)
        at = 0
        while len(text) - at > 2 * CHUNK_BYTES:
            stop = text.find(b".", at + CHUNK_BYTES)
            if stop < 0:
                break
            yield text[at:stop]
            at = stop
        held.append(text[at:])
        size += len(text) - at
        if size > CHUNK_BYTES:
            yield b".".join(held)
            held, size = [], 0
    if held:
        yield b".".join(held)


class _Words(dict):
    """The words of one language by number, and how often each was seen; 0 is the end of a piece."""

    def __init__(self, lang: str, reached: np.ndarray) -> None:
        super().__init__({b".": 0})
        self.lang, self.reached = lang, reached
        self.names = [b"."]
        self.column = pa.array(self.names, pa.binary())
        self.hashes = np.zeros(1, np.uint64)
        self.counts = np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.names)
        self.names.append(word)
        return number

    def numbers(self, chunk: bytes) -> np.ndarray:
        """The words of a chunk by number, with 0 between pieces."""
        words = (chunk.replace(b".", b" . ") + b" . ").split()
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(self.hashes) < len(self.names):
            names = self.names[len(self.hashes) :]
            self.column = pa.concat_arrays([self.column, pa.array(names, pa.binary())])
            new = [word_hash(self.lang, w) for w in names]
            self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
            self.counts = np.concatenate([self.counts, np.zeros(len(new), np.int64)])
        return found

    def scan(self, numbers: np.ndarray, step: int, shards: int, max_words: int) -> Iterator[tuple[int, pa.BinaryArray, np.ndarray]]:
        """Length, phrases and counts of the longer phrases that are being counted at ``step``."""
        hashes = self.hashes[numbers]
        since = reached_at(self.reached, self.hashes)
        since[0] = NEVER
        since, whole = since[numbers], hashes
        for length in range(2, max_words + 1):
            parts = np.maximum(since[:-1], since[1:])
            at = np.flatnonzero((parts < step) & (parts.astype(np.int64) + shards >= step))
            if len(at):
                yield length, *self._count(numbers, at, length)
            if length < max_words:
                known = np.flatnonzero(parts < NEVER)
                since = np.full(len(parts), NEVER, np.uint8)
                longer = np.zeros(len(parts), np.uint64)
                longer[known] = whole[known] * MIX + hashes[known + length - 1]
                # No sooner than its parts, whatever else may stand in its places.
                since[known] = np.maximum(reached_at(self.reached, longer[known]), parts[known])
                whole = longer

    def _count(self, numbers: np.ndarray, at: np.ndarray, length: int) -> tuple[pa.BinaryArray, np.ndarray]:
        """The different phrases that begin at the given places, and how many there are of each."""
        key = numbers[at]
        for i in range(1, length):
            if i > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = (key << 32) | numbers[at + i]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        columns = [self.column.take(pa.array(numbers[at[first] + i])) for i in range(length)]
        return pc.binary_join_element_wise(*columns, b" "), counts


def _scan(shard: DataFrame, shared: Broadcast, step: int, shards: int, max_words: int) -> DataFrame:
    """Counts within one shard: of words in the first round, and of the phrases being counted."""

    def rows(lang: str, length: int, phrases: pa.BinaryArray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), pa.array(np.full(len(phrases), length, np.int32)), phrases, pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "length", "phrase", "n"])

    def words_of(words: _Words) -> Iterator[pa.RecordBatch]:
        words.counts[0] = 0
        seen = np.flatnonzero(words.counts)
        yield rows(words.lang, 1, words.column.take(pa.array(seen)), words.counts[seen])
        yield rows(words.lang, 0, pa.array([b""], pa.binary()), words.counts.sum(keepdims=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _Words] = {}
        for batch in batches:
            by_lang = defaultdict(list)
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                by_lang[lang].append(i)
            texts = batch.column("text")
            for lang, places in by_lang.items():
                words = known.setdefault(lang, _Words(lang, shared.value))
                for chunk in _chunks(texts[i].as_py() for i in places):
                    numbers = words.numbers(chunk)
                    if step < shards:
                        words.counts += np.bincount(numbers, minlength=len(words.counts))
                    if step:
                        for length, phrases, counts in words.scan(numbers, step, shards, max_words):
                            yield rows(lang, length, phrases, counts)
            if sum(map(len, known.values())) > KNOWN_WORDS:
                if step < shards:
                    for words in known.values():
                        yield from words_of(words)
                known = {}
        if step < shards:
            for words in known.values():
                yield from words_of(words)

    return shard.mapInArrow(count, COUNTS)


def _mark_reached(reached: np.ndarray, phrases: DataFrame, step: int) -> np.ndarray:
    """``reached`` with the places of ``phrases`` set to ``step`` where they were empty."""
    places = len(reached)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist(), strict=True)
            hashes = np.array([phrase_hash(lang, phrase.split(b" ")) for lang, phrase in pairs], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places_of(hashes, places)))], names=["place"])

    # As bitmaps of 32,768 places each, so the driver receives no more than an eighth of the table.
    found = phrases.select("lang", "phrase").mapInArrow(find, "place long")
    maps = found.groupBy(F.expr("place div 32768").alias("bucket")).agg(F.expr("bitmap_construct_agg(place % 32768)").alias("bits"))
    out = reached.copy()
    for bucket, bits in maps.toLocalIterator():
        here = out[bucket * 32_768 : (bucket + 1) * 32_768]
        set_bits = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[: len(here)].astype(bool)
        here[set_bits & (here == NEVER)] = step
    return out


def count_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS
) -> DataFrame:
    """``lang, length, phrase, n`` of all phrases of up to ``max_words`` words that occur often enough.

    The row of length 0 has the number of all words of its language.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    folder = new_work_dir(spark, "phrase-shards")
    rows.withColumn("shard", F.monotonically_increasing_id() % shards).write.option("compression", COMPRESSION).partitionBy("shard").parquet(folder)
    dealt = spark.read.schema("lang string, text binary, shard long").parquet(folder)
    size = dealt.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = min(MAX_PLACES, max(MIN_PLACES, 1 << (size // BYTES_PER_PLACE).bit_length()))
    reached = np.full(places, NEVER, np.uint8)
    totals = spark.createDataFrame([], f"{COUNTS}, begun int")
    last_change = -1
    # A phrase of k words is counted for one round, and begins when its parts are done at the latest.
    for step in range(shards * max_words):
        if step >= shards and step > last_change + shards:
            break
        shared = spark.sparkContext.broadcast(reached)
        found = _scan(dealt.where(F.col("shard") == step % shards).drop("shard"), shared, step, shards, max_words)
        summed = totals.unionByName(found.withColumn("begun", F.lit(step))).groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"), F.min("begun").alias("begun"))
        # A count that has gone once round is complete, and of no more use if it is too low.
        begun = F.when(F.col("length") > 1, F.col("begun")).otherwise(0)
        useful = (F.col("n") >= min_count) | (F.col("length") == 0) | (begun + shards - 1 > step)
        counts = f"{folder}-counts-{step}"
        summed.where(useful).write.option("compression", COMPRESSION).parquet(counts)
        totals = spark.read.schema(totals.schema).parquet(counts)
        shared.destroy()
        if step:
            delete_folder(f"{folder}-counts-{step - 1}")
        before, reached = reached, _mark_reached(reached, totals.where((F.col("n") >= min_count) & F.col("length").between(1, max_words - 1)), step)
        if not np.array_equal(before, reached):
            last_change = step
    return totals.where((F.col("n") >= min_count) | (F.col("length") == 0)).select("lang", "length", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(counts: DataFrame, top: int = TOP, absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language that say most: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where its parts (``l`` and ``r`` times) make it
    least surprising; its score is 1000 times how much more often it occurs than if they met by
    chance. Phrases within a longer one that occurs (almost) as often are left out.
    """
    frequent = counts.where("length > 0").select("lang", "phrase", "n")
    candidates = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    totals = keep(counts.where("length = 0").select("lang", "n"), "word-totals")
    score = F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("length > 2").select("lang", "length", "phrase", "a").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    longer = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
