"""Token ids of documents in wavelet-matrix files: compressed, yet readable at any position.

A file holds the ids of a range of documents, ordered by document id, as one bit plane for each
bit of an id, from the highest. In each plane, the ids whose bit is 0 come first in the next one.
Planes are compressed in blocks, and a directory has the number of ones before each block. So one
file answers which id stands at a position, how often an id occurs before it, and where its
occurrences are, reading a few blocks each. Each document ends with ``END_ID``.

A null or empty text is its end id alone; documents without an id come first; repeated rows are
documents of their own.
"""

from __future__ import annotations

import io
import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep
from ledgerflow.llm.shards import in_shards, open_file, published
from ledgerflow.session import new_work_dir

END_ID = 0
SHARD_DOCS = 4_096
SHARD_BYTES = 32 * 1024 * 1024
BLOCK_BITS = 1 << 18
MAGIC = b"WMATRIX1"
MANIFEST = "file string, shard int, n_docs long, n_tokens long"
CACHED_PIECES = 700_000
BATCH_CHARS = 4_000_000
# How byte-level vocabularies write a space.
SPACE = "\u0120"
PUNCTUATION = ".,;:!?"
# Up to here, all versions of Unicode agree on what is a letter.
LAST_LATIN = "\u024f"


class TextEncoder:
    """Ids of texts by a tokenizer file, remembering those of pieces between spaces.

    Where the tokenizer cuts texts before single spaces anyway, as byte-level BPE does, a text's
    ids are those of its pieces in a row, and each distinct piece is encoded once. A text with a
    space amid other white space, where that doesn't hold, is encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        cut = config.get("pre_tokenizer") or {}
        by_piece = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        plain_tokens = all(not set(" " + PUNCTUATION) & set(t["content"]) and not t["lstrip"] and not t["rstrip"] for t in config.get("added_tokens", []))
        self.by_piece = by_piece and plain_tokens and not config.get("normalizer") and config["model"]["type"] == "BPE"
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.pieces: dict[str, bytes | None] = {}
        self.ends: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of pieces, each after a space. Only a piece's first id has a space in it, so many
        pieces are sent as one text, and its ids are cut there."""
        for at in range(0, len(pieces), 100):
            some = pieces[at : at + 100]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            starts = (4 * np.flatnonzero(self.after_space[ids])).tolist()
            if len(starts) != len(some):
                raise ValueError("the tokenizer joins spaces with other characters")
            data = ids.tobytes()
            yield from map(data.__getitem__, map(slice, starts, starts[1:] + [len(data)]))

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces. A word and the punctuation after it have ids of their own, so a word
        is encoded once, whatever follows it."""
        whole, ended = set(), []
        for piece in pieces:
            if not piece or piece[0].isspace():
                self.pieces[piece] = None
            elif piece[-1] in PUNCTUATION and (word := piece.rstrip(PUNCTUATION)) and word[-1] <= LAST_LATIN and word[-1].isalpha():
                ended.append((piece, word))
                if word not in self.pieces:
                    whole.add(word)
            else:
                whole.add(piece)
        self.pieces.update(zip(whole, self._encode_pieces(list(whole)), strict=True))
        for piece, word in ended:
            end = piece[len(word) :]
            if end not in self.ends:
                self.ends[end] = self._encode([end])[0]
            self.pieces[piece] = self.pieces[word] + self.ends[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_piece:
            return self._encode(texts)
        split = [t.split(" ") for t in texts]
        used = set().union(*(s[1:] for s in split))
        new = used.difference(self.pieces)
        if len(self.pieces) + len(new) > CACHED_PIECES:
            # What these texts use is likely to come again.
            self.pieces = {piece: self.pieces[piece] for piece in used.difference(new)}
            self.ends.clear()
        if new:
            self._learn(new)
        firsts = self._encode([s[0] for s in split])
        out = []
        for text, first, pieces in zip(texts, firsts, split, strict=True):
            rest = list(map(self.pieces.__getitem__, pieces[1:]))
            out.append(self._encode([text])[0] if None in rest else first + b"".join(rest))
        return out


class WaveletFile:
    """A wavelet matrix read block by block from an open file."""

    def __init__(self, stream) -> None:
        self.stream = stream
        size = stream.size() if callable(getattr(stream, "size", None)) else stream.seek(0, io.SEEK_END)
        stream.seek(size - 16)
        length, magic = struct.unpack("<Q8s", stream.read(16))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        stream.seek(size - 16 - length)
        parts = io.BytesIO(zlib.decompress(stream.read(length)))
        head = json.loads(parts.readline())
        self.n, self.levels = head["n"], head["levels"]
        table = [np.load(parts) for _ in range(5)]
        self.doc_ids, self.has_id, self.doc_tokens, self.offsets, self.ones = table
        self.zeros = self.n - self.ones[:, -1]
        self._bits = lru_cache(maxsize=64)(self._read_block)

    def _read_block(self, level: int, block: int) -> np.ndarray:
        start, end = self.offsets[level, block : block + 2].tolist()
        self.stream.seek(start)
        packed = np.frombuffer(zlib.decompress(self.stream.read(end - start)), dtype=np.uint8)
        return np.unpackbits(packed, count=min(BLOCK_BITS, self.n - block * BLOCK_BITS), bitorder="little")

    def _rank(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        block, within = divmod(position, BLOCK_BITS)
        before = int(self.ones[level, block])
        return before + int(np.count_nonzero(self._bits(level, block)[:within])) if within else before

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) bit of this value in a plane."""
        ones = self.ones[level]
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK_BITS, self.n) - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._bits(level, block) == bit)[k - int(before[block])])

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(self.levels):
            bit = int(self._bits(level, position // BLOCK_BITS)[position % BLOCK_BITS])
            ones = self._rank(level, position)
            position = int(self.zeros[level]) + ones if bit else position - ones
            value = value * 2 + bit
        return value

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        if token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            low, high = self._rank(level, start), self._rank(level, end)
            if token >> (self.levels - 1 - level) & 1:
                start, end = int(self.zeros[level]) + low, int(self.zeros[level]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before a position."""
        low, high = self._interval(token, self.n if end is None else end)
        return high - low

    def occurrence(self, token: int, k: int) -> int:
        """Position of the k-th occurrence, from 0, of an id."""
        low, high = self._interval(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(f"id {token} occurs {high - low} times")
        position = low + k
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            position = self._select(level, bit, position - int(self.zeros[level]) if bit else position)
        return position

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.n, dtype=np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            blocks = range(-(-self.n // BLOCK_BITS))
            bits = np.concatenate([self._read_block(level, b) for b in blocks] or [np.zeros(0, np.uint8)]).view(bool)
            upper = np.empty_like(values)
            zeros = int(self.zeros[level])
            upper[~bits] = values[:zeros]
            upper[bits] = values[zeros:] | values.dtype.type(1 << (self.levels - 1 - level))
            values = upper
        return values


def write_wavelet(out, ids: np.ndarray, doc_ids: list[int | None], doc_tokens: list[int]) -> None:
    """Write ids, and the documents they belong to, as a wavelet matrix."""
    n = len(ids)
    levels = max(1, int(ids.max()).bit_length()) if n else 1
    values = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    blocks = -(-n // BLOCK_BITS)
    offsets = np.zeros((levels, blocks + 1), dtype=np.int64)
    ones = np.zeros((levels, blocks + 1), dtype=np.int64)
    at = 0
    for level in range(levels):
        bits = (values & values.dtype.type(1 << (levels - 1 - level))) != 0
        offsets[level, 0] = at
        for block in range(blocks):
            part = bits[block * BLOCK_BITS : (block + 1) * BLOCK_BITS]
            data = zlib.compress(np.packbits(part, bitorder="little").tobytes(), 1)
            out.write(data)
            at += len(data)
            offsets[level, block + 1] = at
            ones[level, block + 1] = ones[level, block] + np.count_nonzero(part)
        values = np.concatenate([np.compress(~bits, values), np.compress(bits, values)])
    footer = io.BytesIO()
    footer.write(json.dumps({"n": n, "levels": levels}).encode() + b"\n")
    has_id = np.array([i is not None for i in doc_ids], dtype=bool)
    for table in (np.array([i or 0 for i in doc_ids], dtype=np.int64), has_id, np.array(doc_tokens, dtype=np.int64), offsets, ones):
        np.save(footer, table)
    data = zlib.compress(footer.getvalue(), 6)
    out.write(data + struct.pack("<Q8s", len(data), MAGIC))


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """The Python worker's encoder; it stays for the worker's next tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def _by_size(texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def write_shards(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_docs: int = SHARD_DOCS,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[str, DataFrame]:
    """Encode all texts and write them in shards; returns the folder and its manifest.

    ``folder`` must be new and reachable by all executors; by default it is made in the
    cluster's shared folder. The manifest's shards are in ascending order of document id.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        done: list[tuple] = []
        shard, ids, doc_ids, sizes = None, [], [], []

        def finish() -> None:
            if doc_ids:
                name = f"part-{shard:06d}.tokens"
                with published(folder, name) as out:
                    write_wavelet(out, np.frombuffer(b"".join(ids), dtype="<u4"), doc_ids, sizes)
                done.append((name, shard, len(doc_ids), sum(sizes)))

        for batch in batches:
            shards, row_ids, texts = (c.to_pylist() for c in batch.columns)
            texts = [t or "" for t in texts]
            for start, stop in _by_size(texts, BATCH_CHARS):
                for row_shard, doc_id, data in zip(shards[start:stop], row_ids[start:stop], encoder.encode(texts[start:stop]), strict=True):
                    if row_shard != shard:
                        finish()
                        shard, ids, doc_ids, sizes = row_shard, [], [], []
                    ids.append(data + end)
                    doc_ids.append(doc_id)
                    sizes.append(len(data) // 4 + 1)
        finish()
        columns = list(zip(*done, strict=True)) or [[]] * 4
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["file", "shard", "n_docs", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sharded = in_shards(rows, rows.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")), "id", shard_docs, shard_bytes, ["text"])
    return folder, keep(sharded.select("shard", "id", "text").mapInArrow(write, MANIFEST), "token-manifest")


def read_shards(folder: str, manifest: DataFrame) -> DataFrame:
    """Per document, from the files: ``id, start, n_tokens, tokens`` (little-endian 32-bit ids).

    ``start`` is the number of ids of all documents before it, over all shards.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist(), strict=True):
                with open_file(folder, file) as stream:
                    shard = WaveletFile(stream)
                    tokens = shard.tokens()
                ends = np.cumsum(shard.doc_tokens)
                for low in range(0, len(ends), 512):
                    part = range(low, min(low + 512, len(ends)))
                    starts = [int(ends[i] - shard.doc_tokens[i]) for i in part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([int(shard.doc_ids[i]) if shard.has_id[i] else None for i in part], pa.int64()),
                            pa.array([first + s for s in starts], pa.int64()),
                            pa.array(shard.doc_tokens[part.start : part.stop], pa.int64()),
                            pa.array([tokens[s : ends[i]].astype("<u4").tobytes() for s, i in zip(starts, part, strict=True)], pa.binary()),
                        ],
                        names=["id", "start", "n_tokens", "tokens"],
                    )

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long").alias("first"))
    spread = files.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4)
    return spread.mapInArrow(read, "id long, start long, n_tokens long, tokens binary")
