"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) holds at most ``capacity`` characters and no two pieces of the same source or
of the same cluster of duplicates. Pieces are taken from the longest down. Open bins are ordered
by the room they have left, each with a bitmap of its sources and clusters. For a piece, the search starts at
the tightest room that fits and goes on to the next until it finds a compatible bin; if none is,
a new bin is opened.

Documents longer than a bin are cut into full pieces and a rest, so every character is packed.
Documents are dealt by hash to shards of bounded size which are packed side by side: a large
source or cluster is spread evenly and no task ever holds all of it. An empty or null text is a
piece of length 0; a null source or cluster conflicts with nothing; repeated rows are packed
like other documents.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8_192
SHARD_PIECES = 20_000
PLACES = "id long, piece int, start long, length long, bin long, offset long"


class OpenBins:
    """Bins by the room they have left, searched for the tightest one without a conflict."""

    def __init__(self) -> None:
        self.by_room: dict[int, dict[int, list[int]]] = {}  # room -> bitmap -> bins
        self.rooms = 0  # bit r is set if some bin has room r
        self.common: dict[int, int] = defaultdict(int)  # room -> bits that all its bins have
        self.blocked: dict[int, int] = defaultdict(int)  # bit -> rooms whose bins all have it

    def _set_common(self, room: int, bits: int) -> None:
        changed = self.common[room] ^ bits
        self.common[room] = bits
        while changed:
            bit = changed & -changed
            self.blocked[bit] ^= 1 << room
            changed ^= bit

    def add(self, number: int, room: int, bitmap: int) -> None:
        level = self.by_room.setdefault(room, {})
        self._set_common(room, self.common[room] & bitmap if level else bitmap)
        level.setdefault(bitmap, []).append(number)
        self.rooms |= 1 << room

    def take(self, length: int, wanted: list[int]) -> tuple[int, int, int] | None:
        """Remove and return the tightest bin (number, room, bitmap) without any wanted bit."""
        rooms, mask = self.rooms, 0
        for bit in wanted:
            rooms &= ~self.blocked[bit]
            mask |= bit
        rooms = rooms >> length << length
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            level = self.by_room[room]
            bitmap = next((b for b in level if not b & mask), None)
            if bitmap is not None:
                number = level[bitmap].pop()
                if not level[bitmap]:
                    del level[bitmap]
                    bits = -1 if level else 0
                    for other in level:
                        bits &= other
                    self._set_common(room, bits)
                    if not level:
                        self.rooms ^= 1 << room
                return number, room, bitmap
            rooms &= rooms - 1
        return None


def pack_pieces(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Bin and offset of each piece of one shard (``length``, ``source``, ``cluster``)."""
    order = pieces.sort_values(["length", "id", "piece", "row"], ascending=[False, True, True, True], kind="stable")
    source_codes, sources = pd.factorize(order["source"])
    clusters = pd.factorize(order["cluster"])[0]
    repeated = pd.Series(clusters).map(pd.Series(clusters).value_counts()).to_numpy() > 1
    cluster_codes = pd.factorize(pd.Series(clusters).where(repeated & (clusters >= 0)))[0]
    bins, used, opened = [], [], 0
    open_bins = OpenBins()
    for length, source, cluster in zip(order["length"].tolist(), source_codes.tolist(), cluster_codes.tolist(), strict=True):
        wanted = [1 << source] if source >= 0 else []
        if cluster >= 0:
            wanted.append(1 << (len(sources) + cluster))
        found = open_bins.take(length, wanted)
        if found is None:
            found = (opened, capacity, 0)
            opened += 1
        number, room, bitmap = found
        bins.append(number)
        used.append(capacity - room)
        open_bins.add(number, room - length, bitmap | sum(wanted))
    return order.assign(bin=bins, offset=used)


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster: F.Column | None = None,
    capacity: int = CAPACITY,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Where each piece of each document goes: ``id, piece, start, length, bin, offset``.

    ``start`` counts characters of the document and ``offset`` those of the bin, both from 0.
    ``cluster`` tells duplicates; by default documents of equal text form a cluster.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.length(text).cast("long")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.col(source_col).cast("string").alias("source"),
        (F.xxhash64(text) if cluster is None else cluster).alias("cluster"),
        length.alias("total"),
    )
    last = F.greatest(F.expr(f"(total - 1) div {capacity}"), F.lit(0))
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), last.cast("int")))).select(
        "id",
        "row",
        "source",
        "cluster",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.least(F.lit(capacity).cast("long"), F.col("total") - F.col("piece").cast("long") * capacity).alias("length"),
    )
    total = docs.select(F.greatest(F.expr(f"(char_length(`{text_col}`) - 1) div {capacity}") + 1, F.lit(1)).alias("n")).agg(F.sum("n")).first()[0]
    shards = max(1, -(-(total or 0) // shard_pieces))

    def pack_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        packed = pack_pieces(shard, capacity)
        packed["bin"] += key[0] << 32
        return packed[["id", "piece", "start", "length", "bin", "offset"]]

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "row", "piece"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(pack_shard, PLACES)
