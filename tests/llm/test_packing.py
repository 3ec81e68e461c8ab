import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerflow.llm.packing import pack, pack_pieces
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns


def brute(pieces: pd.DataFrame, capacity: int) -> list[int]:
    """Room left by the chosen bin for each piece, by looking at every open bin."""
    bins: list[list] = []
    rooms = []
    for p in pieces.itertuples():
        fits = [b for b in bins if b[0] >= p.length and p.source not in b[1] and p.cluster not in b[2]]
        best = min(fits, key=lambda b: b[0], default=None)
        if best is None:
            bins.append(best := [capacity, set(), set()])
        best[0] -= p.length
        best[1] |= {p.source} - {None}
        best[2].add(p.cluster)
        rooms.append(best[0])
    return rooms


def test_first_choices_match_brute_force():
    rng = random.Random(4)
    rows = [(i, i, 0, rng.randint(0, 100), rng.choice(["hot", "hot", "a", "b", "c", None]), rng.randint(0, 60)) for i in range(400)]
    packed = pack_pieces(pd.DataFrame(rows, columns=["id", "row", "piece", "length", "source", "cluster"]), 100)
    rooms = (100 - packed["offset"] - packed["length"]).tolist()
    expected = brute(packed, 100)
    differ = next((i for i, (a, b) in enumerate(zip(rooms, expected, strict=True)) if a != b), len(rooms))
    assert differ > 150  # equal rooms may be taken in another order, after which later choices differ


def test_every_character_is_packed_once_without_conflicts(spark):
    rng = random.Random(2)
    texts = [None, "", "x" * 1005, "y" * 100, *("copy" * 5 for _ in range(40)), *("z" * rng.randint(1, 230) for _ in range(300))]
    docs = with_clashing_columns(docs_df(spark, texts, source=lambda i: None if i % 7 == 0 else f"s{i % 5 if i % 3 else 0}"), ["id", "row", "cluster", "shard"])
    places = pack(docs, capacity=100, shard_pieces=120).toPandas()
    for i, own in places.groupby("id"):
        own = own.sort_values("piece")
        assert own["length"].sum() == len(texts[i] or "")
        assert own["start"].tolist() == [100 * k for k in range(len(own))]
    assert set(places["id"]) == set(range(len(texts)))
    sources = {r.doc_id: r.source for r in docs.collect()}
    for _, own in places.groupby("bin"):
        own = own.sort_values(["offset", "length"])
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 100
        named = [sources[i] for i in own["id"] if sources[i]]
        assert len(named) == len(set(named))
        copies = [texts[i] for i in own["id"] if texts[i]]
        assert len(copies) == len(set(copies)) or any(len(t) > 100 for t in copies)


def test_repeated_rows_and_empty_table(spark):
    docs = docs_df(spark, [(1, "ab"), (1, "ab"), (None, "c")])
    places = pack(docs, cluster=F.lit(None).cast("long")).collect()
    assert len(places) == 3 and len({p.bin for p in places}) == 3
    assert pack(spark.createDataFrame([], SCHEMA)).collect() == []
