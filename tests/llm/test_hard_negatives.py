import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives as hn
from tests.llm.helpers import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("dimensions,largest", [(1, 0), (3, 1), (64, 160), (1_500, 7_000_000), (5, 2**29)])
def test_products_are_exact(dimensions, largest):
    pick = random.Random(dimensions)
    left, right = ([[pick.choice([-largest, largest, pick.randint(-largest, largest)]) for _ in range(dimensions)] for _ in range(n)] for n in (4, 7))
    primes = hn.pick_primes(dimensions, largest)
    assert math.prod(primes) > 2 * dimensions * largest**2
    residues = [[hn.residues(np.array(m, np.int64), p) for p in primes] for m in (left, right)]
    expected = [[sum(a * b for a, b in zip(x, y, strict=True)) for y in right] for x in left]
    assert hn.multiply(*residues, primes).tolist() == expected


def expected_rows(rows):
    usable = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            integers = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[i] = min(usable.get(i, (label, integers)), (label, integers))

    def score(a, b):
        return sum(x * y for x, y in zip(usable[a][1], usable[b][1], strict=False))

    found = set()
    for anchor in (i for i in usable if i % 5 == 0):
        ranked = sorted((-score(anchor, i), i) for i in usable if i != anchor)
        for positive_score, positive in [r for r in ranked if usable[r[1]][0] == usable[anchor][0]][:5]:
            ps = -positive_score
            inside = [(-s, i) for s, i in ranked if usable[i][0] != usable[anchor][0] and 50 * ps <= -100 * s <= 95 * ps]
            found |= {(anchor, positive, rank + 1, i, ps, s) for rank, (s, i) in enumerate(inside[:3])}
    return found


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "HELD_BYTES", 2_000)
    monkeypatch.setattr(hn, "SCORE_CELLS", hn.ANCHOR_BLOCK * 7)
    pick = random.Random(5)
    # Few different components, so that many scores are equal.
    rows = [(i, [pick.choice([-0.3, 0.0, 0.1, 0.4]) + 0.1 for _ in range(6)], pick.randint(0, 3)) for i in range(200)]
    rows += [(200 + i, rows[10][1], 1) for i in range(60)]  # one hot vector
    rows += [(300, None, 1), (301, [0.1] * 6, None), (305, [0.1, None, 0.1, 0.1, 0.1, 0.1], 1), (310, [float("nan")] * 6, 1), (315, [float("inf")] * 6, 2)]
    rows += [(320, [0.4, 0.4], 2), (325, [], 0), (10, rows[10][1], rows[10][2]), (15, [0.2] * 6, 0), (330, [0.3] * 6, 9)]
    vectors = with_clashing_columns(spark.createDataFrame(rows, SCHEMA).repartition(5), ["id", "anchor", "vector", "x"])
    got = [tuple(r) for r in hn.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_rows(rows) and len(got) > 100


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).collect() == []
    assert hn.hard_negatives(spark.createDataFrame([(1, [0.5], 1)], SCHEMA), F.lit(True)).collect() == []
