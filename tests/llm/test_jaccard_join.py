import random

import numpy as np
import pytest

from ledgerflow.llm import jaccard_join
from ledgerflow.llm.common import keep
from ledgerflow.llm.components import components
from ledgerflow.llm.jaccard_join import candidate_keys, drop_similar, shingles, similar_groups
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_set(text):
    words = (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts: dict) -> dict:
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in pairs:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place : place + rng.randint(0, 1)] = [f"e{rng.randrange(10**6)}"][: rng.randint(0, 1)]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    found = [None, "", " \n\t ", "a", "A", "a b", "one two three four", "One two\tthree four", "nbsp word x y z w", "é É ß a b c"]
    passage = [f"p{i}" for i in range(60)]
    for size in (3, 6, 8, 12, 20, 33, 36, 40, 70, 150, 300, 700, 1500):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        found += [" ".join(words)] * 2
        found += [edited(rng, words, rng.randint(1, max(1, size // 20))) for _ in range(8)]
        found += [" ".join(words + passage), " ".join(passage + words[: size // 2])]
        found.append(" ".join(words[: int(size * 0.9)]))
    rng.shuffle(found)
    return {i * 3: t for i, t in enumerate(found)}


@pytest.mark.parametrize("list_shingles", [100, 6_000, 10**6])
def test_groups_match_brute_force(spark, texts, list_shingles):
    docs = with_clashing_columns(docs_df(spark, list(texts.items())), ["id", "family", "component", "n"])
    rows = similar_groups(docs.repartition(5), list_shingles=list_shingles).collect()
    assert len(rows) == len(texts)
    assert {r.id: (r.n, r.component) for r in rows} == brute(texts)


def test_large_families_are_cut_without_losing_links(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rows = similar_groups(docs_df(spark, list(texts.items()))).collect()
    assert {r.id: (r.n, r.component) for r in rows} == brute(texts)


def test_passages_of_many_texts_make_no_family(spark, monkeypatch):
    rng = random.Random(3)
    passages = [" ".join(f"p{rng.randrange(10**6)}" for _ in range(60)) for _ in range(12)]
    # Every text has 3 of the 12 passages and few words of its own, so each one is tied to many others.
    found = [" ".join([*rng.sample(passages, 3), *(f"w{rng.randrange(10**6)}" for _ in range(50))]) for _ in range(150)]
    found += [f"{text} more" for text in found[:20]]
    kept = {}
    monkeypatch.setattr(jaccard_join, "keep", lambda df, name: kept.setdefault(name, keep(df, name)))
    rows = similar_groups(docs_df(spark, list(enumerate(found)))).collect()
    assert {r.id: (r.n, r.component) for r in rows} == brute(dict(enumerate(found)))
    assert max(r["count"] for r in kept["families"].groupBy("family").count().collect()) < 10


@pytest.mark.parametrize("bucket_bytes", [100, 0.5])
def test_more_text_makes_more_buckets_and_the_same_groups(spark, texts, monkeypatch, bucket_bytes):
    monkeypatch.setattr(jaccard_join, "BUCKET_BYTES", bucket_bytes)
    assert jaccard_join.buckets_log2(sum(len(t or "") for t in texts.values())) > (8 if bucket_bytes == 100 else 16)
    rows = similar_groups(docs_df(spark, list(texts.items()))).collect()
    assert {r.id: (r.n, r.component) for r in rows} == brute(texts)


def test_rows_without_keys_are_spread():
    rows = [jaccard_join._other_row(np.zeros(1, np.int64), np.array([i, 0])) for i in range(200)]
    assert len({row.column("bucket")[0].as_py() for row in rows}) > 150


def test_any_white_space_counts_for_the_boundary(spark):
    words = [f"w{i}" for i in range(3_000)]
    found = {jaccard_join.large_boundary(docs_df(spark, [space.join(words)] * 9), 10_000) for space in " \t\n\v\f\r"}
    assert len(found) == 1 and found.pop() > 3_000


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(1)
    for n in [*range(1, 80), *rng.integers(80, 5000, 300).tolist()]:
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        fewer = int(rng.integers(0, n // 5 + 1))  # b lacks some shingles of a, and has some others
        more = max(0, int((n - fewer) / 0.8 - n))
        b = np.unique(np.concatenate([rng.permutation(a)[fewer:], rng.integers(0, 2**63, more).astype(np.uint64)]))
        common = len(np.intersect1d(a, b))
        assert 100 * common >= 80 * (len(a) + len(b) - common)
        keys_of_b = {number: keys for number, _, keys in candidate_keys(b)}
        enough = [least <= len(np.intersect1d(keys, other)) for _, least, keys in candidate_keys(a) for other in keys_of_b.values()]
        assert any(enough), n
        ranks = rng.integers(0, 3, 2**8).astype(np.uint8)
        assert len(np.intersect1d(jaccard_join.rarest(a, ranks), jaccard_join.rarest(b, ranks))), n


def test_one_document_of_each_group_stays(spark, texts):
    docs = with_clashing_columns(docs_df(spark, list(texts.items())), ["id", "component"])
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in brute(texts).values()})


def test_missing_and_repeated_ids_and_empty_table(spark):
    docs = docs_df(spark, [(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "x y z"), (9, "X y z")])
    rows = sorted((r.id or 0, r.n, r.component) for r in similar_groups(docs).collect() if r.id)
    assert rows == [(4, 1, 4), (4, 2, 4), (9, 1, 4)]
    assert drop_similar(docs).count() == 4
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 7), (7, 5), (8, 8)], "a long, b long").repartition(9)
    expected = {i: 100 for i in range(101, 161)} | {7: 5}
    assert {r.id: r.component for r in components(links).collect()} == expected


def test_shingle_count_of_a_very_long_text():
    assert len(shingles("a b " * 300_000)) == 2
