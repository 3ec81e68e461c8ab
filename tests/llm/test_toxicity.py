"""The insults and the invented prose in this file are made up for the tests."""

import pickle
import random
import tracemalloc

import numpy as np

from ledgerflow.llm.toxicity import Neighbours, drop_toxic, fit, score
from ledgerflow.llm.word_neighbours import WordNeighbours, WordPlaces
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns

LABELS = "doc_id long, toxic int"


def invented(count, rng):
    """Prose of common and rare words; every third text has some insults."""
    common = [f"word{i}" for i in range(80)]
    for i in range(count):
        words = rng.choices(common, k=rng.randint(20, 80)) + [f"rare{rng.randrange(10**6)}" for _ in range(5)]
        if i % 3 == 0:
            words += rng.choices(["nitwit", "blockhead", "Dunderhead"], k=rng.randint(1, 5))
        rng.shuffle(words)
        yield " ".join(words)


def test_nearest_examples_match_brute_force():
    rng = random.Random(3)
    vocabulary = [b"t%d" % i for i in range(40)]
    idf = np.array([rng.uniform(1, 5) for _ in vocabulary])
    examples = [(i, i % 2, {t: rng.randint(1, 4) for t in rng.sample(range(40), rng.randint(0, 6))}) for i in range(500)]
    index = Neighbours(vocabulary, idf, examples)
    counts_of = {i: counts for i, _, counts in examples}

    def dense(counts):
        vector = np.zeros(40)
        terms, weights = index.weigh(counts)
        vector[terms] = weights
        return vector

    matrix = np.array([dense(counts_of[i]) for i in index.ids])
    for _ in range(60):
        query = {t: rng.randint(1, 3) for t in rng.sample(range(40), rng.randint(1, 5))}
        cosines = matrix @ dense(query)
        expected = np.sort(cosines)[::-1][:15]
        found = index.nearest(query)
        assert np.allclose([s for s, _ in found], expected[expected > 0][: len(found)]) and len(found) == min(15, (cosines > 0).sum())
        assert all(abs(cosines[i] - s) < 1e-9 for s, i in found)


def test_ids_decide_no_score():
    rng = random.Random(4)
    vocabulary = [b"t%d" % i for i in range(12)]
    idf = np.array([rng.uniform(1, 5) for _ in vocabulary])
    # Many equal examples with different labels, and many that are equally similar to a text.
    counts = [{0: 1}] * 40 + [{t: 1} for t in range(12)] * 9 + [{t: rng.randint(1, 2) for t in rng.sample(range(12), 3)} for _ in range(200)]
    labels = [i % 2 if i < 40 else rng.randint(0, 1) for i in range(len(counts))]
    texts = [" ".join(f"t{t}" for t in rng.choices(range(12), k=rng.randint(1, 4))) for _ in range(80)] + ["t0"]
    found = []
    for seed in range(3):
        ids = random.Random(seed).sample(range(10**6), len(counts))
        model = Neighbours(vocabulary, idf, sorted(zip(ids, labels, counts, strict=True), key=lambda e: e[0]))
        found.append([s for s, _ in model.score(texts)])
    assert found[0] == found[1] == found[2] and len(set(found[0])) > 20


def test_known_words_take_little_memory():
    words = [b"word%d" % i for i in range(100_000)]
    known = WordPlaces(words)
    assert known.find([b"word7", b"unseen", b"word99999"]).tolist() == [7, -1, 99_999] and WordPlaces([]).find([b"a"]).tolist() == [-1]
    examples = np.arange(100_000, dtype=np.int32)
    tracemalloc.start()
    model = pickle.loads(pickle.dumps(WordNeighbours(words, np.ones(100_000), np.arange(1), np.zeros(1, int), examples * 0, examples, examples * 0 + 1)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(model.weigh("word1 word2 unseen")[0]) == 2 and held < 60 * len(words)


def test_nearest_by_all_words_match_brute_force():
    rng = random.Random(5)
    words = [b"w%d" % i for i in range(3000)]
    idf = np.array([rng.uniform(1, 9) for _ in words])
    examples = [{int(3000 * rng.random() ** 3): rng.randint(1, 4) for _ in range(rng.randint(0, 60))} for _ in range(300)]
    examples += examples[:20] * 3
    owners = np.repeat(np.arange(len(examples)), [len(e) for e in examples])
    terms, counts = (np.array([x for e in examples for x in part(e)]) for part in (dict.keys, dict.values))
    index = WordNeighbours(words, idf, np.arange(len(examples)), np.zeros(len(examples), int), owners, terms, counts)

    def dense(counts):
        vector = np.zeros(len(words))
        for term, n in counts.items():
            vector[term] = (1 + np.log(n)) * idf[term]
        return vector / (np.linalg.norm(vector) or 1)

    matrix = np.array([dense(e) for e in examples])
    queries = examples[:30] + [{2999: 1}, {}, {0: 2, 1: 1}]
    texts = [" ".join(f"W{t} " * n for t, n in q.items()) + " unseen" for q in queries]
    for query, (cosines, places) in zip(queries, index.nearest([index.weigh(t) for t in texts], 15), strict=True):
        expected = (matrix @ dense(query)).round(5)
        lowest = max(np.sort(expected)[-15], 1e-5)
        assert np.allclose(cosines, expected[places], atol=2e-5) and (np.diff(cosines) <= 0).all()
        assert set(np.flatnonzero(expected > lowest + 2e-5)) <= set(places.tolist()) <= set(np.flatnonzero(expected >= lowest - 2e-5))


def test_texts_without_telling_terms_are_compared_by_all_words(spark):
    texts = list(invented(300, random.Random(2)))
    # A toxic example without any insult that others have, and its copy in another order.
    texts += ["zork blim quax frood vane", "vane frood quax blim ZORK!", "zork", "nothing known"]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(301)], LABELS)
    docs = docs_df(spark, texts)
    rows = {r.id: r for r in score(docs, fit(docs, labels)).collect()}
    assert rows[301].score > 0.9 and rows[301].neighbours == [300] and rows[302].neighbours == [300]
    assert rows[303].score < 0.5 and rows[303].neighbours == []
    # Other ids in another order give the same scores.
    renumbered = docs.selectExpr("1000 - doc_id AS doc_id", "text")
    again = score(renumbered, fit(renumbered, labels.selectExpr("1000 - doc_id AS doc_id", "toxic"))).collect()
    assert all(abs(rows[1000 - r.id].score - r.score) < 1e-4 for r in again)


def test_held_out_documents_are_told_apart(spark):
    texts = list(invented(400, random.Random(1))) + [None, "", "?", "nitwit " * 50_000]
    docs = with_clashing_columns(docs_df(spark, texts), ["id", "label", "score"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(300, None), (301, 7), (999, 1), (5, 0)], LABELS)
    model = fit(docs, labels)
    rows = {r.id: r for r in score(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    right = sum((rows[i].score >= 0.5) == (i % 3 == 0) for i in range(300, 400))
    assert right >= 97
    assert [rows[i].score >= 0.5 for i in range(400, 404)] == [False, False, False, True]
    assert set(rows[303].neighbours) <= set(range(0, 300))
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.score < 0.5}


def test_without_labels_or_documents(spark):
    docs = docs_df(spark, ["nitwit", None])
    model = fit(docs, spark.createDataFrame([], LABELS))
    assert [r.score < 0.5 for r in score(docs, model).collect()] == [True, True]
    empty = spark.createDataFrame([], SCHEMA)
    assert score(empty, fit(empty, spark.createDataFrame([(1, 1)], LABELS))).collect() == []
