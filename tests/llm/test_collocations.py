import glob
import os
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import collocations as co
from tests.llm.helpers import docs_df, with_clashing_columns


def expected_rows(docs, min_count, top):
    """All phrases and their scores, counted in plain Python."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        rows = []
        candidates = {p: a for p, a in f.items() if a >= min_count and " " in p}
        absorbed = set()
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            parts = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {phrase}
            absorbed |= {p for p in parts if a >= f[p]}
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            if phrase not in absorbed:
                rows.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("places,known", [(2**20, 500_000), (64, 10)])
def test_phrases_match_plain_python(spark, monkeypatch, places, known):
    # With few places nearly all phrases are taken for frequent ones, and with few known words
    # the workers begin anew all the time. Neither may change a count.
    monkeypatch.setattr(co, "MIN_PLACES", places)
    monkeypatch.setattr(co, "MAX_PLACES", places)
    monkeypatch.setattr(co, "KNOWN_WORDS", known)
    monkeypatch.setattr(co, "CHUNK_BYTES", 200)
    pick = random.Random(3)
    vocabulary = ["A", "b", "É", "é", "d'e", "x\x00", " ", "new", "york", "rare"]
    texts = []
    for _ in range(150):
        words = [v for v in pick.choices(vocabulary, [9, 8, 3, 3, 2, 2, 2, 5, 5, 1], k=pick.randint(0, 60))]
        texts.append("".join(w + pick.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\r\n"]) for w in words))
    texts += ["New York City never sleeps tonight"] * 30 + ["", None, " . ", "a a a a a a a a a a", "word " * 700, "no-end" * 200]
    langs = [pick.choice(["en", "en", "de", None]) for _ in texts]
    docs = docs_df(spark, texts).drop("lang")
    schema = "doc_id long, lang string"
    docs = docs.join(spark.createDataFrame(list(enumerate(langs)), schema), "doc_id").repartition(5)
    counts = co.count_phrases(with_clashing_columns(docs, ["phrase", "n", "shard", "length"]), min_count=12, shards=3)
    got = sorted(tuple(r) for r in co.collocations(counts, top=40).collect())
    expected = expected_rows(list(zip(langs, texts, strict=True)), 12, 40)
    assert len(expected) > 60 and got == expected


def test_shards_take_less_disk_than_their_text(spark, monkeypatch, scratch):
    monkeypatch.setattr(co, "new_work_dir", lambda spark, name: os.path.join(scratch, name))
    pick = random.Random(5)
    texts = [" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(2000)) for _ in range(20)]
    co.count_phrases(docs_df(spark, texts).coalesce(1))
    files = glob.glob(f"{scratch}/phrase-shards*/**/*.parquet", recursive=True)
    assert any("counts" in f for f in files) and sum(map(os.path.getsize, files)) < 0.6 * sum(map(len, texts))


def test_no_documents(spark):
    assert co.collocations(co.count_phrases(docs_df(spark, []))).collect() == []
