import re

import pytest

from ledgerflow.llm.decontaminate import drop_contaminated, find_passages
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"w{i % 13}" for i in range(14))
ITEMS = [(1, LONG), (2, "Été, deux-trois!"), (3, None), (4, ""), (5, "..."), (6, "été deux trois"), (10, LONG), (None, "lone item")]
TEXTS = [
    None,
    "",
    "?!",
    f"before {LONG} after",
    " ".join(LONG.split()[:10]),
    " ".join(LONG.split()[:9]),
    "été DEUX trois été deux trois",
    "Été deux",
    "xx lone\nitem",
    f"{LONG} {LONG.upper()} " * 400,
    "clean text of no test at all, with more than ten words in it",
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(text, window):
    doc, hit, items = words(text), set(), set()
    for item_id, item in ITEMS:
        item_words = words(item)
        width = min(window, len(item_words))
        for s in range(len(item_words) - width + 1) if width else ():
            for d in range(len(doc) - width + 1):
                if doc[d : d + width] == item_words[s : s + width]:
                    hit |= set(range(d, d + width))
                    if item_id is not None:
                        items.add(str(item_id))
    return len(doc), len(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1, 10**6])
def test_passages_match_brute_force(spark, block_bytes):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = with_clashing_columns(docs_df(spark, TEXTS), ["id", "row", "items"])
    got = {r.id: r for r in find_passages(docs, items, block_bytes=block_bytes).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert (got[i].n_words, sum(e - s for s, e in got[i].spans), got[i]["items"]) == brute(text, 10), i


def test_only_clean_documents_stay(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = with_clashing_columns(docs_df(spark, TEXTS), ["item", "spans"])
    for block_bytes in (1, 10**6):
        clean = drop_contaminated(docs, items, block_bytes=block_bytes)
        assert clean.columns == docs.columns
        assert sorted(r.doc_id for r in clean.collect()) == [i for i, t in enumerate(TEXTS) if not brute(t, 10)[1]]


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_passages(spark.createDataFrame([], SCHEMA), items).collect() == []
    docs = docs_df(spark, TEXTS)
    assert [r.spans for r in find_passages(docs, items.limit(0)).collect()] == [[]] * len(TEXTS)
    assert drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)
