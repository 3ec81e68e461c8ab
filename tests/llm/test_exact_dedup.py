from collections import defaultdict

import pytest

from ledgerflow.llm.exact_dedup import drop_copies, group_copies
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = ["Same", "same", "SAME", "ÄB", "äB", "Äb", None, "", " ", "x" * 200_000, "X" * 200_000, "only"] + ["hot"] * 60


@pytest.mark.parametrize("bits", [64, 2**20])
def test_groups_match_brute_force(spark, bits):
    expected = defaultdict(list)
    for i, text in enumerate(TEXTS):
        expected[(text or "").translate(LOWER)].append(i)
    got = {r.id: r for r in group_copies(docs_df(spark, TEXTS), bits=bits).collect()}
    assert len(got) == len(TEXTS)
    for ids in expected.values():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))


def test_kept_documents_keep_all_their_columns(spark):
    docs = with_clashing_columns(docs_df(spark, TEXTS), ["digest", "row", "word_0", "doc"])
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows) == sorted({(t or "").translate(LOWER): i for i, t in enumerate(TEXTS)}.values())
    assert {r.text for r in rows if r.doc_id in (2, 5)} == {"SAME", "Äb"}


def test_repeated_and_missing_ids_leave_one_row(spark):
    docs = docs_df(spark, [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (8, "c")])
    assert sorted((r.keep_id or 0, r.group_size) for r in group_copies(docs).where("kept").collect()) == [(0, 2), (7, 3), (8, 1)]
    assert sorted((r.doc_id or 0, r.text) for r in drop_copies(docs).collect()) == [(0, "b"), (7, "a"), (8, "c")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert group_copies(empty).collect() == [] and drop_copies(empty).collect() == []
