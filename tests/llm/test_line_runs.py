import random

from ledgerflow.llm.line_runs import drop_repeated_lines
from tests.llm.helpers import SCHEMA, docs_df, with_clashing_columns


def brute(docs: dict, min_words: int) -> dict:
    """Every run of lines is compared with every earlier place."""
    lines = {i: [(k, t) for k, t in enumerate(text.split("\n")) if t.strip(" ")] for i, text in docs.items() if text is not None}
    seen, gone = {}, {i: set() for i in docs}
    for i in sorted(lines):
        for start in range(len(lines[i])):
            words = 0
            for end in range(start, len(lines[i])):
                words += lines[i][end][1].count(" ") + 1
                run = tuple(t for _, t in lines[i][start : end + 1])
                if words >= min_words:
                    if seen.setdefault(run, (i, start)) != (i, start):
                        gone[i] |= set(range(lines[i][start][0], lines[i][end][0] + 1))
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in docs.items()}


def test_later_copies_of_runs_go(spark):
    rng = random.Random(6)
    pool = [" ".join(f"{chr(97 + k)}{j}" for j in range(rng.randint(1, 6))) for k in range(12)] + ["", " "]
    texts = [None, "", "\n\n", "one line of exactly ten words in all of it", "one line of exactly ten words in all of it"]
    for _ in range(60):
        start = rng.randrange(8)
        texts.append("\n".join(rng.choices(pool, k=rng.randint(0, 6)) + pool[start : start + rng.randint(1, 6)] + rng.choices(pool, k=3)))
    texts += [texts[-1]] * 3 + ["\n".join(["again and again"] * 300)]
    docs = with_clashing_columns(docs_df(spark, texts), ["_doc", "_runs", "row", "id", "doc", "runs", "first", "digest"])
    found = drop_repeated_lines(docs, min_words=10)
    assert found.columns == docs.columns
    rows = found.collect()
    expected = brute(dict(enumerate(texts)), 10)
    assert len(rows) == len(texts)
    for row in rows:
        assert row.text == expected[row.doc_id], row.doc_id


def test_missing_and_repeated_ids_and_empty_table(spark):
    run = "w " * 60
    docs = docs_df(spark, [(None, run), (2, run), (2, run), (3, f"x\n{run}\ny")])
    assert sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect()) == [(0, run), (2, ""), (2, ""), (3, "x\ny")]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
