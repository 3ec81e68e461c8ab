"""Small document tables for the operators' tests, with the rows that break naive code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs_df(spark: SparkSession, texts: list, first_id: int = 0, source=lambda i: "a") -> DataFrame:
    """Texts, or (id, text) pairs, as a documents table."""
    rows = [t if isinstance(t, tuple) else (i + first_id, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, source(i), len(t or "")) for i, t in rows], SCHEMA)


def with_clashing_columns(docs: DataFrame, names: list[str]) -> DataFrame:
    """Extra columns named like those an operator uses inside."""
    for name in names:
        docs = docs.selectExpr("*", f"'extra' AS `{name}`")
    return docs
