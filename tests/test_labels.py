import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import labels
from tests.helpers import A, B, C, labels_df


def test_clean_labels_keeps_odd_but_usable_rows(spark):
    rows = [(A, "x"), (A, "x"), (None, "y"), ("", "y"), (B, None), (B, ""), (C, " "), (A.upper(), "z")]
    out = sorted(labels.clean_labels(labels_df(spark, rows)).collect())
    assert [tuple(r) for r in out] == sorted([(A, "x"), (A, "x"), (C, " "), (A.upper(), "z")])


def test_dimension_collapses_copies(spark):
    rows = [(A, "x"), (A, "x"), (A.upper(), "y")]
    out = {r["address"]: r["label"] for r in labels.label_dimension(labels_df(spark, rows)).collect()}
    assert out == {A: "x", A.upper(): "y"}


def test_dimension_fails_on_conflict(spark):
    rows = [(A, "x"), (A, "y")]
    with pytest.raises(Exception, match="conflicting labels for address"):
        labels.label_dimension(labels_df(spark, rows)).collect()


def test_enrichment_replaces_and_defaults(spark):
    dim = labels.label_dimension(labels_df(spark, [(A, "hot"), (B, "dex")]))
    txs = spark.createDataFrame(
        [(A, B, "old", "old"), (A.upper(), None, None, None), (C, A, None, None)],
        "from_address string, to_address string, from_address_label string, to_address_label string",
    )
    out = labels.enrich_labels(txs, dim).orderBy(F.col("from_address")).collect()
    got = {(r["from_address"], r["to_address"]): (r["from_address_label"], r["to_address_label"]) for r in out}
    assert got[(A, B)] == ("hot", "dex")
    assert got[(A.upper(), None)] == ("unknown", "unknown")
    assert got[(C, A)] == ("unknown", "hot")
    assert len(out) == 3


def test_dimension_conflict_fails_even_for_a_count(spark):
    rows = [(A, "x"), (A, "y"), (B, "z")]
    with pytest.raises(Exception, match="conflicting labels for address"):
        labels.label_dimension(labels_df(spark, rows)).count()


def test_broadcast_only_within_measured_limit(spark):
    dim = labels.label_dimension(labels_df(spark, [(A, "hot"), (B, "dex"), (C, "x" * 500)]))
    size = labels.measured_bytes(dim)
    assert size == 3 * labels.ROW_OVERHEAD_BYTES + 3 * 42 + len("hot") + len("dex") + 500
    txs = spark.createDataFrame([(A, B)], "from_address string, to_address string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = labels.enrich_labels(txs, labels.sized_dimension(dim, limit_bytes=size))
        large = labels.enrich_labels(txs, labels.sized_dimension(dim, limit_bytes=size - 1))
        assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert small.collect() == large.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
