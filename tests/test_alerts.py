import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import alerts, ingest
from ledgerflow.plans.alert_jobs import export_transactions
from ledgerflow.session import use_job_settings
from tests.helpers import A, B, C, D, at, epoch, messages_df, message, tx

T0 = "2025-06-29T10:00:00Z"


def accepted(spark, values):
    use_job_settings(spark)
    t = epoch(T0)
    rows = [message(str(i), T0, tx(str(i), A, B, v, t)) for i, v in enumerate(values)]
    return ingest.ingest(messages_df(spark, rows)).accepted


def test_strictly_greater_and_nulls(spark):
    df = accepted(spark, [100, 101, None, 0])
    out = alerts.alert_records(df, F.lit(Decimal(100)).cast("decimal(38,0)")).collect()
    assert [int(r["value"]) for r in out] == [101]
    r = out[0]
    assert r["percentile"] == Decimal("99.99") and r["percentile_value"] == 100
    assert r["percentile_period_days"] == 7 and r["percentile_period_blocks"] == 38261


def test_alert_json_keeps_nulls_and_digits(spark):
    big = 10**37 + 1
    df = accepted(spark, [big])
    payload = alerts.alert_json(alerts.alert_records(df, F.lit(Decimal(5)).cast("decimal(38,0)"))).first()[0]
    assert '"percentile":99.99' in payload
    parsed = json.loads(payload)
    assert parsed["transaction"]["value"] == big
    assert "receipt_root" in parsed["transaction"] and parsed["transaction"]["receipt_root"] is None
    assert set(parsed) == {"transaction", "percentile", "percentile_value", "percentile_period_days",
                           "percentile_period_blocks"}
    assert len(parsed["transaction"]) == 20


def test_export_round_trips_through_ingest(spark):
    use_job_settings(spark)
    hist = spark.createDataFrame(
        [("0x" + "1" * 64, 5, 0, A, None, Decimal(10**30 + 7), 21000, 3, "0x", 21000, 21000, None, None, 1,
          "2025-06-29 10:00:00", 7, "0x" + "e" * 64),
         ("0x" + "2" * 64, 6, 1, B, A, None, 21000, 3, "0xab", 42000, 21000, None, None, 0,
          "2025-06-29 10:00:12", 8, "0x" + "e" * 64)],
        "hash string, nonce bigint, transaction_index bigint, from_address string, to_address string, "
        "value decimal(38,0), gas bigint, gas_price bigint, input string, receipt_cumulative_gas_used bigint, "
        "receipt_gas_used bigint, receipt_contract_address string, receipt_root string, receipt_status bigint, "
        "block_timestamp string, block_number bigint, block_hash string",
    ).withColumn("block_timestamp", F.to_timestamp("block_timestamp"))
    exported = export_transactions(hist)
    feed = exported.select(
        F.col("hash").alias("item_id"),
        (F.col("payload")).alias("payload"),
    ).withColumn("publish_time", F.to_timestamp(F.lit("2025-06-29 11:00:00")))
    back = ingest.ingest(feed.select("item_id", "publish_time", "payload"))
    assert back.rejects.count() == 0
    got = {r["hash"]: r for r in back.accepted.collect()}
    src = {r["hash"]: r for r in hist.collect()}
    for h, row in src.items():
        out = got[h]
        assert out["value"] == row["value"]
        assert out["nonce"] == str(row["nonce"])
        assert out["to_address"] == row["to_address"]
        assert out["block_timestamp"] == int(row["block_timestamp"].timestamp())
        assert out["type"] == "transaction" and out["from_address_label"] is None


HISTORY = "hash string, block_hash string, from_address string, to_address string, value decimal(38,0), block_timestamp timestamp"


def test_sender_context_counts_the_day_before(spark):
    use_job_settings(spark)
    moves = [
        ("h1", "b1", A, B, 5, "2025-06-28T10:30:00Z"),  # the first instant that counts
        ("h1", "b1", A, B, 5, "2025-06-28T10:30:00Z"),  # the same row, loaded twice
        ("h2", "b0", A, B, 900, "2025-06-28T10:29:59Z"),  # too early
        ("h3", "b2", A, C, 7, "2025-06-28T20:00:00Z"),
        ("h3", "b3", A, C, 7, "2025-06-28T20:00:12Z"),  # again in another block
        ("h4", "b4", A, C, None, "2025-06-29T09:00:00Z"),
        ("big", "b5", A, B, 100, "2025-06-29T10:29:48Z"),  # the alert's own transaction
        ("h6", "b6", A, B, 900, "2025-06-29T10:30:00Z"),  # not before the alert
        ("own", "b7", D, B, 100, "2025-06-29T10:00:00Z"),
        (None, "b8", D, None, 0, "2025-06-29T10:10:00Z"),
    ]
    history = spark.createDataFrame([(*m[:4], m[4] if m[4] is None else Decimal(m[4]), at(m[5])) for m in moves], HISTORY)
    when = at("2025-06-29T10:30:00Z")
    raised = [("big", when, A), ("big", when, A), (None, when, A), ("own", when, D), ("x", when, B), ("y", when, None)]
    found = spark.createDataFrame(
        [(*r, Decimal(100)) for r in raised], "hash string, event_time timestamp, from_address string, value decimal(38,0)"
    )
    labels = spark.createDataFrame([(A, "wallet"), (C, "mixer")], "address string, label string")
    out = alerts.sender_context(found, history, labels).collect()
    got = sorted(((r["hash"], r["from_address"], r["from_address_label"], r["to_address_label"], int(r["volume"])) for r in out), key=repr)
    big = [("big", A, "wallet", "unknown", 5), ("big", A, "wallet", "mixer", 14)]
    assert got == sorted(
        2 * big
        + [(None, A, "wallet", "unknown", 105), (None, A, "wallet", "mixer", 14)]
        + [("own", D, "unknown", "unknown", 0), ("x", B, None, None, 0), ("y", None, None, None, 0)],
        key=repr,
    )
