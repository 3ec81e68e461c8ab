"""Balances, owners, split transfers and missing feed messages on small made-up transactions."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import alerts, balances, ingest, owners
from ledgerflow.operators import history as ops
from ledgerflow.plans import alert_jobs, history_jobs
from tests.conftest import tables
from tests.helpers import A, B, C, tx

UTC = dt.timezone.utc
START = dt.datetime(2025, 6, 1, tzinfo=UTC)


def history_df(spark, records):
    rows = [{**{n: r.get(n) for n in ops.HISTORY_SCHEMA.names}, "value": None if r["value"] is None else Decimal(r["value"])} for r in records]
    return spark.createDataFrame([{**r, "block_timestamp": dt.datetime.fromtimestamp(r["block_timestamp"], UTC)} for r in rows], ops.HISTORY_SCHEMA)


def test_balances_follow_the_last_block_of_each_transaction(spark):
    day = int(START.timestamp())
    rows = [
        tx("1", A, B, 50, day, block_number=1),
        tx("1", A, B, 70, day, block_number=2, block_hash="0x2"),
        tx("1", A, C, 90, day, block_number=2, block_hash="0x3"),
        tx("2", B, A, 10, day + 86400, receipt_status=0),
        tx("3", B, None, 5, day + 86400, receipt_contract_address=C, receipt_gas_used=None),
        tx("4", B, B, None, day + 2 * 86400),
    ]
    got = balances.daily_balances(history_df(spark, rows + rows[:4])).collect()
    fee = 21000
    assert {(r.address, r.block_date.day, *(int(r[c]) for c in ("received", "sent", "fees", "balance_change"))) for r in got} == {
        (A, 1, 0, 70, fee, -70 - fee), (A, 2, 0, 0, 0, -70 - fee),
        (B, 1, 70, 0, 0, 70), (B, 2, 0, 5, fee, 65 - fee), (B, 3, 0, 0, fee, 65 - 2 * fee), (C, 2, 5, 0, 0, 5),
    }
    assert len(got) == 6


@pytest.mark.parametrize("seed", range(2))
def test_owners_are_the_connected_wallets(spark, seed):
    pick = random.Random(seed)
    names = [f"0x{i:03}" for i in range(60)]
    pick.shuffle(names)
    # A long chain of wallets, random pairs, and one address that many wallets pay into.
    paid = [(w, f"d{i}") for i in range(30) for w in names[i : i + 2]] + [(pick.choice(names[31:]), f"e{pick.randint(0, 20)}") for _ in range(25)]
    paid += [(w, "shared") for w in names[20:50]] + [("0xlabelled", "d3"), ("0xlabelled", "d20")]
    labels = [(d, "deposit") for d in {d for _, d in paid}] + [("0xlabelled", "dex")]
    rows = [(w, d, Decimal(1), None) for w, d in paid] + [(names[0], "e1", Decimal(0), 1), (names[0], "e2", Decimal(5), 0)]
    history = spark.createDataFrame(rows + rows[:5], "from_address string, to_address string, value decimal(38,0), receipt_status long")
    got = owners.wallet_owners(history, spark.createDataFrame(labels, "address string, label string"), "deposit", 10).collect()

    groups = {w: {w} for w, _ in paid if w != "0xlabelled"}
    for d in {d for _, d in paid} - {"shared"}:
        whole = set().union(*(groups[w] for w, other in paid if other == d and w in groups))
        groups |= dict.fromkeys(whole, whole)
    assert sorted(map(tuple, got)) == sorted((w, min(g), len(g)) for w, g in groups.items())


def test_split_transfers_rise_above_the_threshold_together(spark):
    pick = random.Random(5)
    hour = 3600
    moves = [(pick.choice([A, A, B]), pick.choice([f"h{i}", None]), pick.randint(0, 40), pick.randint(0, 500) * hour) for i in range(200)]
    moves += [(C, "x", 60, 0), (C, "y", 50, 24 * hour), (C, "z", 50, 48 * hour - 1), (C, "z", 45, 48 * hour - 1), (C, "big", 101, 0), (None, "n", 100, 0)]
    rows = [(s, h, Decimal(v), START + dt.timedelta(seconds=t), START + dt.timedelta(seconds=t)) for s, h, v, t in moves]
    rows.append((C, "early", Decimal(99), START + dt.timedelta(hours=1), START))
    rows.append((C, "empty", None, START, START))
    accepted = spark.createDataFrame(rows, "from_address string, hash string, value decimal(38,0), event_time timestamp, publish_time timestamp")
    got = alerts.split_transfers(accepted, F.lit(99).cast("decimal(38,0)")).collect()

    once, expected = {}, set()
    for i, (s, h, v, t) in enumerate(moves):
        if s and v <= 99:
            key = (s, h or i)
            once[key] = min(once.get(key, (t, -v)), (t, -v))
    for sender in (A, B, C):
        own = [(t, -v) for (s, _), (t, v) in once.items() if s == sender]
        for t in {t for t, _ in own}:
            now = [v for at, v in own if t - 24 * hour < at <= t]
            if sum(now) > 99 >= sum(v for at, v in own if t - 24 * hour <= at < t):
                expected.add((sender, t, sum(now), len(now)))
    assert (C, 48 * hour - 1, 100, 2) in expected and len(expected) > 5
    assert sorted((r.from_address, int((r.event_time.astimezone(UTC) - START).total_seconds()), int(r.volume), r.transactions) for r in got) == sorted(expected)


def test_backfilled_messages_complete_the_feed(spark, scratch):
    folder = tables("sf0.001")
    dates = history_jobs.BACKFILL_DATES
    path = history_jobs.run_feed_backfill(spark, f"{folder}/tx_messages.parquet", f"{folder}/chain_transactions.parquet", scratch, *dates)
    missing, feed = spark.read.parquet(path), spark.read.parquet(f"{folder}/tx_messages.parquet")
    history = spark.read.parquet(f"{folder}/chain_transactions.parquet")
    assert missing.count() > 0
    both = ingest.ingest(feed.select("item_id", "publish_time", "payload").unionByName(missing)).accepted
    assert both.join(missing, "item_id", "left_semi").count() == missing.count() == missing.select("item_id").distinct().count()
    assert history_jobs.missing_messages(history, both, *dates).isEmpty()
    row = missing.first()
    assert json.loads(row.payload)["hash"] == row.item_id


def test_stored_flows_follow_a_change_of_labels(spark, scratch):
    second = int(START.timestamp())
    history = history_df(spark, [tx("1", A, B, 5, second), tx("2", C, B, 0, second), tx("3", A, C, 7, second + 86400), tx("4", B, B, None, second)])

    def labels(**named):
        return spark.createDataFrame([({"a": A, "b": B, "c": C}[k], v) for k, v in named.items()], "address string, label string")

    def stored():
        return sorted(map(tuple, history_jobs.flow_history_table(spark, scratch).read().collect()))

    def changed(dimension):
        return history_jobs.relabel_flow_history(history, dimension, scratch).collect()

    assert len(changed(labels(a="x", b="y"))) == 60 == len(stored())
    assert changed(labels(b="y", a="x")) == []
    # Nothing moved from x on the first day any more, and what z moved is 0, which isn't the same as no row.
    found = changed(labels(a="z", b="y"))
    assert {(r.from_address_label, r.old_volume, r.new_volume) for r in found} == {("x", 5, None), ("z", None, 5), ("x", 7, None), ("z", None, 7)}
    after = stored()
    assert len(found) == 80 and len(after) == 60 and {r[2] for r in after} == {"z", "unknown"}
    assert changed(labels(a="z", b="y")) == [] and stored() == after


def test_backtest_agrees_with_the_alerts_of_history(spark):
    folder = tables("sf0.001")
    tried = alert_jobs.alert_backtest(spark, folder).where("percentile = 99.99 AND percentile_period_days = 7")
    assert tried.agg(F.sum("alerts")).first()[0] == alert_jobs.historical_large_transactions(spark, folder).count()
