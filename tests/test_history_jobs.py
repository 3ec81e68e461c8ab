"""Following funds through the history, and keeping the history up to date with the feed."""

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import history as ops
from ledgerflow.operators import label_model
from ledgerflow.operators.percentiles import grouped_percentiles
from ledgerflow.operators.trails import follow_funds
from ledgerflow.plans import alert_jobs, flow_jobs, history_jobs
from tests.conftest import tables
from tests.helpers import A, B, message, messages_df, tx

MOVES = "from_address string, to_address string, value decimal(38,0), receipt_status long, block_timestamp timestamp, transaction_index long"
START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def reachable(moves, labels, source):
    """Every trail's end, found transfer by transfer in the order of time."""
    usable = sorted({(t, i, s, r) for s, r, value, status, t, i in moves if value and r and status != 0}, key=lambda m: m[:2])
    hops, found = {}, {}
    for time, place, sender, receiver in usable:
        options = [1] if labels.get(sender) == source else []
        if sender not in labels:
            options += [n + 1 for (t, i, _, r), n in hops.items() if r == sender and (t, i) < (time, place)]
        if options:
            hops[time, place, sender, receiver] = min(options)
            first, fewest = found.get(receiver, (time, 99))
            found[receiver] = (min(first, time), min(fewest, *options))
    return {(a, labels.get(a, "unknown"), t, n) for a, (t, n) in found.items()}


@pytest.mark.parametrize("seed", range(4))
def test_funds_are_followed_in_order(spark, seed):
    pick = random.Random(seed)
    addresses = [f"0x{i}" for i in range(14)]
    labels = {"0x0": "mixer", "0x1": "mixer", "0x2": "exchange"}
    # Few instants, so many transfers come at the same time; cycles come by themselves.
    moves = [
        (pick.choice(addresses), pick.choice([*addresses, None]), pick.choice([0, 5, 5, 5]), pick.choice([None, 1, 1, 0]), START + dt.timedelta(seconds=pick.randint(0, 9)), pick.randint(0, 2))
        for _ in range(60)
    ]
    history = spark.createDataFrame([(s, r, Decimal(v), status, t, i) for s, r, v, status, t, i in moves + moves[:9]], MOVES)
    got = follow_funds(history, spark.createDataFrame(list(labels.items()), "address string, label string"), "mixer").collect()
    assert len(got) == len({r.address for r in got})
    assert {(r.address, r.label, r.first_reached.astimezone(dt.timezone.utc), r.hops) for r in got} == reachable(moves, labels, "mixer")


def test_history_takes_each_transaction_once(spark, scratch):
    when = "2025-06-29T10:00:00Z"
    block = int(dt.datetime(2025, 6, 29, 10, tzinfo=dt.timezone.utc).timestamp())
    known = tx("1", A, B, 5, block)
    row = {**{n: known.get(n) for n in ops.HISTORY_SCHEMA.names}, "value": None, "block_timestamp": dt.datetime.fromtimestamp(block, dt.timezone.utc)}
    spark.createDataFrame([row, row], ops.HISTORY_SCHEMA).write.parquet(scratch + "/export")
    feed = [
        message("1", when, known),  # stays as the history has it
        message("2", "2025-06-29T10:00:09Z", tx("2", A, B, 7, block)),
        message("3", "2025-06-29T10:00:05Z", tx("2", A, B, 8, block)),  # published first
        message("4", when, tx("2", A, B, 9, block - 39600, block_hash="0xe")),  # in another block and on another date
        message("5", when, tx("5", A, B, 9, block, gas=None)),
        message("6", when, tx("6", A, B, 9, block, nonce="1.5")),
        message("7", when, json.dumps(tx("7", A, B, 9, block))[:-1]),
    ]
    messages_df(spark, feed).write.parquet(scratch + "/feed")
    history_jobs.load_history(spark, scratch + "/export", scratch + "/out/history")
    expected = {("0x" + "1".rjust(64, "0"), None), ("0x" + "2".rjust(64, "0"), 8), ("0x" + "2".rjust(64, "0"), 9)}
    for _ in range(2):
        paths = history_jobs.run_history_update(spark, scratch + "/feed", scratch + "/out")
        rows = history_jobs.history_table(spark, paths["history"]).read().collect()
        assert len(rows) == 3 and {(r.hash, r.value and int(r.value)) for r in rows} == expected
        assert spark.read.parquet(paths["set_aside"]).count() == 2


def test_percentiles_of_many_groups(spark):
    pick = random.Random(1)
    groups = {g: [pick.choice([0, -(10**20), pick.randint(-50, 50), pick.randint(0, 10**37)]) for _ in range(n)] for g, n in enumerate([1, 2, 3, 10, 200])}
    rows = spark.createDataFrame([(g, Decimal(v)) for g, values in groups.items() for v in values], "g long, v decimal(38,0)")
    for percentile, per_unit in (("99.99", 9999), ("50", 5000), ("100", 10000), ("12.34", 1234)):
        expected = {}
        for g, values in groups.items():
            values = sorted(values)
            low, share = divmod((len(values) - 1) * per_unit, 10000)
            scaled = 10000 * values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * share
            expected[g] = abs(scaled) // 10000 * (1 if scaled >= 0 else -1)
        assert {r.g: int(r.percentile_value) for r in grouped_percentiles(rows, ["g"], "v", percentile).collect()} == expected


def test_flow_alerts_match_plain_python(spark):
    where = tables("sf0.01")
    past = {}
    for row in flow_jobs.history_flow_volume(spark, where).collect():
        past.setdefault((row.from_address_label, row.to_address_label), []).append((row.timestamp[:10], int(row.volume)))
    expected = set()
    thresholds = {}
    for row in flow_jobs.flow_volume(spark, where).collect():
        pair, day = (row.from_address_label, row.to_address_label), row.timestamp[:10]
        if (pair, day) not in thresholds:
            first = str(dt.date.fromisoformat(day) - dt.timedelta(days=6))
            values = sorted(v for date, v in past.get(pair, []) if first <= date < day)
            thresholds[pair, day] = None
            if values:
                low, share = divmod((len(values) - 1) * 9999, 10000)
                thresholds[pair, day] = values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * share // 10000
        limit = thresholds[pair, day]
        if limit is not None and row.volume > limit:
            expected.add((row.timestamp, *pair, int(row.volume), limit))
    got = {(r.timestamp, r.from_address_label, r.to_address_label, int(r.volume), int(r.percentile_value)) for r in alert_jobs.flow_volume_alerts(spark, where).collect()}
    assert got == expected and got


def test_updated_history_keeps_all_of_the_old(spark):
    where = tables("sf0.01")
    old = spark.read.parquet(os.path.join(where, "chain_transactions.parquet"))
    new = history_jobs.history_update(spark, where)
    assert new.columns == ops.HISTORY_SCHEMA.names and new.count() == new.select(*ops.KEYS).distinct().count() > old.select(*ops.KEYS).distinct().count()
    assert old.select(*new.columns).distinct().exceptAll(new).isEmpty()
    assert new.where(F.col("block_timestamp").isNull()).isEmpty()


def test_labels_are_learned_from_behaviour(spark, scratch):
    pick = random.Random(2)
    # Made-up wallets: exchanges pay out large sums, bots call contracts with nothing.
    label_of = {f"0x{i:03x}": ("exchange", "bot")[i % 2] for i in range(256)}
    rows = []
    for address, label in label_of.items():
        for _ in range(6):
            value = pick.randint(10**20, 10**22) if label == "exchange" else 0
            rows.append((address, "0xsink", Decimal(value), "0x" if label == "exchange" else "0xa9059cbb", 21000, 21000, 1, START))
    history = spark.createDataFrame(rows, "from_address string, to_address string, value decimal(38,0), input string, gas long, receipt_gas_used long, receipt_status long, block_timestamp timestamp")
    found = []
    # Wrong labels of the check addresses must not change anything that is learned.
    for name, wrong in (("a", False), ("b", True)):
        known = [(a, "wrong" if wrong and a[-1] in "012" else label) for a, label in label_of.items() if a[-1] != "f"]
        paths = history_jobs.run_label_suggestions(spark, history, spark.createDataFrame(known, "address string, label string"), f"{scratch}/{name}")
        found.append({r.address: (r.suggested_label, round(r.confidence, 9)) for r in spark.read.parquet(paths["suggestions"]).collect()})
    assert found[0] == found[1] and set(found[0]) == {a for a in label_of if a[-1] in "012f"} | {"0xsink"}
    assert all(found[0][a][0] == label for a, label in label_of.items() if a in found[0])
    evaluation = spark.read.parquet(f"{scratch}/a/evaluation").collect()
    assert {(r.known_label, r.addresses, r.right_share) for r in evaluation} == {("exchange", 32, 1.0), ("bot", 16, 1.0)}
    with pytest.raises(ValueError, match="no labelled address"):
        history_jobs.run_label_suggestions(spark, history, spark.createDataFrame([("0xff0", "x")], "address string, label string"), scratch)


def test_rare_labels_are_learned_as_one_class(spark, monkeypatch):
    models = []

    class Forest(label_model.RandomForestClassifier):
        def _fit(self, dataset):
            models.append(super()._fit(dataset))
            return models[-1]

    monkeypatch.setattr(label_model, "RandomForestClassifier", Forest)
    # Made-up wallets of three kinds; each one of the last kind has a label of its own, but for two.
    label_of = {f"{kind}-{i:03}": ("mixer", "bridge", f"contract-{max(1, i):03}")[kind] for kind in range(3) for i in range(300)}
    traits = spark.createDataFrame([(a, float(a[0])) for a in [*label_of, "0-new", "1-new", "2-new"]], "address string, trait double")
    known = spark.createDataFrame(list(label_of.items()), "address string, label string")
    found = label_model.suggest_labels(traits, known, F.lit(True), F.col("known_label").isNull()).collect()
    suggested = {r.address: (r.suggested_label, r.confidence) for r in found}
    assert models[0].numClasses == label_model.COMMONEST + 1
    assert {a: label for a, (label, _) in suggested.items()} == {"0-new": "mixer", "1-new": "bridge", "2-new": "contract-001"}
    assert suggested["0-new"][1] > 0.99 and suggested["2-new"][1] < 0.05


def test_suggestions_are_no_worse_than_the_commonest_label(spark):
    rows = history_jobs.suggest_labels(spark, tables("sf0.1")).where("known_label IS NOT NULL").collect()
    known = [r.known_label for r in rows]
    assert len(rows) >= 100 and all(0 <= r.confidence <= 1 for r in rows)
    assert sum(r.known_label == r.suggested_label for r in rows) / len(rows) >= known.count(max(set(known), key=known.count)) / len(rows) - 0.05
