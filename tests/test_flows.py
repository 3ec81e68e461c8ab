"""Flow-volume windows, including a worked example of three transfers in one block."""

import collections
import json
import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import flows, ingest, labels
from ledgerflow.plans.flow_jobs import flow_json
from ledgerflow.session import use_job_settings
from tests.helpers import A, B, C, labels_df, message, messages_df, tx

ROW_SCHEMA = ("publish_time timestamp, event_time timestamp, from_address_label string, "
              "to_address_label string, value decimal(38,0)")
UTC = dt.timezone.utc


def ts(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def golden_rows(spark):
    # Three transfers in block 1000000 at 2016-02-13T22:54:13Z; only the sender of the first two
    # is labelled.
    t = 1455404053
    rows = [
        (ts(t), ts(t), "binance_user_wallet", "unknown", Decimal("100000000000000000000")),
        (ts(t), ts(t), "binance_user_wallet", "unknown", Decimal("100000000000000000000")),
        (ts(t), ts(t), "unknown", "unknown", Decimal("437194980000000000")),
    ]
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_golden_tumbling_matches_published_messages(spark):
    use_job_settings(spark)
    records = flows.flow_records(flows.window_volume(golden_rows(spark), 300, 300), 300)
    got = sorted(r["payload"] for r in flow_json(records).collect())
    assert got == sorted([
        '{"timestamp":"2016-02-13T22:54:59Z","volume":200000000000000000000,'
        '"from_address_label":"binance_user_wallet","to_address_label":"unknown"}',
        '{"timestamp":"2016-02-13T22:54:59Z","volume":437194980000000000,'
        '"from_address_label":"unknown","to_address_label":"unknown"}',
    ])


def test_golden_sliding_gives_forty_rows(spark):
    use_job_settings(spark)
    out = flows.flow_records(flows.window_volume(golden_rows(spark))).collect()
    assert len(out) == 40
    stamps = sorted({r["timestamp"] for r in out})
    assert stamps[0] == "2016-02-13T22:54:14Z" and stamps[-1] == "2016-02-13T22:58:59Z"
    assert len(stamps) == 20


def test_golden_messages_from_raw_feed(spark):
    use_job_settings(spark)
    t = 1455404053
    transfers = [("1", A, B, 10**20), ("2", A, C, 10**20), ("3", B, C, 437194980000000000)]
    feed = messages_df(spark, [message(i, "2016-02-13T22:54:20Z", tx(i, s, r, v, t)) for i, s, r, v in transfers])
    dimension = labels.label_dimension(labels_df(spark, [(A, "binance_user_wallet"), (C, ""), (None, "mixer")]))
    rows = flows.countable_rows(labels.enrich_labels(ingest.ingest(feed).accepted, dimension))
    tumbling = flows.flow_records(flows.window_volume(rows, 300, 300), 300)
    assert sorted(r["payload"] for r in flow_json(tumbling).collect()) == [
        '{"timestamp":"2016-02-13T22:54:59Z","volume":200000000000000000000,'
        '"from_address_label":"binance_user_wallet","to_address_label":"unknown"}',
        '{"timestamp":"2016-02-13T22:54:59Z","volume":437194980000000000,'
        '"from_address_label":"unknown","to_address_label":"unknown"}',
    ]
    assert flow_json(flows.flow_records(flows.window_volume(rows))).count() == 40


def brute_force(rows, size, slide, lateness=None, strict=False):
    """Copy every row into each window containing it, the plain way."""
    sums = collections.defaultdict(int)
    nulls = collections.defaultdict(int)
    for publish, event, f, t, v in rows:
        sec = int(event.timestamp())
        start = sec - sec % slide
        for w in range(start - size + slide, start + 1, slide):
            if lateness is not None and publish.timestamp() >= w + size + lateness:
                continue
            key = (w, f, t)
            if v is None:
                nulls[key] += 1
                sums.setdefault(key, 0)
            else:
                sums[key] += int(v)
    out = {}
    for key, total in sums.items():
        if strict and nulls[key]:
            continue
        out[key] = total
    return out


def random_rows(seed, n=300):
    rng = random.Random(seed)
    labels_ = ["a", "b", "a__b", "c"]
    base = 1751155200
    rows = []
    for _ in range(n):
        event = base + rng.randrange(0, 4000)
        lag = rng.choice([0, 1, 5, 30, 600, 3000, 4000, 7200])
        value = None if rng.random() < 0.03 else Decimal(rng.choice([0, 1, 10**18, 10**22 + rng.randrange(10**6)]))
        rows.append((ts(event + lag), ts(event), rng.choice(labels_), rng.choice(labels_), value))
    # A row exactly on a slide boundary.
    rows.append((ts(base + 1500), ts(base + 1500), "a", "b", Decimal(7)))
    return rows


def as_map(df, slide):
    out = {}
    for r in df.collect():
        out[(r["window_start"], r["from_address_label"], r["to_address_label"])] = int(r["volume"])
    return out


def test_windows_equal_brute_force(spark):
    use_job_settings(spark)
    rows = random_rows(1)
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    for size, slide in [(300, 15), (300, 300), (900, 60)]:
        got = as_map(flows.window_volume(df.where(F.col("value").isNotNull()), size, slide), slide)
        expected = brute_force([r for r in rows if r[4] is not None], size, slide)
        assert got == expected


def test_lateness_equals_brute_force(spark):
    use_job_settings(spark)
    rows = [r for r in random_rows(2) if r[4] is not None]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    got = as_map(flows.window_volume(df, 300, 15, lateness_seconds=3600), 15)
    assert got == brute_force(rows, 300, 15, lateness=3600)


def test_strict_nulls_drop_whole_groups(spark):
    use_job_settings(spark)
    rows = random_rows(3)
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    got = as_map(flows.window_volume(df, 300, 15, drop_groups_with_nulls=True), 15)
    assert got == brute_force(rows, 300, 15, strict=True)
    loose = as_map(flows.window_volume(df.where(F.col("value").isNotNull()), 300, 15), 15)
    assert all(loose[k] == v for k, v in got.items())


def test_total_volume_is_windows_per_row_times_value(spark):
    use_job_settings(spark)
    rows = [r for r in random_rows(4) if r[4] is not None]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    total = flows.window_volume(df).agg(F.sum("volume")).first()[0]
    assert int(total) == 20 * sum(int(r[4]) for r in rows)


def test_labels_with_separator_stay_apart(spark):
    use_job_settings(spark)
    t = ts(1751155200)
    df = spark.createDataFrame(
        [(t, t, "a__b", "c", Decimal(1)), (t, t, "a", "b__c", Decimal(2))], ROW_SCHEMA
    )
    out = {(r["from_address_label"], r["to_address_label"]) for r in flows.flow_records(flows.window_volume(df, 300, 300), 300).collect()}
    assert out == {("a__b", "c"), ("a", "b__c")}


def test_first_report_equals_brute_force(spark):
    use_job_settings(spark)
    rows = [r for r in random_rows(5) if r[4] is not None]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    got = as_map(flows.first_report_volume(df), 15)
    members = collections.defaultdict(list)
    for publish, event, f, t, v in rows:
        sec = int(event.timestamp())
        start = sec - sec % 15
        for w in range(start - 285, start + 1, 15):
            if publish.timestamp() < w + 300 + 3600:
                members[(w, f, t)].append((publish.timestamp(), int(v)))
    expected = {}
    for key, items in members.items():
        first = min(p for p, _ in items)
        expected[key] = sum(v for p, v in items if p < first + 300)
    assert got == expected


def test_enriched_flows_keep_row_count(spark):
    use_job_settings(spark)
    dim = labels.label_dimension(spark.createDataFrame([("x", "hot")], "address string, label string"))
    txs = spark.createDataFrame([("x", None), ("y", "x"), (None, None)], "from_address string, to_address string")
    assert labels.enrich_labels(txs, dim).count() == 3


def test_flow_json_escapes_only_what_json_requires(spark):
    records = spark.createDataFrame(
        [("2025-06-29T10:04:59Z", Decimal(10**37 + 1), '交易所_充值', 'say "hi"\\n')],
        "timestamp string, volume decimal(38,0), from_address_label string, to_address_label string",
    )
    payload = flow_json(records).first()[0]
    assert json.loads(payload)["to_address_label"] == 'say "hi"\\n'
    assert payload == (
        '{"timestamp":"2025-06-29T10:04:59Z","volume":10000000000000000000000000000000000001,'
        '"from_address_label":"交易所_充值","to_address_label":"say \\"hi\\"\\\\n"}'
    )


def test_address_keys_split_pair_volume_exactly(spark):
    use_job_settings(spark)
    rng = random.Random(9)
    base = 1751155200
    rows = []
    for _ in range(300):
        event = base + rng.randrange(0, 1800)
        # One hot sender carries a third of the rows; a null sender address stays its own group.
        sender = "0xhot" if rng.random() < 0.34 else rng.choice(["0xa1", "0xb2", None])
        rows.append((ts(event), ts(event), sender, rng.choice("ab"), rng.choice("cd"),
                     Decimal(rng.randrange(1, 10**20))))
    schema = ("publish_time timestamp, event_time timestamp, from_address string, "
              "from_address_label string, to_address_label string, value decimal(38,0)")
    df = spark.createDataFrame(rows, schema)
    keys = ["from_address", "from_address_label", "to_address_label"]
    by_address = flows.window_volume(df, 300, 15, keys=keys)
    expected = collections.Counter()
    for _, event_ts, sender, src, dst, value in rows:
        last = int(event_ts.timestamp()) // 15
        for ix in range(last - 19, last + 1):
            expected[(ix * 15, sender, src, dst)] += int(value)
    got = {(r["window_start"], r["from_address"], r["from_address_label"], r["to_address_label"]): int(r["volume"])
           for r in by_address.collect()}
    assert got == dict(expected)
    # Summed over senders, the split equals the label-pair windows.
    rolled = as_map(by_address.groupBy("window_start", *flows.PAIR).agg(F.sum("volume").alias("volume")), 15)
    assert rolled == as_map(flows.window_volume(df, 300, 15), 15)
