import json
from decimal import Decimal

import pytest

from ledgerflow.operators import ingest
from ledgerflow.session import use_job_settings
from tests.helpers import A, B, epoch, messages_df, message, tx

T0 = "2025-06-29T10:00:00Z"


@pytest.fixture()
def judged(spark):
    use_job_settings(spark)
    t = epoch(T0)
    rows = [
        # Accepted, with quirks the parser must tolerate.
        message("1", T0, {**tx("1", A, B, 5, t), "unknown_key": {"x": 1}, "gas": "5", "nonce": 21}),
        message("2", T0, {**tx("2", A, B, "123456789012345678901234567890123456789"[:38], t)}),
        message("3", T0, {**tx("3", A, B, 7, t), "timestamp": t + 60}),
        message("4", T0, {**tx("4", A, B, 8, t), "timestamp": None}),
        message("5", T0, {**tx("5", A, B, 9, t), "timestamp": t + 30.9}),
        message("6", "2025-06-29T22:00:00Z", tx("6", A, B, 1, t)),
        message("20", T0, {**tx("20", A, None, 0, t), "from_address_label": "kept"}),
        message("21", T0, "{\n  \"type\": \"transaction\",\n  \"value\": 3,\n  \"block_timestamp\": %d\n}" % t),
        # Rejected, in the order the checks run.
        message("7", T0, '{"type":"transaction","value":1'),
        message("8", T0, ""),
        message("9", T0, "null"),
        message("10", T0, "[" + '{"value":1}' + "]"),
        message("11", T0, tx("11", A, B, 10**38, t)),
        message("12", T0, tx("12", A, B, 0.7, t)),
        message("13", T0, {**tx("13", A, B, 1, t), "timestamp": "2025-06-29 12:00:00"}),
        message("14", T0, {k: v for k, v in tx("14", A, B, 1, t).items() if k != "block_timestamp"}),
        message("15", "2025-06-29T22:00:01Z", tx("15", A, B, 1, t)),
        message("16", T0, {**tx("16", A, B, 1, t), "gas": 2**63}),
    ]
    return ingest.parse_messages(messages_df(spark, rows))


def test_accepted_fields(judged):
    got = {r["item_id"]: r for r in ingest.accepted_rows(judged).collect()}
    assert set(got) == {"1", "2", "3", "4", "5", "6", "20", "21"}
    assert got["1"]["gas"] == 5 and got["1"]["nonce"] == "21"
    assert got["2"]["value"] == Decimal("12345678901234567890123456789012345678")
    t = epoch(T0)
    assert int(got["3"]["event_time"].timestamp()) == t + 60
    assert int(got["4"]["event_time"].timestamp()) == t
    assert int(got["5"]["event_time"].timestamp()) == t + 30
    assert got["6"]["event_time"] is not None
    assert got["20"]["to_address"] is None and got["20"]["from_address_label"] == "kept"
    assert got["21"]["value"] == 3


def test_reject_reasons(judged):
    got = {r["item_id"]: r["reason"] for r in ingest.rejected_rows(judged).collect()}
    assert got["7"] == ingest.REASON_NOT_OBJECT
    assert got["8"] == ingest.REASON_NOT_OBJECT
    assert got["9"] == ingest.REASON_NOT_OBJECT
    assert got["10"] == ingest.REASON_NOT_OBJECT
    assert got["11"] == ingest.REASON_NOT_INTEGER + "value"
    assert got["12"] == ingest.REASON_NOT_INTEGER + "value"
    assert got["13"] == ingest.REASON_NO_EVENT_TIME
    assert got["14"] == ingest.REASON_NO_EVENT_TIME
    assert got["15"] == ingest.REASON_TOO_OLD
    assert got["16"] == ingest.REASON_NOT_INTEGER + "gas"
    assert len(got) == 10


def test_rejects_keep_message_as_read(spark, judged):
    rejects = ingest.rejected_rows(judged)
    assert rejects.columns == ["item_id", "publish_time", "payload", "reason"]
    empty = [r for r in rejects.collect() if r["item_id"] == "8"][0]
    assert empty["payload"] == ""


def test_dedup_rules(spark):
    use_job_settings(spark)
    t = epoch(T0)
    same = tx("1", A, B, 5, t)
    rows = [
        message("1", "2025-06-29T10:00:05Z", same),
        message("1", "2025-06-29T10:00:01Z", same),
        message("1", "2025-06-29T10:09:00Z", same),
        message("2", T0, tx("9", A, B, 5, t)),
        message("3", T0, tx("9", A, B, 5, t)),
        message(None, T0, tx("7", A, B, 5, t)),
        message(None, T0, tx("7", A, B, 5, t)),
        # Same id and publish time: the smaller payload wins.
        message("4", T0, '{"b":1}'),
        message("4", T0, '{"a":1}'),
    ]
    out = ingest.dedup_messages(messages_df(spark, rows)).collect()
    ids = sorted((r["item_id"] or "") for r in out)
    assert ids == ["", "", "1", "2", "3", "4"]
    first = [r for r in out if r["item_id"] == "1"][0]
    assert first["publish_time"].second == 1
    assert [r for r in out if r["item_id"] == "4"][0]["payload"] == '{"a":1}'


def test_accepted_plus_rejected_equals_deduplicated(spark, judged):
    total = judged.count()
    assert ingest.accepted_rows(judged).count() + ingest.rejected_rows(judged).count() == total


def test_hot_id_is_combined_before_the_shuffle(spark):
    use_job_settings(spark)
    t = epoch(T0)
    rows = [message("hot", f"2025-06-29T10:{i // 60:02d}:{i % 60:02d}Z", tx("1", A, B, 5, t)) for i in range(300)]
    rows += [message(str(i), T0, tx(str(i), A, B, 5, t)) for i in range(600)]
    feed = messages_df(spark, rows).repartition(6)
    out = ingest.dedup_messages(feed)
    kept = [r for r in out.collect() if r["item_id"] == "hot"]
    assert len(kept) == 1 and kept[0]["publish_time"].minute == 0 and kept[0]["publish_time"].second == 0
    assert out.count() == 601
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_dedup_paths_agree_and_single_copies_skip_the_shuffle(spark):
    use_job_settings(spark)
    t = epoch(T0)
    rows = [message(str(i % 40), f"2025-06-29T10:00:{i % 60:02d}Z", tx(str(i), A, B, i, t)) for i in range(120)]
    rows += [message(f"u{i}", T0, tx(f"u{i}", A, B, i, t)) for i in range(200)]
    rows += [message(None, T0, "{}"), message(None, T0, "{}")]
    feed = messages_df(spark, rows)
    fast = ingest.dedup_messages(feed)
    general = ingest.dedup_messages(feed, repeated_ids_limit_bytes=0)
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, general.collect()), key=repr)
    assert fast.count() == 40 + 200 + 2
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan


def test_payload_must_be_one_object_alone(spark):
    good = json.dumps(tx("1", A, B, 5, 1751000000))
    bad = [good + " junk", good + good, good + "}", good + "]", good + "],[" + good, good + "},{" + good, good + "," + good, f"[{good}]", good + ', "x": 1']
    feed = messages_df(spark, [message(str(i), "2025-06-27T05:00:00Z", p) for i, p in enumerate([good, f" {good}\n", *bad])])
    result = ingest.ingest(feed)
    assert sorted(r.item_id for r in result.accepted.collect()) == ["0", "1"]
    assert result.rejects.count() == len(bad)


def test_fractions_are_cut_and_nothing_is_trimmed(spark):
    payloads = [
        tx("1", A, B, 5, 1751000000, timestamp="1751000000.9999999"),
        tx("2", A, B, "5\n", 1751000000),
        tx("3", A, B, 5, 1751000000, timestamp=" 1751000000 "),
    ]
    result = ingest.ingest(messages_df(spark, [message(str(i), "2025-06-27T05:00:00Z", p) for i, p in enumerate(payloads)]))
    assert [(r.item_id, int(r.event_time.timestamp())) for r in result.accepted.collect()] == [("0", 1751000000)]
    assert result.rejects.count() == 2
