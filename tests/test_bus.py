import datetime as dt

from ledgerflow.__main__ import main
from ledgerflow.session import use_job_settings
from ledgerflow.sources import messages_from_bus, publish
from ledgerflow.streaming.alert_stream import read_alerts
from ledgerflow.streaming.flow_stream import read_flow_result
from ledgerflow.streaming.ingest_stream import read_accepted, read_rejected, start_ingest_stream
from ledgerflow.streaming.reports import last_published, run_bus_jobs
from tests.helpers import A, B, epoch, labels_df, message, messages_df, tx

UTC = dt.timezone.utc
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


def test_bus_records_become_messages(spark):
    when = dt.datetime(2025, 6, 29, 10, tzinfo=UTC)
    # Bus records made up for the test.
    records = spark.createDataFrame(
        [
            (None, b'{"type":"transaction"}', "tx", 0, 1, when, 0, [("item_id", b"7001"), ("other", b"x")]),
            (None, b"", "tx", 0, 2, when, 0, []),
            (None, None, "tx", 0, 3, when, 0, None),
        ],
        RECORD_SCHEMA,
    )
    out = messages_from_bus(records).orderBy("payload").collect()
    assert out[0]["item_id"] is None and out[0]["payload"] is None
    assert out[1]["item_id"] is None and out[1]["payload"] == ""
    assert out[2]["item_id"] == "7001" and out[2]["payload"] == '{"type":"transaction"}'
    assert out[2]["publish_time"] == when.replace(tzinfo=None) or out[2]["publish_time"].timestamp() == when.timestamp()


def test_publish_text_lines(spark, scratch):
    payloads = spark.createDataFrame([('{"a":1}',), ('{"b":"ü"}',)], "payload string")
    publish(payloads, scratch + "/out")
    assert sorted(r[0] for r in spark.read.text(scratch + "/out").collect()) == ['{"a":1}', '{"b":"ü"}']


T0 = "2025-06-29T10:00:00Z"


def test_bus_stream_feeds_the_ingest(spark, scratch):
    use_job_settings(spark)
    feed = [message("1", T0, tx("1", A, B, 7, epoch(T0))), message("1", T0, tx("1", A, B, 7, epoch(T0))), message("2", T0, "{")]
    # Bus records made up for the test.
    records = [(None, text.encode(), "tx", 0, i, when, 0, [("item_id", item.encode())]) for i, (item, when, text) in enumerate(feed)]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(scratch + "/bus")
    stream = messages_from_bus(spark.readStream.schema(RECORD_SCHEMA).parquet(scratch + "/bus"))
    start_ingest_stream(spark, stream, scratch + "/table", scratch + "/state").awaitTermination()
    assert [(r["item_id"], int(r["value"])) for r in read_accepted(spark, scratch + "/table").collect()] == [("1", 7)]
    assert [r["item_id"] for r in read_rejected(spark, scratch + "/table").collect()] == ["2"]


def test_live_jobs_from_the_command_line(spark, scratch):
    feed = [message(str(i), T0, tx(str(i), A, B, 10 * i, epoch(T0))) for i in range(1, 4)]
    messages_df(spark, feed).write.parquet(scratch + "/feed")
    labels_df(spark, [(A, "wallet")]).write.parquet(scratch + "/labels")
    common = ["--messages", scratch + "/feed", "--once"]
    main(["live-flow-volume", *common, "--labels", scratch + "/labels", "--output", scratch + "/flows", "--state", scratch + "/s1"])
    totals = read_flow_result(spark, scratch + "/flows").collect()
    assert len(totals) == 20 and {(r["from_address_label"], int(r["volume"])) for r in totals} == {("wallet", 60)}
    main(["live-alerts", *common, "--threshold", "15", "--output", scratch + "/alerts", "--state", scratch + "/s2"])
    assert sorted(int(r["value"]) for r in read_alerts(spark, scratch + "/alerts").collect()) == [20, 30]


def test_topics_are_the_same_after_a_restart(spark, scratch):
    labels_df(spark, [(A, "wallet")]).write.parquet(scratch + "/labels")
    # Bus records made up for the test: transfers over ten minutes, one redelivered and one broken.
    feed = []
    for i in range(12):
        when = f"2025-06-29T10:{i:02d}:00Z"
        feed.append(message(str(i % 11), when, tx(str(i % 11), A, B, 10 * (i % 11), epoch("2025-06-29T10:00:00Z"))))
    feed.append(message(None, "2025-06-29T10:12:00Z", "{"))
    records = [(None, text.encode(), "tx", 0, i, when, 0, [("item_id", item.encode())] if item else None) for i, (item, when, text) in enumerate(feed)]
    published = []
    for name, pieces in (("through", [records]), ("restarted", [records[:5], records[5:11], records[11:]])):
        output = f"{scratch}/{name}"
        for piece in pieces:
            spark.createDataFrame(piece, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(output + "/bus")
            run_bus_jobs(spark, spark.readStream.schema(RECORD_SCHEMA).parquet(output + "/bus"), scratch + "/labels", output, output + "/state", threshold=70)
        assert read_rejected(spark, output + "/ingested").count() == 1
        published.append(sorted(tuple(r) for r in last_published(spark, output).collect()))
    assert published[0] == published[1]
    topics = [topic for topic, _ in published[0]]
    assert topics.count("flow_volume") == 20 and topics.count("large_transaction_alerts") == 3
