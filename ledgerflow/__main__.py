"""Command line for the batch and live jobs, for use with spark-submit.

Example::

    spark-submit -m ledgerflow flow-volume --messages s3://feed/ --labels s3://labels/ --output s3://out/
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession

from ledgerflow.plans import alert_jobs, flow_jobs, history_jobs, ingest_jobs, threshold_jobs
from ledgerflow.session import use_job_settings
from ledgerflow.sources import messages_from_bus
from ledgerflow.sources.bus import BUS_FORMAT, bus_options
from ledgerflow.streaming.alert_stream import start_alert_stream
from ledgerflow.streaming.flow_stream import start_flow_stream
from ledgerflow.streaming.ingest_stream import start_ingest_stream


def _add_live_options(p: argparse.ArgumentParser) -> None:
    feed = p.add_mutually_exclusive_group(required=True)
    feed.add_argument("--messages", help="folder that the feed's files arrive in")
    feed.add_argument("--topic", help="bus topic of the feed; needs --servers and Spark's Kafka package")
    p.add_argument("--servers", help="bus servers, as host:port,...")
    p.add_argument("--output", required=True, help="folder for tables, and for messages without --output-topic")
    p.add_argument("--output-topic", help="bus topic to publish the job's messages to; needs --servers")
    p.add_argument("--state", required=True, help="shared folder for the streams' checkpoints")
    p.add_argument("--every", default="1 minute", help="time between micro-batches")
    p.add_argument("--once", action="store_true", help="stop when all messages so far are processed")


def run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the feed and run the flow or alert job on it, until stopped."""
    use_job_settings(spark)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    feed = args.messages
    if feed is None:
        options = bus_options(args.servers) | {"subscribe": args.topic, "includeHeaders": "true", "startingOffsets": "earliest"}
        feed = messages_from_bus(spark.readStream.format(BUS_FORMAT).options(**options).load())
    table = os.path.join(args.output, "ingested")
    ingest = start_ingest_stream(spark, feed, table, args.state, args.format, trigger=trigger)
    if args.once:
        ingest.awaitTermination()
    common = {"fmt": args.format, "trigger": trigger}
    if args.output_topic:
        common |= {"sink_format": BUS_FORMAT, "sink_options": bus_options(args.servers) | {"topic": args.output_topic}}
    if args.job == "live-flow-volume":
        job = start_flow_stream(spark, table, args.labels, args.output, args.state, **common)
    else:
        job = start_alert_stream(spark, table, args.history, args.output, args.state, threshold=args.threshold, **common)
    if args.once:
        job.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("--format", default="parquet", help="input format of every table")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="typed transactions and rejects")
    p.add_argument("--messages", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("flow-volume", help="windowed label-pair volume")
    p.add_argument("--messages", required=True)
    p.add_argument("--labels", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--size-seconds", type=int, default=300)
    p.add_argument("--slide-seconds", type=int, default=15)
    p.add_argument("--by-address", action="store_true", help="also write volume per sender address")

    p = sub.add_parser("alerts", help="large-transaction alerts")
    p.add_argument("--messages", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--as-of", default=None, help="ISO instant; default now")
    p.add_argument("--percentile", default="99.99")
    p.add_argument("--days", type=int, default=7)
    p.add_argument("--threshold", default=None, help="amount to judge by instead of the percentile")

    p = sub.add_parser("refresh-thresholds", help="append missing 12-hour thresholds")
    p.add_argument("--history", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--until", default=None, help="ISO instant; default now")

    p = sub.add_parser("export", help="warehouse rows as feed messages")
    p.add_argument("--history", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("load-history", help="start a history table from a warehouse export")
    p.add_argument("--history", required=True)
    p.add_argument("--output", required=True, help="folder that gets the table in history")

    p = sub.add_parser("update-history", help="add the feed's accepted transactions to the history table")
    p.add_argument("--messages", required=True)
    p.add_argument("--output", required=True, help="folder with the table in history")

    p = sub.add_parser("backfill-feed", help="messages for transactions that the feed never delivered")
    p.add_argument("--messages", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--first", required=True, type=dt.date.fromisoformat, help="first UTC block date")
    p.add_argument("--last", required=True, type=dt.date.fromisoformat, help="last UTC block date, included")

    p = sub.add_parser("live-flow-volume", help="running label-pair volume of a live feed")
    _add_live_options(p)
    p.add_argument("--labels", required=True)

    p = sub.add_parser("live-alerts", help="large-transaction alerts of a live feed")
    _add_live_options(p)
    p.add_argument("--history", help="not needed with --threshold")
    p.add_argument("--threshold", default=None, help="amount to judge by instead of the percentile")

    args = parser.parse_args(argv)
    if args.job.startswith("live-") and (args.topic or args.output_topic) and not args.servers:
        parser.error("--topic and --output-topic need --servers")
    if args.job == "live-alerts" and not (args.history or args.threshold):
        parser.error("live-alerts needs --history or --threshold")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    now = dt.datetime.now(dt.timezone.utc)
    if args.job == "ingest":
        ingest_jobs.run_ingest_job(spark, args.messages, args.output, args.format)
    elif args.job == "flow-volume":
        flow_jobs.run_flow_volume_job(
            spark, args.messages, args.labels, args.output, args.size_seconds, args.slide_seconds, args.format,
            by_address=args.by_address,
        )
    elif args.job == "alerts":
        alert_jobs.run_alert_job(
            spark, args.messages, args.history, args.output, args.as_of or now, args.percentile, args.days,
            fmt=args.format, threshold=args.threshold,
        )
    elif args.job.startswith("live-"):
        run_live(spark, args)
    elif args.job == "refresh-thresholds":
        threshold_jobs.run_threshold_refresh_job(spark, args.history, args.table, args.until or now, fmt=args.format)
    elif args.job == "load-history":
        history_jobs.load_history(use_job_settings(spark), args.history, os.path.join(args.output, "history"), args.format)
    elif args.job == "update-history":
        history_jobs.run_history_update(spark, args.messages, args.output, args.format)
    elif args.job == "backfill-feed":
        history_jobs.run_feed_backfill(spark, args.messages, args.history, args.output, args.first, args.last, args.format)
    elif args.job == "export":
        alert_jobs.run_export_job(spark, args.history, args.output, args.format)


if __name__ == "__main__":
    main()
