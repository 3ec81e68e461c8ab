"""Streaming flow volume: running totals, final totals and one-shot first reports.

All three read the judged messages as a stream, look labels up in the label dimension (built once
at start, see :func:`stream_dimension`) and count each row by the same rules as the batch job:

* a row counts in a window only if published before the window's end plus the lateness, a rule
  applied per row, so results do not depend on how the feed is cut into micro-batches;
* rows whose event time is too far ahead of their publish time are not counted.

Running totals use Spark's windowed aggregation in update mode. The event-time watermark delay
is lateness + future tolerance + window size, which by the per-row rule can never drop a row
that still counts, and lets Spark drop a window's state once no row can reach it. Each micro-batch
is merged into a result table by day.

Final totals and first reports are emitted once per window and pair, on the feed's publish clock:
the latest publish time of any message so far, accepted or not. What open windows have collected is
kept as partial sums in files, one small table that each micro-batch replaces. A window takes every
message that arrives before the clock closes it, in whatever order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.columns import floor_div, iso_second
from ledgerflow.operators import flows
from ledgerflow.operators import labels as label_ops
from ledgerflow.operators.audit import write_audit
from ledgerflow.plans.flow_jobs import FLOW_AUDIT_PREFIX, flow_json
from ledgerflow.schemas import AMOUNT, FLOW_SCHEMA
from ledgerflow.session import materialize
from ledgerflow.sources import publish, read_labels, read_published, topic_dir
from ledgerflow.sources.day_table import DayTable, delete_folder, read_state, write_state
from ledgerflow.streaming.ingest_stream import accepted_only, stream_judged

PAIR = flows.PAIR
MICROS = flows.MICROS
KEYS = ["timestamp", *PAIR]
TOPIC = "flow_volume"


def _windowed_rows(
    rows: DataFrame, size_seconds: int, slide_seconds: int, lateness_seconds: int
) -> DataFrame:
    """Each countable row once per window it counts in: ``window_ix``, pair, value, publish."""
    per_row = size_seconds // slide_seconds
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a whole multiple of the slide")
    slice_ix = floor_div(F.unix_seconds("event_time"), slide_seconds)
    cutoff = F.unix_micros("publish_time") - F.lit((size_seconds + lateness_seconds) * MICROS)
    first_ix = F.greatest(slice_ix - F.lit(per_row - 1), floor_div(cutoff, slide_seconds * MICROS) + 1)
    bounded = rows.select(
        first_ix.alias("first_ix"), slice_ix.alias("slice_ix"), "publish_time", *PAIR, "value"
    ).where(F.col("first_ix") <= F.col("slice_ix"))
    return bounded.select(
        F.explode(F.sequence("first_ix", "slice_ix")).alias("window_ix"), "publish_time", *PAIR, "value"
    )


def stream_dimension(spark: SparkSession, labels_path: str, fmt: str = "parquet", refresh: bool = False) -> DataFrame:
    """The label dimension for a stream-static join.

    By default it is built once when the query starts: written to the shared checkpoint folder
    (so a conflicting label stops the job before any batch runs) and marked for broadcast when
    its measured size allows. With ``refresh`` it is re-read in every micro-batch instead, so
    label changes apply from the next batch.
    """
    dimension = label_ops.label_dimension(read_labels(spark, labels_path, fmt))
    if refresh:
        return dimension
    return label_ops.sized_dimension(materialize(dimension))


def _countable(judged: DataFrame, dimension: DataFrame) -> DataFrame:
    """The accepted rows that flows count, with labels."""
    rows = accepted_only(judged).select("publish_time", "event_time", "from_address", "to_address", "value")
    return flows.countable_rows(label_ops.enrich_labels(rows, dimension))


def _records(df: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    return df.select(
        iso_second(F.col("window_ix") * F.lit(slide_seconds) + F.lit(size_seconds - 1)).alias("timestamp"),
        F.col("volume").cast(AMOUNT).alias("volume"),
        *PAIR,
    )


def start_flow_stream(
    spark: SparkSession,
    table_dir: str,
    labels_path: str,
    output_dir: str,
    checkpoint_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    sink_format: str = "text",
    sink_options: dict | None = None,
    refresh_labels: bool = False,
) -> StreamingQuery:
    """Running label-pair totals per window, merged into a result table by day.

    Each micro-batch publishes the totals it changed as JSON messages (files under ``messages``, or
    a bus with ``sink_format``), writes their audit lines and count, and puts them in place of the
    old totals in ``result``. Only the days it touches are rewritten, and all in one step. A replayed
    micro-batch overwrites its own messages and changes nothing in the result. A bus gets its
    messages again (at least once).
    """
    dimension = stream_dimension(spark, labels_path, fmt, refresh_labels)
    rows = _countable(stream_judged(spark, table_dir, max_files_per_trigger), dimension)
    result = _result_table(spark, output_dir)
    delay = lateness_seconds + flows.DEFAULT_FUTURE_TOLERANCE_SECONDS + size_seconds
    windowed = _windowed_rows(rows, size_seconds, slide_seconds, lateness_seconds).withColumn(
        "window_end", F.timestamp_seconds(F.col("window_ix") * F.lit(slide_seconds) + F.lit(size_seconds))
    )
    totals = (
        windowed.withWatermark("window_end", f"{delay} seconds")
        .groupBy("window_end", "window_ix", *PAIR)
        .agg(F.sum("value").alias("volume"))
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        records = _records(batch, size_seconds, slide_seconds).persist()
        try:
            payloads = flow_json(records)
            publish(payloads, topic_dir(output_dir, TOPIC, batch_id), sink_format, sink_options)
            write_audit(payloads, TOPIC, FLOW_AUDIT_PREFIX, output_dir, batch_id)
            result.merge(records, KEYS, batch_id)
        finally:
            records.unpersist()

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "flows"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _result_table(spark: SparkSession, output_dir: str) -> DayTable:
    return DayTable(spark, os.path.join(output_dir, "result"), FLOW_SCHEMA, F.substring("timestamp", 1, 10))


def read_flow_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every update the live job published to files, with the micro-batch that published it."""
    messages = read_published(spark, output_dir).where(F.col("topic") == TOPIC)
    return messages.select(F.from_json("payload", FLOW_SCHEMA).alias("row"), "batch_id").select("row.*", "batch_id")


def read_flow_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result table: per window and label pair, the total so far."""
    return _result_table(spark, output_dir).read()


def _start_once_per_group(
    spark: SparkSession,
    name: str,
    collect: Callable[[DataFrame, DataFrame | None, int], DataFrame],
    report: Callable[[DataFrame], DataFrame],
    needed_until_us: Column,
    table_dir: str,
    labels_path: str,
    output_dir: str,
    checkpoint_dir: str,
    size_seconds: int,
    slide_seconds: int,
    fmt: str,
    max_files_per_trigger: int | None,
    trigger: dict | None,
    refresh_labels: bool,
) -> StreamingQuery:
    """Emit each window and pair once to ``output_dir/name``.

    ``collect`` adds a micro-batch's rows to the partial sums kept so far, given the clock before it;
    sums are kept until ``needed_until_us``. ``report`` gives the total of each window and pair and
    the instant at which it is due (``due_us``).

    A micro-batch first writes the new partial sums and its results, each to a folder of its own,
    and then, in one step, the file that names those sums and the clock. Replayed before that, it
    writes the same again; replayed after it, nothing.
    """
    dimension = stream_dimension(spark, labels_path, fmt, refresh_labels)
    folder = os.path.join(output_dir, f"{name}_open")
    made: list[str] = []

    def on_batch(judged: DataFrame, batch_id: int) -> None:
        before = read_state(folder)
        latest = judged.agg(F.max(F.unix_micros("publish_time"))).first()[0]
        if latest is None or before.get("batch_id", -1) >= batch_id:
            return
        low = before.get("clock_us", -(2**62))
        high = max(low, latest)
        kept = spark.read.parquet(os.path.join(folder, before["sums"])).where(needed_until_us > low) if before else None
        sums = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        collect(_countable(judged, dimension), kept, low).write.parquet(os.path.join(folder, sums))
        due = report(spark.read.parquet(os.path.join(folder, sums))).where((F.col("due_us") > low) & (F.col("due_us") <= high))
        _records(due, size_seconds, slide_seconds).write.mode("overwrite").parquet(os.path.join(output_dir, name, f"batch_id={batch_id}"))
        write_state(folder, {"batch_id": batch_id, "clock_us": high, "sums": sums})
        for old in made:  # of this run, and replaced just now
            delete_folder(os.path.join(folder, old))
        made[:] = [sums]

    return (
        stream_judged(spark, table_dir, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_final_flow_stream(
    spark: SparkSession,
    table_dir: str,
    labels_path: str,
    output_dir: str,
    checkpoint_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    refresh_labels: bool = False,
) -> StreamingQuery:
    """Each window and pair emitted once, with its final total, when the publish clock passes the
    window's end plus the lateness; appended to ``output_dir/final``.

    Sums are kept per slice of a window, as in the batch job, so an hour of open windows costs a
    few hundred rows for each label pair, however many messages it has.
    """
    length = (size_seconds + lateness_seconds) * MICROS
    keys = ["slice_ix", "first_ix", *PAIR]

    def collect(rows: DataFrame, kept: DataFrame | None, _: int) -> DataFrame:
        slices = flows.slice_sums(rows, PAIR, size_seconds, slide_seconds, lateness_seconds)
        if kept is not None:
            slices = slices.unionByName(kept).groupBy(*keys).agg(F.sum("volume").alias("volume"), F.sum("nulls").alias("nulls"))
        return slices.withColumn("volume", F.col("volume").cast(AMOUNT))

    def report(slices: DataFrame) -> DataFrame:
        return flows.sum_windows(slices, PAIR).withColumn("due_us", F.col("window_ix") * slide_seconds * MICROS + length)

    return _start_once_per_group(spark, "final", collect, report, F.col("slice_ix") * slide_seconds * MICROS + length, table_dir, labels_path,
                                 output_dir, checkpoint_dir, size_seconds, slide_seconds, fmt, max_files_per_trigger, trigger, refresh_labels)


def start_first_report_stream(
    spark: SparkSession,
    table_dir: str,
    labels_path: str,
    output_dir: str,
    checkpoint_dir: str,
    size_seconds: int = flows.DEFAULT_SIZE_SECONDS,
    slide_seconds: int = flows.DEFAULT_SLIDE_SECONDS,
    lateness_seconds: int = flows.DEFAULT_LATENESS_SECONDS,
    delay_seconds: int = flows.DEFAULT_FIRST_REPORT_DELAY_SECONDS,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    refresh_labels: bool = False,
) -> StreamingQuery:
    """Each window and pair reported once, ``delay`` of publish time after its first counted row,
    never revised; appended to ``output_dir/first_reports``.

    A row that arrives behind the clock starts its window's delay when it arrives, so its report is
    late, not lost. Sums are dropped once the last of their windows has closed and been reported.
    """

    def collect(rows: DataFrame, kept: DataFrame | None, clock_us: int) -> DataFrame:
        sums = flows.publish_sums(rows, slide_seconds).withColumn("heard_us", F.greatest("publish_us", F.lit(clock_us + 1)))
        return sums if kept is None else sums.unionByName(kept)

    def report(sums: DataFrame) -> DataFrame:
        return flows.first_reports(sums, size_seconds, slide_seconds, lateness_seconds, delay_seconds, heard=F.col("heard_us"))

    closed_us = (F.col("slice_ix") * slide_seconds + size_seconds + lateness_seconds) * MICROS
    needed_until_us = F.greatest(closed_us, F.col("heard_us")) + delay_seconds * MICROS
    return _start_once_per_group(spark, "first_reports", collect, report, needed_until_us, table_dir, labels_path, output_dir, checkpoint_dir,
                                 size_seconds, slide_seconds, fmt, max_files_per_trigger, trigger, refresh_labels)


def read_once_per_group(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """What ``start_final_flow_stream`` (``final``) or ``start_first_report_stream`` (``first_reports``) emitted."""
    return spark.read.schema(FLOW_SCHEMA).parquet(os.path.join(output_dir, name)).select(*FLOW_SCHEMA.names)
