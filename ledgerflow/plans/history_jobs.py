"""Jobs on the warehouse history: keep it up to date with the feed, and follow funds through it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import flows
from ledgerflow.operators import history as ops
from ledgerflow.operators import ingest as ingest_ops
from ledgerflow.operators import label_model, trails
from ledgerflow.operators.balances import latest_per_hash
from ledgerflow.plans.alert_jobs import export_transactions
from ledgerflow.plans.flow_jobs import label_history
from ledgerflow.plans.ingest_jobs import load_ingested, lookup_dimension
from ledgerflow.schemas import FLOW_SCHEMA
from ledgerflow.session import materialize, new_work_dir, use_job_settings
from ledgerflow.sources import read_messages, read_transactions, table_path
from ledgerflow.sources.day_table import DayTable
from ledgerflow.sources.tables import HISTORY, MESSAGES

DEFAULT_SOURCE_LABEL = "mixer"
# Block dates whose missing messages are republished unless told otherwise, both included.
BACKFILL_DATES = (dt.date(2025, 6, 29), dt.date(2025, 6, 30))


def history_table(spark: SparkSession, folder: str) -> DayTable:
    """The history by block date, as :func:`run_history_update` keeps it."""
    return DayTable(spark, folder, ops.HISTORY_SCHEMA, F.to_date("block_timestamp"))


def load_history(spark: SparkSession, history_path: str, folder: str, fmt: str = "parquet") -> DayTable:
    """Put a warehouse export into an empty history table, each transaction once per block."""
    table = history_table(spark, folder)
    rows = read_transactions(spark, history_path, fmt).select(*[F.col(f.name).cast(f.dataType) for f in ops.HISTORY_SCHEMA])
    table.merge(rows.dropDuplicates(ops.KEYS), ops.KEYS, version=0)
    return table


def run_history_update(spark: SparkSession, messages_path: str, output_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Add the feed's accepted transactions to the history table in ``output_dir/history``.

    A transaction that the history has in the same block stays as it is there, so running again on
    the same feed adds nothing. Only the dates of new transactions are rewritten, all in one step.
    Accepted messages without a column that the history needs go to ``output_dir/set_aside``.
    """
    use_job_settings(spark)
    paths = {name: os.path.join(output_dir, name) for name in ("history", "set_aside")}
    table = history_table(spark, paths["history"])
    parsed = ingest_ops.parse_messages(ingest_ops.dedup_messages(read_messages(spark, messages_path, fmt)))
    rows = ops.as_history(parsed.where(F.col("reason").isNull()))
    rows.where("NOT usable").drop("usable").write.mode("overwrite").parquet(paths["set_aside"])
    new = materialize(ops.missing_from(table.read(), ops.once_per_block(rows.where("usable"))))
    table.merge(new, ops.KEYS, update=False)
    return paths


def history_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse history with the feed's accepted transactions added, each once per block."""
    use_job_settings(spark)
    work = new_work_dir(spark, "history")
    load_history(spark, table_path(tables_dir, HISTORY), os.path.join(work, "history"))
    paths = run_history_update(spark, table_path(tables_dir, MESSAGES), work)
    return history_table(spark, paths["history"]).read()


def trace_labelled_funds(spark: SparkSession, tables_dir: str, source_label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Every address that funds from mixers could have reached through unlabelled wallets."""
    history = read_transactions(spark, table_path(tables_dir, HISTORY))
    return trails.follow_funds(history, lookup_dimension(spark, tables_dir), source_label)


def run_label_suggestions(spark: SparkSession, history: DataFrame, dimension: DataFrame, output_dir: str) -> dict[str, str]:
    """Write suggested labels, and an evaluation on labelled addresses that nothing was learned from.

    These check addresses are those whose last character is 0, 1 or 2.
    """
    check = F.substring("address", -1, 1).isin("0", "1", "2")
    found = label_model.suggest_labels(materialize(label_model.address_traits(history)), dimension, ~check, check | F.col("known_label").isNull())
    paths = {name: os.path.join(output_dir, name) for name in ("suggestions", "evaluation")}
    found.write.mode("overwrite").parquet(paths["suggestions"])
    label_model.evaluate(spark.read.parquet(paths["suggestions"])).write.mode("overwrite").parquet(paths["evaluation"])
    return paths


def suggest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested labels for all unlabelled addresses in the history, and for the check addresses."""
    history = read_transactions(spark, table_path(tables_dir, HISTORY))
    paths = run_label_suggestions(spark, history, lookup_dimension(spark, tables_dir), new_work_dir(spark, "labels"))
    return spark.read.parquet(paths["suggestions"])


def missing_messages(history: DataFrame, accepted: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Feed messages for transactions of these block dates that no accepted message carried.

    They are published at their block time, so that the ingest doesn't find them too old.
    """
    start, end = (F.lit(day.isoformat()).cast("timestamp") for day in (first, last + dt.timedelta(days=1)))
    rows = history.where((F.col("block_timestamp") >= start) & (F.col("block_timestamp") < end))
    missing = latest_per_hash(rows.join(accepted.select("hash"), "hash", "left_anti"))
    return export_transactions(missing, "block_timestamp").select(
        F.col("hash").alias("item_id"), F.col("block_timestamp").cast("timestamp").alias("publish_time"), "payload"
    )


def run_feed_backfill(
    spark: SparkSession, messages_path: str, history_path: str, output_dir: str, first: dt.date, last: dt.date, fmt: str = "parquet"
) -> str:
    """Write the missing messages to ``output_dir/messages``, a table like the feed, for both jobs to read."""
    use_job_settings(spark)
    accepted = ingest_ops.ingest(read_messages(spark, messages_path, fmt)).accepted
    path = os.path.join(output_dir, "messages")
    missing_messages(read_transactions(spark, history_path, fmt), accepted, first, last).write.mode("overwrite").parquet(path)
    return path


def feed_backfill(spark: SparkSession, tables_dir: str, first: dt.date = BACKFILL_DATES[0], last: dt.date = BACKFILL_DATES[1]) -> DataFrame:
    """Messages for the transactions that the warehouse has but the feed never delivered."""
    accepted = load_ingested(spark, tables_dir).accepted
    return missing_messages(read_transactions(spark, table_path(tables_dir, HISTORY)), accepted, first, last)


def flow_history_table(spark: SparkSession, folder: str) -> DayTable:
    """Stored flow volume of the whole history, by day, as :func:`relabel_flow_history` keeps it."""
    return DayTable(spark, folder, FLOW_SCHEMA, F.substring("timestamp", 1, 10))


def relabel_flow_history(history: DataFrame, dimension: DataFrame, folder: str) -> DataFrame:
    """Bring the flow history stored in ``folder`` up to the labels of ``dimension``; start it if there is none.

    Returns the corrections: every window and label pair whose volume differs, with ``old_volume`` and
    ``new_volume``, null where there was or is no such row. Only days with corrections are written, so a
    run with the same labels finds and changes nothing.
    """
    table = flow_history_table(history.sparkSession, folder)
    keys = ["timestamp", *flows.PAIR]
    new = flows.flow_records(flows.window_volume(label_history(history, dimension))).withColumnRenamed("volume", "new_volume")
    both = table.read().withColumnRenamed("volume", "old_volume").join(new, keys, "full")
    differs = ~F.col("old_volume").eqNullSafe(F.col("new_volume"))
    corrections = materialize(both.where(differs).select(*keys, "old_volume", "new_volume"))
    table.merge(corrections.withColumn("volume", F.col("new_volume")), keys, deleted=F.col("volume").isNull())
    return corrections
