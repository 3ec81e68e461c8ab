"""Audit trail of published messages: each line is a job tag's prefix plus the payload."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS = "messages long, job string, batch_id long"


def audit_lines(payloads: DataFrame, source: str, prefix: str) -> DataFrame:
    """``source`` and ``line = prefix || payload`` per message."""
    return payloads.select(F.lit(source).alias("source"), F.concat(F.lit(prefix), F.col("payload")).alias("line"))


def write_audit(payloads: DataFrame, source: str, prefix: str, output_dir: str, batch_id: int | None = None) -> str:
    """Write the audit lines of a run or micro-batch, and then how many messages they stand for.

    A micro-batch has its own folders (``audit/job=NAME/batch_id=N``), which a replay overwrites, so
    the counts always match the lines. A batch job counts as batch 0 of its output.
    """
    spark = payloads.sparkSession
    lines = os.path.join(output_dir, "audit", *([] if batch_id is None else [f"job={source}", f"batch_id={batch_id}"]))
    audit_lines(payloads, source, prefix).write.mode("overwrite").parquet(lines)
    stored = spark.read.schema("source string, line string").parquet(lines).agg(F.count(F.lit(1)).alias("messages"))
    counts = os.path.join(output_dir, "audit_counts", f"job={source}", f"batch_id={batch_id or 0}")
    stored.coalesce(1).write.mode("overwrite").parquet(counts)
    return lines


def read_audit_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``job, messages, batch_id`` for every run or micro-batch that published to ``output_dir``."""
    return spark.read.schema(COUNTS).parquet(os.path.join(output_dir, "audit_counts")).select("job", "messages", "batch_id")
