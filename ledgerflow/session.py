"""Session settings the jobs rely on, and the shared work folder for lineage cuts and state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC dates and stamps, adaptive execution for partition coalescing
# and skew splitting, also on cached intermediate results (the percentile histograms), which
# Spark otherwise keeps at the full shuffle partition count.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to the session; they are runtime SQL settings."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context."""
    location = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return location


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return os.path.join(shared_dir(spark), "ledgerflow", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, cutting its lineage.

    Used where one intermediate result feeds several branches of a plan, so the expensive work
    behind it (feed scan, JSON parse, deduplication shuffle, label joins) runs once. The data
    lives in the cluster's shared folder, so a lost executor does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
