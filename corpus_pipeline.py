"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
all their columns; the last returns every piece's place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontaminate, exact_dedup, jaccard_join, packing, toxicity
from ledgerflow.llm.common import keep, read_table
from ledgerflow.llm.reports import toxicity_model
from ledgerflow.session import use_job_settings


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't read like those labelled toxic."""
    use_job_settings(spark)
    return toxicity.drop_toxic(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    use_job_settings(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_job_settings(spark)
    return jaccard_join.drop_similar(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    use_job_settings(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece's place in the training sequences."""
    use_job_settings(spark)
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_test_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name)
    return docs
