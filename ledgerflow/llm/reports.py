"""Document reports over a folder of tables: documents, benchmark, labels and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import collocations as phrases
from ledgerflow.llm import chat_format, decontaminate, exact_dedup, jaccard_join, licenses, line_runs, packing, secret_scan, token_shards, toxicity, warc
from ledgerflow.llm.common import keep, read_table
from ledgerflow.session import use_job_settings


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_job_settings(spark)
    return read_table(spark, tables_dir, "documents")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document: counts by pattern, and all spans as text."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir))

    def count(kind: str):
        rank = secret_scan.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.span_text(F.concat("base", "random")).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named by whole documents or single lines."""
    found = licenses.find_licenses(_documents(spark, tables_dir), licenses.known_digests(spark))
    return found.withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that stand in passages of benchmark items, and those items."""
    found = decontaminate.find_passages(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the document that stays of its group of equal texts."""
    return exact_dedup.group_copies(_documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to shards, and describe each document as read back."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder, manifest = token_shards.write_shards(_documents(spark, tables_dir), tokenizer_file)
    return token_shards.read_shards(folder, manifest).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages to WARC files, and describe each record as read back."""
    use_job_settings(spark)
    folder, manifest = warc.write_archive(read_table(spark, tables_dir, "pages"))
    return warc.read_archive(folder, manifest, payloads=False).drop("payload", "url")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of distinct shingles and its group of near duplicates."""
    found = jaccard_join.similar_groups(_documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat a run of an earlier document."""
    return line_runs.drop_repeated_lines(_documents(spark, tables_dir)).select("doc_id", "text")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Neighbours:
    """A model of the labels that may be learned from."""
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by the labelled documents that are most like it."""
    docs = _documents(spark, tables_dir)
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours"
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words meet more often than by chance."""
    return phrases.collocations(phrases.count_phrases(_documents(spark, tables_dir)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Write conversations as training text, and describe each one as read back."""
    use_job_settings(turns.sparkSession)
    records = keep(chat_format.format_conversations(turns), "conversations")
    return chat_format.describe_conversations(records).withColumnRenamed("id", "conv_id")
