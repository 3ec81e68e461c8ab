"""Message-bus records in and out.

A bus source such as Spark's Kafka reader yields ``key, value, headers, timestamp, ...``; the
jobs read ``item_id, publish_time, payload``. The publisher id travels as a record header, the
bus timestamp is the publish time and the value is the JSON text. Outbound messages become
records whose value is the payload, or plain text lines when writing to files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_HEADER = "item_id"
# Spark's connector for the bus.
BUS_FORMAT = "kafka"


def bus_options(servers: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers}


def messages_from_bus(records: DataFrame, id_header: str = ID_HEADER) -> DataFrame:
    """Bus records as feed messages: ``item_id`` from a header, bus time, value as text."""
    header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(id_header))
    item_id = F.when(F.size(header) > 0, F.element_at(header, 1)["value"].cast("string"))
    return records.select(
        item_id.alias("item_id"),
        F.col("timestamp").cast("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
    )


def records_for_bus(payloads: DataFrame) -> DataFrame:
    """Outbound messages as bus records: the payload is the record value."""
    return payloads.select(F.col("payload").alias("value"))


def topic_dir(output_dir: str, topic: str, batch_id: int) -> str:
    """Folder of the messages that one micro-batch publishes to a topic."""
    return os.path.join(output_dir, "messages", f"topic={topic}", f"batch_id={batch_id}")


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """``topic, payload, batch_id`` of every message that the live jobs published to files."""
    lines = spark.read.text(os.path.join(output_dir, "messages"))
    return lines.select("topic", F.col("value").alias("payload"), F.col("batch_id").cast("long").alias("batch_id"))


def publish(payloads: DataFrame, location: str, fmt: str = "text", options: dict | None = None) -> None:
    """Write one message per payload: text lines to a folder, or records to a bus format.

    For a bus format (``kafka``), ``options`` names the servers and topic; ``location`` is
    ignored there.
    """
    if fmt == "text":
        payloads.select("payload").write.mode("overwrite").options(**(options or {})).text(location)
        return
    records_for_bus(payloads).write.format(fmt).options(**(options or {})).save()
