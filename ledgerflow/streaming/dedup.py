"""Streaming removal of message redeliveries, keyed by the bus attribute ``item_id``.

The ids seen so far are the only state. Spark's own deduplication keeps it, on narrow rows that
hold nothing else, and so tells which ids are new in a micro-batch. The messages pass beside it;
within the micro-batch, an aggregate then picks each new id's first delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import MESSAGE_SCHEMA


def mark_new_ids(messages: DataFrame, horizon_seconds: int | None = None) -> DataFrame:
    """A stream of all messages, and one row with ``is_new`` for each id not seen before.

    With ``horizon_seconds`` unset an id is remembered for the whole stream. With it set, an id is
    forgotten that long after it first arrived, which bounds the state. Arrival is what counts, so
    a message is never too old, however late or out of order it comes.
    """
    ids = messages.where(F.col("item_id").isNotNull()).select("item_id")
    if horizon_seconds is None:
        ids = ids.dropDuplicates(["item_id"])
    else:
        arrived = ids.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", f"{int(horizon_seconds)} seconds")
        ids = arrived.dropDuplicatesWithinWatermark(["item_id"])
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields if f.name != "item_id"]
    marks = ids.select("item_id", *columns, F.lit(True).alias("is_new"))
    return messages.select(*MESSAGE_SCHEMA.names, F.lit(False).alias("is_new")).unionByName(marks)


def first_deliveries(marked: DataFrame) -> DataFrame:
    """Of one micro-batch of :func:`mark_new_ids`, the messages that stay.

    These are the earliest delivery of each new id (ties: smallest payload), as in the batch job,
    and all messages without an id. Copies are reduced before the shuffle.
    """
    alone = F.when(F.col("item_id").isNull(), F.monotonically_increasing_id())
    message = F.when(~F.col("is_new"), F.struct("publish_time", "payload"))
    kept = marked.withColumn("alone", alone).groupBy("item_id", "alone").agg(F.max("is_new").alias("is_new"), F.min(message).alias("first"))
    return kept.where("is_new OR item_id IS NULL").select("item_id", "first.publish_time", "first.payload")
