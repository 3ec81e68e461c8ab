"""Ingest: drop redeliveries, parse payloads, stamp event time, and set bad messages aside.

A message is accepted when its payload is one JSON object whose numeric fields, where non-null,
hold integers (bare or quoted; amounts within 38 digits, the rest within BIGINT), and it has an
event time no more than the allowed skew before its publish time. Every other message becomes a
reject row with the first failed check as its reason, so the job keeps running.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import AMOUNT_DIGITS, digit_count, integer_text
from ledgerflow.schemas import (
    CORRUPT_COLUMN,
    LONG_COLUMNS,
    PAYLOAD_TEXT_SCHEMA,
    TRANSACTION_FIELDS,
)

# Event time may lag publish time by at most this much.
DEFAULT_ALLOWED_SKEW = "12 hours"

# Epoch seconds a TIMESTAMP can hold: 0001-01-01T00:00:00Z through 9999-12-31T23:59:59Z.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# Reasons, in the order the checks run.
REASON_NOT_OBJECT = "payload is not one JSON object"
REASON_NOT_INTEGER = "not an integer or too wide: "
REASON_NO_EVENT_TIME = "no usable event time"
REASON_TOO_OLD = "event time more than the allowed skew before publish time"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}


class IngestResult(NamedTuple):
    accepted: DataFrame
    rejects: DataFrame


# Largest measured set of redelivered ids that is broadcast so that single-copy messages skip
# the deduplication shuffle.
DEFAULT_REPEATED_IDS_LIMIT_BYTES = 64 * 1024 * 1024
ID_OVERHEAD_BYTES = 48


def _earliest_per_id(messages: DataFrame) -> DataFrame:
    """Per id, the copy with the earliest publish time (ties: smallest payload).

    An aggregate (``min`` of a struct), not a window, so each map task first collapses its own
    copies and a hot id holding a large share of the feed never lands whole in one task.
    """
    best = F.min(F.struct("publish_time", "payload", "item_id")).alias("best")
    return messages.groupBy("item_id").agg(best).select("best.item_id", "best.publish_time", "best.payload")


def dedup_messages(messages: DataFrame, repeated_ids_limit_bytes: int | None = DEFAULT_REPEATED_IDS_LIMIT_BYTES) -> DataFrame:
    """Drop redeliveries: per non-null ``item_id`` keep the earliest ``publish_time``.

    Ties go to the smallest payload in code-point order. Rows without an id all stay, even
    when repeated. The id is the bus attribute alone, never the transaction hash.

    Most ids arrive once. Copies are first counted per id on the narrow id column; when the
    set of repeated ids, measured, fits ``repeated_ids_limit_bytes``, it is broadcast, messages
    whose id is not in it pass through without any shuffle, and only the copies of repeated
    ids are shuffled and reduced to their earliest. Otherwise every message with an id goes
    through the reduction.
    """
    messages = messages.select("item_id", "publish_time", "payload")
    with_id = messages.where(F.col("item_id").isNotNull())
    without_id = messages.where(F.col("item_id").isNull())
    if repeated_ids_limit_bytes is not None:
        repeated = (
            with_id.groupBy("item_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select("item_id")
        )
        size = repeated.agg(
            F.count(F.lit(1)).alias("ids"), F.coalesce(F.sum(F.octet_length("item_id")), F.lit(0)).alias("bytes")
        ).first()
        if int(size["bytes"]) + ID_OVERHEAD_BYTES * int(size["ids"]) <= repeated_ids_limit_bytes:
            marked = F.broadcast(repeated)
            singles = with_id.join(marked, "item_id", "left_anti")
            copies = with_id.join(marked, "item_id", "left_semi")
            return singles.unionByName(_earliest_per_id(copies)).unionByName(without_id)
    return _earliest_per_id(with_id).unionByName(without_id)


def _long_ok(text: Column) -> Column:
    return text.isNull() | (integer_text(text) & text.try_cast(T.LongType()).isNotNull())


def _amount_ok(text: Column) -> Column:
    return text.isNull() | (integer_text(text) & (digit_count(text) <= AMOUNT_DIGITS))


def _one_value(payload: Column) -> Column:
    """True when the text is one JSON value with nothing after it.

    The JSON reader stops after the first value. Text after it breaks an array around the
    payload, unless it closes that array; then it breaks an object around it.
    """
    around = F.from_json(F.concat(F.lit('{"m":'), payload, F.lit("}")), f"m string, {CORRUPT_COLUMN} string", JSON_OPTIONS)
    return (F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1) & around[CORRUPT_COLUMN].isNull()


def parse_messages(messages: DataFrame, allowed_skew: str = DEFAULT_ALLOWED_SKEW) -> DataFrame:
    """Parse and judge each message; adds the typed fields, ``event_time`` and ``reason``.

    ``reason`` is null for accepted messages. The payload is parsed once, against a schema of
    text fields, so quoted numbers and over-wide integers keep their exact digits.
    """
    j = F.when(_one_value(F.col("payload")), F.from_json(F.col("payload"), PAYLOAD_TEXT_SCHEMA, JSON_OPTIONS))
    # The parsed struct comes out of a one-element generator. Filters on the accept/reject
    # outcome then stay above it instead of being pushed down with the parse inlined into
    # them, which would parse every payload twice.
    df = messages.select("item_id", "publish_time", "payload", F.explode(F.array(j)).alias("j"))

    not_object = F.col("j").isNull() | F.col(f"j.{CORRUPT_COLUMN}").isNotNull()

    numeric_checks = [("value", _amount_ok(F.col("j.value")))] + [
        (name, _long_ok(F.col(f"j.{name}"))) for name in LONG_COLUMNS
    ]
    bad_numeric = F.coalesce(
        *[F.when(~ok, F.lit(REASON_NOT_INTEGER + name)) for name, ok in numeric_checks]
    )

    time_text = F.coalesce(F.col("j.timestamp"), F.col("j.block_timestamp"))
    # Wide enough that the fraction of a second is cut off below, not rounded up here.
    time_number = F.when(~time_text.rlike(r"\s"), time_text.try_cast(T.DecimalType(38, 18)))
    time_ok = time_number.isNotNull() & time_number.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    event_time = F.when(time_ok, F.timestamp_seconds(time_number.cast("bigint")))

    too_old = event_time < F.col("publish_time") - F.expr(f"INTERVAL {allowed_skew}")

    reason = (
        F.when(not_object, F.lit(REASON_NOT_OBJECT))
        .when(bad_numeric.isNotNull(), bad_numeric)
        .when(~time_ok, F.lit(REASON_NO_EVENT_TIME))
        .when(too_old, F.lit(REASON_TOO_OLD))
    )

    typed = []
    for name, kind in TRANSACTION_FIELDS:
        text = F.col(f"j.{name}")
        typed.append((text if isinstance(kind, T.StringType) else text.try_cast(kind)).alias(name))

    return df.select(
        "item_id",
        "publish_time",
        "payload",
        event_time.alias("event_time"),
        *typed,
        reason.alias("reason"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed transaction rows of the accepted messages."""
    return parsed.where(F.col("reason").isNull()).select(
        "item_id", "publish_time", "event_time", *[n for n, _ in TRANSACTION_FIELDS]
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The messages that failed a check, as read, with the first failed check as ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("item_id", "publish_time", "payload", "reason")


def ingest(messages: DataFrame, allowed_skew: str = DEFAULT_ALLOWED_SKEW, dedup: bool = True) -> IngestResult:
    """Deduplicate, parse and split the feed into typed transactions and rejects."""
    source = dedup_messages(messages) if dedup else messages
    parsed = parse_messages(source, allowed_skew)
    return IngestResult(accepted_rows(parsed), rejected_rows(parsed))
