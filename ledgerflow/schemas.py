"""Fixed schemas of every table the jobs read or write.

Nothing is inferred: messages arrive as text and are parsed against these definitions.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)

# Raw feed: one row per delivery of a message by the message bus.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The 20 transaction fields in declaration order, with their typed form.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", T.StringType()),
    ("hash", T.StringType()),
    ("nonce", T.StringType()),
    ("transaction_index", T.LongType()),
    ("from_address", T.StringType()),
    ("from_address_label", T.StringType()),
    ("to_address", T.StringType()),
    ("to_address_label", T.StringType()),
    ("value", AMOUNT),
    ("gas", T.LongType()),
    ("gas_price", T.LongType()),
    ("input", T.StringType()),
    ("receipt_cumulative_gas_used", T.LongType()),
    ("receipt_gas_used", T.LongType()),
    ("receipt_contract_address", T.StringType()),
    ("receipt_root", T.StringType()),
    ("receipt_status", T.LongType()),
    ("block_number", T.LongType()),
    ("block_hash", T.StringType()),
    ("block_timestamp", T.LongType()),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]
LONG_COLUMNS = [name for name, kind in TRANSACTION_FIELDS if isinstance(kind, T.LongType)]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, k) for n, k in TRANSACTION_FIELDS])

# Payload keys read as text, so that quoted numbers, 39-digit amounts and fractions can be
# judged exactly instead of being coerced by the JSON reader. "timestamp" overrides the
# block time as event time.
CORRUPT_COLUMN = "_corrupt_record"
PAYLOAD_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in TRANSACTION_COLUMNS]
    + [T.StructField("timestamp", T.StringType()), T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Accepted, typed transactions as the ingest writes them.
INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
    ]
    + list(TRANSACTION_SCHEMA.fields)
)

REJECT_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])

LABEL_SCHEMA = T.StructType(
    [T.StructField("address", T.StringType()), T.StructField("label", T.StringType())]
)

HISTORY_COLUMNS = ["value", "block_timestamp"]

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("volume", AMOUNT),
        T.StructField("from_address_label", T.StringType()),
        T.StructField("to_address_label", T.StringType()),
    ]
)

THRESHOLD_TABLE_SCHEMA = T.StructType(
    [T.StructField("effective_at", T.TimestampType()), T.StructField("percentile_value", AMOUNT)]
)
