"""Builders for small hand-made feeds used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import LABEL_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc
# Addresses and hashes below are made up for the tests.
A = "0x" + "a" * 40
B = "0x" + "b" * 40
C = "0x" + "c" * 40
D = "0x" + "d" * 40


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def epoch(text: str) -> int:
    return int(at(text).timestamp())


def tx(hash_suffix: str, sender, receiver, value, block_ts: int, **extra) -> dict:
    record = {
        "type": "transaction",
        "hash": "0x" + hash_suffix.rjust(64, "0"),
        "nonce": 1,
        "transaction_index": 0,
        "from_address": sender,
        "to_address": receiver,
        "value": value,
        "gas": 21000,
        "gas_price": 1,
        "input": "0x",
        "block_timestamp": block_ts,
        "block_number": 1000000,
        "block_hash": "0x" + "f" * 64,
        "receipt_cumulative_gas_used": 21000,
        "receipt_gas_used": 21000,
        "receipt_contract_address": None,
        "receipt_root": None,
        "receipt_status": 1,
    }
    record.update(extra)
    return record


def message(item_id, publish: str, payload) -> tuple:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return (item_id, at(publish), text)


def messages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LABEL_SCHEMA)
