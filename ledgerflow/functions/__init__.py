"""Column expressions shared by the operators. All are built-in Spark SQL, so they stay inside
whole-stage code generation; none is a Python UDF."""

from ledgerflow.functions.columns import (
    epoch_seconds,
    floor_div,
    integer_text,
    iso_second,
    order_key,
)
from ledgerflow.functions.encode import compact_json, json_with_nulls

__all__ = [
    "compact_json",
    "epoch_seconds",
    "floor_div",
    "integer_text",
    "iso_second",
    "json_with_nulls",
    "order_key",
]
