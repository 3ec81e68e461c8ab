"""JSON encoders for published messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_json(*cols: Column) -> Column:
    """Compact JSON of the given columns in the given key order, null keys left out.

    Decimal amounts of scale 0 print as bare integers with all their digits.
    """
    return F.to_json(F.struct(*cols))


def json_with_nulls(record: Column) -> Column:
    """Compact JSON of a struct with every key present, ``null`` where the value is null."""
    return F.to_json(record, {"ignoreNullFields": "false"})
