"""Scalar column helpers: integer-text checks, epoch conversions, UTC stamps, order keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of every timestamp the jobs publish, for example 2016-02-13T22:54:59Z.
ISO_SECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Integer written with optional minus sign and decimal digits only.
INTEGER_PATTERN = r"\A-?[0-9]+\z"

# Largest digit count a DECIMAL(38,0) amount can hold.
AMOUNT_DIGITS = 38


def integer_text(text: Column) -> Column:
    """True when ``text`` is a whole number written in plain decimal digits."""
    return text.rlike(INTEGER_PATTERN)


def digit_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "^-", ""))


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant (``div`` truncates)."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a timestamp, rounded down."""
    return F.unix_seconds(ts)


def iso_second(seconds: Column) -> Column:
    """Epoch seconds rendered as ``yyyy-MM-ddTHH:mm:ssZ``; the session runs in UTC."""
    return F.date_format(F.timestamp_seconds(seconds), ISO_SECOND_FORMAT)


def order_key(value: Column) -> Column:
    """An order-preserving text key of a DECIMAL(38,0) amount, used to bucket values.

    Non-negative values become ``'1' + two-digit length + digits``, so comparing keys compares
    values. Negative values map into ``'0' + '38' + padded(10^38 - 1 + value)``, which sorts them
    below every non-negative value and among themselves by value.
    """
    digits = value.cast("string")
    positive = F.concat(F.lit("1"), F.lpad(F.length(digits).cast("string"), 2, "0"), digits)
    shifted = (F.lit(Decimal(10**38 - 1)) + value).cast("decimal(38,0)")
    negative = F.concat(F.lit("038"), F.lpad(shifted.cast("string"), AMOUNT_DIGITS, "0"))
    return F.when(value >= 0, positive).otherwise(negative)
