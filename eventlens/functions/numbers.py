"""Exact text-to-integer conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(text: Column) -> Column:
    """A run of ASCII digits as a signed 64-bit long; null for anything else or overflow."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def lenient_long(text: Column) -> Column:
    """ASCII digits with an optional single leading ``-`` as a long; null otherwise.

    Out-of-range values (such as 20-digit cookies) give null, as a lenient cast does.
    """
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def strict_long(text: Column) -> Column:
    """ANSI cast to long: raises on bad input or overflow when the job runs."""
    return text.cast("bigint")


def decimal_int32(text: Column) -> Column:
    """A decimal integer (optional sign, ASCII digits) that fits a 32-bit int; else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
