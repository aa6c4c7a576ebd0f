"""Value-time pair lines: ``<value>-<timestamp>``, both decimal.

A line is valid only when it is exactly two runs of ASCII digits joined by one ``-``
and both numbers fit a signed 64-bit integer.  Spaces, a carriage return, a sign or a
third field make it a reject.  The time is kept as written, even when it is a small
counter rather than an epoch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.apart import outcome

PAIR_PATTERN = r"^([0-9]+)-([0-9]+)\z"


def _split(lines: DataFrame, line_col: str, source_col: str) -> DataFrame:
    line = F.col(line_col)
    matched = line.rlike(PAIR_PATTERN)
    value = F.when(matched, F.regexp_extract(line, PAIR_PATTERN, 1).try_cast("bigint"))
    ts = F.when(matched, F.regexp_extract(line, PAIR_PATTERN, 2).try_cast("bigint"))
    return lines.select(F.col(source_col).alias("source"), line.alias("line"),
                        value.alias("value"), ts.alias("ts"))


def pairs(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> DataFrame:
    """Valid pairs: ``source``, ``value``, ``ts``; repeated lines give repeated rows."""
    return (_split(lines, line_col, source_col)
            .where(F.col("value").isNotNull() & F.col("ts").isNotNull())
            .select("source", "value", "ts"))


def _reason(line: Column) -> Column:
    return F.when(~F.coalesce(line.rlike(PAIR_PATTERN), F.lit(False)), "format").otherwise("overflow")


def rejects(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> DataFrame:
    """Invalid lines with their source and a reason (``format`` or ``overflow``)."""
    return (_split(lines, line_col, source_col).where(F.col("value").isNull() | F.col("ts").isNull())
            .select("source", "line", _reason(F.col("line")).alias("reason")))


def outcomes(lines: DataFrame) -> DataFrame:
    """Each line's ``record`` (source, value, ts) or, if it is not valid, its ``reject``: source, line, reason."""
    valid = F.col("value").isNotNull() & F.col("ts").isNotNull()
    return outcome(_split(lines, "line", "source"), F.when(valid, F.struct("source", "value", "ts")),
                   F.when(~valid, F.struct("source", "line", _reason(F.col("line")).alias("reason"))))
