"""The search click log: GBK-encoded, tab-separated lines in one file per day.

A line is checked in this order and gets the first reason that applies:

* ``empty``       -- zero bytes;
* ``undecodable`` -- not valid GBK (strictly: no byte outside the GBK table);
* ``bad_fields``  -- not exactly six tab-separated fields;
* ``bad_time``    -- first field not a two-digit ``HH:mm:ss`` clock time;
* ``bad_number``  -- result rank or click number not a decimal 32-bit integer.

Everything else is valid.  Some jobs only need the first four checks (they never
read the two numbers); :func:`clicks` takes ``require_numbers`` for that.

The date exists only in the file name ``access_log.YYYYMMDD.decode.filter`` and the
clock is local time at UTC+8, so a click's instant is computed from both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.clock import clock_to_epoch_ms, date_from_source, hhmmss_valid
from eventlens.functions.numbers import decimal_int32
from eventlens.sinks import apart

__all__ = ["clicks", "rejects", "checked", "six_field_lines", "outcomes", "date_from_source"]

DAY_IN_NAME = r"access_log\.([0-9]{8})\.decode\.filter"
UTC_OFFSET_HOURS = 8
FIELDS = ("access_time", "user_id", "query", "result_rank", "click_no", "url")
REASONS = ("empty", "undecodable", "bad_fields", "bad_time", "bad_number")
# Java's GBK decoder replaces malformed sequences with U+FFFD, but maps bytes outside the
# GBK table (a stray 0xFF, the user-defined areas) to private-use code points instead of
# failing.  Strict GBK yields neither, so either one marks a line that does not decode.
NOT_GBK = r"[\uFFFD\uE000-\uF8FF]"


def decoded(line: Column, charset: str = "GBK") -> Column:
    """Text of the bytes; undecodable sequences show as U+FFFD or private-use code points."""
    return F.decode(line, charset)


def outcome(line: Column, text: Column, fields: Column) -> Column:
    """``valid`` or the first rejection reason of a line (see module docs)."""
    return (F.when(F.octet_length(line) == 0, F.lit("empty"))
            .when(text.rlike(NOT_GBK), F.lit("undecodable"))
            .when(F.size(fields) != 6, F.lit("bad_fields"))
            .when(~hhmmss_valid(F.get(fields, 0)), F.lit("bad_time"))
            .when(decimal_int32(F.get(fields, 3)).isNull() | decimal_int32(F.get(fields, 4)).isNull(), F.lit("bad_number"))
            .otherwise(F.lit("valid")))


def checked(lines: DataFrame, line_col: str = "line", source_col: str = "source",
            charset: str = "GBK") -> DataFrame:
    """Each line with ``source``, ``line``, ``fields`` (array) and ``outcome``."""
    text = decoded(F.col(line_col), charset)
    return (lines
            .select(F.col(source_col).alias("source"), F.col(line_col).alias("line"), text.alias("_text"))
            .withColumn("fields", F.split(F.col("_text"), "\t", -1))
            .withColumn("outcome", outcome(F.col("line"), F.col("_text"), F.col("fields")))
            .drop("_text"))


def _record(f: Column) -> Column:
    day = date_from_source(F.col("source"), DAY_IN_NAME)
    return F.struct(
        F.col("source").alias("source"),
        day.alias("day"),
        F.get(f, 0).alias("access_time"),
        F.get(f, 1).alias("user_id"),
        F.get(f, 2).alias("query"),
        decimal_int32(F.get(f, 3)).alias("result_rank"),
        decimal_int32(F.get(f, 4)).alias("click_no"),
        F.get(f, 5).alias("url"),
        clock_to_epoch_ms(day, F.get(f, 0), UTC_OFFSET_HOURS).alias("click_ms"),
    )


def clicks(lines: DataFrame, require_numbers: bool = True, line_col: str = "line",
           source_col: str = "source") -> DataFrame:
    """Typed click records of the valid lines, one per line, duplicates kept.

    Columns: source, day, access_time, user_id, query, result_rank, click_no, url,
    click_ms.  With ``require_numbers=False`` lines whose only fault is a bad rank or
    click number are kept (their numbers are null).  Each line yields zero or one record
    through a generator, so filters on record fields stay above the decode and split,
    which then run once per line.
    """
    ok = ["valid", "bad_number"] if not require_numbers else ["valid"]
    c = checked(lines, line_col, source_col)
    keep = F.col("outcome").isin(*ok)
    return c.select(F.inline(F.when(keep, F.array(_record(F.col("fields"))))))


def rejects(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> DataFrame:
    """Invalid lines with their source, the raw bytes and the reason."""
    return (checked(lines, line_col, source_col).where(F.col("outcome") != "valid")
            .select("source", "line", F.col("outcome").alias("reason")))


def six_field_lines(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> DataFrame:
    """Lines that decode and split into exactly six fields (any clock or numbers)."""
    return (checked(lines, line_col, source_col)
            .where(~F.col("outcome").isin("empty", "undecodable", "bad_fields")))


def outcomes(lines: DataFrame, require_numbers: bool = True) -> DataFrame:
    """Each line's ``record`` (see :func:`clicks`) or, if it is not valid, its ``reject``: source, line, reason."""
    valid = F.col("outcome").isin("valid", "valid" if require_numbers else "bad_number")
    return apart.outcome(checked(lines), F.when(valid, _record(F.col("fields"))),
                         F.when(~valid, F.struct("source", "line", F.col("outcome").alias("reason"))))
