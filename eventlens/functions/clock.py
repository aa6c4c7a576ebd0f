"""Clock and calendar column builders that do not depend on the session time zone.

All instants are epoch milliseconds (``bigint``).  Local clock times are turned into
instants with a fixed UTC offset, which is exact for zones without daylight saving
(the click log's UTC+8).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# HH:mm:ss with two digits each, hours 00-23, minutes and seconds 00-59.
HHMMSS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def hhmmss_valid(text: Column) -> Column:
    """True when ``text`` is a valid two-digit ``HH:mm:ss`` clock time."""
    return F.coalesce(text.rlike(HHMMSS), F.lit(False))


def seconds_of_day(hhmmss: Column) -> Column:
    """Seconds since midnight of a valid ``HH:mm:ss`` text."""
    return (F.substring(hhmmss, 1, 2).try_cast("int") * 3600
            + F.substring(hhmmss, 4, 2).try_cast("int") * 60
            + F.substring(hhmmss, 7, 2).try_cast("int"))


def clock_to_epoch_ms(day: Column, hhmmss: Column, utc_offset_hours: int) -> Column:
    """Epoch ms of the local ``day`` (a date) plus clock ``hhmmss`` at a fixed UTC offset."""
    return (F.unix_date(day).cast("bigint") * MS_PER_DAY
            + seconds_of_day(hhmmss).cast("bigint") * MS_PER_SECOND
            - F.lit(utc_offset_hours * MS_PER_HOUR).cast("bigint"))


def date_from_source(source: Column, pattern: str) -> Column:
    """The date ``YYYYMMDD`` captured by group 1 of ``pattern`` in a file name, or null."""
    digits = F.regexp_extract(source, pattern, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def utc_day(t_ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant; null beyond the year 9999 or before the year 1."""
    day = F.floor(t_ms / MS_PER_DAY)
    return F.when(day.between(-719162, 2932896), F.date_from_unix_date(day.try_cast("int")))


def utc_hour_label(t_ms: Column) -> Column:
    """``yyyy-MM-dd HH:00`` label of the UTC hour holding ``t_ms``."""
    hour = F.floor(F.pmod(t_ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")
    return F.concat(F.date_format(utc_day(t_ms), "yyyy-MM-dd"), F.lit(" "),
                    F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def local_datetime_to_epoch_ms(text: Column, fmt: str, utc_offset_hours: int) -> Column:
    """Parse a local date-time text in ``fmt`` at a fixed offset; null if unparsable."""
    local = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    days = F.unix_date(F.to_date(local))
    secs = (F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)).cast("bigint")
    return (days.cast("bigint") * MS_PER_DAY + secs * MS_PER_SECOND
            - F.lit(utc_offset_hours * MS_PER_HOUR).cast("bigint"))


def epoch_ms_to_local_text(t_ms: Column, utc_offset_hours: int, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an epoch-ms instant as local calendar time at a fixed UTC offset."""
    local_ms = t_ms + F.lit(utc_offset_hours * MS_PER_HOUR).cast("bigint")
    day = utc_day(local_ms)
    ms_of_day = F.pmod(local_ms, F.lit(MS_PER_DAY))
    ts = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                              F.floor(ms_of_day / MS_PER_HOUR).cast("int"),
                              F.floor(F.pmod(ms_of_day, F.lit(MS_PER_HOUR)) / 60000).cast("int"),
                              (F.pmod(ms_of_day, F.lit(60000)) / 1000).cast("decimal(8,3)"))
    return F.date_format(ts, fmt)
