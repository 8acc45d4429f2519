"""Calendar parts of instants, taken in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tessera.functions.numbers import as_col


def utc_wall_clock(c: Column | str) -> Column:
    """The instant as a zone-free UTC date-time, so parts do not depend on the session zone.

    Built from microseconds since the epoch added to a zone-free 1970-01-01,
    which is exact in every session zone, daylight-saving changes included.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(c)), epoch)


def calendar_parts(c: Column | str) -> dict[str, Column]:
    t = utc_wall_clock(c)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_month": F.dayofmonth(t),
        "day_of_year": F.dayofyear(t),
        "week_of_year": F.weekofyear(t),
        "hour": F.hour(t),
    }


def format_utc(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text of the instant in UTC by a date-time pattern; fractions are dropped."""
    return F.date_format(utc_wall_clock(c), pattern)
