"""Time-zone independent date and time parts of timestamps.

Spark renders `hour()` and `to_date()` in the session time zone.  Trip measures
are defined in UTC, so these helpers work from epoch microseconds instead and
give the same answer under any session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(x: Column, unit: int) -> Column:
    """Floor division of a bigint by a positive constant (rounds towards minus infinity)."""
    return ((x - F.pmod(x, F.lit(unit))) / F.lit(unit)).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, the fraction cut off (floor)."""
    return _floor_div(F.unix_micros(_col(ts)), _MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of a timestamp in UTC."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second difference end - start, in minutes as a double, not rounded."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)
