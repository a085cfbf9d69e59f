"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain `F.lit` would tie the value to a time zone."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def date_key(timestamp: Column) -> Column:
    """Return the date as a yyyymmdd integer."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the signed number of calendar days from `start` to `end`."""
    return F.datediff(end, start)


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to `timestamp`."""
    return timestamp - timestamp_ntz_lit(_EPOCH)


def is_later_by(timestamp: Column, start: Column, gap: timedelta) -> Column:
    """Return whether `timestamp` is more than `gap` after `start`."""
    return timestamp > start + F.lit(gap)


def overlaps(
    start: Column, end: Column, other_start: Column, other_end: Column
) -> Column:
    """Return whether two closed intervals overlap; null if a null bound makes this unknown."""
    return (start <= other_end) & (end >= other_start)
