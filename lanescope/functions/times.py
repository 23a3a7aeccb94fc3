"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)


def period_number(moment: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the Unix epoch and a timestamp."""
    return floor(unix_seconds(moment) / duration.total_seconds())


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(moment, timedelta(days=1)).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(moment), "month")


def gap_exceeds(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Check whether ``end`` is more than ``max_gap`` after ``start``, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) > max_gap // timedelta(microseconds=1)
