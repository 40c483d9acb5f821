"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_no(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_no(timestamp, HOUR) * HOUR)


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return the hours from start to end, rounded down. Negative if end is before start."""
    return floor((unix_micros(end) - unix_micros(start)) / (HOUR * 1_000_000))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from start to end in fractional days."""
    return (unix_micros(end) - unix_micros(start)) / (DAY * 1_000_000)
