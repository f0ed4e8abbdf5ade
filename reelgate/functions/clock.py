"""UTC time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

_MICROSECOND = timedelta(microseconds=1)


def micros(duration: timedelta) -> int:
    return duration // _MICROSECOND


def to_epoch_micros(instant: datetime) -> int:
    """Convert a datetime, which must be timezone-aware, to microseconds since the Unix epoch."""
    return micros(instant - datetime.fromtimestamp(0, UTC))


def from_epoch_micros(epoch_micros: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + epoch_micros * _MICROSECOND


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike interval arithmetic, this is unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(instant) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def exceeds_duration(
    duration: timedelta, start: Column | str, end: Column | str
) -> Column:
    """Check whether the time from ``start`` to ``end`` is strictly greater than ``duration``."""
    return micros_between(start, end) > micros(duration)
