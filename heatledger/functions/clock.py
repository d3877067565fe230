"""Wall-clock arithmetic that is independent of the session and system time zones.

Readings have a local date and an ``HH:mm:ss`` string. For ordering and differences these are converted to
*wall-clock seconds*: seconds since 1970-01-01 00:00:00, treating every day as exactly 24 hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    lit,
    rlike,
    substring,
    timestamp_add,
    trunc,
    unix_date,
)

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def is_valid_time(time: Column | str) -> Column:
    """Check whether a string is exactly ``HH:mm:ss`` from 00:00:00 to 23:59:59; false for null."""
    return coalesce(rlike(time, lit(_TIME_PATTERN)), lit(False))


def clock_hour(time: Column | str = "time_value") -> Column:
    """Extract the hour (0 to 23) from an ``HH:mm:ss`` string."""
    return substring(time, 1, 2).try_cast("int")


def seconds_of_day(time: Column | str = "time_value") -> Column:
    """Convert an ``HH:mm:ss`` string to seconds since midnight."""
    minutes, seconds = (substring(time, start, 2).try_cast("int") for start in (4, 7))
    return clock_hour(time) * HOUR + minutes * 60 + seconds


def wall_seconds(
    date: Column | str = "date_value", time: Column | str = "time_value"
) -> Column:
    """Convert a date and an ``HH:mm:ss`` string to wall-clock seconds."""
    return unix_date(date).cast("bigint") * DAY + seconds_of_day(time)


def from_seconds(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 00:00:00 to a ``timestamp_ntz``."""
    return timestamp_add("SECOND", seconds, timestamp_literal(_EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from one ``timestamp_ntz`` to another."""
    return (end - start).cast("bigint")


def to_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00:00."""
    return seconds_between(timestamp_literal(_EPOCH), timestamp)


def local_time(epoch_seconds: Column | str, time_zone: Column) -> Column:
    """Convert epoch seconds to local time in the given time zone, as a ``timestamp_ntz``."""
    return convert_timezone(lit("UTC"), time_zone, from_seconds(epoch_seconds))


def format_time(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` that has no fractional seconds as ``HH:mm:ss``.

    ``date_format`` converts through the session time zone and would shift times that fall in a DST gap.
    """
    return substring(timestamp.cast("string"), -8, 8)


def month_start(date: Column | str = "date_value") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
