"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    lit,
    overlay,
    regexp_extract,
    replace,
    trunc,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)
_ISO_TIME = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def at(timestamp: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column | str) -> Column:
    """Parse a strict ISO 8601 string, dropping its UTC offset without applying it. Return null if invalid."""
    return regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def parse_time_sql(text_sql: str) -> str:
    """Build the SQL equivalent of `parse_time` for use in view definitions."""
    return f"try_cast(regexp_extract({text_sql}, r'{_ISO_TIME}', 1) AS TIMESTAMP_NTZ)"


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp to match the CDC feed: ISO 8601 with six fractional digits and a Z suffix."""
    text = replace(_to_column(timestamp).cast("string"), lit(" "), lit("T"))
    # The cast drops trailing zeros from fractional seconds; overlaying onto the template restores them.
    return overlay(lit("0000-00-00T00:00:00.000000Z"), text, 1)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    millis = _to_column(millis)
    min_millis, max_millis = (
        (bound - _EPOCH) // _MILLISECOND for bound in (datetime.min, datetime.max)
    )
    return when(
        millis.between(min_millis, max_millis), at(_EPOCH) + lit(_MILLISECOND) * millis
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)").cast("double")


def is_within_interval(
    left: Column | str, right: Column | str, interval: timedelta
) -> Column:
    """Check whether two timestamps are at most `interval` apart in either direction. Null if either is null."""
    return F.abs(_to_column(left) - _to_column(right)) <= lit(interval)


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a clock-aligned multiple of `interval`, which must be whole seconds."""
    origin = at(datetime.min)
    seconds = (_to_column(timestamp) - origin).cast("bigint")
    return origin + lit(interval) * floor(seconds / int(interval.total_seconds()))


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def next_midnight(timestamp: Column | str) -> Column:
    """Return the start of the day after the given timestamp or date."""
    return date_add(day_of(timestamp), 1).cast("timestamp_ntz")
