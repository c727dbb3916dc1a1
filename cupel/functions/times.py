"""UTC date and time helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
WEEK_MS = 168 * HOUR_MS
HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS

# The first millisecond of the year 1 and the last of the year 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    """Check whether producer-supplied epoch milliseconds fall within the years 1 to 9999."""
    return epoch_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if they are out of range."""
    return when(is_valid_epoch_ms(epoch_ms), timestamp_millis(epoch_ms))


def epoch_ms_to_truncated_timestamp(epoch_ms: Column) -> Column:
    """Like `epoch_ms_to_timestamp`, but truncate toward zero to whole seconds."""
    return when(
        is_valid_epoch_ms(epoch_ms), timestamp_millis(epoch_ms - epoch_ms % 1000)
    )


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of length `seconds`."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return interval_start(timestamp, HOUR_SECONDS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the start date of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
