"""Timestamps, durations and UTC calendar fields.

All calculations use epoch microseconds, so results are independent of the session time zone and
its daylight saving rules.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayflow.functions.numbers import floor_div, truncated_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 format used by the feeds: date and time, with optional fractional seconds and UTC offset.
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
_UTC_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"Z\z"

# Timestamps are 64-bit microseconds. Reserve a year at each end so windows and offsets do not overflow.
MAX_EPOCH_MILLIS = (1 << 63) // 1000 - 366 * 86_400_000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def utc_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def utc_midnight(day: date) -> Column:
    """Create a timestamp literal for the start of the given UTC day."""
    return utc_literal(datetime(day.year, day.month, day.day))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from `start` to `end` in fractional `unit`s."""
    return micros_between(start, end) / to_micros(unit)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the elapsed time from `start` to `end` in whole `unit`s, truncated toward zero."""
    return truncated_div(micros_between(start, end), to_micros(unit))


def time_bucket_index(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(bucket_width))


def time_bucket_start(bucket_index: Column, bucket_width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket_index`."""
    return F.timestamp_micros(bucket_index * to_micros(bucket_width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def format_utc(timestamp: Column | str, *, millis: bool = False) -> Column:
    """Format a timestamp in UTC as `yyyy-MM-dd HH:mm:ss`, appending `.SSS` if `millis` is set."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    formatted = (
        epoch + time_bucket_index(timestamp, SECOND).cast("interval second")
    ).cast("string")
    fraction = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(formatted, F.lit("."), fraction) if millis else formatted


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range (about 292,000 years from the epoch)."""
    return F.timestamp_millis(
        F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]`, returning null for any other format.

    The time zone defaults to UTC, and fractional seconds are truncated to microseconds.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def parse_utc_timestamp(text: Column) -> Column:
    """The instant in text written exactly like `2025-12-30T08:15:00Z`; null for any other."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
