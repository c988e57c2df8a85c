"""Parsing, formatting and bucketing of timestamps.

All functions use UTC, regardless of the session or system time zone. Unparseable strings return
null instead of raising an error.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp formats. Invalid dates are rejected by the subsequent cast.
PLAY_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
EXPORT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z\z"
COMPACT_TIMESTAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
CURSOR_PATTERN = r"^\s*(\d{1,14})\s*\z"

# The first and last epoch millisecond of the years 1 to 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.lit(as_utc(dt))


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_play_time(text: Column) -> Column:
    """Parse a timestamp like `2024-11-05T08:15:42.107Z`.

    Fractional seconds are optional and truncated to microseconds.
    """
    return F.when(text.rlike(PLAY_TIME_PATTERN), text.try_cast("timestamp_ltz"))


def parse_iso_seconds(text: Column) -> Column:
    """Parse a whole-second timestamp like `2024-11-05T08:15:42Z`. Zero padding is optional."""
    return F.when(text.rlike(EXPORT_TIME_PATTERN), text.try_cast("timestamp_ltz"))


def from_epoch_ms(text: Column) -> Column:
    """Convert integer epoch milliseconds within the years 1 to 9999 to a timestamp."""
    millis = text.try_cast("bigint")
    return F.when(
        millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(millis)
    )


def parse_export_time(text: Column) -> Column:
    """Parse an export record's timestamp from whole-second ISO format or epoch milliseconds."""
    return F.coalesce(parse_iso_seconds(text), from_epoch_ms(text))


def parse_cursor(text: Column | str) -> Column:
    """Parse a saved cursor of 1 to 14 digits as epoch milliseconds, trimming whitespace."""
    return F.regexp_extract(text, CURSOR_PATTERN, 1).try_cast("bigint")


def period_number(time: Column | str, interval: timedelta) -> Column:
    """Count full intervals from the Unix epoch to `time`. `interval` must be whole seconds."""
    return F.floor(F.unix_seconds(time) / interval.total_seconds())


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, timedelta(days=1)).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def utc_week(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def truncate_to_utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(time, timedelta(hours=1)) * 3600)


def hour_of_day(time: Column | str) -> Column:
    """Return a timestamp's UTC hour, from 0 to 23."""
    return F.pmod(period_number(time, timedelta(hours=1)), 24).cast("int")


def format_compact_timestamp(time: Column) -> Column:
    """Format a timestamp as UTC `yyyyMMdd_HHmmss`, the format used in object names."""
    day = utc_date(time)
    second_of_day = F.pmod(F.unix_seconds(time), 86400)
    return F.format_string(
        "%04d%02d%02d_%02d%02d%02d",
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a UTC `yyyyMMdd_HHmmss` string. The inverse of `format_compact_timestamp`."""
    iso = F.regexp_replace(text, COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(text.rlike(COMPACT_TIMESTAMP_PATTERN), parse_play_time(iso))
