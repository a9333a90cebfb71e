"""UTC date and time helpers, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)


def epoch_hour(timestamp: Column | str = "measurement_timestamp") -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 3600)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return timestamp_seconds(hour * 3600)


def epoch_day(timestamp: Column | str = "measurement_timestamp") -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / 86400).cast("int")


def utc_date(timestamp: Column | str = "measurement_timestamp") -> Column:
    return date_from_unix_date(epoch_day(timestamp))


def is_weekend(day: Column) -> Column:
    """Return whether an `epoch_day` is a Saturday or Sunday. Day 0 was a Thursday."""
    return pmod(day, lit(7)).isin(2, 3)


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    with_offset = when(text.rlike(_ISO_TIME + r"(Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.when(
        text.rlike(_ISO_TIME + r"\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with microseconds and an offset. Round-trips through `parse_instant`."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
