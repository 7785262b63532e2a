"""UTC time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from tidegate.functions.values import ColumnOrName

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssX"
_ISO_SECONDS_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)

# Epoch seconds at the start of the years 1 and 10000.
MIN_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800


def time_bucket(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Return the number of whole intervals of `seconds` between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds`."""
    return timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add `seconds` to the timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def day_start(date: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on the date."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, rounded down."""
    return floor(seconds_between(start, end))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from `start` to `end`, including the fractional part."""
    return seconds_between(start, end) / HOUR


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounding down. Returns null outside the years 1 to 9999."""
    in_range = (seconds >= MIN_EPOCH_SECOND) & (seconds < END_EPOCH_SECOND)
    return when(in_range, timestamp_seconds(floor(seconds)))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """The instant written like 2026-07-17T01:00:00Z, with a fraction of a second only if it has one."""
    in_utc = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(in_utc.cast("string"), " ", "T"), lit("Z"))


def parse_instant(text: Column) -> Column:
    """A real UTC time written exactly like 2026-07-17T01:00:00Z, or null."""
    return when(text.rlike(_ISO_SECONDS_PATTERN), text.try_cast("timestamp"))
