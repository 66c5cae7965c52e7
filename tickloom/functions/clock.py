"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the
session time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from datetime import MAXYEAR, MINYEAR, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    current_timestamp,
    lit,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
    window,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EXCHANGE_ZONE = "America/New_York"

# Accepted timestamp formats: ISO-8601 in topic messages, and the vendor's bar key format.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_LOCAL_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_BAR_KEY_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"


def time_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return time_literal(date(1970, 1, 1))


def period_start(time_col: str | Column, duration: timedelta) -> Column:
    """Return the start of a timestamp's epoch-aligned tumbling window. Spark allows one window per projection."""
    return window(time_col, f"{duration // MICROSECOND} microseconds")["start"]


def utc_date(time_col: str) -> Column:
    """Return the calendar date of a UTC timestamp."""
    return col(time_col).cast("date")


def epoch_seconds(time_col: str) -> Column:
    """Return whole seconds since the epoch, truncated toward zero."""
    return (col(time_col) - epoch()).cast("long")


def epoch_minutes(minute_start_col: str) -> Column:
    """Return minutes since the epoch, so consecutive minutes differ by one."""
    return (epoch_seconds(minute_start_col) / 60).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds. Interval casts truncate to seconds, so the fraction is scaled first."""
    seconds = (end - start).cast("long")
    fraction = end - start - lit(SECOND) * seconds
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch())


def utc_now() -> Column:
    """Return the current query's start time as a UTC ``timestamp_ntz``."""
    return instant_to_utc(current_timestamp())


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to UTC. Assume UTC if there is no offset; return null for invalid input."""
    # Most timestamps are already in UTC, and skipping the time zone lookup halves the parsing time.
    parsed_utc = substring_index(text, "+", 1).try_cast("timestamp_ntz")
    converted_utc = instant_to_utc(text.try_cast("timestamp_ltz"))
    # Applying an offset can move a timestamp outside the year range supported by ISO-8601, Python and databases.
    is_convertible = text.rlike(rf"{_ISO_LOCAL_PATTERN}{_ISO_OFFSET_PATTERN}\z") & year(
        converted_utc
    ).between(MINYEAR, MAXYEAR)
    return when(text.rlike(rf"{_ISO_LOCAL_PATTERN}(?:\+00:00)?\z"), parsed_utc).when(
        is_convertible, converted_utc
    )


def format_iso_time(time_col: str) -> Column:
    """Format a UTC timestamp as ISO-8601 with six fractional digits, omitted for whole seconds."""
    text = replace(col(time_col).cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("2025-03-05T14:30:12.647000"), "0")
    return concat(when(text.contains("."), padded).otherwise(text), lit("+00:00"))


def parse_bar_time(text: Column) -> Column:
    """Read a bar's key, such as ``2025-03-05 09:31:00``, without a zone shift; other text gives null."""
    return when(text.rlike(_BAR_KEY_PATTERN), text).try_cast("timestamp_ntz")


def local_to_utc(time_col: str, zone: str) -> Column:
    """Convert local time to UTC. Timestamps in a DST gap or overlap use the offset before the transition."""
    return convert_timezone(lit(zone), lit("UTC"), time_col)


def utc_to_local(time_col: str, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), time_col)
