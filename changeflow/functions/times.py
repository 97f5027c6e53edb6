"""Timestamp parsing, formatting and UTC date arithmetic."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    regexp_extract,
    timestamp_add,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from changeflow.functions.numbers import floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_COMPLETE_ISO_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"
# Capture groups: date, hours and minutes, seconds, offset.
_ISO_PATTERN = r"^ *(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""

    def extract(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, _ISO_PATTERN, group), lit("")), lit(default)
        )

    normalized = concat(
        regexp_extract(text, _ISO_PATTERN, 1),
        lit("T"),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    )
    iso_string = when(text.rlike(_COMPLETE_ISO_PATTERN), text).when(
        text.rlike(_ISO_PATTERN), normalized
    )
    return iso_string.try_cast("timestamp")


def instant(moment: datetime) -> Column:
    """Create a timestamp literal. Require an explicit time zone to avoid using the host's."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return lit(moment.isoformat()).cast("timestamp")


def to_milliseconds(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of ``unit`` intervals from ``start`` to ``end``, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return floor_div(micros, microseconds(unit))


def epoch_hour(time: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_seconds(time), SECONDS_PER_HOUR)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(time), SECONDS_PER_DAY).cast("int")
    )


def utc_week(time: Column | str) -> Column:
    """Return the week index since the Unix epoch. Weeks start on Monday at midnight UTC."""
    days_from_monday_to_epoch = 3
    return floor_div(unix_date(utc_day(time)) + days_from_monday_to_epoch, 7)


def utc_text(time: Column | str) -> Column:
    """Format a timestamp to second precision in the CDC feed's format: ``2025-03-04T09:15:00Z``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
    return concat(translate(utc_string, " ", "T"), lit("Z"))
