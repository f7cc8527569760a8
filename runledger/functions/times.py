"""UTC date and time arithmetic, computed on epoch microseconds to be independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.numbers import floor_div
from runledger.vocabulary import REPORT_HOUR

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Options for to_json and from_json, which truncate timestamps to milliseconds by default.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_ISO_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal."""
    return F.lit(as_utc(dt))


def periods_since_epoch(timestamp: Column | str, length: int) -> Column:
    """Return the number of whole periods of ``length`` microseconds from the epoch to ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), length)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return F.timestamp_micros(periods_since_epoch(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def next_report_date(timestamp: Column | str) -> Column:
    """Return the date of the first daily report due strictly after ``timestamp``."""
    days = floor_div(F.unix_micros(timestamp) - REPORT_HOUR * HOUR, DAY) + 1
    return F.date_from_unix_date(days.cast("int"))


def add_duration(timestamp: Column | str, offset: timedelta) -> Column:
    """Add an exact duration to ``timestamp``. Adding an interval would count days in the session time zone."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset. Return null for any other text.

    A plain cast would also accept a year or time of day on its own, and would apply the session time zone.
    """
    normalized = (
        F.when(
            text.rlike(
                rf"{_ISO_MINUTE_PATTERN}{_ISO_SECONDS_PATTERN}{_ISO_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_ISO_MINUTE_PATTERN}{_ISO_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"{_ISO_MINUTE_PATTERN}{_ISO_ZONE_PATTERN}\z"),
            F.regexp_replace(text, _ISO_MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(rf"{_ISO_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z")))
    )
    return normalized.try_cast("timestamp")


def format_time(timestamp: Column | str) -> Column:
    """Render as ``2024-01-30 04:05:06+00:00``, with six fraction digits unless they are all zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = F.timestamp_add(
        "SECOND", periods_since_epoch(timestamp, SECOND), epoch
    ).cast("string")
    micros = F.pmod(F.unix_micros(timestamp), SECOND)
    fraction = F.when(micros == 0, "").otherwise(F.format_string(".%06d", micros))
    return F.concat(whole_seconds, fraction, F.lit("+00:00"))
