"""Helpers for ``timestamp_ntz`` values interpreted as UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_ISO_SECONDS_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def parse_report_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits; otherwise return null."""
    return _parse_timestamp(text, rf"\A({_ISO_SECONDS_PATTERN}(?:\.\d{{1,6}})?)\z")


def parse_stix_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z``; otherwise return null."""
    return _parse_timestamp(text, rf"\A({_ISO_SECONDS_PATTERN}(?:\.\d+)?)Z\z")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it is stable across task retries."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat()).cast("timestamp_ntz")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def hours_interval(hours: int) -> Column:
    """Build an interval to add to a timestamp or compare with a timestamp difference."""
    return F.make_dt_interval(F.lit(0), F.lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_hours: int) -> Column:
    """Return the index of the timestamp's ``bucket_hours``-wide bucket, counted from year 1."""
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    return F.floor((timestamp - origin).cast("long") / (bucket_hours * 3600))


def _parse_timestamp(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
