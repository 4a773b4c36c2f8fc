"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, unix_micros

EPOCH = "1970-01-01"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a timestamp_ntz literal."""
    return lit(text).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a timestamp_ntz in UTC."""
    return timestamp_ntz_literal(EPOCH) + unix_micros(timestamp) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two timestamp_ntz values as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp_ntz to the hour. Avoids date_trunc, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
