"""Truncate timestamps to calendar periods in UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default train/test cutoff: models train on earlier rows and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 1, tzinfo=UTC)


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
