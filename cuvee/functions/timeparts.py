"""Calendar parts of timestamps in UTC, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two instants in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)
