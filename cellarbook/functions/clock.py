"""Timestamp parsing, period filters and local date and time expressions for a fixed UTC offset."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarbook.settings import Period

_DATE = r"^ *\d\d\d\d-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_END = r" *\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO date with optional time and offset (default UTC) as a timestamp; null if invalid."""
    return (
        F.when(text.rlike(_DATE + _TIME + _ZONE + _END), text)
        .when(text.rlike(_DATE + _TIME + _END), F.concat(F.trim(text), F.lit("Z")))
        .when(text.rlike(_DATE + _END), F.concat(F.trim(text), F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def in_period(instant: Column, period: Period) -> Column:
    """Return whether the timestamp is in the period. Null input gives null, or false if the period is unbounded."""
    if period.start and period.end:
        return (instant >= period.start) & (instant < period.end)
    if period.start:
        return instant >= period.start
    return instant < period.end if period.end else instant.isNotNull()


def month_overlaps(month_start: Column, period: Period) -> Column:
    """Return whether the UTC month beginning on `month_start` overlaps the period."""
    lower_bound = period.start.date().replace(day=1) if period.start else date.min
    upper_bound = (period.end - timedelta.resolution).date() if period.end else date.max
    return month_start.between(lower_bound.isoformat(), upper_bound.isoformat())


def may_be_in_period(text: Column, period: Period) -> Column:
    """Build a cheap pre-filter on raw timestamp strings that keeps every value in the period.

    ISO dates sort lexicographically, and no UTC offset shifts a date by more than a day. The predicate is
    pushed down to the Parquet scan, so most rows are never parsed. Strings with leading spaces always pass.
    """
    predicate = text.isNotNull()
    if period.start:
        predicate &= text >= (period.start.date() - timedelta(days=1)).isoformat()
    if period.end:
        predicate &= text < (period.end.date() + timedelta(days=2)).isoformat()
    return predicate | text.startswith(" ")


def local_date(instant: Column | str, utc_offset: Column | int = 0) -> Column:
    """Return the local date at `utc_offset` hours from UTC."""
    return F.date_from_unix_date(
        F.floor((F.unix_seconds(instant) + utc_offset * 3600) / 86400).cast("int")
    )


def local_hour(instant: Column | str, utc_offset: Column | int = 0) -> Column:
    """Return the local hour (0-23) at `utc_offset` hours from UTC."""
    return F.pmod(F.floor(F.unix_seconds(instant) / 3600) + utc_offset, 24).cast("int")


def local_weekday(instant: Column | str, utc_offset: Column | int = 0) -> Column:
    """Return the local weekday (Monday = 0) at `utc_offset` hours from UTC."""
    return F.weekday(local_date(instant, utc_offset))


def local_month(instant: Column | str, utc_offset: Column | int = 0) -> Column:
    """Return the first day of the local month at `utc_offset` hours from UTC."""
    return F.trunc(local_date(instant, utc_offset), "month")


def local_midnight(day: Column | str, utc_offset: Column | int = 0) -> Column:
    """Return the start-of-day timestamp for a date at `utc_offset` hours from UTC."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * 86400 - utc_offset * 3600
    )


def days_between(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` (inclusive) to `end` (exclusive); null if the range is empty."""
    return F.when(start < end, F.sequence(start, F.date_sub(end, 1)))
