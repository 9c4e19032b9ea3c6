"""Date and ``timestamp_ntz`` arithmetic that is independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_lit(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def day_of(at: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return at.cast("date")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of ``day``."""
    return day.cast("timestamp_ntz")


def same_day_at(at: Column, time_of_day: time) -> Column:
    """Combine the date of ``at`` with ``time_of_day``."""
    return start_of_day(day_of(at)) + span(
        datetime.combine(date.min, time_of_day) - datetime.min
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_time(at: Column, step: timedelta) -> Column:
    """Round ``at`` down to a multiple of ``step``, measured from the start of its day."""
    day_start = start_of_day(day_of(at))
    return day_start + span(step) * F.floor(
        (at - day_start).cast("bigint") / step.total_seconds()
    )


def from_unix_seconds(seconds: Column) -> Column:
    """Convert fractional Unix epoch seconds to a UTC timestamp."""
    return timestamp_lit(date(1970, 1, 1)) + span(timedelta(seconds=1)) * seconds


def in_search_day(at: Column, day: Column) -> Column:
    """Check whether ``at`` is in the hub's search window for ``day``, which includes both midnight boundaries."""
    return at.between(start_of_day(day), start_of_day(F.date_add(day, 1)))


def search_days(at: Column) -> Column:
    """Return the dates whose search window contains ``at``: its own, plus the previous date at exactly midnight."""
    day = day_of(at)
    return F.when(at == start_of_day(day), F.array(F.date_sub(day, 1), day)).when(
        at.isNotNull(), F.array(day)
    )
