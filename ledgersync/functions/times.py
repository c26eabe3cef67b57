"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def start_of_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    epoch_seconds = floor(seconds_between(start_of_day(date(1970, 1, 1)), timestamp))
    return floor(epoch_seconds / interval.total_seconds())
