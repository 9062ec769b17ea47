"""Zone-free timestamp parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from precinct.config import FALLBACK_BUCKET, TIME_BUCKETS

# Whole-text shape of an accepted local time: date, 'T' or one space, time,
# optional fraction. Calendar validity is left to the cast.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_timestamp(text: Column) -> Column:
    """Read date text as a ``timestamp_ntz``; null unless it is a real local time.

    ``try_cast`` alone is too lax (it accepts a bare year and surrounding
    spaces), so the text must first match the full pattern. Impossible
    calendar values (Feb 30, hour 25) make the cast return null. No session
    time zone is involved, so daylight-saving gaps do not shift the hour.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def day_of_week(ts: Column) -> Column:
    """ISO day number: Monday 1 to Sunday 7."""
    return (F.weekday(ts) + F.lit(1)).cast("int")


def day_of_week_sunday_first(ts: Column) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(ts).cast("int")


def time_bucket(hour: Column) -> Column:
    """Label an hour of day; hours outside the listed buckets (null too) are Evening."""
    expr = None
    for first, last, label in TIME_BUCKETS:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(FALLBACK_BUCKET)
