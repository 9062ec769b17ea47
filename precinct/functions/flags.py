"""0/1 flags and severity tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from precinct.config import DEFAULT, DEFAULT_SEVERITY, SEVERITY_TIERS


def bool_flag(text: Column) -> Column:
    """1 when the text, lower-cased and untrimmed, equals 'true'; else 0 (null too)."""
    return F.when(F.lower(text) == F.lit("true"), 1).otherwise(0).cast("int")


def severity_score(
    primary_type: Column,
    tiers: Sequence[tuple[int, Sequence[str]]] = SEVERITY_TIERS,
    default: int = DEFAULT_SEVERITY,
) -> Column:
    """Severity tier of an offense category, matched exactly; others get ``default``."""
    expr = None
    for score, names in tiers:
        cond = primary_type.isin(*names)
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(default).cast("int")


def is_weekend(dow_iso: Column, days: Sequence[int] = DEFAULT.weekend_days) -> Column:
    """1 when the ISO day number is one of ``days`` (Friday and Saturday by default)."""
    return F.when(dow_iso.isin(*days), 1).otherwise(0).cast("int")


def high_risk_time(
    hour: Column, start: int = DEFAULT.high_risk_start_hour, end: int = DEFAULT.high_risk_end_hour
) -> Column:
    """1 for night hours: at or after ``start`` or at or before ``end``."""
    return F.when((hour >= start) | (hour <= end), 1).otherwise(0).cast("int")


def high_severity_target(severity: Column, minimum: int = DEFAULT.high_severity_minimum) -> Column:
    """1 when the severity tier is at least ``minimum``."""
    return F.when(severity >= minimum, 1).otherwise(0).cast("int")
