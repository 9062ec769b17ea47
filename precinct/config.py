"""Constants of the incident workload, gathered in one frozen config."""

from __future__ import annotations

from dataclasses import dataclass

# Offense categories per severity tier, matched exactly (case and spaces count).
SEVERITY_TIERS: tuple[tuple[int, tuple[str, ...]], ...] = (
    (3, ("HOMICIDE", "CRIMINAL SEXUAL ASSAULT", "ROBBERY")),
    (2, ("AGGRAVATED ASSAULT", "BURGLARY", "MOTOR VEHICLE THEFT")),
)
DEFAULT_SEVERITY = 1

# Hour-of-day buckets: (first hour, last hour, label); other hours are "Evening".
TIME_BUCKETS: tuple[tuple[int, int, str], ...] = (
    (0, 5, "Late Night"),
    (6, 11, "Morning"),
    (12, 17, "Afternoon"),
)
FALLBACK_BUCKET = "Evening"

# The 14 raw columns of an incident extract, in source order.
RAW_COLUMNS: tuple[str, ...] = (
    "id", "date", "primary_type", "description", "location_description",
    "arrest", "domestic", "beat", "district", "ward", "community_area",
    "year", "latitude", "longitude",
)

# Model inputs: numeric columns (median-filled, scaled) and categorical
# columns (mode-filled, one-hot encoded).
NUMERIC_INPUTS: tuple[str, ...] = (
    "crime_hour", "crime_month", "crime_dayofweek", "arrest_flag",
    "domestic_flag", "is_weekend", "high_risk_time",
)
CATEGORICAL_INPUTS: tuple[str, ...] = ("district", "community_area", "time_bucket")
MODEL_INPUTS: tuple[str, ...] = (
    "district", "community_area", "crime_hour", "crime_month", "crime_dayofweek",
    "time_bucket", "arrest_flag", "domestic_flag", "is_weekend", "high_risk_time",
)


@dataclass(frozen=True)
class RiskConfig:
    """Tunable parameters of cleaning, features, model and evaluation."""

    # Friday and Saturday under ISO numbering, as the published model used.
    weekend_days: tuple[int, ...] = (5, 6)
    high_risk_start_hour: int = 20
    high_risk_end_hour: int = 4
    high_severity_minimum: int = 2
    # risk_score = (severity_weight * severity + time_weight * high_risk_time
    #               + district_count + area_count) / divisor, all in thousandths.
    severity_weight_thousandths: int = 500
    time_weight_thousandths: int = 1000
    risk_divisor: int = 1000
    min_year: int = 2023
    extract_cap: int = 50_000
    threshold: float = 0.3
    test_share: float = 0.2
    seed: int = 42
    num_trees: int = 150
    max_depth: int = 12
    # Largest key count of a frequency or category table that is broadcast;
    # beyond it the join shuffles.
    max_broadcast_keys: int = 100_000


DEFAULT = RiskConfig()
