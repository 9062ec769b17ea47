"""Column-level functions: date parsing, flags, severity and exact means.

Every function returns a built-in Spark ``Column`` expression, so the work
stays inside whole-stage code generation with no Python on the hot path.
"""

from precinct.functions.flags import (
    bool_flag, high_risk_time, high_severity_target, is_weekend, severity_score,
)
from precinct.functions.means import exact_mean, rounded_ratio
from precinct.functions.timestamps import (
    day_of_week, day_of_week_sunday_first, parse_timestamp, time_bucket,
)

__all__ = [
    "bool_flag", "day_of_week", "day_of_week_sunday_first", "exact_mean", "rounded_ratio",
    "high_risk_time", "high_severity_target", "is_weekend", "parse_timestamp",
    "severity_score", "time_bucket",
]
