"""Per-incident features and the heuristic risk score.

The two frequency features attach a whole-table count per district and per
community area to every row. Both counts come from one grouping-sets
aggregate over the two key columns (a single scan with map-side partial
aggregation), checkpointed once in the shared folder so that no row passes
through the driver. The count tables have one row per key value; once
their size is checked against ``max_broadcast_keys`` they are broadcast, so
the large side is never shuffled. Beyond that bound the join falls back to
a shuffle join, which adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.config import DEFAULT, RiskConfig
from precinct.functions import high_risk_time, high_severity_target, is_weekend
from precinct.operators.cleaning import CLEANED_INCIDENTS_SQL
from precinct.session import materialize

FREQUENCY_KEYS: Mapping[str, str] = {
    "district": "district_crime_count",
    "community_area": "community_crime_count",
}


def _grouped_counts(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    cols = list(keys)
    return (
        df.select(*cols)
        .groupingSets([[c] for c in cols], *cols)
        .agg(F.count("*").alias("_n"), *[F.grouping(c).alias(f"_g_{c}") for c in cols])
    )


def add_frequencies(
    df: DataFrame,
    keys: Mapping[str, str] = FREQUENCY_KEYS,
    max_broadcast_keys: int = DEFAULT.max_broadcast_keys,
) -> DataFrame:
    """Attach, to every row, the number of rows sharing each key; 0 for a null key.

    A null key matches nothing (plain equi-join), so its count is 0, not the
    size of the null group. The row count is preserved. Both count tables
    come from one checkpointed grouping-sets aggregate; each is broadcast
    when it has at most ``max_broadcast_keys`` rows.
    """
    counts = materialize(_grouped_counts(df, keys))
    out = df
    for c, name in keys.items():
        key = f"_k_{c}"
        table = counts.where((F.col(f"_g_{c}") == 0) & F.col(c).isNotNull()).select(
            F.col(c).alias(key), F.col("_n").alias(name)
        )
        if table.count() <= max_broadcast_keys:
            table = F.broadcast(table)
        out = out.join(table, out[c] == table[key], "left").drop(key)
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))
    return out


def row_flags(cleaned: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Weekend, night-risk and high-severity flags: the features that need no other row."""
    return cleaned.withColumns({
        "is_weekend": is_weekend(F.col("crime_dayofweek"), config.weekend_days),
        "high_risk_time": high_risk_time(
            F.col("crime_hour"), config.high_risk_start_hour, config.high_risk_end_hour
        ),
        "high_severity_target": high_severity_target(
            F.col("severity_score"), config.high_severity_minimum
        ),
    })


def incident_features(cleaned: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Weekend, night-risk, target and area-frequency features plus the risk score.

    The risk score is ``risk_score(config)``. Counts cover the whole cleaned
    table, so they are computed after cleaning.
    """
    counted = add_frequencies(row_flags(cleaned, config), max_broadcast_keys=config.max_broadcast_keys)
    return counted.withColumn("risk_score", risk_score(config)).select(*schemas.names(schemas.FEATURES))


def risk_score(config: RiskConfig = DEFAULT) -> Column:
    """(500 * severity + 1000 * high_risk_time + district count + area count) / 1000.

    With the default weights the numerator is an exact integer number of
    thousandths, divided once into the nearest double.
    """
    thousandths = (
        F.col("severity_score").cast("bigint") * config.severity_weight_thousandths
        + F.col("high_risk_time").cast("bigint") * config.time_weight_thousandths
        + F.col("district_crime_count")
        + F.col("community_crime_count")
    )
    return thousandths.cast("double") / F.lit(float(config.risk_divisor))


# Reference SQL (DuckDB dialect) over a table named ``incidents``.

def _features_sql(cleaned_sql: str) -> str:
    return f"""
WITH cleaned AS ({cleaned_sql}),
flagged AS (
  SELECT *,
         CASE WHEN crime_dayofweek IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN crime_hour >= 20 OR crime_hour <= 4 THEN 1 ELSE 0 END AS high_risk_time,
         CASE WHEN severity_score >= 2 THEN 1 ELSE 0 END AS high_severity_target
  FROM cleaned),
d AS (SELECT district, count(*) AS n FROM cleaned WHERE district IS NOT NULL GROUP BY district),
a AS (SELECT community_area, count(*) AS n FROM cleaned WHERE community_area IS NOT NULL GROUP BY community_area),
counted AS (
  SELECT f.*, CAST(coalesce(d.n, 0) AS BIGINT) AS district_crime_count,
         CAST(coalesce(a.n, 0) AS BIGINT) AS community_crime_count
  FROM flagged f LEFT JOIN d ON f.district = d.district
  LEFT JOIN a ON f.community_area = a.community_area)
SELECT *, CAST(500 * severity_score + 1000 * high_risk_time + district_crime_count
               + community_crime_count AS DOUBLE) / 1000 AS risk_score
FROM counted
"""


INCIDENT_FEATURES_SQL = _features_sql(CLEANED_INCIDENTS_SQL)
