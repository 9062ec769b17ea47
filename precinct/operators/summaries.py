"""Published summaries: one grouping key, counts and exact rounded means.

Each summary is a partial + final hash aggregate: every task pre-aggregates
its rows, so the shuffle carries one small row per key and task however
large or skewed the input. Results are tiny (one row per key) and are sorted
by the summary's published order, with ties broken by the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions import exact_mean
from precinct.operators.cleaning import CLEANED_INCIDENTS_SQL
from precinct.operators.features import INCIDENT_FEATURES_SQL
from precinct.session import materialize

def _n() -> Column:
    return F.count("*").alias("crime_count")


def _risk(digits: int = 3) -> Column:
    return exact_mean(F.col("risk_score"), digits, scale=3)


def _int_mean(name: str, digits: int) -> Column:
    return exact_mean(F.col(name), digits)


def order_summary(df: DataFrame, by: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort on (column, descending) pairs; ascending keys put nulls last."""
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in by]
    return df.orderBy(*cols)


# Published sort order of each summary: (column, descending) pairs.
SUMMARY_ORDER: Mapping[str, Sequence[tuple[str, bool]]] = {
    "crime_by_type": [("crime_count", True), ("primary_type", False)],
    "crime_by_hour": [("crime_hour", False)],
    "crime_by_district": [("crime_count", True), ("district", False)],
    "crime_by_time_bucket": [("crime_count", True), ("time_bucket", False)],
    "crime_hotspots": [("crime_count", True), ("community_area", False)],
    "risk_summary_by_district": [("avg_risk_score", True), ("district", False)],
    "risk_summary_by_hour": [("crime_hour", False)],
    "risk_summary_by_type": [("crime_count", True), ("primary_type", False)],
    "dashboard_district_summary": [("district", False)],
    "dashboard_hour_summary": [("crime_hour", False)],
    "dashboard_type_summary": [("crime_count", True), ("primary_type", False)],
    "beat_hotspots": [("crime_count", True), ("beat", False)],
    "arrest_rate_by_type": [("primary_type", False), ("crime_year", False)],
}


def _sorted(name: str, df: DataFrame) -> DataFrame:
    return order_summary(df, SUMMARY_ORDER[name])


# Summaries of the cleaned table.

def crime_by_type(cleaned: DataFrame) -> DataFrame:
    """Incident count per exact offense category text."""
    return _sorted("crime_by_type", cleaned.groupBy("primary_type").agg(_n()))


def crime_by_hour(cleaned: DataFrame) -> DataFrame:
    """Incident count per hour of day; hours without rows are absent."""
    return _sorted("crime_by_hour", cleaned.groupBy("crime_hour").agg(_n()))


def crime_by_district(cleaned: DataFrame) -> DataFrame:
    """Count, mean severity (2 decimals) and arrest rate (3 decimals) per district.

    Null districts form one group.
    """
    agg = cleaned.groupBy("district").agg(
        _n(),
        _int_mean("severity_score", 2).alias("avg_severity"),
        _int_mean("arrest_flag", 3).alias("arrest_rate"),
    )
    return _sorted("crime_by_district", agg)


def crime_by_time_bucket(cleaned: DataFrame) -> DataFrame:
    """Incident count per time-of-day bucket."""
    return _sorted("crime_by_time_bucket", cleaned.groupBy("time_bucket").agg(_n()))


def crime_hotspots(cleaned: DataFrame) -> DataFrame:
    """Count, mean severity and mean position per non-null community area.

    Plain means: no clustering and no top-k, every area is a row. The null
    filter is pushed below the aggregate, down to the scan.
    """
    agg = (
        cleaned.where(F.col("community_area").isNotNull())
        .groupBy("community_area")
        .agg(
            _n(),
            _int_mean("severity_score", 2).alias("avg_severity"),
            exact_mean(F.col("latitude"), 6, scale=9).alias("center_latitude"),
            exact_mean(F.col("longitude"), 6, scale=9).alias("center_longitude"),
        )
    )
    return _sorted("crime_hotspots", agg)


# Summaries of the feature table.

def risk_summary_by_district(features: DataFrame) -> DataFrame:
    """Count, mean risk score and high-severity rate (3 decimals) per district."""
    agg = features.groupBy("district").agg(
        _n(),
        _risk().alias("avg_risk_score"),
        _int_mean("high_severity_target", 3).alias("high_severity_rate"),
    )
    return _sorted("risk_summary_by_district", agg)


def risk_summary_by_hour(features: DataFrame) -> DataFrame:
    """Count and mean risk score per hour of day."""
    agg = features.groupBy("crime_hour").agg(_n(), _risk().alias("avg_risk_score"))
    return _sorted("risk_summary_by_hour", agg)


def risk_summary_by_type(features: DataFrame) -> DataFrame:
    """Count and mean risk score per exact offense category text."""
    agg = features.groupBy("primary_type").agg(_n(), _risk().alias("avg_risk_score"))
    return _sorted("risk_summary_by_type", agg)


def dashboard_district_summary(features: DataFrame) -> DataFrame:
    """District panel: volume, risk, severity, arrest and domestic rates (3 decimals)."""
    agg = features.groupBy("district").agg(
        _n(),
        _risk().alias("avg_risk_score"),
        _int_mean("high_severity_target", 3).alias("high_severity_rate"),
        _int_mean("arrest_flag", 3).alias("avg_arrest_rate"),
        _int_mean("domestic_flag", 3).alias("avg_domestic_rate"),
    )
    return _sorted("dashboard_district_summary", agg)


def dashboard_hour_summary(features: DataFrame) -> DataFrame:
    """Time panel: volume, mean risk and high-severity rate per hour of day."""
    agg = features.groupBy("crime_hour").agg(
        _n(),
        _risk().alias("avg_risk_score"),
        _int_mean("high_severity_target", 3).alias("high_severity_rate"),
    )
    return _sorted("dashboard_hour_summary", agg)


def dashboard_type_summary(features: DataFrame) -> DataFrame:
    """Category panel: volume, mean risk and high-severity rate per offense category."""
    agg = features.groupBy("primary_type").agg(
        _n(),
        _risk().alias("avg_risk_score"),
        _int_mean("high_severity_target", 3).alias("high_severity_rate"),
    )
    return _sorted("dashboard_type_summary", agg)


def _plain_mean(name: str, scale: int) -> Column:
    # Exact decimal sum, one division into a double: independent of partitioning.
    value = F.col(name)
    total = F.sum(value.cast(f"decimal({min(19 + scale, 28)},{scale})"))
    return total.cast("double") / F.count(value)


def overview_kpis(features: DataFrame) -> DataFrame:
    """One row: incident count, mean risk score and high-severity rate, unrounded."""
    return features.agg(
        _n(),
        _plain_mean("risk_score", 3).alias("avg_risk_score"),
        _plain_mean("high_severity_target", 0).alias("high_severity_rate"),
    )


def density_grid(features: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count and unrounded mean risk per latitude/longitude cell.

    A row's cell is floor(latitude * 100), floor(longitude * 100) by default.
    """
    cells = features.select(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("lon_cell"),
        "risk_score",
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(_n(), _plain_mean("risk_score", 3).alias("avg_risk_score"))


CLEANED_SUMMARIES = {
    "crime_by_type": crime_by_type,
    "crime_by_hour": crime_by_hour,
    "crime_by_district": crime_by_district,
    "crime_by_time_bucket": crime_by_time_bucket,
    "crime_hotspots": crime_hotspots,
}
RISK_SUMMARIES = {
    "risk_summary_by_district": risk_summary_by_district,
    "risk_summary_by_hour": risk_summary_by_hour,
    "risk_summary_by_type": risk_summary_by_type,
}
DASHBOARD_SUMMARIES = {
    "dashboard_district_summary": dashboard_district_summary,
    "dashboard_hour_summary": dashboard_hour_summary,
    "dashboard_type_summary": dashboard_type_summary,
}


def stage_shapes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Rows ``(stage, n_rows, n_columns)``, one per named stage, as one lazy job."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("stage"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_reconciliation(cleaned: DataFrame, features: DataFrame) -> DataFrame:
    """Check each of the eleven summaries accounts for every cleaned row exactly once.

    total is the sum of a summary's crime_count; expected is the cleaned row
    count (non-null areas only for the hotspot table).
    """
    counts = cleaned.agg(
        F.count("*").alias("all_rows"), F.count("community_area").alias("area_rows")
    ).first()
    parts = [(name, fn(cleaned)) for name, fn in CLEANED_SUMMARIES.items()]
    parts += [(name, fn(features)) for name, fn in {**RISK_SUMMARIES, **DASHBOARD_SUMMARIES}.items()]
    totals = None
    for name, df in parts:
        expected = counts["area_rows"] if name == "crime_hotspots" else counts["all_rows"]
        t = df.agg(F.sum("crime_count").cast("bigint").alias("total")).select(
            F.lit(name).alias("summary"),
            F.coalesce(F.col("total"), F.lit(0).cast("bigint")).alias("total"),
            F.lit(expected).cast("bigint").alias("expected"),
        )
        totals = t if totals is None else totals.unionByName(t)
    return totals.withColumn("balanced", F.col("total") == F.col("expected"))


# Reference SQL (DuckDB dialect) over a table named ``incidents``. An exact
# mean at d decimals of values carrying s exact decimals is computed from
# the integer sum S of the scaled values as sign(S) * floor((2|S| + u*n) /
# (2*u*n)) / 10^d with u = 10^(s - d).

def sql_mean(expr: str, digits: int, scale: int = 0) -> str:
    scaled = f"CAST(round(({expr}) * {10 ** scale}) AS HUGEINT)" if scale else f"CAST({expr} AS HUGEINT)"
    u = 10 ** (scale - digits) if scale >= digits else None
    s, n = f"sum({scaled})", f"count({expr})"
    if u is None:
        num = f"(2 * abs({s}) * {10 ** (digits - scale)} + {n})"
        den = f"(2 * {n})"
    else:
        num = f"(2 * abs({s}) + {u} * {n})"
        den = f"(2 * {u} * {n})"
    return f"CAST(sign({s}) * ({num} // {den}) AS DOUBLE) / {10 ** digits}"


def _cleaned_sql() -> str:
    return CLEANED_INCIDENTS_SQL


def _features_sql() -> str:
    return INCIDENT_FEATURES_SQL


_RISK_MEAN = sql_mean("risk_score", 3, 3)
_SEV2 = sql_mean("severity_score", 2)

CRIME_BY_TYPE_SQL = f"""
SELECT primary_type, CAST(count(*) AS BIGINT) AS crime_count
FROM ({_cleaned_sql()}) GROUP BY primary_type
"""

CRIME_BY_HOUR_SQL = f"""
SELECT crime_hour, CAST(count(*) AS BIGINT) AS crime_count
FROM ({_cleaned_sql()}) GROUP BY crime_hour
"""

CRIME_BY_DISTRICT_SQL = f"""
SELECT district, CAST(count(*) AS BIGINT) AS crime_count,
       {_SEV2} AS avg_severity, {sql_mean("arrest_flag", 3)} AS arrest_rate
FROM ({_cleaned_sql()}) GROUP BY district
"""

CRIME_BY_TIME_BUCKET_SQL = f"""
SELECT time_bucket, CAST(count(*) AS BIGINT) AS crime_count
FROM ({_cleaned_sql()}) GROUP BY time_bucket
"""

CRIME_HOTSPOTS_SQL = f"""
SELECT community_area, CAST(count(*) AS BIGINT) AS crime_count, {_SEV2} AS avg_severity,
       {sql_mean("latitude", 6, 9)} AS center_latitude,
       {sql_mean("longitude", 6, 9)} AS center_longitude
FROM ({_cleaned_sql()}) WHERE community_area IS NOT NULL GROUP BY community_area
"""

RISK_SUMMARY_BY_DISTRICT_SQL = f"""
SELECT district, CAST(count(*) AS BIGINT) AS crime_count, {_RISK_MEAN} AS avg_risk_score,
       {sql_mean("high_severity_target", 3)} AS high_severity_rate
FROM ({_features_sql()}) GROUP BY district
"""

RISK_SUMMARY_BY_HOUR_SQL = f"""
SELECT crime_hour, CAST(count(*) AS BIGINT) AS crime_count, {_RISK_MEAN} AS avg_risk_score
FROM ({_features_sql()}) GROUP BY crime_hour
"""

RISK_SUMMARY_BY_TYPE_SQL = f"""
SELECT primary_type, CAST(count(*) AS BIGINT) AS crime_count, {_RISK_MEAN} AS avg_risk_score
FROM ({_features_sql()}) GROUP BY primary_type
"""

DASHBOARD_DISTRICT_SUMMARY_SQL = f"""
SELECT district, CAST(count(*) AS BIGINT) AS crime_count, {_RISK_MEAN} AS avg_risk_score,
       {sql_mean("high_severity_target", 3)} AS high_severity_rate,
       {sql_mean("arrest_flag", 3)} AS avg_arrest_rate,
       {sql_mean("domestic_flag", 3)} AS avg_domestic_rate
FROM ({_features_sql()}) GROUP BY district
"""

DASHBOARD_HOUR_SUMMARY_SQL = f"""
SELECT crime_hour, CAST(count(*) AS BIGINT) AS crime_count, {_RISK_MEAN} AS avg_risk_score,
       {sql_mean("high_severity_target", 3)} AS high_severity_rate
FROM ({_features_sql()}) GROUP BY crime_hour
"""

DASHBOARD_TYPE_SUMMARY_SQL = f"""
SELECT primary_type, CAST(count(*) AS BIGINT) AS crime_count, {_RISK_MEAN} AS avg_risk_score,
       {sql_mean("high_severity_target", 3)} AS high_severity_rate
FROM ({_features_sql()}) GROUP BY primary_type
"""

OVERVIEW_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS crime_count, avg(risk_score) AS avg_risk_score,
       avg(high_severity_target) AS high_severity_rate
FROM ({_features_sql()})
"""

DENSITY_GRID_SQL = f"""
SELECT CAST(floor(latitude * 100) AS INTEGER) AS lat_cell,
       CAST(floor(longitude * 100) AS INTEGER) AS lon_cell,
       CAST(count(*) AS BIGINT) AS crime_count, avg(risk_score) AS avg_risk_score
FROM ({_features_sql()}) GROUP BY 1, 2
"""

STAGE_SHAPES_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 14 AS n_columns FROM incidents
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT), 24 FROM ({_cleaned_sql()})
UNION ALL SELECT 'features', CAST(count(*) AS BIGINT), 30 FROM ({_features_sql()})
"""


# Dashboard views beyond the published summaries.

def weekday_hour_heatmap(features: DataFrame) -> DataFrame:
    """Count and high-severity rate (3 decimals) per ISO weekday and hour, for a heatmap panel."""
    agg = features.groupBy("crime_dayofweek", "crime_hour").agg(
        _n(), _int_mean("high_severity_target", 3).alias("high_severity_rate"),
    )
    return agg.orderBy("crime_dayofweek", "crime_hour")


def monthly_district_trend(cleaned: DataFrame) -> DataFrame:
    """Incidents per district and calendar month, with the change against a year earlier.

    The year-earlier count comes from a self-join of the aggregated table
    (one row per district and month), so no incident row is shuffled for
    it. prior_year_count and change are null when the district had no
    incidents in that month a year earlier.
    """
    monthly = cleaned.groupBy("district", "crime_year", "crime_month").agg(_n())
    prior = monthly.select(
        F.col("district").alias("p_district"), (F.col("crime_year") + 1).alias("p_year"),
        F.col("crime_month").alias("p_month"), F.col("crime_count").alias("prior_year_count"),
    )
    # Null districts are one group, so they match a year earlier too.
    matched = monthly.join(
        prior,
        F.col("district").eqNullSafe(F.col("p_district"))
        & (F.col("crime_year") == F.col("p_year")) & (F.col("crime_month") == F.col("p_month")),
        "left",
    )
    return matched.select(
        "district", "crime_year", "crime_month", "crime_count", "prior_year_count",
        (F.col("crime_count") - F.col("prior_year_count")).alias("change"),
    ).orderBy(F.col("district").asc_nulls_last(), "crime_year", "crime_month")


WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT crime_dayofweek, crime_hour, CAST(count(*) AS BIGINT) AS crime_count,
       {sql_mean("high_severity_target", 3)} AS high_severity_rate
FROM ({_features_sql()}) GROUP BY crime_dayofweek, crime_hour
"""

MONTHLY_DISTRICT_TREND_SQL = f"""
WITH m AS (SELECT district, crime_year, crime_month, CAST(count(*) AS BIGINT) AS crime_count
           FROM ({_cleaned_sql()}) GROUP BY district, crime_year, crime_month)
SELECT m.district, m.crime_year, m.crime_month, m.crime_count, p.crime_count AS prior_year_count,
       m.crime_count - p.crime_count AS change
FROM m LEFT JOIN m p ON m.district IS NOT DISTINCT FROM p.district
  AND m.crime_year = p.crime_year + 1 AND m.crime_month = p.crime_month
"""


def beat_hotspots(flagged: DataFrame) -> DataFrame:
    """Count, high-severity rate and mean position per non-null patrol beat."""
    agg = flagged.where(F.col("beat").isNotNull()).groupBy("beat").agg(
        _n(),
        _int_mean("high_severity_target", 3).alias("high_severity_rate"),
        exact_mean(F.col("latitude"), 6, scale=9).alias("center_latitude"),
        exact_mean(F.col("longitude"), 6, scale=9).alias("center_longitude"),
    )
    return _sorted("beat_hotspots", agg)


BEAT_HOTSPOTS_SQL = f"""
SELECT beat, CAST(count(*) AS BIGINT) AS crime_count, {sql_mean("high_severity_target", 3)} AS high_severity_rate,
       {sql_mean("latitude", 6, 9)} AS center_latitude, {sql_mean("longitude", 6, 9)} AS center_longitude
FROM ({_features_sql()}) WHERE beat IS NOT NULL GROUP BY beat
"""


def arrest_rate_by_type(cleaned: DataFrame) -> DataFrame:
    """Count, arrest rate and domestic share (3 decimals) per exact category text and year."""
    agg = cleaned.groupBy("primary_type", "crime_year").agg(
        _n(), _int_mean("arrest_flag", 3).alias("arrest_rate"), _int_mean("domestic_flag", 3).alias("domestic_share"))
    return _sorted("arrest_rate_by_type", agg)


ARREST_RATE_BY_TYPE_SQL = f"""
SELECT primary_type, crime_year, CAST(count(*) AS BIGINT) AS crime_count, {sql_mean("arrest_flag", 3)} AS arrest_rate,
       {sql_mean("domestic_flag", 3)} AS domestic_share
FROM ({_cleaned_sql()}) GROUP BY primary_type, crime_year
"""


def district_spike_alerts(cleaned: DataFrame, days: int = 28, deviations: int = 3, least: int = 3) -> DataFrame:
    """Days on which a district had far more incidents than in the ``days`` days before.

    An alert has at least ``least`` incidents and exceeds the earlier daily mean by more than
    ``deviations`` population standard deviations, compared in whole numbers. Each id counts once,
    days without incidents count 0, and days without a full baseline raise no alert. Incidents are
    counted per district and day first, so the window only sees one row per district and day.
    """
    daily = materialize(
        cleaned.where(F.col("district").isNotNull())
        .select("id", "district", F.col("date_ts").cast("date").alias("day")).distinct()
        .groupBy("district", "day").agg(_n()))
    first = daily.agg(F.min("day")).first()[0]
    before = Window.partitionBy("district").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    n = F.col("crime_count")
    totals = daily.withColumns({
        "total": F.coalesce(F.sum(n).over(before), F.lit(0)),
        "squares": F.coalesce(F.sum(n * n).over(before), F.lit(0)),
    })
    excess = days * n - F.col("total")
    spread = days * F.col("squares") - F.col("total") * F.col("total")
    return (
        totals.where((F.datediff("day", F.lit(first)) >= days) & (n >= least) & (excess > 0)
                     & (excess * excess > deviations * deviations * spread))
        .select("district", "day", "crime_count", (F.col("total") / days).alias("expected_count"))
    )


DISTRICT_SPIKE_ALERTS_SQL = f"""
WITH daily AS (SELECT district, day, count(*) AS n FROM (
                 SELECT DISTINCT id, district, CAST(date_ts AS DATE) AS day FROM ({_cleaned_sql()})
                 WHERE district IS NOT NULL) GROUP BY ALL),
days AS (SELECT d.district, d.day, d.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS s,
                CAST(coalesce(sum(b.n * b.n), 0) AS BIGINT) AS q
         FROM daily d LEFT JOIN daily b ON b.district = d.district AND b.day BETWEEN d.day - 28 AND d.day - 1
         GROUP BY ALL)
SELECT district, day, CAST(n AS BIGINT) AS crime_count, s / 28 AS expected_count FROM days
WHERE n >= 3 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
  AND day - (SELECT min(day) FROM daily) >= 28
"""
