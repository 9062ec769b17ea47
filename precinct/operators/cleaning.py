"""Source filtering and cleaning of raw incident extracts.

All functions are lazy DataFrame transformations built from built-in
expressions, so filters and column pruning reach the Parquet scan and the
whole cleaning step runs in one code-generated stage per partition, with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.config import DEFAULT, RiskConfig
from precinct.functions import (
    bool_flag, day_of_week, day_of_week_sunday_first, high_severity_target,
    is_weekend, parse_timestamp, severity_score, time_bucket,
)
from precinct.operators.lookup import broadcast_if_small
from precinct.operators.selection import kth_smallest


def require_columns(df: DataFrame, names: Sequence[str] = ("date",)) -> DataFrame:
    """Fail before any work when a required column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"required column(s) missing: {', '.join(missing)}")
    return df


def select_source_columns(df: DataFrame) -> DataFrame:
    """The 14 raw columns, in source order, with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RAW.fields])


def source_extract(raw: DataFrame, min_year: int = DEFAULT.min_year) -> DataFrame:
    """Rows from ``min_year`` on (by the source's year column) with both coordinates.

    A NaN coordinate counts as present, as the source's own filter does.
    Nothing is deduplicated or cleaned.
    """
    return select_source_columns(raw).where(
        (F.col("year") >= min_year) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def capped_extract(extract: DataFrame, n: int = DEFAULT.extract_cap) -> DataFrame:
    """The ``n`` rows with the smallest id (repeats count separately).

    The cut id is found by histogram passes, so no task ever holds more than
    the copies of the single boundary id. A repeated id repeats the whole
    row, so which copies are kept at the cut does not matter.
    """
    cut = kth_smallest(extract.where(F.col("id").isNotNull()), "id", n)
    if cut is None:
        return extract
    value, below = cut
    return extract.where(F.col("id") < value).unionByName(
        extract.where(F.col("id") == value).limit(n - below)
    )


def calendar_parts(ts: Column) -> dict[str, Column]:
    """crime_year, crime_month, crime_day and crime_hour of a timestamp."""
    return {
        "crime_year": F.year(ts).cast("int"),
        "crime_month": F.month(ts).cast("int"),
        "crime_day": F.dayofmonth(ts).cast("int"),
        "crime_hour": F.hour(ts).cast("int"),
    }


def _has_coordinates() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def is_complete(ts: Column) -> Column:
    """The row has a valid timestamp, a category and non-null, non-NaN coordinates."""
    return ts.isNotNull() & F.col("primary_type").isNotNull() & _has_coordinates()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose date_ts, primary_type and coordinates are present (NaN counts as missing)."""
    return df.where(is_complete(F.col("date_ts")))


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Parse the date, drop incomplete rows, derive calendar parts, bucket, flags, severity.

    Kept rows have a valid ``date_ts``, a non-null ``primary_type`` and
    non-null, non-NaN coordinates. Repeated rows stay repeated. Raw columns
    pass unchanged.
    """
    require_columns(raw, ("date",))
    parsed = select_source_columns(raw).withColumn("date_ts", parse_timestamp(F.col("date")))
    ts = F.col("date_ts")
    derived = drop_incomplete(parsed).withColumns(calendar_parts(ts)).withColumns({
        "crime_dayofweek": day_of_week(ts),
        "time_bucket": time_bucket(F.col("crime_hour")),
        "arrest_flag": bool_flag(F.col("arrest")),
        "domestic_flag": bool_flag(F.col("domestic")),
        "severity_score": severity_score(F.col("primary_type")),
    })
    return derived.select(*schemas.names(schemas.CLEANED))


def rejected_incidents(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, each with the first check it fails.

    reason is 'bad_date', else 'no_type', else 'no_coordinates'. Together
    with ``clean_incidents`` this partitions the input rows exactly.
    """
    require_columns(raw, ("date",))
    ts = parse_timestamp(F.col("date"))
    reason = (
        F.when(ts.isNull(), "bad_date")
        .when(F.col("primary_type").isNull(), "no_type")
        .when(~_has_coordinates(), "no_coordinates")
    )
    return (
        select_source_columns(raw).withColumn("reason", reason).where(F.col("reason").isNotNull())
    )


def parse_incident_timestamps(raw: DataFrame) -> DataFrame:
    """One row per input row: id, date text and its parsed zone-free timestamp."""
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("date"),
        parse_timestamp(F.col("date")).alias("date_ts"),
    )


def day_of_week_conventions(cleaned: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Both day-of-week numberings and the model's weekend flag, one row per id.

    Repeats of an id are identical rows, so any copy represents the id.
    """
    ts = F.col("date_ts")
    return (
        cleaned.select("id", "date_ts")
        .dropDuplicates(["id"])
        .select(
            "id", "date_ts",
            day_of_week(ts).alias("dow_iso"),
            day_of_week_sunday_first(ts).alias("dow_sunday_first"),
            is_weekend(day_of_week(ts), config.weekend_days).alias("is_weekend"),
        )
    )


def flag_values(raw: DataFrame) -> DataFrame:
    """Each distinct arrest or domestic text, its 0/1 flag and its frequency in each column.

    Both columns are counted in one pass: each row contributes its arrest and
    its domestic value through a two-way ``stack``, and the partial
    aggregate keeps the shuffle to one small row per value and task.
    """
    pairs = raw.select(
        F.expr("stack(2, 'arrest', arrest, 'domestic', domestic) as (source, value)")
    )
    return (
        pairs.groupBy("value")
        .agg(
            F.count_if(F.col("source") == "arrest").alias("n_arrest"),
            F.count_if(F.col("source") == "domestic").alias("n_domestic"),
        )
        .select(
            "value",
            bool_flag(F.col("value")).alias("flag"),
            F.col("n_arrest").cast("bigint").alias("n_arrest"),
            F.col("n_domestic").cast("bigint").alias("n_domestic"),
        )
    )


def severity_scores(raw: DataFrame) -> DataFrame:
    """Severity tier and high-severity label of each distinct offense text, with its count."""
    counts = raw.groupBy("primary_type").agg(F.count("*").alias("n_rows"))
    sev = severity_score(F.col("primary_type"))
    return counts.select(
        "primary_type",
        sev.alias("severity_score"),
        high_severity_target(sev).alias("high_severity_target"),
        "n_rows",
    )



# Reference SQL (DuckDB dialect) over a table named ``incidents``; tests
# compare the Spark operators above with these statements.

PARSED_DATE_SQL = (
    r"CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') "
    r"THEN TRY_CAST(date AS TIMESTAMP) END"
)

CLEANED_INCIDENTS_SQL = f"""
SELECT id, date, primary_type, description, location_description, arrest, domestic,
       beat, district, ward, community_area, year, latitude, longitude,
       date_ts,
       CAST(year(date_ts) AS INTEGER) AS crime_year,
       CAST(month(date_ts) AS INTEGER) AS crime_month,
       CAST(day(date_ts) AS INTEGER) AS crime_day,
       CAST(hour(date_ts) AS INTEGER) AS crime_hour,
       CAST(isodow(date_ts) AS INTEGER) AS crime_dayofweek,
       CASE WHEN hour(date_ts) BETWEEN 0 AND 5 THEN 'Late Night'
            WHEN hour(date_ts) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(date_ts) BETWEEN 12 AND 17 THEN 'Afternoon'
            ELSE 'Evening' END AS time_bucket,
       CASE WHEN lower(arrest) = 'true' THEN 1 ELSE 0 END AS arrest_flag,
       CASE WHEN lower(domestic) = 'true' THEN 1 ELSE 0 END AS domestic_flag,
       CASE WHEN primary_type IN ('HOMICIDE', 'CRIMINAL SEXUAL ASSAULT', 'ROBBERY') THEN 3
            WHEN primary_type IN ('AGGRAVATED ASSAULT', 'BURGLARY', 'MOTOR VEHICLE THEFT') THEN 2
            ELSE 1 END AS severity_score
FROM (SELECT *, {PARSED_DATE_SQL} AS date_ts FROM incidents)
WHERE date_ts IS NOT NULL AND primary_type IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

REJECTED_INCIDENTS_SQL = f"""
SELECT id, date, primary_type, description, location_description, arrest, domestic,
       beat, district, ward, community_area, year, latitude, longitude,
       CASE WHEN date_ts IS NULL THEN 'bad_date'
            WHEN primary_type IS NULL THEN 'no_type'
            ELSE 'no_coordinates' END AS reason
FROM (SELECT *, {PARSED_DATE_SQL} AS date_ts FROM incidents)
WHERE date_ts IS NULL OR primary_type IS NULL OR latitude IS NULL OR longitude IS NULL
   OR isnan(latitude) OR isnan(longitude)
"""

PARSED_TIMESTAMPS_SQL = f"SELECT id, date, {PARSED_DATE_SQL} AS date_ts FROM incidents"

DAY_OF_WEEK_CONVENTIONS_SQL = f"""
SELECT DISTINCT id, date_ts,
       CAST(isodow(date_ts) AS INTEGER) AS dow_iso,
       CAST(dayofweek(date_ts) + 1 AS INTEGER) AS dow_sunday_first,
       CASE WHEN isodow(date_ts) IN (5, 6) THEN 1 ELSE 0 END AS is_weekend
FROM ({CLEANED_INCIDENTS_SQL})
"""

FLAG_VALUES_SQL = """
SELECT value, CASE WHEN lower(value) = 'true' THEN 1 ELSE 0 END AS flag,
       CAST(count(*) FILTER (WHERE src = 'arrest') AS BIGINT) AS n_arrest,
       CAST(count(*) FILTER (WHERE src = 'domestic') AS BIGINT) AS n_domestic
FROM (SELECT 'arrest' AS src, arrest AS value FROM incidents
      UNION ALL SELECT 'domestic', domestic FROM incidents)
GROUP BY value
"""

SEVERITY_SCORES_SQL = """
SELECT primary_type, severity_score,
       CASE WHEN severity_score >= 2 THEN 1 ELSE 0 END AS high_severity_target, n_rows
FROM (SELECT primary_type,
             CASE WHEN primary_type IN ('HOMICIDE', 'CRIMINAL SEXUAL ASSAULT', 'ROBBERY') THEN 3
                  WHEN primary_type IN ('AGGRAVATED ASSAULT', 'BURGLARY', 'MOTOR VEHICLE THEFT') THEN 2
                  ELSE 1 END AS severity_score,
             CAST(count(*) AS BIGINT) AS n_rows
      FROM incidents GROUP BY primary_type)
"""

SOURCE_EXTRACT_SQL = """
SELECT id, date, primary_type, description, location_description, arrest, domestic,
       beat, district, ward, community_area, year, latitude, longitude
FROM incidents
WHERE year >= 2023 AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

CAPPED_EXTRACT_SQL = f"SELECT * FROM ({SOURCE_EXTRACT_SQL}) ORDER BY id LIMIT 50000"


def district_area_mismatch(cleaned: DataFrame, max_areas: int = DEFAULT.max_broadcast_keys) -> DataFrame:
    """Incidents whose district differs from the usual district of their community area.

    The usual district of an area is its most frequent non-null district
    (smallest on a tie), from one grouped ``mode`` over the cleaned table.
    Rows with a null district or area, or in area 0, which means unassigned,
    are not compared. Repeats stay.
    """
    usual = (
        cleaned.where(F.col("community_area") != 0)
        .groupBy(F.col("community_area").alias("_area"))
        .agg(F.mode(F.col("district"), True).alias("usual_district"))
    )
    usual, _ = broadcast_if_small(usual, max_areas)
    return (
        cleaned.join(usual, cleaned["community_area"] == usual["_area"], "inner")
        .where(F.col("district").isNotNull() & F.col("usual_district").isNotNull()
               & (F.col("district") != F.col("usual_district")))
        .select("id", "date_ts", "community_area", "district", "usual_district")
    )


DISTRICT_AREA_MISMATCH_SQL = f"""
WITH cleaned AS ({CLEANED_INCIDENTS_SQL}),
counts AS (SELECT community_area, district, count(*) AS n FROM cleaned
           WHERE community_area <> 0 AND district IS NOT NULL GROUP BY 1, 2),
usual AS (SELECT community_area, district AS usual_district FROM (
            SELECT *, row_number() OVER (PARTITION BY community_area ORDER BY n DESC, district) AS rk
            FROM counts) WHERE rk = 1)
SELECT c.id, c.date_ts, c.community_area, c.district, u.usual_district
FROM cleaned c JOIN usual u ON c.community_area = u.community_area
WHERE c.district IS NOT NULL AND c.district <> u.usual_district
"""
