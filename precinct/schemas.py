"""Declared schemas of every stage; nothing downstream infers types."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)


def _fields(spec: str) -> list[StructField]:
    types = {
        "bigint": LongType(), "int": IntegerType(), "string": StringType(),
        "double": DoubleType(), "timestamp_ntz": TimestampNTZType(),
        "timestamp": TimestampType(), "boolean": BooleanType(),
    }
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(StructField(name, types[kind], True))
    return out


RAW = StructType(_fields(
    "id bigint, date string, primary_type string, description string, "
    "location_description string, arrest string, domestic string, beat int, "
    "district int, ward int, community_area int, year int, latitude double, "
    "longitude double"))

CLEANED_ADDED = _fields(
    "date_ts timestamp_ntz, crime_year int, crime_month int, crime_day int, "
    "crime_hour int, crime_dayofweek int, time_bucket string, arrest_flag int, "
    "domestic_flag int, severity_score int")
CLEANED = StructType(RAW.fields + CLEANED_ADDED)

FEATURES_ADDED = _fields(
    "is_weekend int, high_risk_time int, high_severity_target int, "
    "district_crime_count bigint, community_crime_count bigint, risk_score double")
FEATURES = StructType(CLEANED.fields + FEATURES_ADDED)

PAGES = StructType(_fields(
    "page_id bigint, request_offset bigint, fetched_at timestamp_ntz, status int, body string"))

PAGE_ROWS = StructType(RAW.fields + _fields(
    "page_id bigint, line_number int, fetched_at timestamp_ntz"))

RISK_SCORES = StructType(_fields(
    "id bigint, actual_target int, predicted_probability double"))

PREDICTIONS = StructType(_fields(
    "id bigint, district int, community_area int, crime_hour int, crime_month int, "
    "crime_dayofweek int, time_bucket string, arrest_flag int, domestic_flag int, "
    "is_weekend int, high_risk_time int, actual_target int, predicted_target int, "
    "predicted_probability double"))


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
