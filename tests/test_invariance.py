"""Results do not depend on partitioning or on the session time zone."""

import os

from precinct.operators import cleaning, features, model_prep, summaries
from precinct.sources.files import read_table
from tests.compare import rows_of


def _rows(df):
    return rows_of(df.toPandas(), df.columns)


def _results(raw):
    cleaned = cleaning.clean_incidents(raw)
    feats = features.incident_features(cleaned)
    return [
        summaries.crime_by_district(cleaned),
        summaries.crime_hotspots(cleaned),
        summaries.risk_summary_by_district(feats),
        summaries.overview_kpis(feats),
        model_prep.stratified_split(model_prep.model_inputs(feats)).select("id", "is_test"),
    ]


def test_repartitioning_and_time_zone_change_nothing(spark, tables_root):
    raw = read_table(spark, os.path.join(tables_root, "odd"), "incidents")
    base = [_rows(df) for df in _results(raw)]
    shuffled = [_rows(df) for df in _results(raw.repartition(13, "district"))]
    assert base == shuffled
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert [_rows(df) for df in _results(raw)] == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
