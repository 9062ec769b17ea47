"""Hotspot regions on hand-placed cells, and the forecast's laws."""

from datetime import date, datetime

from pyspark.sql import functions as F

from precinct.operators import cleaning
from precinct.operators.forecast import district_forecast
from precinct.operators.regions import hotspot_regions
from precinct.sources.files import read_table


def test_regions_join_cells_by_edges_and_corners(spark):
    # Invented cells (latitude cell, longitude cell) with their incident counts.
    cells = {(0, 0): 9, (1, -1): 9, (2, -2): 9, (2, 1): 9, (-5, -5): 9, **{(50 + 3 * i, 7): 1 for i in range(12)}}
    rows = [((y + 0.5) / 100, (x + 0.5) / 100, 1.5) for (y, x), n in cells.items() for _ in range(n)]
    features = spark.createDataFrame(rows, "latitude double, longitude double, risk_score double")
    found = {(r.lat_cell, r.lon_cell): (r.n_cells, r.crime_count, r.avg_risk_score, r.center_latitude)
             for r in hotspot_regions(features).collect()}
    assert found == {(0, 0): (3, 27, 1.5, 0.015), (2, 1): (1, 9, 1.5, 0.025), (-5, -5): (1, 9, 1.5, -0.045)}
    assert hotspot_regions(features.limit(0)).count() == 0


def _forecasts(df):
    return {(r.district, r.month): r.forecast_count for r in df.collect()}


def test_forecast_beats_last_year_and_never_looks_ahead(spark, tables_root):
    cleaned = cleaning.clean_incidents(read_table(spark, f"{tables_root}/sf0.01", "incidents"))
    rows = district_forecast(cleaned).collect()
    counts = {(r.district, r.month): r["count"] for r in cleaned.dropDuplicates(["id"]).groupBy(
        "district", F.trunc("date_ts", "month").alias("month")).count().collect()}
    now = max(month for district, month in counts if district is not None)
    past = [r for r in rows if r.month < now]
    assert len(rows) == 15 * len({r.district for r in rows}) and len(past) == 12 * len({r.district for r in rows})
    assert all(r.actual_count == counts.get((r.district, r.month), 0) for r in past)
    assert all(r.actual_count is None for r in rows if r.month >= now) and min(r.forecast_count for r in rows) >= 0
    naive = sum(abs(r.actual_count - counts.get((r.district, r.month.replace(year=r.month.year - 1)), 0)) for r in past)
    assert sum(abs(r.actual_count - r.forecast_count) for r in past) <= naive

    # Doubling a month's incidents under new ids changes forecasts for later months only.
    cut = sorted({r.month for r in past})[6]
    more = cleaned.where(F.trunc("date_ts", "month") == F.lit(cut)).withColumn("id", -F.col("id"))
    before, after = ({k: v for k, v in found.items() if k[1] <= cut}
                     for found in (_forecasts(district_forecast(cleaned)),
                                   _forecasts(district_forecast(cleaned.unionByName(more)))))
    assert before == after


def test_short_history_and_no_rows(spark):
    rows = [(1, 5, datetime(2024, 1, 9)), (2, 5, datetime(2024, 1, 9)), (2, 5, datetime(2024, 1, 9)),
            (3, 5, datetime(2024, 2, 1)), (4, None, datetime(2024, 9, 1))]
    cleaned = spark.createDataFrame(rows, "id long, district int, date_ts timestamp_ntz")
    found = _forecasts(district_forecast(cleaned))
    assert found[5, date(2024, 2, 1)] == found[5, date(2024, 4, 1)] == 2.0 and found[5, date(2024, 1, 1)] == 0.0
    assert district_forecast(cleaned.limit(0)).count() == 0
