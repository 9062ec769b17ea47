"""Written outputs: CSV round trip, summary files, resumable full refresh."""

import math
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from precinct import schemas
from precinct.config import RiskConfig
from precinct.operators import cleaning
from precinct.plans import jobs
from precinct.sources import versions
from precinct.sources.files import read_table


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def _out():
    return tempfile.mkdtemp(prefix="precinct-test-")


def _raw_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def test_cleaned_csv_round_trip_of_awkward_text(spark):
    # Invented rows with text that stresses CSV quoting.
    rows = [
        (1, "2024-01-05T00:00:00.123456", "THEFT", 'says "stop", then\nleaves', "LOT, \"OPEN\"",
         "true", "false", 1, 1, 1, 1, 2024, 41.8, -87.6),
        (2, "2024-01-05 01:00:00", "THEFT ", "", "  STREET", None, "", None, None, None, None, None,
         41.81234567890123, -87.60000000000001),
        (3, "2024-01-05T02:00:00", "theft", None, "CAFÉ", "True", "FALSE", 5, 2, 3, 4, 2024, 0.0, 0.0),
    ]
    raw = _raw_rows(spark, rows)
    back = jobs.cleaned_csv_export(spark, raw, os.path.join(_out(), "csv"))
    assert back.schema == schemas.CLEANED
    assert _rows(back) == _rows(cleaning.clean_incidents(raw))


def test_cleaned_csv_round_trip_of_extract(spark, tables_root):
    raw = read_table(spark, os.path.join(tables_root, "odd"), "incidents")
    back = jobs.cleaned_csv_export(spark, raw, os.path.join(_out(), "csv"))
    assert _rows(back) == _rows(cleaning.clean_incidents(raw))


def test_missing_date_column_fails_before_work(spark):
    raw = _raw_rows(spark, []).drop("date")
    with pytest.raises(ValueError, match="date"):
        jobs.clean_and_summarize(spark, raw, os.path.join(_out(), "x"))


def test_summary_files_are_single_sorted_csv(spark, tables_root):
    raw = read_table(spark, os.path.join(tables_root, "sf0.001"), "incidents")
    out = _out()
    counts = {r.output: r.n_rows for r in jobs.clean_and_summarize(spark, raw, out).collect()}
    assert set(counts) == {"cleaned", "crime_by_type", "crime_by_hour", "crime_by_district",
                           "crime_by_time_bucket", "crime_hotspots"}
    files = [f for f in os.listdir(os.path.join(out, "crime_by_district")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, "crime_by_district", files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "district,crime_count,avg_severity,arrest_rate"
    counts_in_file = [int(line.split(",")[1]) for line in lines[1:]]
    assert counts_in_file == sorted(counts_in_file, reverse=True)
    assert sum(counts_in_file) == counts["cleaned"]


def test_dashboard_export_waits_for_predictions(spark):
    out = _out()
    with pytest.raises(RuntimeError, match="predictions"):
        jobs.dashboard_export(spark, f"{out}/features", f"{out}/predictions", f"{out}/export")


QUICK = RiskConfig(num_trees=3, max_depth=3)


def _refresh(spark, raw, root, state, config=QUICK):
    return {r.output: r.n_rows for r in jobs.full_refresh_run(spark, raw, root, config, state).collect()}


def test_full_refresh_resumes_after_a_stop(spark, tables_root, monkeypatch):
    """Run X stops, run Y over other rows finishes, and X goes on with its own tables."""
    raw = read_table(spark, os.path.join(tables_root, "sf0.001"), "incidents")
    few, root = raw.where("id % 3 = 0"), os.path.join(_out(), "run")
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "risk_model_run", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _refresh(spark, raw, root, "x")
    assert versions.current(spark, root) is None
    other = _refresh(spark, few, root, "y")
    cleaned = {name: cleaning.clean_incidents(rows).count() for name, rows in (("x", raw), ("y", few))}
    assert other["cleaned"] == other["features"] == cleaned["y"]
    with monkeypatch.context() as resumed:  # what is done is not done again
        resumed.setattr(jobs, "clean_and_summarize", lambda *args: 1 / 0)
        first = _refresh(spark, raw, root, "x")
    assert len(first) == 14 and first["cleaned"] == first["features"] == cleaned["x"]
    out = versions.current(spark, root)
    shapes = {r.stage: (r.n_rows, r.n_columns) for r in spark.read.parquet(f"{out}/stage_shapes").collect()}
    assert shapes == {"raw": (raw.count(), 14), "cleaned": (cleaned["x"], 24), "features": (cleaned["x"], 30)}
    assert spark.read.parquet(f"{out}/build_features/features").count() == cleaned["x"]
    for name in ("metrics", "confusion_matrix", "classification_report", "feature_importance"):
        assert jobs.is_committed(spark, f"{out}/risk_model_run/{name}")
    assert _refresh(spark, raw, root, "x") == first and versions.current(spark, root) != out


def test_full_refresh_with_another_config_starts_anew(spark, tables_root, monkeypatch):
    raw = read_table(spark, os.path.join(tables_root, "sf0.001"), "incidents")
    root = os.path.join(_out(), "run")
    monkeypatch.setattr(jobs, "build_features", lambda *args: 1 / 0)
    for config in (QUICK, RiskConfig(min_year=2024)):
        with pytest.raises(ZeroDivisionError):
            _refresh(spark, raw, root, "x", config)
    assert len(os.listdir(f"{root}/runs")) == 2


def test_outputs_are_replaced_only_when_complete(spark):
    place = os.path.join(_out(), "table")
    for number in range(4):
        versions.replace(spark, place, lambda out: spark.range(number).write.mode("overwrite").parquet(out))
        assert spark.read.parquet(versions.current(spark, place)).count() == number
        with pytest.raises(ZeroDivisionError):
            versions.replace(spark, place, lambda out: (spark.range(99).write.mode("overwrite").parquet(out), 1 / 0))
        assert spark.read.parquet(versions.current(spark, place)).count() == number
    assert sorted(os.listdir(place)) == ["pointer-a", "pointer-b", "version-a", "version-b"]

