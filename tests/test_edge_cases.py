"""Odd texts, repeated pulls and changed inputs. All rows are made up for the tests."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from precinct import schemas
from precinct.config import RAW_COLUMNS
from precinct.functions import parse_timestamp
from precinct.operators import cleaning, features, forest, model_prep, pages, summaries
from precinct.plans import jobs
from precinct.sources.api import read_api
from precinct.sources.files import read_incidents, read_table
from precinct.streaming.pages import ingest_page_stream

HEADER = ",".join(RAW_COLUMNS)


def record(id_: int, description: str = "x") -> str:
    return f"{id_},2024-01-01T10:00:00,THEFT,{description},STREET,true,false,411,4,1,25,2024,41.8,-87.6"


def page_table(spark, *bodies, status=200):
    rows = [(k, k * 200, datetime(2025, 1, 1), status, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.PAGES)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r", " "])
def test_a_date_with_anything_after_it_is_no_date(spark, end):
    row = spark.createDataFrame([("2024-01-01T10:00:00" + end,)], "t string").select(parse_timestamp(F.col("t"))).first()
    assert row[0] is None


def test_trailing_empty_line_is_no_record(spark):
    bodies = [HEADER + "\n" + record(1) + tail for tail in ("", "\n", "\n\n", "\r\n\r\n")]
    found = pages.page_header_validation(page_table(spark, *bodies)).collect()
    assert [r.data_records for r in sorted(found, key=lambda r: r.page_id)] == [1, 1, 1, 1]
    assert pages.malformed_page_lines(page_table(spark, *bodies)).count() == 0


def test_lone_carriage_return_is_text(spark):
    body = HEADER + "\r\n" + record(1, "a\rb") + "\r\n" + record(2) + "\r\n"
    rows = pages.api_page_ingest(page_table(spark, body)).collect()
    assert {r.id: r.description for r in rows} == {1: "a\rb", 2: "x"}


def test_line_with_a_stray_quote_is_quarantined_whole(spark):
    broken = record(2, '"odd"text')
    table = page_table(spark, "\n".join([HEADER, record(1), broken, record(3), ""]))
    assert {r.id for r in pages.api_page_ingest(table).collect()} == {1, 3}
    found = pages.malformed_page_lines(table).collect()
    assert [(r.line_number, r.record) for r in found] == [(2, broken)]


def test_retries_leave_page_bodies_unshuffled(spark):
    body = HEADER + "\n" + record(1)
    table = page_table(spark, body, HEADER + "\n" + record(2))
    table = table.union(table.withColumn("page_id", F.col("page_id") + 10))
    classified = pages.classify_pages(table)
    assert {r.page_id: r.outcome for r in classified.collect()} == {0: "ok", 1: "ok", 10: "retry", 11: "retry"}
    assert "Exchange hashpartitioning" not in classified._jdf.queryExecution().executedPlan().toString()


def test_stream_of_failed_pages_gives_an_empty_table(spark):
    folder = tempfile.mkdtemp()
    page_table(spark, None, "<html>", status=500).write.parquet(f"{folder}/in/incident_pages.parquet")
    rows = ingest_page_stream(spark, f"{folder}/in", f"{folder}/out", file_pattern="incident_pages.parquet")
    assert rows.count() == 0


def test_two_pulls_can_be_appended(spark):
    folder = tempfile.mkdtemp()
    for k in range(3):
        with open(os.path.join(folder, f"{k * 10}.csv"), "w", encoding="utf-8") as file:
            file.write(HEADER + "\n" + record(k))
    first = read_api(spark, "unused", limit=30, page_size=10, fetch="files", folder=folder)
    second = read_api(spark, "unused", limit=30, page_size=10, fetch="files", folder=folder, first_page_id=3)
    assert sorted(r.page_id for r in first.union(second).collect()) == list(range(6))
    with pytest.raises(TypeError):
        read_api(spark, "unused")


def test_inferred_types_keep_times_and_empty_text(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "extract.csv"), "w", encoding="utf-8") as file:
        file.write('id,date,description\n1,2024-03-10T02:30:00,""\n2,2024-03-10T02:30:00,b\n')
    frame = read_incidents(spark, folder, schema=None)
    assert dict(frame.dtypes)["id"] == "int"
    assert [tuple(r) for r in frame.orderBy("id").collect()] == [
        (1, "2024-03-10T02:30:00", ""), (2, "2024-03-10T02:30:00", "b")]


def test_input_state_follows_the_files(spark):
    folder = tempfile.mkdtemp()
    spark.range(10).write.parquet(f"{folder}/t")
    before = jobs.input_state(spark.read.parquet(f"{folder}/t"))
    assert jobs.input_state(spark.read.parquet(f"{folder}/t")) == before
    spark.range(100).write.mode("overwrite").parquet(f"{folder}/t")
    assert jobs.input_state(spark.read.parquet(f"{folder}/t")) != before


def test_a_summary_key_with_a_line_break_is_one_row(spark, tables_root):
    raw = read_table(spark, os.path.join(tables_root, "sf0.001"), "incidents").limit(50)
    raw = raw.withColumn("primary_type", F.lit("A\nB"))
    counts = {r.output: r.n_rows for r in jobs.clean_and_summarize(spark, raw, tempfile.mkdtemp() + "/out").collect()}
    assert counts["crime_by_type"] == 1


def test_model_inputs_count_no_frequencies(spark, tables_root):
    cleaned = cleaning.clean_incidents(read_table(spark, os.path.join(tables_root, "sf0.001"), "incidents"))
    inputs = model_prep.model_inputs(features.row_flags(cleaned))
    assert "Join" not in inputs._jdf.queryExecution().executedPlan().toString()


def test_forest_partitions_grow_with_the_rows():
    assert forest.partition_count(1000, 8) == 8
    assert forest.partition_count(100_000_000, 8) == 200


def test_beats_and_arrest_rates(spark):
    rows = [(1, 411, 1, 41.0, -87.0, "THEFT", 2024, 1, 0), (2, 411, 0, 42.0, -88.0, "THEFT", 2024, 0, 0),
            (3, None, 0, 41.0, -87.0, "theft", 2023, 1, 1)]
    table = spark.createDataFrame(rows, "id long, beat int, high_severity_target int, latitude double, longitude double, "
                                        "primary_type string, crime_year int, arrest_flag int, domestic_flag int")
    assert [tuple(r) for r in summaries.beat_hotspots(table).collect()] == [(411, 2, 0.5, 41.5, -87.5)]
    assert [tuple(r) for r in summaries.arrest_rate_by_type(table).collect()] == [
        ("THEFT", 2024, 2, 0.5, 0.0), ("theft", 2023, 1, 1.0, 1.0)]


def test_refreshed_tables_are_those_of_the_merged_incidents(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    extract, fetched = (read_table(spark, folder, n) for n in ("incidents", "incident_pages"))
    latest = {}
    for r in pages.api_page_ingest(fetched).collect():
        if r.id is not None and (r.id not in latest or (r.fetched_at, r.page_id, r.line_number) > latest[r.id][0]):
            latest[r.id] = ((r.fetched_at, r.page_id, r.line_number), tuple(r[c] for c in RAW_COLUMNS))
    merged = {r.id: tuple(r[c] for c in RAW_COLUMNS) for r in extract.collect()} | {k: v[1] for k, v in latest.items()}
    cleaned = cleaning.clean_incidents(spark.createDataFrame(list(merged.values()), schemas.RAW))
    for table, want in (("features", features.incident_features(cleaned)),
                        ("crime_by_district", summaries.crime_by_district(cleaned))):
        got = jobs.refresh_from_pages(spark, extract, fetched, tempfile.mkdtemp() + "/out", table)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
