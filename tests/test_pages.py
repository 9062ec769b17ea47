"""API page parsing against a brute-force reading with Python's csv module."""

import csv
import io
import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from precinct import schemas

from precinct.config import RAW_COLUMNS
from precinct.operators import pages as P
from precinct.sources.files import read_table

INT_COLS = {"beat", "district", "ward", "community_area", "year"}


def _value(name, text):
    if text == "":
        return None
    if name == "id":
        return int(text)
    if name in INT_COLS:
        return int(text)
    if name in ("latitude", "longitude"):
        return float(text)
    return text


def brute_force_rows(pdf):
    out, seen = [], set()
    for r in pdf.sort_values("page_id").itertuples():
        if r.status != 200 or r.body is None:
            continue
        header = r.body.split("\n")[0].rstrip("\r").split(",")
        if not set(RAW_COLUMNS) <= set(header):
            continue
        if (r.request_offset, r.body) in seen:
            continue
        seen.add((r.request_offset, r.body))
        records = list(csv.reader(io.StringIO(r.body, newline="")))[1:]
        for i, rec in enumerate(records, start=1):
            if len(rec) != len(header):
                continue
            by_name = dict(zip(header, rec))
            row = tuple(_value(c, by_name[c]) for c in RAW_COLUMNS)
            out.append(row + (int(r.page_id), i))
    return out


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_ingest_matches_csv_module(spark, tables_root, folder):
    pages = read_table(spark, os.path.join(tables_root, folder), "incident_pages")
    got = P.api_page_ingest(pages).select(*RAW_COLUMNS, "page_id", "line_number").collect()
    want = brute_force_rows(pages.toPandas())
    assert sorted(map(_key, map(tuple, got)), key=repr) == sorted(map(_key, want), key=repr)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, off, datetime(2025, 1, 1, 0, 0, i), st, body) for i, off, st, body in rows],
        "page_id bigint, request_offset bigint, fetched_at timestamp_ntz, status int, body string",
    )


HEADER = ",".join(RAW_COLUMNS)


def test_quoting_line_endings_and_outcomes(spark):
    # Invented page bodies for the test, including a cut-short record.
    body = (
        HEADER + "\r\n"
        + '7,2024-01-01T10:00:00.000,THEFT,"says ""hi"", then\nleaves",CAFÉ,true,false,0411,004,1,25,2024,NaN,-87.6\r\n'
        + "8,2024-01-01T10:00:00.000,THEFT\n"
        + ",,,,,,,,,,,,,\n"
    )
    reordered = ",".join(reversed(RAW_COLUMNS)) + "\n" + ",".join(reversed(
        ["9", "2024-01-02 00:00:00", "BATTERY", "x", "y", "N", "1", "1", "1", "1", "1", "2023", "41.5", "-87.5"]
    )) + "\n"
    pages = _pages(spark, [
        (1, 0, 200, body),
        (2, 0, 200, body),  # retry of page 1
        (3, 200, 500, "<html>error</html>"),
        (4, 400, 200, None),
        (5, 600, 200, "id,primary_type\n1,THEFT\n"),
        (6, 800, 200, reordered),
    ])
    outcome = {r.page_id: (r.outcome, r.n_columns, r.data_records)
               for r in P.page_header_validation(pages).collect()}
    assert outcome == {
        1: ("ok", 14, 3), 2: ("retry", 14, 3), 3: ("http_error", None, None),
        4: ("http_error", None, None), 5: ("missing_columns", 2, None), 6: ("ok", 14, 1),
    }
    rows = {(r.page_id, r.line_number): r for r in P.api_page_ingest(pages).collect()}
    assert sorted(rows) == [(1, 1), (1, 3), (6, 1)]
    r = rows[(1, 1)]
    assert r.description == 'says "hi", then\nleaves'
    assert r.location_description == "CAFÉ"
    assert (r.beat, r.district) == (411, 4)
    assert math.isnan(r.latitude) and r.longitude == -87.6
    assert rows[(1, 3)].id is None and rows[(1, 3)].primary_type is None
    assert rows[(6, 1)].id == 9 and rows[(6, 1)].date == "2024-01-02 00:00:00"
    bad = P.malformed_page_lines(pages).collect()
    assert [(b.page_id, b.line_number, b.n_fields, b.record) for b in bad] == [
        (1, 2, 3, "8,2024-01-01T10:00:00.000,THEFT")
    ]


def test_latest_version_and_upsert(spark):
    rows = spark.createDataFrame(
        [
            (1, "THEFT", 10, 1, datetime(2025, 1, 1)),
            (1, "ROBBERY", 11, 5, datetime(2025, 2, 1)),
            (1, "BATTERY", 12, 1, datetime(2025, 2, 1)),
            (2, "ARSON", 10, 2, datetime(2025, 1, 1)),
            (2, "ASSAULT", 10, 3, datetime(2025, 1, 1)),
            (None, "X", 10, 4, datetime(2025, 1, 1)),
        ],
        "id bigint, primary_type string, page_id bigint, line_number int, fetched_at timestamp_ntz",
    )
    full = rows
    for c in RAW_COLUMNS:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None))
    full = full.select(*[full[f.name].cast(f.dataType) for f in schemas.PAGE_ROWS.fields])
    latest = {r.id: (r.primary_type, r.page_id) for r in P.latest_incident_versions(full).collect()}
    assert latest == {1: ("BATTERY", 12), 2: ("ASSAULT", 10)}
    extract = full.where("id = 2 and line_number = 2").select(*RAW_COLUMNS)
    extract = extract.unionByName(
        full.where("id = 1 and page_id = 10").select(*RAW_COLUMNS).withColumn("id", F.lit(3).cast("bigint"))
    )
    merged = P.upsert_incidents(extract, P.latest_incident_versions(full))
    got = {r.id: (r.primary_type, r.origin) for r in merged.collect()}
    assert got == {1: ("BATTERY", "page"), 2: ("ASSAULT", "page"), 3: ("THEFT", "extract")}
    again = P.upsert_incidents(merged.drop("origin"), P.latest_incident_versions(full))
    assert {r.id: r.primary_type for r in again.collect()} == {k: v[0] for k, v in got.items()}


def test_ingest_job_quarantines_pages_and_records(spark, tables_root):
    import tempfile

    from precinct.plans import jobs

    raw_pages = read_table(spark, os.path.join(tables_root, "odd"), "incident_pages")
    out = tempfile.mkdtemp(prefix="precinct-ingest-")
    n_rows = jobs.ingest_pages(spark, raw_pages, out).count()
    assert n_rows == P.api_page_ingest(raw_pages).count()
    rejected = {r.page_id: r.reason for r in spark.read.parquet(f"{out}/rejected_pages").collect()}
    validation = {r.page_id: r.outcome for r in P.page_header_validation(raw_pages).collect()
                  if r.outcome != "ok"}
    assert rejected == validation
    malformed = spark.read.parquet(f"{out}/malformed_records")
    assert malformed.count() == P.malformed_page_lines(raw_pages).count()
    # Running the job again replaces its outputs: nothing is repeated.
    assert jobs.ingest_pages(spark, raw_pages, out).count() == n_rows


def test_hotspot_drift_matches_its_two_hotspot_tables(spark, tables_root):
    from datetime import timedelta

    from precinct.operators import cleaning, summaries

    rows = P.api_page_ingest(read_table(spark, os.path.join(tables_root, "sf0.01"), "incident_pages"))
    drift = {r.community_area: r for r in P.hotspot_drift(rows).collect()}
    last = rows.agg(F.max("fetched_at")).first()[0]

    def counts(part):
        latest = P.latest_incident_versions(part).select(*RAW_COLUMNS)
        return {r.community_area: r.crime_count
                for r in summaries.crime_hotspots(cleaning.clean_incidents(latest)).collect()}

    cutoff = (last - timedelta(days=30)).isoformat(sep=" ")
    before = counts(rows.where(F.col("fetched_at") <= F.lit(cutoff).cast("timestamp_ntz")))
    after = counts(rows)
    assert set(drift) == set(before) | set(after)
    for area, r in drift.items():
        assert (r.count_before, r.count_after) == (before.get(area, 0), after.get(area, 0))
        assert r.count_change == r.count_after - r.count_before
