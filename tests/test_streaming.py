"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from precinct.operators import cleaning, features, pages, summaries
from precinct.plans import runs
from precinct.sources.files import read_table
from precinct.streaming import pages as stream_pages
from precinct.streaming import summaries as stream_summaries
from tests.compare import rows_of


def _split_files(src, folder, stem, column, parts, order_by=None):
    """Write ``src`` as ``parts`` Parquet files, oldest first (arrival order)."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
        bounds = [len(table) * i // parts for i in range(parts + 1)]
        chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    else:
        key = pc.bit_wise_and(table[column], parts - 1)
        chunks = [table.filter(pc.equal(key, i)) for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        paths.append(os.path.join(folder, f"{stem}-{i}.parquet"))
    return chunks, paths


def _arrive(chunks, paths, which):
    for i in which:
        pq.write_table(chunks[i], paths[i])
        time.sleep(0.05)


def _same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


@pytest.mark.parametrize("name", ["crime_by_district", "crime_by_hour", "crime_hotspots",
                                  "risk_summary_by_district"])
def test_summary_stream_survives_restart(spark, tables_root, name):
    src = os.path.join(tables_root, "odd", "incidents.parquet")
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks, paths = _split_files(src, folder, "incidents", "id", 4)
    # First run sees two files, in two micro-batches, then stops.
    _arrive(chunks, paths, [2, 0])
    stream_summaries.keep_summary_current(spark, folder, name, out, max_files_per_trigger=1)
    # The rest arrives; a restart on the same checkpoint picks it up.
    _arrive(chunks, paths, [3, 1])
    streamed = stream_summaries.keep_summary_current(spark, folder, name, out, max_files_per_trigger=1)
    raw = read_table(spark, os.path.join(tables_root, "odd"), "incidents")
    cleaned = cleaning.clean_incidents(raw)
    batch = {
        "crime_by_district": lambda: summaries.crime_by_district(cleaned),
        "crime_by_hour": lambda: summaries.crime_by_hour(cleaned),
        "crime_hotspots": lambda: summaries.crime_hotspots(cleaned),
        "risk_summary_by_district": lambda: summaries.risk_summary_by_district(
            features.incident_features(cleaned)),
    }[name]()
    _same(batch, streamed)


def test_page_stream_survives_restart_and_replay(spark, tables_root):
    src = os.path.join(tables_root, "odd", "incident_pages.parquet")
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    chunks, paths = _split_files(src, folder, "incident_pages", "page_id", 5, order_by="page_id")
    _arrive(chunks, paths, [0, 1])
    stream_pages.ingest_page_stream(spark, folder, out)
    _arrive(chunks, paths, [2, 3, 4])
    got = stream_pages.ingest_page_stream(spark, folder, out)
    want = pages.api_page_ingest(read_table(spark, os.path.join(tables_root, "odd"), "incident_pages"))
    _same(want, got)
    # Replaying a finished batch rewrites only its own partition.
    batch = spark.read.parquet(paths[1])
    stream_pages.ingest_batch(batch, 1, out)
    _same(want, stream_pages.ingested_rows(spark, out))


def test_stopped_stream_run_resumes_in_its_folder(spark, tables_root, monkeypatch):
    tables, folders = os.path.join(tables_root, "sf0.001"), []
    keep = runs.stream_summaries.keep_summary_current

    def stops_once(spark, source, name, out, **options):
        folders.append(out)
        result = keep(spark, source, name, out, **options)
        if len(folders) == 1:
            raise RuntimeError("stopped")
        return result

    monkeypatch.setattr(runs.stream_summaries, "keep_summary_current", stops_once)
    with pytest.raises(RuntimeError, match="stopped"):
        runs.streaming_crime_by_hour(spark, tables)
    resumed, fresh = (sorted(map(tuple, runs.streaming_crime_by_hour(spark, tables).collect())) for _ in range(2))
    assert resumed == fresh == sorted(map(tuple, runs.crime_by_hour(spark, tables).collect()))
    assert folders[0] == folders[1] != folders[2]


def _as_folder(tables_root, name, parts=3):
    """A tables folder in which the table is a folder of files, as Spark writes it."""
    tables = tempfile.mkdtemp()
    os.mkdir(os.path.join(tables, f"{name}.parquet"))
    rows = pq.read_table(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
    size = -(-len(rows) // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * size, size), os.path.join(tables, f"{name}.parquet", f"part-{i}.parquet"))
    return tables


@pytest.mark.parametrize("name", ["crime_by_district", "crime_by_hour", "crime_hotspots", "risk_summary_by_district"])
def test_summary_stream_reads_a_table_of_several_files(spark, tables_root, name):
    tables = _as_folder(tables_root, "incidents")
    _same(getattr(runs, name)(spark, tables), getattr(runs, f"streaming_{name}")(spark, tables))


def test_page_stream_reads_a_table_of_several_files(spark, tables_root):
    tables = _as_folder(tables_root, "incident_pages")
    streamed = runs.streaming_page_ingest(spark, tables)
    assert streamed.count() > 0
    _same(runs.api_page_ingest(spark, tables), streamed)
