"""Monthly pulls: what each adds or revises, against plain Python, and resuming after a stop."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators import pages
from precinct.plans import pulls
from precinct.sources.files import read_table

RAW = schemas.names(schemas.RAW)


def _values(row):
    return tuple("NaN" if isinstance(row[c], float) and math.isnan(row[c]) else row[c] for c in RAW)


def _expected(rows):
    stored, report = {}, []
    by_month = {}
    for r in sorted((r for r in rows if r.id is not None), key=lambda r: (r.fetched_at, r.page_id, r.line_number)):
        by_month.setdefault(date(r.fetched_at.year, r.fetched_at.month, 1), {})[r.id] = _values(r)
    for month, pull in sorted(by_month.items()):
        new = sum(i not in stored for i in pull)
        same = sum(stored.get(i) == v for i, v in pull.items())
        stored.update(pull)
        report.append((month, len(pull), new, len(pull) - new - same, same, len(stored)))
    return report, stored


@pytest.mark.parametrize("ids_per_range", [pulls.IDS_PER_RANGE, 1_000])
def test_report_and_table_match_a_plain_merge(spark, tables_root, tmp_path, ids_per_range):
    feed = read_table(spark, f"{tables_root}/odd", "incident_pages")
    report = [tuple(r) for r in pulls.load_monthly_pulls(spark, feed, f"{tmp_path}/run", ids_per_range).collect()]
    expected, stored = _expected(pages.api_page_ingest(feed).collect())
    assert report == expected
    last = pulls.stored_incidents(spark, f"{tmp_path}/run").collect()
    assert {r.id: _values(r) for r in last} == stored and len(last) == len(stored)
    assert spark.read.parquet(f"{tmp_path}/run/pages/*").count() == feed.count()


def _page(number, month, ids, kind):
    # An invented page of incidents.
    lines = [",".join(RAW)] + [f"{i},2024-01-01T00:00:00,{kind}" + "," * (len(RAW) - 3) for i in ids]
    return number, 0, datetime(2025, month, 5), 200, "\n".join(lines) + "\n"


def test_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    feed = spark.createDataFrame([_page(1, 1, [1, 2], "THEFT"), _page(2, 2, [2, 3], "THEFT"),
                                  _page(3, 4, [1, 2, 3, 4], "ARSON"), _page(4, 5, [4], "ARSON")], schemas.PAGES)
    merge, calls = pulls.merge_pull, []

    def stops_at_third(stored, latest):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return merge(stored, latest)

    monkeypatch.setattr(pulls, "merge_pull", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        pulls.load_monthly_pulls(spark, feed, f"{tmp_path}/run")
    report = [tuple(r) for r in pulls.load_monthly_pulls(spark, feed, f"{tmp_path}/run").collect()]
    assert len(calls) == 5  # two pulls, the one that stopped, and the two left
    assert report == [(date(2025, 1, 1), 2, 2, 0, 0, 2), (date(2025, 2, 1), 2, 1, 0, 1, 3),
                      (date(2025, 4, 1), 4, 1, 3, 0, 4), (date(2025, 5, 1), 1, 0, 0, 1, 4)]


def test_a_pull_writes_only_the_ranges_it_touches(spark, tmp_path):
    feed = spark.createDataFrame([_page(1, 1, [1, 2, 11, -5], "THEFT"), _page(2, 2, [12], "THEFT")], schemas.PAGES)
    report = pulls.load_monthly_pulls(spark, feed, f"{tmp_path}/run", ids_per_range=10).collect()
    assert [r.n_stored for r in report] == [4, 5]
    assert {r.id for r in spark.read.parquet(f"{tmp_path}/run/incidents/2025-02-01").collect()} == {11, 12}
    assert {r.id for r in pulls.stored_incidents(spark, f"{tmp_path}/run").collect()} == {1, 2, 11, 12, -5}


def test_a_range_of_ids_is_merged_in_one_task(spark):
    # Made-up incidents: 60 stored, 60 pulled, half of them in both.
    def incidents(first):
        return spark.range(first, first + 60).select("id", F.expr("id div 10").alias("id_range"), *[
            F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW.fields if f.name != "id"])
    merged = pulls.merge_pull(incidents(0), incidents(30))
    assert {r.change: r["count"] for r in merged.groupBy("change").count().collect()} == {"kept": 30, "unchanged": 30, "new": 30}
    tasks = merged.select("id_range", F.spark_partition_id()).distinct().collect()
    assert sorted(r.id_range for r in tasks) == list(range(9))


def test_no_pages(spark, tmp_path):
    report = pulls.load_monthly_pulls(spark, spark.createDataFrame([], schemas.PAGES), f"{tmp_path}/run")
    assert report.count() == 0 and report.columns[0] == "pull_month"
