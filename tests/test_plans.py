"""Physical plans: pushdown and pruning at the scan, broadcast frequency joins, no Python UDFs."""

import contextlib
import io
import os
import re
import tempfile

import pytest

from precinct import schemas
from precinct.operators import cleaning, evaluation, features, pages, summaries
from precinct.sources.files import read_incidents, read_table

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _plan(df) -> str:
    return _formatted(df)


@pytest.fixture(scope="module")
def raw(spark, tables_root):
    return read_table(spark, os.path.join(tables_root, "sf0.01"), "incidents")


def test_hotspots_push_filters_and_prune_columns(raw):
    text = _formatted(summaries.crime_hotspots(cleaning.clean_incidents(raw)))
    assert "PushedFilters: [IsNotNull(primary_type), IsNotNull(latitude), IsNotNull(longitude), " \
           "IsNotNull(community_area)]" in text
    assert "ReadSchema: struct<date:string,primary_type:string,community_area:int,latitude:double," \
           "longitude:double>" in text


def test_frequency_joins_broadcast(raw):
    plan = _plan(features.incident_features(cleaning.clean_incidents(raw)))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan


def test_frequency_joins_fall_back_to_shuffle_beyond_the_bound(spark, raw):
    cleaned = cleaning.clean_incidents(raw)
    # Beyond the bound no broadcast is forced; with Spark's own size-based
    # broadcast off too, the join shuffles.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = features.add_frequencies(cleaned, max_broadcast_keys=3)
        assert "SortMergeJoin" in _plan(out)
        assert out.count() == cleaned.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_key = {r.district: r.district_crime_count for r in out.select("district", "district_crime_count").distinct().collect()}
    want = {r.district: r["count"] for r in cleaned.groupBy("district").count().collect()}
    assert all(by_key[k] == (want[k] if k is not None else 0) for k in by_key)


def test_no_python_in_main_plans(spark, tables_root, raw):
    cleaned = cleaning.clean_incidents(raw)
    feats = features.incident_features(cleaned)
    pg = read_table(spark, os.path.join(tables_root, "sf0.01"), "incident_pages")
    scores = read_table(spark, os.path.join(tables_root, "sf0.01"), "risk_scores")
    for df in (cleaned, feats, summaries.risk_summary_by_district(feats), pages.api_page_ingest(pg),
               evaluation.threshold_sweep(scores)):
        plan = _plan(df)
        assert not any(p in plan for p in PYTHON_EVAL), plan


def test_csv_source_reads_padded_numbers_and_doubled_quotes(spark):
    folder = tempfile.mkdtemp()
    # Invented extract lines: zero-padded codes, a doubled quote inside a quoted field.
    text = (",".join(schemas.names(schemas.RAW)) + "\n"
            + '5,2024-01-01T10:00:00.000,THEFT,"says ""hi""",STREET,true,false,0411,008,1,25,2024,41.8,-87.6\n')
    with open(os.path.join(folder, "extract.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    row = read_incidents(spark, folder).first()
    assert (row.beat, row.district, row.description) == (411, 8, 'says "hi"')
