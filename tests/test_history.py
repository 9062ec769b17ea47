"""Incident history against a plain replay of the feed, whole and page by page. The small feeds are made up for the tests."""

import math
from datetime import datetime
from itertools import groupby

import pytest

from precinct import schemas
from precinct.operators import pages
from precinct.plans import history
from precinct.sources import versions
from precinct.sources.files import read_table

RAW = schemas.names(schemas.RAW)


def _plain(row, names):
    return tuple("NaN" if isinstance(row[c], float) and math.isnan(row[c]) else row[c] for c in names)


def _replayed(feed):
    """The versions by the definition: one list of records per id, cut where a value changes."""
    rows = [r for r in pages.api_page_ingest(feed).collect() if r.id is not None]
    rows.sort(key=lambda r: (r.id, r.fetched_at, r.page_id, r.line_number))
    found = []
    for _, records in groupby(rows, key=lambda r: r.id):
        starts = [(values, next(same).fetched_at) for values, same in groupby(records, key=lambda r: _plain(r, RAW))]
        ends = [start for _, start in starts[1:]] + [None]
        found += [(values[0], number, *values[1:], start, end)
                  for number, ((values, start), end) in enumerate(zip(starts, ends), 1)]
    return sorted(found, key=lambda v: v[:2])


def _stored(df):
    return sorted((_plain(r, schemas.names(history.HISTORY)) for r in df.collect()), key=lambda v: v[:2])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_replay_whole_and_in_parts(spark, tables_root, tmp_path, folder):
    feed = read_table(spark, f"{tables_root}/{folder}", "incident_pages")
    want = _replayed(feed)
    assert _stored(history.update_history(spark, feed, f"{tmp_path}/whole")) == want and len(want) > 0
    numbers = sorted(r.page_id for r in feed.select("page_id").collect())
    for last in (numbers[len(numbers) // 3], numbers[-2], numbers[-1], numbers[-1]):
        found = history.update_history(spark, feed.where(f"page_id <= {last}"), f"{tmp_path}/parts")
    assert _stored(found) == want


def _page(number, day, kinds, offset=0):
    lines = [",".join(RAW)] + [f"{i},2024-01-01T00:00:00,{kind}" + "," * (len(RAW) - 3) for i, kind in kinds]
    return number, offset, datetime(2025, 1, day), 200, "\n".join(lines) + "\n"


FEED = [_page(1, 1, [(1, "THEFT"), (2, "ARSON")]), _page(2, 2, [(1, "ARSON"), (1, "THEFT")]),
        _page(3, 3, [(1, "THEFT"), (2, "ARSON")]), _page(4, 4, [(2, "THEFT")]), _page(5, 4, [(1, "ARSON"), (3, "ARSON")])]


def test_later_pages_are_added_and_late_ones_rebuild(spark, tmp_path, monkeypatch):
    whole = spark.createDataFrame(FEED, schemas.PAGES)
    parsed, classify = [], pages.classify_pages
    monkeypatch.setattr(pages, "classify_pages", lambda df, *known: parsed.append(df.count()) or classify(df, *known))
    place = f"{tmp_path}/history"
    history.update_history(spark, whole.where("page_id <= 2"), place)
    history.update_history(spark, whole.where("page_id <= 4"), place)
    history.update_history(spark, whole.where("page_id <= 4"), place)
    assert parsed == [2, 2]  # page 3 repeats page 1, which only the stored keys tell
    found = history.update_history(spark, whole, place)
    assert parsed == [2, 2, 1]
    assert [(r.id, r.version, r.primary_type, r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in found.orderBy("id", "version").collect()] == [
        (1, 1, "THEFT", 1, 2), (1, 2, "ARSON", 2, 2), (1, 3, "THEFT", 2, 4), (1, 4, "ARSON", 4, None),
        (2, 1, "ARSON", 1, 4), (2, 2, "THEFT", 4, None), (3, 1, "ARSON", 4, None)]
    late = whole.union(spark.createDataFrame([_page(6, 3, [(3, "THEFT")], 9)], schemas.PAGES))
    found = history.update_history(spark, late, place)
    assert parsed[-1] == 6 and found.where("id = 3").count() == 2


def test_a_stop_leaves_the_stored_history(spark, tmp_path, monkeypatch):
    whole, place = spark.createDataFrame(FEED, schemas.PAGES), f"{tmp_path}/history"
    before = _stored(history.update_history(spark, whole.where("page_id <= 2"), place))
    point = versions._point

    def stops(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "_point", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        history.update_history(spark, whole, place)
    assert _stored(history.stored_history(spark, place)) == before
    monkeypatch.setattr(versions, "_point", point)
    assert _stored(history.update_history(spark, whole, place)) == _replayed(whole)


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.PAGES)
    assert history.update_history(spark, empty, f"{tmp_path}/history").columns == schemas.names(history.HISTORY)


def test_a_usable_answer_ends_a_gap(spark):
    failed = [(10, 7, datetime(2025, 2, 1), 500, None), (11, 7, datetime(2025, 2, 2), 429, "{}"), (12, 8, datetime(2025, 2, 2), 500, None)]
    feed = spark.createDataFrame([*failed, _page(9, 1, [(1, "THEFT")], 7), _page(13, 30, [], 8)], schemas.PAGES)
    # Page 13 was fetched before page 12 failed; page 9 before both failures at its offset.
    assert [tuple(r) for r in pages.pages_to_refetch(feed).orderBy("request_offset").collect()] == [
        (7, "http_error", 429, datetime(2025, 2, 2), 2), (8, "http_error", 500, datetime(2025, 2, 2), 1)]
    answers = spark.createDataFrame([(n, offset, datetime(2025, 3, 1), 200, ",".join(RAW)) for n, offset in ((14, 7), (15, 8))], schemas.PAGES)
    assert pages.pages_to_refetch(feed.union(answers)).count() == 0
