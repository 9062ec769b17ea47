"""The paged API source, replaying recorded responses from files (no network here)."""

import io
import os
import tempfile
import urllib.request
from datetime import datetime

from precinct import schemas
from precinct.config import RAW_COLUMNS
from precinct.operators import cleaning, pages
from precinct.sources.api import http_fetch, plain_header, read_api, request_url
from precinct.sources.files import read_table


def test_request_url_carries_select_where_order_and_paging():
    url = request_url("https://example.invalid/resource.csv", "id,date", "year >= 2023", "id", 200, 400)
    assert "%24select=id%2Cdate" in url and "%24where=year+%3E%3D+2023" in url
    assert "%24order=id" in url and "%24limit=200" in url and "%24offset=400" in url


def test_recorded_pages_parse_like_stored_pages(spark, tables_root):
    stored = read_table(spark, os.path.join(tables_root, "sf0.001"), "incident_pages")
    ok = stored.where("status = 200 AND body IS NOT NULL").orderBy("page_id").collect()
    folder = tempfile.mkdtemp()
    size = 200
    for i, r in enumerate(ok):
        with open(os.path.join(folder, f"{i * size}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write(r.body)
    fetched = read_api(spark, "unused", limit=size * (len(ok) + 1), page_size=size,
                       fetch="files", folder=folder)
    got = fetched.collect()
    assert [g.request_offset for g in got] == [i * size for i in range(len(ok) + 1)]
    assert got[-1].status == 404 and got[-1].body is None
    assert all(isinstance(g.fetched_at, datetime) for g in got)
    rows = pages.api_page_ingest(fetched).select(*RAW_COLUMNS)
    ordered = {r.page_id: r.body for r in ok}
    want = pages.api_page_ingest(stored.where(stored.page_id.isin(list(ordered)))).select(*RAW_COLUMNS)
    # Retries among the recorded pages are recognised the same way in both.
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, want.collect()))
    extract = cleaning.capped_extract(cleaning.source_extract(pages.latest_incident_versions(
        pages.api_page_ingest(fetched))), 10)
    assert extract.count() <= 10


def test_quoted_headers_are_stored_plain(spark, monkeypatch):
    """An invented response of a feed that quotes all names and texts."""
    header = ",".join(f'"{name}"' for name in RAW_COLUMNS)
    body = f'{header}\r\n7,"2025-01-02T03:04:05.000","THEFT","a ""b"", c",,,,,,,,2025,41.8,-87.6\r\n'

    class Response(io.BytesIO):
        status = 200

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Response(body.encode()))
    status, stored = http_fetch("https://example.invalid/resource.csv", 1)
    assert stored == body.replace(header, ",".join(RAW_COLUMNS), 1)
    page = spark.createDataFrame([(1, 0, datetime(2025, 2, 1), status, stored)], schemas.PAGES)
    assert [(r.id, r.description) for r in pages.api_page_ingest(page).collect()] == [(7, 'a "b", c')]
    for text in ("", "id,date\n1,2", '"a,b",c\n1,2', '"say ""x""",c', '{"error": true}'):
        assert plain_header(text) == text
