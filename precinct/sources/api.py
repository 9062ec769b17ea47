"""Paged open-data API source.

``read_api`` plans one input partition per requested page (offset), so the
pages are fetched in parallel on the executors and each page becomes one
row of the raw page table (page_id, request_offset, fetched_at, status,
body): the same shape as stored API pages, parsed by the page operators.
The column selection, row filter and row cap are sent to the server as
``$select``, ``$where`` and ``$limit``/``$offset`` with a stable ``$order``,
and only the pages the cap needs are planned.

Failed responses are kept as rows with their status, so ingest can
quarantine them; ``fail_on_error`` raises instead. ``fetch='files'`` reads
recorded responses from a folder (one file per offset), for offline replay
and tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from precinct.config import DEFAULT, RAW_COLUMNS

PAGE_SCHEMA = "page_id bigint, request_offset bigint, fetched_at timestamp_ntz, status int, body string"


class _Page(InputPartition):
    def __init__(self, index: int, offset: int, size: int):
        super().__init__(index)
        self.index, self.offset, self.size = index, offset, size


def request_url(url: str, columns: str, where: str, order: str, limit: int, offset: int) -> str:
    params = {"$select": columns, "$order": order, "$limit": str(limit), "$offset": str(offset)}
    if where:
        params["$where"] = where
    return f"{url}?{urllib.parse.urlencode(params)}"


def plain_header(body: str) -> str:
    """A CSV body whose header names its columns without quotes, where no name needs them."""
    line, end, rest = body.partition("\n")
    names = next(csv.reader([line.rstrip("\r")]), [])
    if '"' not in line or any(set(name) & set(',"\r') for name in names):
        return body
    return ",".join(names) + ("\r" if line.endswith("\r") else "") + end + rest


def http_fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """One GET; the status and text body (None when the response has none).

    Live feeds may quote their header line. It is stored unquoted, as the page validator expects it.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, plain_header(resp.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body or None


def file_fetch(folder: str, offset: int) -> tuple[int, str | None]:
    """A recorded response: ``<folder>/<offset>.csv`` with status 200, else 404.

    Every executor opens the folder itself, so it must be mounted on all of them.
    """
    path = os.path.join(folder, f"{offset}.csv")
    if not os.path.exists(path):
        return 404, None
    with open(path, encoding="utf-8", newline="") as fh:
        return 200, fh.read()


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        options = {k.lower(): v for k, v in options.items()}
        self.url = options.get("url", "")
        self.columns = options.get("columns", ",".join(RAW_COLUMNS))
        self.where = options.get("where", "")
        self.order = options.get("order", "id")
        self.limit = int(options["limit"])
        self.first_page_id = int(options.get("firstpageid", 0))
        self.page_size = int(options.get("pagesize", 1000))
        self.timeout = float(options.get("timeout", 60))
        self.fetch = options.get("fetch", "http")
        self.folder = options.get("folder", "")
        self.fail_on_error = options.get("failonerror", "false").lower() == "true"

    def partitions(self) -> Sequence[InputPartition]:
        n = -(-self.limit // self.page_size)
        return [
            _Page(i, i * self.page_size, min(self.page_size, self.limit - i * self.page_size))
            for i in range(n)
        ]

    def read(self, partition: _Page) -> Iterator[tuple]:
        if self.fetch == "files":
            status, body = file_fetch(self.folder, partition.offset)
        else:
            status, body = http_fetch(
                request_url(self.url, self.columns, self.where, self.order, partition.size, partition.offset),
                self.timeout,
            )
        if self.fail_on_error and status != 200:
            raise RuntimeError(f"page at offset {partition.offset} failed with status {status}")
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (self.first_page_id + partition.index, partition.offset, fetched_at, status, body)


class IncidentApiSource(DataSource):
    """``spark.read.format('incident_api')``: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return "incident_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(dict(self.options))


def read_api(
    spark: SparkSession,
    url: str,
    limit: int,
    columns: Sequence[str] = RAW_COLUMNS,
    where: str = f"year >= {DEFAULT.min_year} AND latitude IS NOT NULL AND longitude IS NOT NULL",
    page_size: int = 1000,
    timeout: float = 60,
    fetch: str = "http",
    folder: str = "",
    fail_on_error: bool = False,
    first_page_id: int = 0,
) -> DataFrame:
    """Raw pages of a paged pull of at most ``limit`` incidents, fetched on the executors.

    Page ids count up from ``first_page_id``: a pull that is appended to an earlier one starts
    after its largest id. ``fetched_at`` is in UTC.
    """
    spark.dataSource.register(IncidentApiSource)
    return (
        spark.read.format("incident_api")
        .option("url", url).option("columns", ",".join(columns)).option("where", where)
        .option("limit", str(limit)).option("pageSize", str(page_size)).option("timeout", str(timeout))
        .option("fetch", fetch).option("folder", folder)
        .option("failOnError", str(fail_on_error).lower()).option("firstPageId", str(first_page_id))
        .load()
    )
