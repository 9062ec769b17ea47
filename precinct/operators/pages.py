"""Turning raw API pages (HTTP responses holding CSV) into typed incident rows.

A page is validated from its status and header line, retries (a later page
with the same request offset and body) are recognised with one grouped
minimum over (offset, body digest) joined back, and each accepted body is split into RFC 4180 records and fields
with JVM regular expressions: no Python runs per page or per row. Records
are exploded map-side, so parsing scales with the number of pages and never
shuffles incident rows; only the latest-version step groups rows by id,
with partial aggregation before its shuffle.

The record pattern uses possessive quantifiers, so a long quoted field
(several thousand characters of narrative) is matched in one linear pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.config import DEFAULT, RAW_COLUMNS
from precinct.operators.cleaning import clean_incidents
from precinct.operators.lookup import broadcast_if_small
from precinct.operators.summaries import crime_hotspots
from precinct.session import materialize

# A CSV field: quoted (inner quotes doubled, line breaks allowed), or text up
# to the next comma or line end, maybe empty. A line ends in LF or CRLF; a lone
# CR is text.
_QUOTED = r'"(?:[^"]++|"")*+"'
_LINE_END = r"(?:\r?\n|\z)"
_FIELD = rf'(?:{_QUOTED}|(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
# A record and its line ending, from where the last one ended. A line that is no
# record, as after a stray quote, is taken whole.
RECORD_PATTERN = rf"\G({_RECORD}(?={_LINE_END})|[^\r\n]*+(?:\r(?!\n)[^\r\n]*+)*+){_LINE_END}"
# Each field preceded by a comma, applied to ',' + record.
FIELD_PATTERN = rf'(?s),({_QUOTED}|[^,"][^,]*+|)'

TEXT_COLUMNS = ("date", "primary_type", "description", "location_description", "arrest", "domestic")


def csv_records(body: Column) -> Column:
    """Array of the body's records, line endings removed.

    The pattern's final match is always the empty text at the end of the
    body, which is not a record; neither is an empty line before it.
    """
    found = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1)
    blank = F.when(F.try_element_at(found, F.lit(-2)) == "", 2).otherwise(1)
    return F.slice(found, 1, F.greatest(F.size(found) - blank, F.lit(0)))


def csv_fields(record: Column) -> Column:
    """Array of a record's fields, unquoted, inner doubled quotes undone.

    A record without any quote (most of them) is split on commas directly;
    only quoted records go through the field pattern. A line that is no
    record is one field.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(quoted, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"'),
    ).otherwise(f))
    return (F.when(F.instr(record, '"') == 0, F.split(record, ",", -1))
            .when(record.rlike(rf"\A{_RECORD}\z"), unquoted).otherwise(F.array(record)))


def header_names(body: Column) -> Column:
    """The first line of the body, without its line ending, split on commas."""
    return F.split(F.regexp_extract(body, r"^([^\r\n]*)", 1), ",")


def body_hash(body: Column) -> Column:
    """SHA-256 of a page body, used to recognise retries across micro-batches."""
    return F.sha2(body, 256)


def page_fault(header: Column) -> Column:
    """Why a response cannot be read: 'http_error', 'missing_columns', or null when it can. ``header`` holds its column names."""
    required = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    return (F.when(~_answered(), "http_error")
            .when(F.size(F.array_except(required, header)) > 0, "missing_columns"))


def _answered() -> Column:
    return (F.col("status") == 200) & F.col("body").isNotNull()


def classify_pages(pages: DataFrame, known_keys: DataFrame | None = None,
                   max_broadcast_pages: int = DEFAULT.max_broadcast_keys) -> DataFrame:
    """Pages with outcome, header names and data records.

    outcome is 'http_error' (status not 200 or no body), else
    'missing_columns' (the header lacks a raw column), else 'retry' (a page
    with a smaller page_id has the same request offset and body), else 'ok'.
    ``known_keys`` (request_offset, body_hash, page_id) lists pages seen
    before, for a stream. Bodies are compared by SHA-256 digest.
    """
    header = F.when(_answered(), header_names(F.col("body")))
    hashed = pages.withColumn("header", header).withColumn("body_hash", body_hash(F.col("body")))
    # First page per (request offset, body digest): a grouped min, combined
    # in every task before the shuffle, so even a page retried very many
    # times costs one row per task.
    keys = hashed.where(F.col("body").isNotNull()).select("request_offset", "body_hash", "page_id")
    if known_keys is not None:
        keys = keys.unionByName(known_keys.select("request_offset", "body_hash", "page_id"))
    first = (keys.groupBy("request_offset", "body_hash")
             .agg(F.min("page_id").alias("_first_page"), F.count("*").alias("_times"))
             .where("_times > 1").drop("_times"))
    # Only retried pages are looked up, so the table is small and the pages
    # stay where the scan put them.
    first, _ = broadcast_if_small(first, max_broadcast_pages)
    staged = hashed.join(first, ["request_offset", "body_hash"], "left").drop("body_hash")
    outcome = F.coalesce(page_fault(F.col("header")),
                         F.when(F.col("page_id") > F.col("_first_page"), "retry").otherwise("ok"))
    classified = staged.withColumn("outcome", outcome)
    records = F.when(F.col("outcome").isin("ok", "retry"), csv_records(F.col("body")))
    return classified.withColumn("records", records).drop("_first_page")


def page_header_validation(pages: DataFrame) -> DataFrame:
    """One row per page: status, outcome, header width and data record count."""
    c = classify_pages(pages)
    return c.select(
        "page_id",
        "status",
        "outcome",
        F.when(F.col("header").isNotNull(), F.size("header")).cast("int").alias("n_columns"),
        F.when(F.col("records").isNotNull(), F.greatest(F.size("records") - 1, F.lit(0)))
        .cast("bigint").alias("data_records"),
    )


def pages_to_refetch(pages: DataFrame, max_broadcast_offsets: int = DEFAULT.max_broadcast_keys) -> DataFrame:
    """Requests whose latest response was unusable: why, when, and how often in a row.

    The pages of a request offset follow each other by (fetched_at, page_id). Only each page's verdict
    leaves the task that read it. The failures after an offset's last usable page are counted in every
    task before the shuffle, so a request sent again very often costs one row per task.
    """
    verdicts = materialize(pages.select(
        "request_offset", "status", F.struct(F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "page_id").alias("at"),
        page_fault(header_names(F.col("body"))).alias("outcome")))
    answered, _ = broadcast_if_small(
        verdicts.where("outcome IS NULL").groupBy("request_offset").agg(F.max("at").alias("answered_at")), max_broadcast_offsets)
    open_failures = verdicts.where("outcome IS NOT NULL").join(answered, "request_offset", "left").where(
        F.col("answered_at").isNull() | (F.col("at") > F.col("answered_at")))
    return (open_failures.groupBy("request_offset")
            .agg(F.max(F.struct("at", "outcome", "status")).alias("last"), F.count("*").alias("n_failures"))
            .select("request_offset", "last.outcome", "last.status", F.col("last.at.fetched_at").alias("last_fetched_at"), "n_failures"))


def _data_records(classified: DataFrame) -> DataFrame:
    """One row per data record of an 'ok' page, with its fields and 1-based line number."""
    ok = classified.where(F.col("outcome") == "ok")
    exploded = ok.select(
        "page_id", "fetched_at", "header",
        F.posexplode(F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(0))))
        .alias("pos", "record"),
    )
    return exploded.select(
        "page_id", "fetched_at", "header", "record",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        csv_fields(F.col("record")).alias("fields"),
    )


def _field(name: str) -> Column:
    value = F.try_element_at(F.col("fields"), F.array_position(F.col("header"), name).cast("int"))
    return F.when(value != "", value)


def parsed_page_rows(classified: DataFrame) -> DataFrame:
    """Typed incident rows of well-formed records of 'ok' pages."""
    recs = _data_records(classified).where(F.size("fields") == F.size("header"))
    cols = []
    for f in schemas.RAW.fields:
        v = _field(f.name)
        cols.append((v if f.name in TEXT_COLUMNS else v.try_cast(f.dataType)).alias(f.name))
    return recs.select(
        *cols, "page_id", "line_number", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at")
    )


def api_page_ingest(pages: DataFrame) -> DataFrame:
    """Typed incident rows parsed from accepted, non-retry pages; malformed records skipped."""
    return parsed_page_rows(classify_pages(pages))


def malformed_page_lines(pages: DataFrame) -> DataFrame:
    """Data records of 'ok' pages whose field count differs from the header's."""
    return malformed_records(classify_pages(pages))


def malformed_records(classified: DataFrame) -> DataFrame:
    """Quarantine rows of classified pages: records whose field count differs from the header's."""
    recs = _data_records(classified)
    return recs.where(F.size("fields") != F.size("header")).select(
        "page_id", "line_number", F.size("fields").cast("int").alias("n_fields"), "record"
    )


def rejected_pages(classified: DataFrame) -> DataFrame:
    """Quarantine rows of classified pages: pages that add no rows, with their outcome as reason."""
    return classified.where(F.col("outcome") != "ok").select(
        "page_id", "status", F.col("outcome").alias("reason")
    )


def latest_incident_versions(rows: DataFrame) -> DataFrame:
    """The latest served version of each non-null id.

    Latest means the largest (fetched_at, page_id, line_number). ``max_by``
    over a struct is a hash aggregate: each task keeps one candidate per id
    before the shuffle, so repeated ids cost nothing extra.
    """
    cols = schemas.names(schemas.PAGE_ROWS)
    payload = F.struct(*[c for c in cols if c != "id"])
    order = F.struct("fetched_at", "page_id", "line_number")
    return (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(payload, order).alias("v"))
        .select("id", *[F.col(f"v.{c}").alias(c) for c in cols if c != "id"])
    )


def upsert_incidents(extract: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge page versions into the extract by id: page rows win, extract rows fill in.

    One row per distinct id of either input, with origin 'page' or
    'extract'. A union followed by one grouped ``max_by`` replaces a full
    outer join: repeats in the extract collapse in the partial aggregate.
    Running the merge again with the same pages gives the same table.
    """
    raw = schemas.names(schemas.RAW)
    ext = extract.select(*raw, F.lit(0).alias("_prio"), F.lit("extract").alias("origin"))
    pg = latest.select(*raw, F.lit(1).alias("_prio"), F.lit("page").alias("origin"))
    payload = F.struct(*[c for c in raw if c != "id"], "origin")
    return (
        ext.unionByName(pg)
        .groupBy("id")
        .agg(F.max_by(payload, F.col("_prio")).alias("v"))
        .select("id", *[F.col(f"v.{c}").alias(c) for c in raw if c != "id"], F.col("v.origin").alias("origin"))
    )


def hotspot_drift(rows: DataFrame, window_days: int = 30) -> DataFrame:
    """Change of each community area's hotspot figures over the last fetch window.

    Compares the hotspot table of the latest page versions known
    ``window_days`` before the last fetch with that of the latest versions
    known now: count before and after, their change, and the shift of the
    area's mean position. Both sides are small aggregates (one row per
    area), joined with a full outer join on the area.
    """
    # The last fetch time travels as zone-free text, so no time zone shifts it.
    last = rows.agg(F.max("fetched_at").cast("string")).first()[0]
    cutoff = F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(window_days)} DAYS")

    def hotspots(part: DataFrame, suffix: str) -> DataFrame:
        latest = latest_incident_versions(part).select(*schemas.names(schemas.RAW))
        return crime_hotspots(clean_incidents(latest)).select(
            "community_area",
            F.col("crime_count").alias(f"count_{suffix}"),
            F.col("center_latitude").alias(f"lat_{suffix}"),
            F.col("center_longitude").alias(f"lon_{suffix}"),
        )

    before = hotspots(rows.where(F.col("fetched_at") <= cutoff), "before")
    after = hotspots(rows, "after")
    joined = before.join(after, "community_area", "full")
    n_before = F.coalesce(F.col("count_before"), F.lit(0).cast("bigint"))
    n_after = F.coalesce(F.col("count_after"), F.lit(0).cast("bigint"))
    return joined.select(
        "community_area",
        n_before.alias("count_before"),
        n_after.alias("count_after"),
        (n_after - n_before).alias("count_change"),
        F.round(F.col("lat_after") - F.col("lat_before"), 6).alias("latitude_shift"),
        F.round(F.col("lon_after") - F.col("lon_before"), 6).alias("longitude_shift"),
    ).orderBy(F.abs(F.col("count_change")).desc(), F.col("community_area").asc_nulls_last())


# Reference SQL (DuckDB dialect) over a table named ``incident_pages``.

_NAMED_COLUMNS_SQL = ", ".join(f"'{c}'" for c in RAW_COLUMNS)

PAGES_TO_REFETCH_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN status <> 200 OR body IS NULL THEN 'http_error'
                   WHEN NOT list_has_all(string_split(regexp_extract(body, '^([^\\r\\n]*)', 1), ','), [{_NAMED_COLUMNS_SQL}])
                   THEN 'missing_columns' END AS outcome,
           row_number() OVER (PARTITION BY request_offset ORDER BY fetched_at, page_id) AS place FROM incident_pages),
placed AS (SELECT *, max(place) OVER (PARTITION BY request_offset) AS last_place,
                  coalesce(max(place) FILTER (outcome IS NULL) OVER (PARTITION BY request_offset), 0) AS usable_place FROM judged)
SELECT request_offset, outcome, status, fetched_at AS last_fetched_at, last_place - usable_place AS n_failures
FROM placed WHERE place = last_place AND outcome IS NOT NULL
"""
