"""Keeping the history of incident versions: later pages are added to what is stored.

A place (see ``sources.versions``) holds the running versions, one per incident, which each update
replaces. Versions that have ended never change again, so each update only adds a part with those it
ended, and with the keys of its pages, by which later retries are recognised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators import pages
from precinct.operators.history import HISTORY, RUNNING, incident_versions
from precinct.plans.jobs import read_committed
from precinct.session import materialize
from precinct.sources import versions
from precinct.sources.files import write_table

_PAGE_KEYS = "request_offset bigint, body_hash string, page_id bigint"
_STATE = "parts array<string>, last_page bigint, last_fetched timestamp_ntz, digest decimal(38,0)"


def _digest(included: Column) -> Column:
    """A number that changes when a page among those ``included`` is added, lost or changed."""
    page = F.xxhash64("page_id", "request_offset", "fetched_at", "status").cast("decimal(20,0)")
    return F.coalesce(F.sum(F.when(included, page)), F.lit(0)).cast("decimal(38,0)")


def stored_history(spark: SparkSession, place: str) -> DataFrame:
    """The history as last stored at ``place``."""
    folder = versions.current(spark, place)
    parts = read_committed(spark, f"{folder}/state").first().parts
    return (spark.read.schema(HISTORY).parquet(*[f"{part}/ended" for part in parts], f"{folder}/running")
            .select(*schemas.names(HISTORY)))


def update_history(spark: SparkSession, feed: DataFrame, place: str) -> DataFrame:
    """Bring the history at ``place`` up to date with ``feed``, all pages fetched so far, and return it.

    Only pages that the history lacks are parsed, and only the running versions are written again.
    Where a missing page is older than one included, by number or time, or an included page changed,
    the history is built anew from the whole feed. An update that stops midway leaves the stored
    history as it was; the next one does its work.
    """
    folder = versions.current(spark, place)
    state = read_committed(spark, f"{folder}/state").first() if folder else None
    if state:
        included = F.col("page_id") <= state.last_page
        found = feed.agg(_digest(included).alias("digest"), F.count_if(~included).alias("n_later"),
                         F.coalesce(F.min(F.when(~included, F.col("fetched_at"))) >= F.lit(state.last_fetched), F.lit(True)).alias("in_turn")).first()
        if found.digest != state.digest or not found.in_turn:
            state = None
        elif not found.n_later:
            return stored_history(spark, place)
    later = feed.where(F.col("page_id") > state.last_page) if state else feed

    def add(out: str) -> None:
        part, parts = f"{place}/parts/{uuid.uuid4().hex}", state.parts if state else []
        known = running = None
        if state:
            running = read_committed(spark, f"{folder}/running", RUNNING)
            known = spark.read.schema(_PAGE_KEYS).parquet(*[f"{p}/page_keys" for p in parts]).join(
                later.select("request_offset").distinct(), "request_offset", "semi")
        rows = pages.parsed_page_rows(pages.classify_pages(later, known))
        found = materialize(incident_versions(rows, running))
        write_table(found.where("valid_to IS NOT NULL").select(*schemas.names(HISTORY)), f"{part}/ended")
        write_table(found.where("valid_to IS NULL"), f"{out}/running")
        write_table(later.where("body IS NOT NULL").select(
            "request_offset", pages.body_hash(F.col("body")).alias("body_hash"), "page_id"), f"{part}/page_keys")
        last = feed.agg(F.max("page_id"), F.max("fetched_at"), _digest(F.lit(True))).first()
        write_table(spark.createDataFrame([([*parts, part], *last)], _STATE), f"{out}/state")

    if later.isEmpty():
        return spark.createDataFrame([], HISTORY)
    versions.replace(spark, place, add)
    return stored_history(spark, place)
