"""Loading repeated downloads of the feed, one calendar month after another, into one incident table."""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from precinct import schemas
from precinct.operators import pages
from precinct.plans.jobs import is_committed, read_committed
from precinct.sources.files import write_table

IDS_PER_RANGE = 1_000_000
PULLED_ROWS = StructType(schemas.PAGE_ROWS.fields + [StructField("pull_month", DateType())])


def merge_pull(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored table with the rows of a pull inserted or updated by id, and what became of each row.

    ``change`` is 'new', 'revised' (any raw column differs; nulls equal each other, as do NaNs),
    'unchanged', or 'kept' for ids that the pull lacks. Both inputs hold one row per id, and its
    ``id_range``. Rows meet by that range, so the result can be written by range without a second shuffle.
    """
    raw = [c for c in schemas.names(schemas.RAW) if c != "id"]
    sides = stored.select("id", "id_range", F.struct(*raw).alias("old")).unionByName(
        latest.select("id", "id_range", F.struct(*raw).alias("pulled")), allowMissingColumns=True)
    both = (sides.repartition("id_range").groupBy("id_range", "id")
            .agg(F.first("old", ignorenulls=True).alias("old"), F.first("pulled", ignorenulls=True).alias("pulled")))
    change = (F.when(F.col("pulled").isNull(), "kept").when(F.col("old").isNull(), "new")
              .when(F.col("old").eqNullSafe(F.col("pulled")), "unchanged").otherwise("revised"))
    return both.select("id", F.coalesce("pulled", "old").alias("row"), change.alias("change"), "id_range").select(
        "id", *[F.col(f"row.{c}").alias(c) for c in raw], "change", "id_range")


def _report(merged: DataFrame, month: date | None, stored_before: int, id_ranges: list[int]) -> DataFrame:
    counts = {name: F.count_if(F.col("change") == name) for name in ("new", "revised", "unchanged")}
    return merged.agg(
        F.count_if(F.col("change") != "kept").alias("n_incidents"),
        *[n.alias(f"n_{name}") for name, n in counts.items()],
        (F.lit(stored_before) + counts["new"]).alias("n_stored"),
    ).select(F.lit(month).cast("date").alias("pull_month"), "*", F.lit(id_ranges).cast("array<bigint>").alias("id_ranges"))


def _reports(spark: SparkSession, paths: list[str]) -> list[Row]:
    return spark.read.parquet(*paths).orderBy("pull_month").collect() if paths else []


def _current_ranges(reports: list[Row], run: str) -> dict[int, str]:
    """Where the rows of each range of ids lie: with the last pull that touched it."""
    return {part: f"{run}/incidents/{r.pull_month}/id_range={part}" for r in reports for part in r.id_ranges}


def _read_ranges(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(schemas.RAW).parquet(*paths) if paths else spark.createDataFrame([], schemas.RAW)


def stored_incidents(spark: SparkSession, run: str) -> DataFrame:
    """The incident table under ``run`` after the last pull loaded."""
    return _read_ranges(spark, list(_current_ranges(_reports(spark, [f"{run}/loaded/*"]), run).values()))


def load_monthly_pulls(spark: SparkSession, raw_pages: DataFrame, run: str, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Load every month's pull in order and report what each added, revised or left unchanged.

    Under ``run``: ``pages`` (the pages as fetched) and ``rows`` (parsed once, so a retry is recognised
    whichever month it fell in), both written once, by month; ``incidents``, the table in ranges of ids, of
    which a pull reads and writes only those that it touches, beside the ones before it, so that a stop
    spoils nothing; and ``loaded``, a report per month written once its pull is stored. Called again with
    the same ``run``, it goes on after the last month loaded. Page ids must be unique over all pulls.
    Rows without id are not loaded.
    """
    month = F.trunc("fetched_at", "month").alias("pull_month")
    if not is_committed(spark, f"{run}/pages"):
        # Pages lie about in the order fetched, so each task has few months and needs no shuffle.
        raw_pages.select("*", month).write.mode("overwrite").partitionBy("pull_month").parquet(f"{run}/pages")
    if not is_committed(spark, f"{run}/rows"):
        rows = pages.api_page_ingest(raw_pages).where(F.col("id").isNotNull())
        rows.select("*", month).write.mode("overwrite").partitionBy("pull_month").parquet(f"{run}/rows")
    rows = read_committed(spark, f"{run}/rows", PULLED_ROWS)
    months = sorted(r.pull_month for r in rows.select("pull_month").distinct().collect())
    paths = [f"{run}/loaded/{pull}" for pull in months]
    loaded = _reports(spark, list(takewhile(lambda path: is_committed(spark, path), paths)))
    id_range = F.floor(F.col("id") / ids_per_range).alias("id_range")
    for pull, path in list(zip(months, paths))[len(loaded):]:
        pulled = rows.where(F.col("pull_month") == F.lit(pull))
        touched = sorted(r.id_range for r in pulled.select(id_range).distinct().collect())
        current = _current_ranges(loaded, run)
        stored = _read_ranges(spark, [current[part] for part in touched if part in current])
        merged = merge_pull(stored.select("*", id_range), pages.latest_incident_versions(pulled).select("*", id_range))
        merged.write.mode("overwrite").partitionBy("id_range").parquet(f"{run}/incidents/{pull}")
        before = loaded[-1].n_stored if loaded else 0
        write_table(_report(read_committed(spark, f"{run}/incidents/{pull}"), pull, before, touched), path)
        loaded += _reports(spark, [path])
    if not months:
        return _report(spark.createDataFrame([], "change string"), None, 0, []).where(F.lit(False)).drop("id_ranges")
    return spark.read.parquet(*paths).drop("id_ranges").orderBy("pull_month")
