"""Ingest API pages arriving as a stream into the raw incident table.

Each micro-batch of pages is classified and parsed with the batch page
operators. Retries are recognised across batches through a durable table of
page keys (request offset, body hash, page id) written by earlier batches.
Every output is partitioned by batch id and written with dynamic partition
overwrite, so a replayed batch (after a stop inside it) replaces exactly its
own partitions: no page is lost or repeated, and the checkpoint in the
shared folder makes a restart resume at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators import pages
from precinct.sources.files import read_table_stream

OFFSETS_PER_RANGE = 1_000_000
OUTPUTS = ("rows", "rejected_pages", "malformed_records", "page_keys")


def page_stream(spark: SparkSession, folder: str, file_pattern: str = "incident_pages*.parquet",
                max_files_per_trigger: int | None = 1) -> DataFrame:
    return read_table_stream(spark, folder, file_pattern, schemas.PAGES, max_files_per_trigger)


def _offset_range() -> Column:
    return F.floor(F.col("request_offset") / OFFSETS_PER_RANGE).alias("offset_range")


def _earlier_keys(batch: DataFrame, out: str, batch_id: int) -> DataFrame | None:
    """Keys of earlier pages with the request offsets of ``batch``; a retry repeats its page's offset.

    Keys are stored by ranges of offsets, and only the ranges of the batch are read.
    """
    try:
        keys = batch.sparkSession.read.parquet(f"{out}/page_keys")
    except AnalysisException:
        return None
    ranges = [r.offset_range for r in batch.select(_offset_range()).distinct().collect()]
    near = keys.where((F.col("batch_id") < batch_id) & F.col("offset_range").isin(ranges))
    return near.select("request_offset", "body_hash", "page_id").join(
        batch.select("request_offset").distinct(), "request_offset", "semi")


def _write(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partitions)
        .parquet(path)
    )


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Classify, parse and write one micro-batch of pages; safe to run again for the same id."""
    classified = pages.classify_pages(batch, known_keys=_earlier_keys(batch, out, batch_id)).persist()
    try:
        _write(pages.parsed_page_rows(classified), f"{out}/rows", batch_id)
        _write(pages.rejected_pages(classified), f"{out}/rejected_pages", batch_id)
        _write(pages.malformed_records(classified), f"{out}/malformed_records", batch_id)
        _write(
            classified.where(F.col("body").isNotNull()).select(
                "request_offset", pages.body_hash(F.col("body")).alias("body_hash"), "page_id", _offset_range()),
            f"{out}/page_keys", batch_id, "offset_range",
        )
    finally:
        classified.unpersist()


def start_page_ingest(stream: DataFrame, out: str, available_now: bool = True):
    """Start the ingest query; ``out`` holds the outputs and the checkpoint."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """All parsed rows appended so far, in the raw page-row schema; none if no page gave a row."""
    try:
        rows = spark.read.schema(schemas.PAGE_ROWS).parquet(f"{out}/rows")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.PAGE_ROWS)
    return rows.select(*schemas.names(schemas.PAGE_ROWS))


def ingest_page_stream(spark: SparkSession, source_folder: str, out: str,
                       file_pattern: str = "incident_pages*.parquet",
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the ingest over the page files present now and return all rows appended."""
    query = start_page_ingest(page_stream(spark, source_folder, file_pattern, max_files_per_trigger), out)
    query.awaitTermination()
    return ingested_rows(spark, out)
