"""Every version of each incident that the API has served, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from precinct import schemas

HISTORY = StructType([schemas.RAW.fields[0], StructField("version", IntegerType()), *schemas.RAW.fields[1:],
                      StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType())])
# Running versions also keep the page and line that began them.
RUNNING = StructType(HISTORY.fields + [f for f in schemas.PAGE_ROWS.fields if f.name in ("page_id", "line_number")])


def incident_versions(rows: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """The versions that parsed page rows form, one row each, in the columns of ``RUNNING``.

    An id's rows follow each other by (fetched_at, page_id, line_number). A row starts a version when a
    raw column differs from the row before; nulls equal each other, as do NaNs. ``running`` holds the
    versions without an end from earlier pages: as each stands for all rows since it began, the result is
    the same as if those rows were here too. Rows without id have no history.
    """
    raw = [c for c in schemas.names(schemas.RAW) if c != "id"]
    records = rows.where(F.col("id").isNotNull()).select(
        "id", F.lit(None).cast("int").alias("version"), F.struct(*raw).alias("row"),
        F.col("fetched_at").alias("valid_from"), "page_id", "line_number")
    if running is not None:
        records = records.unionByName(running.select(
            "id", "version", F.struct(*raw).alias("row"), "valid_from", "page_id", "line_number"))
    in_turn = Window.partitionBy("id").orderBy("valid_from", "page_id", "line_number")
    before = F.lag(F.struct("row")).over(in_turn)
    starts = records.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.row").eqNullSafe(F.col("row")))
    number = F.coalesce(F.first("version").over(in_turn), F.lit(1)) + F.row_number().over(in_turn) - 1
    return starts.select(
        "id", number.cast("int").alias("version"), *[F.col(f"row.{c}").alias(c) for c in raw], "valid_from",
        F.lead("valid_from").over(in_turn).alias("valid_to"), "page_id", "line_number")
