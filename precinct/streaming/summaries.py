"""Incident summaries kept current while raw incidents arrive as a stream.

Each arriving row is cleaned with the batch cleaning operator. The
streaming state holds only exact running sums and counts per key (integers
and fixed-scale decimals, so no arrival order changes a digit), and a
``foreachBatch`` step turns the complete state into the published, rounded
table and overwrites the sink. Replaying a micro-batch after a failure
rewrites the same table, and the checkpoint in the shared folder makes a
restart resume where it stopped, counting no row twice.

The district risk summary cannot be kept as running means: every arrival
changes the district and area counts inside earlier rows' risk scores.
Its state is therefore kept per (district, community area) cell, and the
per-district means are re-derived from the cells each batch:
sum of risk over district d = 500 * severity + 1000 * night flags
+ n_d * n_d + sum over areas a of n(d, a) * n_a.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct import schemas
from precinct.config import DEFAULT, RiskConfig
from precinct.functions import high_risk_time, high_severity_target, rounded_ratio
from precinct.operators.cleaning import clean_incidents
from precinct.operators.summaries import SUMMARY_ORDER, order_summary
from precinct.sources.files import read_table_stream


def incident_stream(spark: SparkSession, folder: str, file_pattern: str = "incidents*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw incidents arriving as Parquet files, or folders of them, in ``folder``, with the declared schema."""
    return read_table_stream(spark, folder, file_pattern, schemas.RAW, max_files_per_trigger)


def _coordinate_sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast("decimal(28,9)"))


def district_state(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("district").agg(
        F.count("*").alias("crime_count"),
        F.sum(F.col("severity_score").cast("bigint")).alias("sev_sum"),
        F.sum(F.col("arrest_flag").cast("bigint")).alias("arrest_sum"),
    )


def district_view(state: DataFrame) -> DataFrame:
    n = F.col("crime_count")
    return order_summary(state.select(
        "district", "crime_count",
        rounded_ratio(F.col("sev_sum"), n, 2).alias("avg_severity"),
        rounded_ratio(F.col("arrest_sum"), n, 3).alias("arrest_rate"),
    ), SUMMARY_ORDER["crime_by_district"])


def hour_state(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("crime_hour").agg(F.count("*").alias("crime_count"))


def hour_view(state: DataFrame) -> DataFrame:
    return order_summary(state.select("crime_hour", "crime_count"), SUMMARY_ORDER["crime_by_hour"])


def hotspot_state(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("community_area").isNotNull()).groupBy("community_area").agg(
        F.count("*").alias("crime_count"),
        F.sum(F.col("severity_score").cast("bigint")).alias("sev_sum"),
        _coordinate_sum("latitude").alias("lat_sum"),
        _coordinate_sum("longitude").alias("lon_sum"),
    )


def hotspot_view(state: DataFrame) -> DataFrame:
    n = F.col("crime_count")
    return order_summary(state.select(
        "community_area", "crime_count",
        rounded_ratio(F.col("sev_sum"), n, 2).alias("avg_severity"),
        rounded_ratio(F.col("lat_sum"), n, 6).alias("center_latitude"),
        rounded_ratio(F.col("lon_sum"), n, 6).alias("center_longitude"),
    ), SUMMARY_ORDER["crime_hotspots"])


def risk_cell_state(cleaned: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    night = high_risk_time(F.col("crime_hour"), config.high_risk_start_hour, config.high_risk_end_hour)
    target = high_severity_target(F.col("severity_score"), config.high_severity_minimum)
    return cleaned.groupBy("district", "community_area").agg(
        F.count("*").alias("n"),
        F.sum(F.col("severity_score").cast("bigint")).alias("sev_sum"),
        F.sum(night.cast("bigint")).alias("night_sum"),
        F.sum(target.cast("bigint")).alias("target_sum"),
    )


def risk_district_view(cells: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """The district risk summary from (district, area) cells of the whole table so far.

    The cells table has one row per district and area pair, so it is small
    whatever the number of incidents; the area totals are joined back to it.
    """
    areas = cells.where(F.col("community_area").isNotNull()).groupBy("community_area").agg(
        F.sum("n").alias("n_area")
    )
    with_area = cells.join(areas, "community_area", "left").withColumn(
        "n_area", F.coalesce(F.col("n_area"), F.lit(0)).cast("decimal(38,0)")
    )
    per_district = with_area.groupBy("district").agg(
        F.sum("n").alias("crime_count"),
        F.sum("sev_sum").alias("sev_sum"),
        F.sum("night_sum").alias("night_sum"),
        F.sum("target_sum").alias("target_sum"),
        F.sum(F.col("n").cast("decimal(38,0)") * F.col("n_area")).alias("area_term"),
    )
    n = F.col("crime_count")
    district_term = F.when(F.col("district").isNotNull(), n.cast("decimal(38,0)") * n).otherwise(0)
    thousandths = (
        F.col("sev_sum").cast("decimal(38,0)") * config.severity_weight_thousandths
        + F.col("night_sum").cast("decimal(38,0)") * config.time_weight_thousandths
        + district_term + F.col("area_term")
    )
    if config.risk_divisor != 1000:
        raise ValueError("the streaming risk summary assumes scores in thousandths")
    return order_summary(per_district.select(
        "district", F.col("crime_count").cast("bigint").alias("crime_count"),
        (rounded_ratio(thousandths, n, 0) / F.lit(1000.0)).alias("avg_risk_score"),
        rounded_ratio(F.col("target_sum"), n, 3).alias("high_severity_rate"),
    ), SUMMARY_ORDER["risk_summary_by_district"])


def run_summary_stream(
    stream: DataFrame,
    state: Callable[[DataFrame], DataFrame],
    view: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream: clean, keep ``state``, and overwrite ``sink`` with ``view`` each batch.

    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running. Returns the ``StreamingQuery``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        view(batch).coalesce(1).write.mode("overwrite").parquet(sink)

    writer = (
        state(clean_incidents(stream)).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SUMMARY_STREAMS = {
    "crime_by_district": (district_state, district_view),
    "crime_by_hour": (hour_state, hour_view),
    "crime_hotspots": (hotspot_state, hotspot_view),
    "risk_summary_by_district": (risk_cell_state, risk_district_view),
}


def keep_summary_current(spark: SparkSession, source_folder: str, name: str, out: str,
                         max_files_per_trigger: int | None = None,
                         file_pattern: str = "incidents*.parquet") -> DataFrame:
    """Run one summary stream over the files present now, then return the published table."""
    state, view = SUMMARY_STREAMS[name]
    query = run_summary_stream(
        incident_stream(spark, source_folder, file_pattern, max_files_per_trigger),
        state, view, f"{out}/table", f"{out}/checkpoint",
    )
    query.awaitTermination()
    table = spark.read.parquet(f"{out}/table")
    return order_summary(table, SUMMARY_ORDER[name])
