"""Small mergeable summaries that answer for any group of districts and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_PRECISION = 14  # distinct counts are off by about 0.8%
RISK_SIZE = 800  # quantile ranks are off by about 0.5%


def district_month_sketches(features: DataFrame) -> DataFrame:
    """One summary of bounded size per district and calendar month.

    ``ids`` counts distinct incidents and ``risk`` holds the distribution of the risk score. Tasks
    summarise their own rows first, so no incident is shuffled. Rows without a district do not count.
    """
    return features.where("district is not null").groupBy("district", F.trunc("date_ts", "month").alias("month")).agg(
        F.hll_sketch_agg("id", ID_PRECISION).alias("ids"),
        F.kll_sketch_agg_double(F.col("risk_score").cast("double"), RISK_SIZE).alias("risk"))


def answer_from_sketches(sketches: DataFrame, *groups: str) -> DataFrame:
    """Distinct incidents, and the median and 95th percentile of their risk, per group of stored summaries."""
    merged = sketches.groupBy(*groups).agg(F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("risk").alias("risk"))
    return merged.select(
        *groups, F.hll_sketch_estimate("ids").alias("n_incidents"),
        *[F.kll_sketch_get_quantile_double("risk", F.lit(q)).alias(name) for q, name in ((0.5, "median_risk"), (0.95, "p95_risk"))])


def yearly_risk(sketches: DataFrame) -> DataFrame:
    """The answers per district and year, and per year over all districts (a null district)."""
    by_year = sketches.withColumn("crime_year", F.year("month"))
    everywhere = answer_from_sketches(by_year, "crime_year").select(F.lit(None).cast("int").alias("district"), "*")
    return answer_from_sketches(by_year, "district", "crime_year").unionByName(everywhere)
