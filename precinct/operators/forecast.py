"""Expected incidents per district and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.session import materialize


def district_forecast(cleaned: DataFrame, back: int = 12, ahead: int = 2) -> DataFrame:
    """Forecasts for the running month, the ``ahead`` next ones and, as a backtest, the ``back`` before.

    A forecast is the district's share of all incidents of the last twelve months, times the count of
    all districts in the same month a year earlier: the season comes from the whole table, so the noise
    of one district's single month does not enter. Where no incident is a year old yet, it is the
    district's mean month. The running month is that of the latest incident; it and later months never
    enter a forecast, and a backtest month sees only months before it.

    Each id counts once and rows without a district do not count; without incidents there are no rows.
    """
    counts = materialize(
        cleaned.where(F.col("district").isNotNull())
        .select("id", "district", F.trunc("date_ts", "month").alias("month")).distinct()
        .groupBy("district", "month").agg(F.count("*").alias("n")))
    now = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")
    months = F.sequence(F.add_months(now, -back - 12), F.add_months(now, ahead), F.expr("INTERVAL 1 MONTH"))
    frame = counts.select("district").distinct().withColumn("month", F.explode(months))
    series = (frame.join(counts.where(F.col("month") < now), ["district", "month"], "left")
              .withColumn("n", F.coalesce("n", F.lit(0)))
              .withColumn("all_n", F.sum("n").over(Window.partitionBy("month"))))
    district = Window.partitionBy("district")
    in_order = district.orderBy("month")
    year = in_order.rowsBetween(-12, -1)
    known = series.select(
        "district", "month", "n",
        F.lag("all_n", 12).over(in_order).alias("season"),
        F.struct(F.sum("n").over(year).alias("own"), F.sum("all_n").over(year).alias("all"),
                 F.sum((F.col("all_n") > 0).cast("int")).over(year).alias("months")).alias("past"))
    # Months still to come know no more than the running month does.
    past = F.when(F.col("month") > now, F.max(F.when(F.col("month") == now, F.col("past"))).over(district))
    known = known.withColumn("past", F.coalesce(past, "past"))
    expected = (F.when((F.col("season") > 0) & (F.col("past.all") > 0),
                       F.col("past.own") * F.col("season") / F.col("past.all"))
                .when(F.col("past.months") > 0, F.col("past.own") / F.col("past.months")).otherwise(0.0))
    return known.where(F.col("month") >= F.add_months(now, -back)).select(
        "district", "month", F.when(F.col("month") < now, F.col("n")).alias("actual_count"),
        expected.cast("double").alias("forecast_count"))
