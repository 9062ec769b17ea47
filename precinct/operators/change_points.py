"""Weeks at which a district's incident level shifts for good."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize

_CUTS = "district int, week date, mean_before double, mean_after double"


def best_cuts(counts: np.ndarray) -> list[int]:
    """The positions at which new periods start in the cheapest division of a series.

    A period of m values with sum S costs -2 * S * ln(S / m) and each cut 2 * ln(n), so a cut must
    pay for itself. ``best[k]`` is the least cost of the first k values, over every last period.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        total, length = sums[end] - sums[:end], end - np.arange(end)
        cost = best[:end] - 2 * total * np.log(np.maximum(total, 1) / length)
        cost[1:] += 2 * math.log(n)
        last[end] = cost.argmin()
        best[end] = cost[last[end]]
    cuts, end = [], n
    while last[end]:
        end = last[end]
        cuts.append(int(end))
    return cuts[::-1]


def _segment(first: dt.date, weeks: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(weeks, int)
        counts[rows["number"].to_numpy()] = rows["n"].to_numpy()
        cuts = best_cuts(counts)
        means = [part.mean() for part in np.split(counts, cuts)]
        return pd.DataFrame({"district": rows["district"].iloc[0], "week": pd.Series([first + dt.timedelta(weeks=c) for c in cuts], dtype=object),
                             "mean_before": means[:-1], "mean_after": means[1:]})
    return run


def district_change_points(cleaned: DataFrame) -> DataFrame:
    """One row per week at which a district's weekly count moves to another level.

    Only whole weeks from Monday to Sunday within the data count, and those without incidents count 0. Each id
    counts once; rows without a district do not count. Incidents are counted per district and week first, so
    a task gets one number per week of its districts.
    """
    day = F.col("date_ts").cast("date")
    dated = cleaned.where("district is not null").select("id", "district", day.alias("day")).distinct()
    weekly = materialize(dated.groupBy("district", F.trunc("day", "week").alias("week")).agg(
        F.count("*").alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    first_day, last_day = weekly.agg(F.min("first_day"), F.max("last_day")).first()
    if first_day is None:
        return cleaned.sparkSession.createDataFrame([], _CUTS)
    first = first_day + dt.timedelta(days=-first_day.weekday() % 7)
    weeks = max((last_day + dt.timedelta(days=1) - first).days // 7, 0)
    number = F.datediff("week", F.lit(first)) / 7
    return (weekly.select("district", number.cast("int").alias("number"), "n").where(F.col("number").between(0, weeks - 1) & (number >= 0))
            .groupBy("district").applyInPandas(_segment(first, weeks), _CUTS))
