"""How well scores rank incidents, and what probabilities they stand for."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.session import materialize

MAX_STEPS = 5_000_000
_STEPS = "from_probability double, to_probability double, n bigint, positives bigint"


def by_probability(scores: DataFrame) -> DataFrame:
    """Ids (``n``) and positives per distinct probability; each id counts once."""
    rows = scores.select("id", "actual_target", "predicted_probability").distinct()
    return rows.groupBy("predicted_probability").agg(
        F.count("*").alias("n"), F.sum(F.col("actual_target").cast("bigint")).alias("positives"))


def running_totals(rows: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``upto_<value>``: the sum of each value over all rows with at most this ``key``.

    Keys must be unique. Rows are dealt out by ranges of the key, each range is summed on its own, and the
    sums of the ranges before it, one row per range, are added. So no task sorts the whole table.
    """
    ranged = materialize(rows.repartitionByRange(key).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("range").agg(*[F.sum(v).alias(v) for v in values]).select(
        "range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"before_{v}") for v in values])
    inside = Window.partitionBy("range").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(offsets), "range").select(
        *rows.columns, *[(F.col(f"before_{v}") + F.sum(v).over(inside)).alias(f"upto_{v}") for v in values])


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve and average precision of the scores, exact and whatever the threshold.

    Ids with equal probabilities count half in the area, and are flagged together for the precision. The area is null when
    a class is missing, the precision when there are no positives.
    """
    ranked = running_totals(by_probability(scores), "predicted_probability", ["n", "positives"])
    pos, neg = F.col("positives"), F.col("n") - F.col("positives")
    neg_below = F.col("upto_n") - F.col("upto_positives") - neg
    everyone = ranked.agg(F.sum("n").alias("all_n"), F.sum("positives").alias("all_positives"))
    flagged, right = (F.col(f"all_{v}") - F.col(f"upto_{v}") + F.col(v) for v in ("n", "positives"))
    sums = ranked.crossJoin(F.broadcast(everyone)).agg(
        F.coalesce(F.max("all_n"), F.lit(0)).alias("n_scored"), F.coalesce(F.max("all_positives"), F.lit(0)).alias("n_positive"),
        F.sum(pos.cast("decimal(19,0)") * (2 * neg_below + neg).cast("decimal(19,0)")).alias("twice_won"),
        F.sum(pos * right / flagged).alias("gained"))
    positives, negatives = F.col("n_positive").cast("double"), (F.col("n_scored") - F.col("n_positive")).cast("double")
    return sums.select(
        "n_scored", "n_positive",
        F.when((positives > 0) & (negatives > 0), F.col("twice_won").cast("double") / 2 / F.nullif(positives * negatives, F.lit(0.0))).alias("auc"),
        F.when(positives > 0, F.col("gained") / positives).alias("average_precision"))


def _pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring steps until the share of positives rises from step to step; rows come sorted."""
    steps: list[list] = []
    for batch in batches:
        for low, high, n, positives in zip(*(column.to_pylist() for column in batch.columns)):
            while steps and steps[-1][3] * n >= positives * steps[-1][2]:
                low, _, more, more_positives = steps.pop()
                n, positives = n + more, positives + more_positives
            steps.append([low, high, n, positives])
    if steps:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*steps)], [part.split()[0] for part in _STEPS.split(", ")])


def calibration_steps(scores: DataFrame) -> DataFrame:
    """The isotonic regression of the target on the probability, as steps of equal calibrated probability.

    Steps of one range of probabilities are pooled side by side, then those of all ranges once more:
    pooling pooled steps gives the same as pooling all ids. What is left after the first pooling has
    rising shares within each range, so few rows reach the last task.
    """
    values = by_probability(scores).select(
        F.col("predicted_probability").alias("from_probability"), F.col("predicted_probability").alias("to_probability"),
        "n", "positives")
    pooled = values.repartitionByRange("from_probability").sortWithinPartitions("from_probability").mapInArrow(_pool, _STEPS)
    steps = pooled.repartition(1).sortWithinPartitions("from_probability").mapInArrow(_pool, _STEPS)
    return steps.withColumn("calibrated_probability", F.col("positives") / F.col("n"))


def calibrate(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """``scores`` with ``calibrated_probability``: the last step that begins at or below the probability, else the first.

    Works for later scores too. The steps are a fitted model of two numbers each and go to every task.
    """
    found = steps.select("from_probability", "calibrated_probability").orderBy("from_probability").limit(MAX_STEPS + 1).toPandas()
    if len(found) > MAX_STEPS:
        raise ValueError(f"over {MAX_STEPS} calibration steps")
    starts, values = found["from_probability"].to_numpy(), found["calibrated_probability"].to_numpy()

    @F.pandas_udf("double")
    def look_up(probability: pd.Series) -> pd.Series:
        if not len(starts):
            return pd.Series(np.nan, probability.index)
        return pd.Series(values[np.maximum(np.searchsorted(starts, probability, "right") - 1, 0)], probability.index)

    return scores.withColumn("calibrated_probability", look_up("predicted_probability"))


RANKING_QUALITY_SQL = """
WITH ids AS (SELECT DISTINCT id, actual_target AS y, predicted_probability AS p FROM risk_scores),
steps AS (SELECT p, CAST(count(*) AS DOUBLE) AS n, CAST(sum(y) AS DOUBLE) AS pos FROM ids GROUP BY p),
placed AS (SELECT *, sum(n) OVER (ORDER BY p DESC) AS flagged, sum(pos) OVER (ORDER BY p DESC) AS hits,
                  sum(n - pos) OVER (ORDER BY p) - (n - pos) AS below FROM steps),
sums AS (SELECT sum(n) AS n, sum(pos) AS pos, sum(pos * (below + (n - pos) / 2)) AS won, sum(pos * hits / flagged) AS gained FROM placed)
SELECT CAST(coalesce(n, 0) AS BIGINT) AS n_scored, CAST(coalesce(pos, 0) AS BIGINT) AS n_positive,
       CASE WHEN pos > 0 AND n > pos THEN won / (pos * (n - pos)) END AS auc,
       CASE WHEN pos > 0 THEN gained / pos END AS average_precision FROM sums
"""

# The value at p is the largest, over starts a <= p, of the smallest mean over ranges [a, b] with b >= p.
SCORE_CALIBRATION_SQL = """
WITH ids AS (SELECT DISTINCT id, actual_target, predicted_probability FROM risk_scores),
steps AS (SELECT predicted_probability AS p, count(*) AS n, sum(actual_target) AS pos FROM ids GROUP BY ALL),
sums AS (SELECT p, sum(n) OVER (ORDER BY p) AS n, sum(pos) OVER (ORDER BY p) AS pos,
                coalesce(sum(n) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n0,
                coalesce(sum(pos) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos0 FROM steps),
means AS (SELECT a.p AS a, b.p AS b, CAST(b.pos - a.pos0 AS DOUBLE) / CAST(b.n - a.n0 AS DOUBLE) AS mean FROM sums a JOIN sums b ON b.p >= a.p),
lowest AS (SELECT a, b AS p, min(mean) OVER (PARTITION BY a ORDER BY b DESC) AS low FROM means),
fitted AS (SELECT p, max(low) AS calibrated_probability FROM lowest GROUP BY p)
SELECT id, actual_target, predicted_probability, calibrated_probability FROM ids JOIN fitted ON p = predicted_probability
"""
