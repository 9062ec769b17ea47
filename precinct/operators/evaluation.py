"""Threshold decisions and quality metrics of scored incidents.

Every metric is a handful of conditional counts computed in a single pass
(partial aggregation per task, one tiny shuffle), then reshaped with
``stack``/``inline``. No per-row Python and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.config import DEFAULT

ACTUAL = "actual_target"
PROB = "predicted_probability"

# Threshold grid of the sweep: the doubles nearest k / 20 for k = 0..20.
SWEEP_THRESHOLDS: tuple[float, ...] = tuple(k / 20 for k in range(21))


def one_per_id(scores: DataFrame) -> DataFrame:
    """Keep one copy of each id; a repeated id repeats the whole row."""
    return scores.dropDuplicates(["id"])


def predicted(prob: Column, threshold: float = DEFAULT.threshold) -> Column:
    """1 when the probability is strictly above the threshold (0.3 itself gives 0)."""
    return F.when(prob > F.lit(float(threshold)), 1).otherwise(0).cast("int")


def apply_threshold(scores: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """One row per id with the stored label and probability and the 0/1 prediction."""
    return one_per_id(scores).select(
        "id", ACTUAL, PROB, predicted(F.col(PROB), threshold).alias("predicted_target")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def _cells(decided: DataFrame, pred: Column) -> DataFrame:
    a = F.col(ACTUAL)
    return decided.agg(
        F.count_if((a == 0) & (pred == 0)).alias("tn"),
        F.count_if((a == 0) & (pred == 1)).alias("fp"),
        F.count_if((a == 1) & (pred == 0)).alias("fn"),
        F.count_if((a == 1) & (pred == 1)).alias("tp"),
    )


def confusion_counts(scores: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """One row ``tn, fp, fn, tp`` over distinct ids."""
    return _cells(one_per_id(scores), predicted(F.col(PROB), threshold))


def confusion_matrix(scores: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """Exactly four rows ``(actual, predicted, n)``; an empty cell has n = 0."""
    return confusion_counts(scores, threshold).select(
        F.expr(
            "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, n)"
        )
    ).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def binary_metrics(scores: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """One row: n_rows, accuracy, and precision, recall and F1 of class 1, unrounded."""
    c = confusion_counts(scores, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(
        (tp + fp + fn + tn).cast("bigint").alias("n_rows"),
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def rounded_metrics(metrics: DataFrame, digits: int = 4) -> DataFrame:
    """The metric row with every ratio rounded to ``digits`` decimals, for publishing."""
    return metrics.select(
        *[F.round(F.col(c), digits).alias(c) if c != "n_rows" else F.col(c) for c in metrics.columns]
    )


def classification_report(scores: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_counts(scores, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1, f0 = _f1(p1, r1), _f1(p0, r0)
    acc = _ratio(tp + tn, n)

    def weighted(x0: Column, x1: Column) -> Column:
        return _ratio(x0 * s0 + x1 * s1, n)

    def row(label: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            (p if p is not None else F.lit(None)).cast("double").alias("precision"),
            (r if r is not None else F.lit(None)).cast("double").alias("recall"),
            f.cast("double").alias("f1_score"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return c.select(F.inline(rows))


def probability_range(scores: DataFrame) -> DataFrame:
    """Smallest and largest stored probability, and the number of distinct ids."""
    return scores.agg(
        F.min(PROB).alias("min_probability"),
        F.max(PROB).alias("max_probability"),
        F.count_distinct("id").alias("n_rows"),
    )


def threshold_sweep(scores: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Confusion counts, precision, recall, F1 and flagged share at each threshold.

    Each id is grouped by its label and the number of thresholds it exceeds, so the counters per
    threshold only read that small table.
    """
    level = sum(((F.col(PROB) > F.lit(t)).cast("int") for t in thresholds), F.lit(0))
    grouped = one_per_id(scores).groupBy(F.col(ACTUAL).alias("a"), level.alias("level")).agg(F.count("*").alias("k"))
    a = F.col("a")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("k"))), F.lit(0).cast("bigint"))

    counters = [total(F.lit(True)).alias("n"), total(a == 1).alias("pos")]
    for i, t in enumerate(thresholds):
        above = F.col("level") > sorted(thresholds).index(t)
        counters += [total(above & (a == 1)).alias(f"tp{i}"), total(above & (a == 0)).alias(f"fp{i}")]
    agg = grouped.agg(*counters)
    n, pos = F.col("n"), F.col("pos")
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp = F.col(f"tp{i}"), F.col(f"fp{i}")
        fn, tn = pos - tp, n - pos - fp
        precision, recall = _ratio(tp, tp + fp), _ratio(tp, pos)
        rows.append(F.struct(
            F.lit(t).cast("double").alias("threshold"),
            tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
            fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
            precision.alias("precision"), recall.alias("recall"),
            _f1(precision, recall).alias("f1"),
            _ratio(tp + fp, n).alias("flagged_share"),
        ))
    return agg.select(F.inline(F.array(*rows)))


def recall_target_threshold(scores: DataFrame, target_recall: float = 0.95) -> DataFrame:
    """The largest grid threshold whose recall is at least ``target_recall``; no row if none."""
    sweep = threshold_sweep(scores).where(F.col("recall") >= target_recall)
    return (
        sweep.orderBy(F.col("threshold").desc())
        .limit(1)
        .select("threshold", "precision", "recall", "f1", "flagged_share")
    )


def quality_by_district(scores: DataFrame, incidents: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """Confusion counts, precision, recall and flagged share of the scored ids per police district.

    An id's district is that of its incident, null when the incident is missing or names none.
    """
    places = incidents.select("id", "district").dropDuplicates(["id"])
    a, p = F.col(ACTUAL) == 1, F.col(PROB) > F.lit(threshold)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    cells = one_per_id(scores).join(places, "id", "left").groupBy("district").agg(
        F.count("*").alias("n_scored"), F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))
    return cells.select("*", _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                        _ratio(tp + fp, F.col("n_scored")).alias("flagged_share"))


# Reference SQL (DuckDB dialect) over a table named ``risk_scores``.

_DISTINCT_SCORES = "(SELECT DISTINCT id, actual_target, predicted_probability FROM risk_scores)"

APPLY_THRESHOLD_SQL = f"""
SELECT id, actual_target, predicted_probability,
       CASE WHEN predicted_probability > 0.3 THEN 1 ELSE 0 END AS predicted_target
FROM {_DISTINCT_SCORES}
"""

CONFUSION_MATRIX_SQL = f"""
SELECT g.actual, g.predicted, CAST(count(s.id) AS BIGINT) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
LEFT JOIN (SELECT id, actual_target AS actual,
                  CASE WHEN predicted_probability > 0.3 THEN 1 ELSE 0 END AS predicted
           FROM {_DISTINCT_SCORES}) s
  ON s.actual = g.actual AND s.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""

_CELLS_SQL = f"""
SELECT count(*) FILTER (WHERE actual_target = 1 AND predicted_probability > 0.3) AS tp,
       count(*) FILTER (WHERE actual_target = 0 AND predicted_probability > 0.3) AS fp,
       count(*) FILTER (WHERE actual_target = 1 AND NOT predicted_probability > 0.3) AS fn,
       count(*) FILTER (WHERE actual_target = 0 AND NOT predicted_probability > 0.3) AS tn
FROM {_DISTINCT_SCORES}
"""

BINARY_METRICS_SQL = f"""
SELECT CAST(tp + fp + fn + tn AS BIGINT) AS n_rows,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS accuracy,
       p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1
FROM (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
      FROM ({_CELLS_SQL}))
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_CELLS_SQL}),
m AS (
  SELECT *, tp + fp + fn + tn AS n, tn + fp AS s0, tp + fn AS s1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
            CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS acc
  FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
"""

PROBABILITY_RANGE_SQL = """
SELECT min(predicted_probability) AS min_probability, max(predicted_probability) AS max_probability,
       CAST(count(DISTINCT id) AS BIGINT) AS n_rows
FROM risk_scores
"""

def _sweep_row_sql(k: int) -> str:
    t = f"CAST({k} AS DOUBLE) / 20"
    return f"""
SELECT {t} AS threshold,
       count(*) FILTER (WHERE actual_target = 1 AND predicted_probability > {t}) AS tp,
       count(*) FILTER (WHERE actual_target = 0 AND predicted_probability > {t}) AS fp,
       count(*) FILTER (WHERE actual_target = 1 AND NOT predicted_probability > {t}) AS fn,
       count(*) FILTER (WHERE actual_target = 0 AND NOT predicted_probability > {t}) AS tn
FROM {_DISTINCT_SCORES}"""


THRESHOLD_SWEEP_SQL = f"""
WITH c AS ({" UNION ALL ".join(_sweep_row_sql(k) for k in range(21))}),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM c)
SELECT threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tn AS BIGINT) AS tn, p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + fp) / (tp + fp + fn + tn) ELSE 0 END AS flagged_share
FROM m
"""

RECALL_TARGET_THRESHOLD_SQL = f"""
SELECT threshold, precision, recall, f1, flagged_share
FROM ({THRESHOLD_SWEEP_SQL}) WHERE recall >= 0.95 ORDER BY threshold DESC LIMIT 1
"""

QUALITY_BY_DISTRICT_SQL = f"""
WITH cells AS (
  SELECT i.district, count(*) AS n_scored,
         count(*) FILTER (WHERE actual_target = 1 AND predicted_probability > 0.3) AS tp,
         count(*) FILTER (WHERE actual_target = 0 AND predicted_probability > 0.3) AS fp,
         count(*) FILTER (WHERE actual_target = 1 AND NOT predicted_probability > 0.3) AS fn,
         count(*) FILTER (WHERE actual_target = 0 AND NOT predicted_probability > 0.3) AS tn
  FROM {_DISTINCT_SCORES} s LEFT JOIN (SELECT DISTINCT id, district FROM incidents) i ON s.id = i.id
  GROUP BY i.district)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall, (tp + fp) / n_scored AS flagged_share
FROM cells
"""
