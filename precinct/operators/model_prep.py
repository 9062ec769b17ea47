"""Model input table, exact stratified split, and the learned preprocessing.

Fill values, scales and category labels are learned by the estimators of
``ml_stages``, each with one aggregate pass; only those numbers come back to
the driver, and applying them is a map-only projection. The split needs no window
per label (which would run on two tasks): each class's test rows are the
ones with the smallest seeded hash, and the cut hash is found by histogram
passes (see ``selection``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.config import CATEGORICAL_INPUTS, DEFAULT, MODEL_INPUTS, NUMERIC_INPUTS
from precinct.operators import ml_stages
from precinct.operators.features import INCIDENT_FEATURES_SQL
from precinct.operators.selection import at_or_below, lexicographic_cuts

TARGET = "target"
HASH_BITS = 60


def model_inputs(features: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """id, the ten non-leaking inputs and the high-severity target, one row per id; with the columns ``also`` after them.

    primary_type, severity_score, risk_score and the frequency counts are
    never inputs: they give the target away or grow with the table.
    """
    # Repeats of an id are whole-row copies, so ``distinct`` keeps one row per
    # id; it is a hash aggregate on the row, pre-aggregated in every task.
    return (
        features.select("id", *MODEL_INPUTS, F.col("high_severity_target").cast("int").alias(TARGET), *also)
        .where(F.col(TARGET).isNotNull())
        .distinct()
    )


# Stratified split.

def split_hash(seed: int, id_col: str = "id") -> Column:
    """A 60-bit seeded hash of the id: the first 15 hex digits of md5('seed:id')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(share * N), the rest by largest remainder.

    Ties in the remainder go to the smaller label.
    """
    n = sum(counts.values())
    share = Fraction(str(test_share))
    total = math.ceil(share * n)
    exact = {c: Fraction(total * k, n) for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    missing = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:missing]:
        quotas[c] += 1
    return quotas


def holdout_flag(inputs: DataFrame, label: str = TARGET, test_share: float = DEFAULT.test_share,
                 seed: int = DEFAULT.seed, max_classes: int = 10_000) -> Column:
    """Boolean column: the row is in the test set of the seeded stratified split.

    The choice depends only on the seed and the ids: within each class the
    test rows are those with the smallest (hash, id). All classes are cut in
    the same histogram passes.
    """
    counts = class_counts(inputs, label, max_classes)
    wanted = {c: q for c, q in class_quotas(counts, test_share).items() if q > 0}
    # Hashing costs more than the passes that look for the cuts, so it is done once for all of them.
    hashed = inputs.select(label, "id", split_hash(seed).alias("_h")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = lexicographic_cuts(hashed, label, ["_h", "id"], wanted, sizes={c: (0, 2**HASH_BITS - 1, n) for c, n in counts.items()})
    finally:
        hashed.unpersist()
    flag = F.lit(False)
    for c, found in cuts.items():
        within = F.lit(True) if found is None else at_or_below([split_hash(seed), F.col("id")], found[0])
        flag = flag | ((F.col(label) == c) & within)
    return flag


def stratified_split(inputs: DataFrame, label: str = TARGET, test_share: float = DEFAULT.test_share,
                     seed: int = DEFAULT.seed) -> DataFrame:
    """``inputs`` with a boolean ``is_test`` column; a map-only projection once cuts are known."""
    return inputs.withColumn("is_test", holdout_flag(inputs, label, test_share, seed))


# Published views of the fitted statistics.

def _median_exprs(col: str, approx: bool) -> Column:
    if approx:
        # Rank error at most 1/10,000 of the count.
        return F.percentile_approx(F.col(col), 0.5, 10_000).cast("double")
    return F.median(F.col(col)).cast("double")


def median_fill_values(inputs: DataFrame, approx: bool = False) -> DataFrame:
    """One row per numeric input: its median fill value and the nulls it fills."""
    aggs = []
    for c in NUMERIC_INPUTS:
        aggs.append(F.struct(
            F.lit(c).alias("feature"),
            _median_exprs(c, approx).alias("median"),
            F.count_if(F.col(c).isNull()).cast("bigint").alias("n_null"),
        ))
    return inputs.agg(F.array(*aggs).alias("rows")).select(F.inline("rows"))


def mode_fill_values(inputs: DataFrame) -> DataFrame:
    """One row per categorical input: its most frequent value (smallest on a tie), as text."""
    aggs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.mode(F.col(c), True).cast("string").alias("mode"),
            F.count_if(F.col(c).isNull()).cast("bigint").alias("n_null"),
        )
        for c in CATEGORICAL_INPUTS
    ]
    return inputs.agg(F.array(*aggs).alias("rows")).select(F.inline("rows"))


def standardized_inputs(inputs: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """id and the seven numeric inputs, median-filled and scaled to (x - mean) / sd.

    Medians, means and deviations are learned from ``fit_rows`` (default:
    the inputs themselves).
    """
    stages = ml_stages.preprocessing_pipeline().getStages()[:2]
    fitted = Pipeline(stages=stages).fit(fit_rows if fit_rows is not None else inputs)
    return fitted.transform(inputs).select(
        "id", *[F.col(f"num__{c}").alias(c) for c in NUMERIC_INPUTS]
    )


def one_hot_inputs(inputs: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """Encoded feature vectors as named non-zero entries ``(id, feature, value)``.

    Scaled numerics are named num__<column>; a category value seen when
    fitting sets its slot cat__<column>_<value> to 1, an unseen value sets
    nothing. The encoding is the model's own preprocessing pipeline.
    """
    fitted = ml_stages.preprocessing_pipeline().fit(fit_rows if fit_rows is not None else inputs)
    entries = [F.struct(F.lit(f"num__{c}").alias("feature"), F.col(f"num__{c}").alias("value"))
               for c in NUMERIC_INPUTS]
    # The indexer numbers unseen values after the seen ones.
    for c, seen in zip(CATEGORICAL_INPUTS, ml_stages.category_labels(fitted)):
        entries.append(F.struct(F.concat(F.lit(f"cat__{c}_"), F.col(f"_mode_{c}").cast("string")).alias("feature"),
                                (F.col(f"_idx_{c}") < len(seen)).cast("double").alias("value")))
    return (fitted.transform(inputs).select("id", F.explode(F.array(*entries)).alias("entry"))
            .select("id", "entry.feature", "entry.value").where(F.col("value") != 0))


def class_counts(inputs: DataFrame, label: str = TARGET, max_classes: int = 10_000, times: str | None = None) -> dict:
    """Rows per label present. ``times`` names a column that says how often each row occurs."""
    count = F.count("*") if times is None else F.sum(times)
    rows = inputs.groupBy(label).agg(count.alias("n")).limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError("too many classes")
    return {r[label]: r["n"] for r in rows}


def class_weights(inputs: DataFrame, label: str = TARGET, max_classes: int = 10_000, times: str | None = None) -> dict:
    """Balanced weight per label present: N / (k * n_label)."""
    counts = class_counts(inputs, label, max_classes, times)
    n, k = sum(counts.values()), len(counts)
    return {c: (count, n / (k * count)) for c, count in counts.items()}


def balanced_weights(inputs: DataFrame, label: str = TARGET) -> DataFrame:
    """One row per label present: its count n and weight N / (k * n)."""
    counts = inputs.groupBy(label).agg(F.count("*").alias("n"))
    # The window runs over the per-label counts only (one row per label).
    everything = Window.partitionBy()
    totals = counts.withColumns({
        "_N": F.sum("n").over(everything), "_k": F.count("*").over(everything),
    })
    return totals.select(
        F.col(label).cast("int").alias("label"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("_N") / (F.col("_k") * F.col("n"))).cast("double").alias("weight"),
    )


def weight_column(weights: dict, label: str = TARGET) -> Column:
    expr = None
    for c, (_, w) in weights.items():
        cond = F.col(label) == c
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return expr.otherwise(F.lit(0.0)).cast("double")


# Reference SQL (DuckDB dialect) over a table named ``incidents``.

def _model_inputs_sql() -> str:
    return f"""
SELECT DISTINCT id, district, community_area, crime_hour, crime_month, crime_dayofweek, time_bucket,
       arrest_flag, domestic_flag, is_weekend, high_risk_time, CAST(high_severity_target AS INTEGER) AS target
FROM ({INCIDENT_FEATURES_SQL}) WHERE high_severity_target IS NOT NULL
"""


MODEL_INPUTS_SQL = _model_inputs_sql()

STRATIFIED_SPLIT_SQL = f"""
WITH inputs AS ({MODEL_INPUTS_SQL}),
c AS (SELECT target, count(*) AS n FROM inputs GROUP BY target),
t AS (SELECT target, n, sum(n) OVER () AS n_all,
             CAST(ceil(sum(n) OVER () * 0.2) AS BIGINT) AS total FROM c),
q AS (SELECT target, (total * n) // n_all AS base, (total * n) % n_all AS rem, total FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, target) AS rk,
             total - sum(base) OVER () AS missing FROM q),
quota AS (SELECT target, base + CASE WHEN rk <= missing THEN 1 ELSE 0 END AS k FROM r),
ranked AS (SELECT id, target, row_number() OVER (
              PARTITION BY target ORDER BY substr(md5('42:' || CAST(id AS VARCHAR)), 1, 15), id) AS pos
           FROM inputs)
SELECT ranked.id, ranked.target AS label, ranked.pos <= quota.k AS is_test
FROM ranked JOIN quota USING (target)
"""

MEDIAN_FILL_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(median({c}) AS DOUBLE) AS median, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null FROM ({MODEL_INPUTS_SQL})"
    for c in NUMERIC_INPUTS
)

MODE_FILL_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature,
       (SELECT CAST({c} AS VARCHAR) FROM ({MODEL_INPUTS_SQL}) WHERE {c} IS NOT NULL
        GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode,
       (SELECT CAST(count(*) AS BIGINT) FROM ({MODEL_INPUTS_SQL}) WHERE {c} IS NULL) AS n_null"""
    for c in CATEGORICAL_INPUTS
)


def _filled_sql(c: str) -> str:
    return f"coalesce(CAST({c} AS DOUBLE), (SELECT median({c}) FROM inputs))"


def _scaled_sql(c: str) -> str:
    f = _filled_sql(c)
    sd = f"stddev_pop({f}) OVER ()"
    return f"({f} - avg({f}) OVER ()) / CASE WHEN {sd} = 0 THEN 1 ELSE {sd} END"


STANDARDIZED_INPUTS_SQL = f"""
WITH inputs AS ({MODEL_INPUTS_SQL})
SELECT id, {", ".join(f"{_scaled_sql(c)} AS {c}" for c in NUMERIC_INPUTS)}
FROM inputs
"""


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM inputs WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


ONE_HOT_INPUTS_SQL = f"""
WITH inputs AS ({MODEL_INPUTS_SQL}),
scaled AS (SELECT id, {", ".join(f"{_scaled_sql(c)} AS {c}" for c in NUMERIC_INPUTS)} FROM inputs),
entries AS (
{" UNION ALL ".join(f"SELECT id, 'num__{c}' AS feature, {c} AS value FROM scaled" for c in NUMERIC_INPUTS)}
UNION ALL {" UNION ALL ".join(f"SELECT id, 'cat__{c}_' || CAST(coalesce({c}, {_mode_sql(c)}) AS VARCHAR), 1.0 FROM inputs" for c in CATEGORICAL_INPUTS)})
SELECT id, feature, CAST(value AS DOUBLE) AS value FROM entries WHERE value <> 0
"""

BALANCED_WEIGHTS_SQL = f"""
SELECT CAST(target AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(count(*)) OVER () AS DOUBLE) / (count(*) OVER () * count(*)) AS weight
FROM ({MODEL_INPUTS_SQL}) GROUP BY target
"""
