"""The class-weighted random forest that flags high-severity incidents.

Preprocessing (``ml_stages.preprocessing_pipeline``) is fitted on the
training rows only; the forest is grown by ``trees``. Both work on the
distinct rows and their counts, which are persisted once for all passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from precinct.config import CATEGORICAL_INPUTS, DEFAULT, MODEL_INPUTS, NUMERIC_INPUTS, RiskConfig
from precinct.operators import ml_stages, trees
from precinct.operators import model_prep as prep
from precinct.operators.evaluation import predicted

ENCODED = [*[f"num__{c}" for c in NUMERIC_INPUTS], *[f"_idx_{c}" for c in CATEGORICAL_INPUTS]]
IMPORTANCE_SCHEMA = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
IMPORTANCE_ORDER = [("importance", True), ("feature", False)]


@dataclass
class RiskModel:
    """A fitted pipeline (preprocessing and forest) with its slot names."""

    pipeline: PipelineModel
    slots: list[str]


def partition_count(rows: int, cores: int, rows_per_partition: int = 500_000) -> int:
    """Partitions of the training vectors: one per core, more once they would grow too large to cache.

    Every pass of the forest adds up one block of counts per partition, so small inputs
    get no more partitions than there are cores.
    """
    return max(cores, -(-rows // rows_per_partition))


def train_risk_model(train: DataFrame, config: RiskConfig = DEFAULT) -> RiskModel:
    """Fit preprocessing and the weighted forest on the training rows only."""
    inputs = [*MODEL_INPUTS, prep.TARGET]
    equal = train.groupBy(*inputs).agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    parts = partition_count(equal.count(), train.sparkSession.sparkContext.defaultParallelism)
    weights = prep.class_weights(equal, times="n")
    prepared = ml_stages.preprocessing_pipeline(times="n").fit(equal)
    # Rows go by their values and sorted, so bootstrap draws repeat.
    rows = (
        prepared.transform(equal.repartition(parts, *inputs).sortWithinPartitions(*inputs))
        .select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ENCODED], F.col(prep.TARGET).cast("bigint"), "n")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        numeric = ENCODED[:len(NUMERIC_INPUTS)]
        seen = rows.agg(*[F.collect_set(c).alias(c) for c in numeric]).first()
        splits = trees.candidate_splits([seen[c] for c in numeric], [len(v) for v in ml_stages.category_labels(prepared)])
        grown, importances = trees.grow_forest(
            rows, splits, [weights[c][1] if c in weights else 0.0 for c in (0, 1)], config.num_trees, config.max_depth, config.seed)
    finally:
        rows.unpersist()
        equal.unpersist()
    slots = ml_stages.slot_names(prepared)
    if len(slots) != len(importances):
        raise RuntimeError("feature slot names do not match the encoded inputs")
    forest = trees.ForestModel(ENCODED, config.max_depth, importances, grown)
    return RiskModel(PipelineModel(stages=[*prepared.stages, forest]), slots)


def save_model(model: RiskModel, path: str) -> None:
    """Write the fitted preprocessing and forest to a folder, replacing an earlier model there."""
    model.pipeline.write().overwrite().save(path)


def load_model(path: str) -> RiskModel:
    """A model written by ``save_model``."""
    pipeline = PipelineModel.load(path)
    return RiskModel(pipeline, ml_stages.slot_names(pipeline))


def score(model: RiskModel, df: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """Rows of ``df`` with the forest's probability of class 1 and the thresholded label."""
    scored = model.pipeline.transform(df)
    return scored.withColumn("predicted_probability", F.col("probability")).withColumn(
        "predicted_target", predicted(F.col("predicted_probability"), threshold)
    )


def prediction_table(scored: DataFrame) -> DataFrame:
    """Test rows: id, the ten inputs as they were before filling, label, prediction, probability."""
    return scored.select(
        "id", *MODEL_INPUTS,
        F.col(prep.TARGET).cast("int").alias("actual_target"),
        F.col("predicted_target").cast("int"),
        F.col("predicted_probability").cast("double"),
    )


def feature_importance(model: RiskModel, spark: SparkSession) -> DataFrame:
    """One row per encoded slot with the forest's importance, descending.

    The importances are model metadata (one number per slot), built on the
    driver from the fitted forest.
    """
    values = model.pipeline.stages[-1].importances
    rows = list(zip(model.slots, values))
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA).orderBy(F.col("importance").desc(), F.col("feature"))


def split_inputs(features: DataFrame, config: RiskConfig = DEFAULT) -> DataFrame:
    """Model inputs with the stratified ``is_test`` flag."""
    inputs = prep.model_inputs(features)
    return prep.stratified_split(inputs, test_share=config.test_share, seed=config.seed)
