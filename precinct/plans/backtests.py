"""Does the risk model recognise what comes next? It is trained on the past alone, quarter by quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.config import DEFAULT, RiskConfig
from precinct.operators import forest, model_prep, ranking
from precinct.plans.jobs import is_committed, read_committed
from precinct.sources.files import write_table

BACKTEST = "quarter date, n_train bigint, n_scored bigint, n_positive bigint, tp bigint, fp bigint, auc double"


def _quarters(inputs: DataFrame, quarters: int) -> list:
    """The quarters before the latest one that can be tested, each with its first day, its end and the number of earlier rows."""
    this_quarter = inputs.agg(F.trunc(F.max("date_ts"), "quarter").alias("latest"))
    tested = this_quarter.select(F.explode(F.sequence(F.lit(1), F.lit(quarters))).alias("back"), "latest").select(
        F.add_months("latest", -3 * F.col("back")).alias("quarter"), F.add_months("latest", 3 - 3 * F.col("back")).alias("ends"))
    by_quarter = inputs.groupBy(F.trunc("date_ts", "quarter").alias("of"), model_prep.TARGET).count()
    earlier, target = F.col("of") < F.col("quarter"), F.col(model_prep.TARGET)
    return (by_quarter.join(F.broadcast(tested), F.col("of") <= F.col("quarter")).groupBy("quarter", "ends")
            .agg(F.sum(F.when(earlier, F.col("count"))).alias("n_train"), F.count_if(~earlier).alias("scored"),
                 F.countDistinct(F.when(earlier, target)).alias("classes"))
            .where("scored > 0 AND classes = 2").orderBy("quarter").collect())


def rolling_model_backtest(spark: SparkSession, flagged: DataFrame, run: str, config: RiskConfig = DEFAULT,
                           quarters: int = 4) -> DataFrame:
    """For each of the last complete quarters: fit the risk model on all earlier incidents, score the quarter's.

    Preparation and forest are those of ``jobs.risk_model_run``, fitted afresh each time. A quarter without
    incidents, or without both classes before it, is left out. Under ``run``: ``inputs``, ``scores`` and
    ``quarters`` (a row per quarter, written once its scores are), and ``backtest``, the table returned.
    Called again with the same ``run``, it goes on after the last quarter done.
    """
    if not is_committed(spark, f"{run}/inputs"):
        write_table(model_prep.model_inputs(flagged, also=["date_ts"]), f"{run}/inputs")
    inputs = read_committed(spark, f"{run}/inputs")
    tested = _quarters(inputs, quarters)
    for quarter, ends, n_train, *_ in tested:
        scores, report = f"{run}/scores/{quarter}", f"{run}/quarters/{quarter}"
        if is_committed(spark, report):
            continue
        model = forest.train_risk_model(inputs.where(F.col("date_ts") < F.lit(quarter)), config)
        coming = inputs.where((F.col("date_ts") >= F.lit(quarter)) & (F.col("date_ts") < F.lit(ends)))
        write_table(forest.prediction_table(forest.score(model, coming, config.threshold)), scores)
        scored = read_committed(spark, scores)
        flags = scored.where("predicted_target = 1").agg(
            F.count_if(F.col("actual_target") == 1).alias("tp"), F.count_if(F.col("actual_target") == 0).alias("fp"))
        write_table(ranking.ranking_quality(scored).crossJoin(F.broadcast(flags)).select(
            F.lit(quarter).alias("quarter"), F.lit(n_train).cast("bigint").alias("n_train"), "n_scored", "n_positive", "tp", "fp", "auc"), report)
    reports = [f"{run}/quarters/{row.quarter}" for row in tested]
    done = spark.read.schema(BACKTEST).parquet(*reports) if reports else spark.createDataFrame([], BACKTEST)
    write_table(done.coalesce(1).sortWithinPartitions("quarter"), f"{run}/backtest")
    return read_committed(spark, f"{run}/backtest")
