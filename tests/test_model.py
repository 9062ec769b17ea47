"""The weighted forest: split sizes, probabilities, threshold, AUC, importances, no leakage."""

import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from precinct.config import DEFAULT, MODEL_INPUTS
from precinct.operators import cleaning, features, forest, ml_stages, model_prep, pages, trees
from precinct.plans import jobs
from precinct.sources.files import read_table, write_table

LEAKS = ("primary_type", "severity_score", "risk_score", "district_crime_count", "community_crime_count")


@pytest.fixture(scope="module")
def model_run(spark, tables_root):
    raw = read_table(spark, os.path.join(tables_root, "sf0.01"), "incidents")
    out = tempfile.mkdtemp(prefix="precinct-model-")
    feats = features.incident_features(cleaning.clean_incidents(raw))
    write_table(feats, f"{out}/features")
    predictions = jobs.risk_model_run(spark, f"{out}/features", out)
    return out, feats, predictions


def test_predictions_cover_the_test_split(spark, model_run):
    out, feats, predictions = model_run
    inputs = model_prep.model_inputs(feats)
    split = model_prep.stratified_split(inputs)
    test = split.where("is_test")
    assert predictions.count() == test.count()
    assert predictions.join(test, "id", "left_anti").count() == 0
    by_class = {r.actual_target: r["count"] for r in predictions.groupBy("actual_target").count().collect()}
    n = {r.target: r["count"] for r in inputs.groupBy("target").count().collect()}
    assert by_class == model_prep.class_quotas(n, 0.2)


def test_probabilities_threshold_and_auc(spark, model_run):
    _, _, predictions = model_run
    bad = predictions.where(
        (F.col("predicted_probability") < 0) | (F.col("predicted_probability") > 1)
        | (F.col("predicted_target") != (F.col("predicted_probability") > 0.3).cast("int"))
    )
    assert bad.count() == 0
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="predicted_probability", labelCol="label"
    ).evaluate(predictions.withColumn("label", F.col("actual_target").cast("double")))
    assert auc > 0.5


def test_importances_and_outputs(spark, model_run):
    out, _, _ = model_run
    imp = spark.read.options(header=True, inferSchema=True).csv(f"{out}/feature_importance").collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6
    assert all(r.importance >= 0 for r in imp)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)
    names = {r.feature for r in imp}
    assert "num__crime_hour" in names and any(n.startswith("cat__district_") for n in names)
    assert not any(leak in n for n in names for leak in LEAKS)
    metrics = spark.read.options(header=True, inferSchema=True).csv(f"{out}/metrics").first()
    assert round(metrics.accuracy, 4) == metrics.accuracy
    cm = spark.read.options(header=True, inferSchema=True).csv(f"{out}/confusion_matrix").collect()
    assert len(cm) == 4


def test_preprocessing_is_fitted_on_training_rows_only(spark, model_run):
    _, feats, _ = model_run
    split = model_prep.stratified_split(model_prep.model_inputs(feats))
    train = split.where(~F.col("is_test"))
    model = forest.train_risk_model(train)
    medians = {r.feature: r.median for r in model_prep.median_fill_values(train).collect()}
    learned = model.pipeline.stages[0]
    assert [float(v) for v in learned.getOrDefault(learned.values)] == [
        medians[c] for c in learned.getInputCols()]
    modes = {r.feature: r.mode for r in model_prep.mode_fill_values(train).collect()}
    learned = model.pipeline.stages[2]
    assert learned.getOrDefault(learned.values) == [modes[c] for c in learned.getInputCols()]


def test_saved_model_scores_served_incidents(spark, tables_root, tmp_path):
    extract, feed = (read_table(spark, f"{tables_root}/sf0.01", t) for t in ("incidents", "incident_pages"))
    config = replace(DEFAULT, num_trees=20, max_depth=6)
    scored = jobs.score_served_incidents(spark, extract, feed, f"{tmp_path}/run", config)
    served = cleaning.clean_incidents(pages.latest_incident_versions(pages.api_page_ingest(feed)))
    assert scored.count() == served.count() == scored.join(served, "id", "semi").count()
    known = scored.where("in_extract")
    assert known.count() == served.join(extract, "id", "semi").count() > 0
    assert scored.where("not in_extract").join(extract, "id", "semi").count() == 0
    assert scored.where("predicted_probability between 0 and 1").count() == scored.count()
    assert scored.where((F.col("predicted_probability") > 0.3) != (F.col("predicted_target") == 1)).count() == 0
    area = BinaryClassificationEvaluator(rawPredictionCol="predicted_probability", labelCol="actual_target")
    assert area.evaluate(known.withColumn("actual_target", F.col("actual_target").cast("double"))) > 0.5


def test_forest_passes_grow_with_distinct_inputs_not_with_incidents(spark, monkeypatch):
    # Made-up incidents: 24 different inputs, 200 rows each; those at night are severe, but for every fifth.
    night = "(id % 24 < 6)"
    train = spark.range(4800).selectExpr(
        "id", "cast(id % 2 as int) as district", "1 as community_area", "cast(id % 24 as int) as crime_hour", "1 as crime_month",
        "1 as crime_dayofweek", f"if({night}, 'Late Night', 'Evening') as time_bucket", "0 as arrest_flag", "0 as domestic_flag",
        "0 as is_weekend", f"cast({night} as int) as high_risk_time", f"cast({night} and id div 24 % 5 > 0 as int) as target")
    passed, grow = [], trees.grow_forest
    monkeypatch.setattr(trees, "grow_forest", lambda rows, *a: passed.append(rows.agg(F.count("*"), F.sum("n")).first()) or grow(rows, *a))
    model = forest.train_risk_model(train, replace(DEFAULT, num_trees=10, max_depth=4))
    assert [tuple(p) for p in passed] == [(30, 4800)]
    scored = forest.score(model, train).groupBy("high_risk_time").agg(F.min("predicted_probability"), F.max("predicted_probability")).collect()
    (night_low, _), (_, day_high) = (next(r[1:] for r in scored if r[0] == flag) for flag in (1, 0))
    assert night_low > 0.5 > day_high
    assert abs(sum(r.importance for r in forest.feature_importance(model, spark).collect()) - 1) < 1e-9


def test_a_fit_reads_the_incidents_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # Made-up incidents with 48 different inputs; every seventh lacks a district.
    train = spark.range(2000).selectExpr(
        "id", "if(id % 7 = 0, null, cast(id % 2 as int)) as district", "1 as community_area", "cast(id % 24 as int) as crime_hour",
        "1 as crime_month", "1 as crime_dayofweek", "'Evening' as time_bucket", "0 as arrest_flag", "0 as domestic_flag",
        "0 as is_weekend", "0 as high_risk_time", "cast(id % 5 = 0 as int) as target")
    forest.train_risk_model(train.mapInPandas(counted, train.schema), replace(DEFAULT, num_trees=2, max_depth=2))
    assert read.value == 2000


def test_preprocessing_of_counted_rows_is_that_of_repeated_rows(spark):
    # Made-up inputs: row i occurs i % 4 + 1 times; some values are missing.
    value = {c: f"if(id % 9 = {i}, null, cast(id * {i + 3} % 11 as int)) as {c}" for i, c in enumerate(MODEL_INPUTS)}
    counted = spark.range(60).selectExpr("cast(id % 4 + 1 as int) as n", *value.values())
    repeated = counted.withColumn("time", F.explode(F.sequence(F.lit(1), "n")))
    found, wanted = (ml_stages.preprocessing_pipeline(times).fit(df).stages[:3] for times, df in (("n", counted), (None, repeated)))
    for a, b in zip(found, wanted):
        assert [float(v) for v in a.getOrDefault(a.values)] == pytest.approx([float(v) for v in b.getOrDefault(b.values)])
    assert found[1].getOrDefault(found[1].scales) == pytest.approx(wanted[1].getOrDefault(wanted[1].scales))


def test_one_draw_for_equal_rows_is_as_good_as_one_each():
    once = trees._draws(np.ones(200_000, dtype=int), np.random.default_rng(1))
    many = trees._draws(np.full(200_000, 7), np.random.default_rng(1))
    for drawn, mean in ((once, 1), (many, 7)):
        assert abs(drawn.mean() - mean) < 0.05 and abs(drawn.var() - mean) < 0.15
