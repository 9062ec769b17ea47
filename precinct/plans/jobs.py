"""Whole jobs that read stored tables and write their outputs.

A job writes every output under one output folder. Spark marks a finished
write with a ``_SUCCESS`` file, written at job commit, and readers here
only read outputs that carry it, so a half-written output is never read. A
multi-stage run records each finished stage in a small marker table in its
own folder; started again after a stop, it skips the stages already
recorded and resumes from the first unfinished one. A finished run is never
resumed: the next one starts anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from precinct import schemas
from precinct.config import DEFAULT, RiskConfig
from precinct.operators import cleaning, evaluation, features, forest, model_prep, pages, summaries
from precinct.session import materialize
from precinct.sources import versions
from precinct.sources.files import CSV_READ_OPTIONS, read_csv_table, write_summaries, write_summary, write_table

OUTPUT_SCHEMA = "output string, n_rows bigint"


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write (with its ``_SUCCESS`` marker) exists at ``path``."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def read_committed(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read an output only once its write has committed."""
    if not is_committed(spark, path):
        raise FileNotFoundError(f"no completed output at {path}")
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df.select(*schemas.names(schema)) if schema is not None else df


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, OUTPUT_SCHEMA)


def _written_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Row count of a committed output (Parquet counts come from file metadata)."""
    if fmt == "csv":
        return spark.read.options(**CSV_READ_OPTIONS).csv(path).count()
    return spark.read.parquet(path).count()


def _write_summaries(frames: dict[str, DataFrame], root: str) -> list[tuple[str, int]]:
    """Write each summary as one sorted CSV file; return the row counts written."""
    write_summaries(frames, root, summaries.SUMMARY_ORDER)
    spark = next(iter(frames.values())).sparkSession
    return [(name, _written_rows(spark, f"{root}/{name}", "csv")) for name in frames]


# Stage 1: clean and summarise.

def clean_and_summarize(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the cleaned table (Parquet, partitioned by crime_year) and the five summaries.

    Fails at once when the raw table has no date column. Each summary is one
    sorted CSV file with a header, computed from the stored cleaned table.
    """
    write_table(cleaning.clean_incidents(raw), f"{out}/cleaned", partition_by="crime_year")
    stored = read_committed(spark, f"{out}/cleaned", schemas.CLEANED)
    frames = {name: fn(stored) for name, fn in summaries.CLEANED_SUMMARIES.items()}
    return _counts(spark, [("cleaned", stored.count())] + _write_summaries(frames, out))


# Stage 2: features.

def build_features(spark: SparkSession, cleaned_path: str, out: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Read the stored cleaned table, write the feature table and the three risk summaries."""
    cleaned = read_committed(spark, cleaned_path, schemas.CLEANED)
    write_table(features.incident_features(cleaned, config), f"{out}/features")
    stored = read_committed(spark, f"{out}/features", schemas.FEATURES)
    frames = {name: fn(stored) for name, fn in summaries.RISK_SUMMARIES.items()}
    return _counts(spark, [("features", stored.count())] + _write_summaries(frames, out))


# Stage 3: model.

def risk_model_run(spark: SparkSession, features_path: str, out: str, config: RiskConfig = DEFAULT) -> DataFrame:
    """Split, fit the weighted forest on training rows, score the test rows, write results.

    Writes predictions, metrics (accuracy and class-1 F1 to 4 decimals, with
    precision and recall), the confusion matrix, the per-class report and
    the feature importances. Returns the stored predictions.
    """
    stored = read_committed(spark, features_path, schemas.FEATURES)
    inputs = materialize(model_prep.model_inputs(stored))
    split = model_prep.stratified_split(inputs, test_share=config.test_share, seed=config.seed)
    model = forest.train_risk_model(split.where(~F.col("is_test")), config)
    scored = forest.score(model, split.where(F.col("is_test")), config.threshold)
    write_table(forest.prediction_table(scored), f"{out}/predictions")
    predictions = read_committed(spark, f"{out}/predictions", schemas.PREDICTIONS)
    write_model_outputs(spark, model, predictions, out, config.threshold)
    return predictions


def score_served_incidents(spark: SparkSession, extract: DataFrame, raw_pages: DataFrame, out: str,
                           config: RiskConfig = DEFAULT) -> DataFrame:
    """Train the risk model on the extract, save it, and score the incidents that the API serves now.

    The model is the one of ``risk_model_run``. Scoring uses it as saved, so nothing is fitted on page
    data. Writes ``model`` and ``scored``: the prediction columns, and ``in_extract`` for ids that the
    extract has too.
    """
    def inputs(raw: DataFrame) -> DataFrame:
        return model_prep.model_inputs(features.row_flags(cleaning.clean_incidents(raw), config))

    split = model_prep.stratified_split(materialize(inputs(extract)), test_share=config.test_share, seed=config.seed)
    forest.save_model(forest.train_risk_model(split.where(~F.col("is_test")), config), f"{out}/model")
    served = inputs(pages.latest_incident_versions(pages.api_page_ingest(raw_pages)))
    scored = forest.prediction_table(forest.score(forest.load_model(f"{out}/model"), served, config.threshold))
    known = extract.select("id").distinct().withColumn("in_extract", F.lit(True))
    write_table(scored.join(known, "id", "left").fillna(False, ["in_extract"]), f"{out}/scored")
    return read_committed(spark, f"{out}/scored")


def write_model_outputs(spark: SparkSession, model: forest.RiskModel, predictions: DataFrame,
                        out: str, threshold: float = DEFAULT.threshold) -> None:
    """Write metrics (4 decimals), confusion matrix, per-class report and importances."""
    metrics = evaluation.rounded_metrics(evaluation.binary_metrics(predictions, threshold))
    write_summary(metrics, f"{out}/metrics")
    write_summary(evaluation.confusion_matrix(predictions, threshold), f"{out}/confusion_matrix",
                  [("actual", False), ("predicted", False)])
    write_summary(evaluation.classification_report(predictions, threshold), f"{out}/classification_report")
    write_summary(forest.feature_importance(model, spark), f"{out}/feature_importance",
                  forest.IMPORTANCE_ORDER)


# Stage 4: dashboard export.

def dashboard_export(spark: SparkSession, features_path: str, predictions_path: str, out: str) -> DataFrame:
    """Publish features and predictions unchanged (not joined) plus three dashboard summaries.

    Starts only once the model job has committed its predictions.
    """
    if not is_committed(spark, predictions_path):
        raise RuntimeError("predictions are not written yet; run the model job first")
    feats = read_committed(spark, features_path, schemas.FEATURES)
    preds = read_committed(spark, predictions_path, schemas.PREDICTIONS)
    rows = []
    for name, df in (("features", feats), ("predictions", preds)):
        write_table(df, f"{out}/{name}", fmt="csv")
        rows.append((name, read_committed(spark, f"{out}/{name}", df.schema, "csv").count()))
    frames = {name: fn(feats) for name, fn in summaries.DASHBOARD_SUMMARIES.items()}
    return _counts(spark, rows + _write_summaries(frames, out))


# The full refresh, resumable.

STAGES = ("clean_and_summarize", "build_features", "risk_model_run", "dashboard_export")


def open_run(spark: SparkSession, root: str, state: str) -> str:
    """The folder of the first run over this input state that has not finished."""
    number = 0
    while is_committed(spark, f"{root}/runs/{state}-{number}/finished"):
        number += 1
    return f"{root}/runs/{state}-{number}"


def input_state(df: DataFrame) -> str:
    """A text that changes with the path, size or modification time of any file that ``df`` reads."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()[:16]


def full_refresh_run(spark: SparkSession, raw: DataFrame, root: str, config: RiskConfig = DEFAULT,
                     state: str = "run") -> DataFrame:
    """Run cleaning, features, model and export in order, resuming after a stop.

    A run has a folder of its own under ``root``, with the tables of every stage, so runs over other
    inputs cannot change what it reads or reports. Each stage reads what the one before wrote. A stage
    counts as done only when its marker table is committed, after all of its outputs. Only an
    unfinished run over the same input ``state`` with the same ``config`` resumes. At the end the
    run becomes the current version of ``root`` (see ``sources.versions``). Returns one row per sized output.
    """
    run = open_run(spark, root, f"{state}-{hashlib.sha1(repr(config).encode()).hexdigest()[:8]}")
    clean_dir, feat_dir, model_dir, export_dir = (f"{run}/{s}" for s in STAGES)
    steps: dict[str, Callable[[], DataFrame]] = {
        "clean_and_summarize": lambda: clean_and_summarize(spark, raw, clean_dir),
        "build_features": lambda: build_features(spark, f"{clean_dir}/cleaned", feat_dir, config),
        "risk_model_run": lambda: _model_counts(
            spark, risk_model_run(spark, f"{feat_dir}/features", model_dir, config)),
        "dashboard_export": lambda: dashboard_export(
            spark, f"{feat_dir}/features", f"{model_dir}/predictions", export_dir),
    }
    for stage in STAGES:
        marker = f"{run}/done/{stage}"
        if is_committed(spark, marker):
            continue
        counts = steps[stage]()
        counts.coalesce(1).write.mode("overwrite").parquet(marker)
    shapes = _stage_shapes(spark, raw, clean_dir, feat_dir)
    shapes.coalesce(1).write.mode("overwrite").parquet(f"{run}/stage_shapes")
    versions.point_to(spark, root, run)
    write_table(spark.range(1), f"{run}/finished")
    parts = [read_committed(spark, f"{run}/done/{s}") for s in STAGES]
    # The export republishes features and predictions; they are counted once.
    parts[-1] = parts[-1].where(F.col("output").startswith("dashboard_"))
    everything = parts[0]
    for p in parts[1:]:
        everything = everything.unionByName(p)
    return everything


def _model_counts(spark: SparkSession, predictions: DataFrame) -> DataFrame:
    return _counts(spark, [("predictions", predictions.count())])


def _stage_shapes(spark: SparkSession, raw: DataFrame, clean_dir: str, feat_dir: str) -> DataFrame:
    return summaries.stage_shapes({
        "raw": raw,
        "cleaned": read_committed(spark, f"{clean_dir}/cleaned", schemas.CLEANED),
        "features": read_committed(spark, f"{feat_dir}/features", schemas.FEATURES),
    })


# Single-output jobs.

def cleaned_csv_export(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the cleaned rows as headered CSV and read them back with the declared schema."""
    write_table(cleaning.clean_incidents(raw), out, fmt="csv")
    return read_committed(spark, out, schemas.CLEANED, fmt="csv")


def ingest_pages(spark: SparkSession, raw_pages: DataFrame, out: str) -> DataFrame:
    """Parse pages into the raw incident table and quarantine rejected pages and records.

    Writes ``rows``, ``rejected_pages`` and ``malformed_records``; the pages
    are classified once and reused by all three outputs. Called again with the
    same pages and ``out`` after a stop, it writes only the outputs still missing.
    """
    outputs = {"rows": pages.parsed_page_rows, "rejected_pages": pages.rejected_pages,
               "malformed_records": pages.malformed_records}
    missing = [name for name in outputs if not is_committed(spark, f"{out}/{name}")]
    if missing:
        classified = materialize(pages.classify_pages(raw_pages))
        for name in missing:
            write_table(outputs[name](classified), f"{out}/{name}")
    return read_committed(spark, f"{out}/rows", schemas.PAGE_ROWS)


MERGED = StructType(schemas.RAW.fields + [StructField("origin", StringType())])


def refresh_from_pages(spark: SparkSession, extract: DataFrame, raw_pages: DataFrame, out: str,
                       table: str) -> DataFrame:
    """Merge newly fetched page versions into the incident table and rebuild what depends on it.

    Writes, under ``out``, the merged incident table (updated and inserted
    by id; rerunning with the same pages gives the same table), its cleaned
    rows, and the ``table`` asked for, which it returns: ``features`` (every
    row's risk score changes when its district or area gained or lost rows)
    or ``crime_by_district``. ``out`` must not hold the extract itself.
    """
    latest = pages.latest_incident_versions(pages.api_page_ingest(raw_pages))
    write_table(pages.upsert_incidents(extract, latest), f"{out}/incidents")
    merged = read_committed(spark, f"{out}/incidents", MERGED)
    write_table(cleaning.clean_incidents(merged.drop("origin")), f"{out}/cleaned")
    cleaned = read_committed(spark, f"{out}/cleaned", schemas.CLEANED)
    if table == "features":
        write_table(features.incident_features(cleaned), f"{out}/features")
        return read_committed(spark, f"{out}/features", schemas.FEATURES)
    district, order = summaries.crime_by_district(cleaned), summaries.SUMMARY_ORDER["crime_by_district"]
    write_summary(district, f"{out}/crime_by_district", order)
    back = read_committed(spark, f"{out}/crime_by_district", StructType(district.schema.fields), "csv")
    return summaries.order_summary(back, order)


# Reference SQL (DuckDB dialect) over a table named ``incidents`` for the
# row counts the jobs report.

def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS output, CAST(count(*) AS BIGINT) AS n_rows FROM ({sql})"


def _cleaned_summary_sqls() -> dict[str, str]:
    return {
        "crime_by_type": summaries.CRIME_BY_TYPE_SQL,
        "crime_by_hour": summaries.CRIME_BY_HOUR_SQL,
        "crime_by_district": summaries.CRIME_BY_DISTRICT_SQL,
        "crime_by_time_bucket": summaries.CRIME_BY_TIME_BUCKET_SQL,
        "crime_hotspots": summaries.CRIME_HOTSPOTS_SQL,
    }


def _risk_summary_sqls() -> dict[str, str]:
    return {
        "risk_summary_by_district": summaries.RISK_SUMMARY_BY_DISTRICT_SQL,
        "risk_summary_by_hour": summaries.RISK_SUMMARY_BY_HOUR_SQL,
        "risk_summary_by_type": summaries.RISK_SUMMARY_BY_TYPE_SQL,
    }


def _dashboard_summary_sqls() -> dict[str, str]:
    return {
        "dashboard_district_summary": summaries.DASHBOARD_DISTRICT_SUMMARY_SQL,
        "dashboard_hour_summary": summaries.DASHBOARD_HOUR_SUMMARY_SQL,
        "dashboard_type_summary": summaries.DASHBOARD_TYPE_SUMMARY_SQL,
    }


_TEST_ROWS_SQL = (
    f"SELECT 'predictions' AS output, CAST(ceil(count(*) * 0.2) AS BIGINT) AS n_rows "
    f"FROM ({model_prep.MODEL_INPUTS_SQL})"
)

CLEAN_AND_SUMMARIZE_SQL = "\nUNION ALL\n".join(
    [_count_sql("cleaned", cleaning.CLEANED_INCIDENTS_SQL)]
    + [_count_sql(n, s) for n, s in _cleaned_summary_sqls().items()]
)

BUILD_FEATURES_SQL = "\nUNION ALL\n".join(
    [_count_sql("features", features.INCIDENT_FEATURES_SQL)]
    + [_count_sql(n, s) for n, s in _risk_summary_sqls().items()]
)

DASHBOARD_EXPORT_SQL = "\nUNION ALL\n".join(
    [_count_sql("features", features.INCIDENT_FEATURES_SQL), _TEST_ROWS_SQL]
    + [_count_sql(n, s) for n, s in _dashboard_summary_sqls().items()]
)

FULL_REFRESH_RUN_SQL = "\nUNION ALL\n".join(
    [CLEAN_AND_SUMMARIZE_SQL, BUILD_FEATURES_SQL, _TEST_ROWS_SQL]
    + [_count_sql(n, s) for n, s in _dashboard_summary_sqls().items()]
)

SUMMARY_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS summary, CAST(sum(crime_count) AS BIGINT) AS total, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({cleaning.CLEANED_INCIDENTS_SQL})"
    f"{' WHERE community_area IS NOT NULL' if n == 'crime_hotspots' else ''}) AS expected, "
    f"CAST(sum(crime_count) AS BIGINT) = (SELECT count(*) FROM ({cleaning.CLEANED_INCIDENTS_SQL})"
    f"{' WHERE community_area IS NOT NULL' if n == 'crime_hotspots' else ''}) AS balanced FROM ({s})"
    for n, s in {**_cleaned_summary_sqls(), **_risk_summary_sqls(), **_dashboard_summary_sqls()}.items()
)
