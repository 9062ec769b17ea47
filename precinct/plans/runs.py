"""Job entry points, one per published table or check.

Each function takes a SparkSession and the folder holding the Parquet
tables (``incidents``, ``incident_pages``, ``risk_scores``) and returns the
result as a DataFrame, built from the operators of this package. Jobs whose
result is a written table write it under the session's shared folder (see
``precinct.session.shared_root``) and return what they wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from precinct import schemas
from precinct.operators import (change_points, cleaning, evaluation, features, forecast, forest, hotspots, model_prep, nearby,
                                pages, patterns, ranking, regions, sketches, summaries)
from precinct.plans import backtests, history, jobs, pulls
from precinct.session import materialize, shared_root
from precinct.sources import versions
from precinct.sources.files import read_table, write_summary, write_table
from precinct.streaming import pages as stream_pages
from precinct.streaming import summaries as stream_summaries


def _place(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the job ``name`` keeps its outputs for a tables folder, beside those of the other jobs."""
    return f"{shared_root(spark)}/published/{hashlib.sha1(tables_dir.encode()).hexdigest()[:16]}/{name}"


def _replaced(spark: SparkSession, tables_dir: str, name: str, job: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``job`` in a folder that then replaces the outputs of its last run over the same tables folder."""
    return versions.replace(spark, _place(spark, tables_dir, name), job)


def _stored(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a detail table in place of an earlier one; return the stored table."""
    def write(out: str) -> DataFrame:
        write_table(df, out)
        return jobs.read_committed(spark, out, StructType(df.schema.fields))
    return _replaced(spark, tables_dir, name, write)


def _published(spark: SparkSession, tables_dir: str, name: str, df: DataFrame,
               order: Sequence[tuple[str, bool]] | None = None) -> DataFrame:
    """Write a summary as one sorted CSV file with a header, in place of an earlier one; return it, read back and sorted."""
    order = summaries.SUMMARY_ORDER[name] if order is None else order

    def write(out: str) -> DataFrame:
        write_summary(df, out, order)
        back = jobs.read_committed(spark, out, StructType(df.schema.fields), "csv")
        return summaries.order_summary(back, order) if order else back
    return _replaced(spark, tables_dir, name, write)


def _resumable(spark: SparkSession, tables_dir: str, name: str, source: DataFrame,
               job: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``job`` in the folder where a run over the same files stopped, or else in a new one."""
    folder = hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    run = jobs.open_run(spark, f"{shared_root(spark)}/{name}/{folder}", jobs.input_state(source))
    result = job(run)
    write_table(spark.range(1), f"{run}/finished")
    return result


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_incidents(_raw(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.incident_features(_cleaned(spark, tables_dir))


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with the flags that need no whole-table count."""
    return features.row_flags(_cleaned(spark, tables_dir))


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "risk_scores")


# Cleaning.

def clean_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "clean_incidents", _cleaned(spark, tables_dir))


def rejected_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "rejected_incidents", cleaning.rejected_incidents(_raw(spark, tables_dir)))


def parse_incident_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_incident_timestamps(_raw(spark, tables_dir))


def day_of_week_conventions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.day_of_week_conventions(_cleaned(spark, tables_dir))


def flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_values(_raw(spark, tables_dir))


def severity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.severity_scores(_raw(spark, tables_dir))


def source_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "source_extract", cleaning.source_extract(_raw(spark, tables_dir)))


def capped_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    capped = cleaning.capped_extract(cleaning.source_extract(_raw(spark, tables_dir)))
    return _stored(spark, tables_dir, "capped_extract", capped)


# Summaries of the cleaned table.

def crime_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "crime_by_type", summaries.crime_by_type(_cleaned(spark, tables_dir)))


def crime_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "crime_by_hour", summaries.crime_by_hour(_cleaned(spark, tables_dir)))


def crime_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "crime_by_district", summaries.crime_by_district(_cleaned(spark, tables_dir)))


def crime_by_time_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "crime_by_time_bucket", summaries.crime_by_time_bucket(_cleaned(spark, tables_dir)))


def crime_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "crime_hotspots", summaries.crime_hotspots(_cleaned(spark, tables_dir)))


# Features and their summaries.

def incident_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "incident_features", _features(spark, tables_dir))


def risk_summary_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "risk_summary_by_district", summaries.risk_summary_by_district(_features(spark, tables_dir)))


def risk_summary_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "risk_summary_by_hour", summaries.risk_summary_by_hour(_features(spark, tables_dir)))


def risk_summary_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "risk_summary_by_type", summaries.risk_summary_by_type(_features(spark, tables_dir)))


def dashboard_district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dashboard_district_summary", summaries.dashboard_district_summary(_features(spark, tables_dir)))


def dashboard_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dashboard_hour_summary", summaries.dashboard_hour_summary(_features(spark, tables_dir)))


def dashboard_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dashboard_type_summary", summaries.dashboard_type_summary(_features(spark, tables_dir)))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.overview_kpis(_features(spark, tables_dir))


def density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.density_grid(_features(spark, tables_dir))


def stage_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    cleaned = cleaning.clean_incidents(raw)
    return summaries.stage_shapes(
        {"raw": raw, "cleaned": cleaned, "features": features.incident_features(cleaned)}
    )


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = materialize(_features(spark, tables_dir))  # eleven summaries read it
    return summaries.summary_reconciliation(stored, stored)


# Evaluation of stored scores.

def apply_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.apply_threshold(_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_scores(spark, tables_dir))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = evaluation.binary_metrics(_scores(spark, tables_dir))
    _published(spark, tables_dir, "binary_metrics", evaluation.rounded_metrics(metrics), [])
    return metrics


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_report(_scores(spark, tables_dir))


def probability_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.probability_range(_scores(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(_scores(spark, tables_dir))


def recall_target_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.recall_target_threshold(_scores(spark, tables_dir))


# API pages.

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_pages")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.latest_incident_versions(pages.api_page_ingest(_pages(spark, tables_dir)))


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.upsert_incidents(_raw(spark, tables_dir), _latest(spark, tables_dir))


def page_header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_header_validation(_pages(spark, tables_dir))


def pages_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.pages_to_refetch(_pages(spark, tables_dir))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the pages fetched since the last run to the stored history, and return all of it."""
    return history.update_history(spark, _pages(spark, tables_dir), _place(spark, tables_dir, "incident_history"))


def api_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the pages; a run that was stopped goes on with the outputs still missing."""
    raw_pages = _pages(spark, tables_dir)
    return _resumable(spark, tables_dir, "api_page_ingest", raw_pages, lambda run: jobs.ingest_pages(spark, raw_pages, run))


def malformed_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "malformed_page_lines", pages.malformed_page_lines(_pages(spark, tables_dir)))


def latest_incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(spark, tables_dir)


def upsert_incidents_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "upsert_incidents_from_pages", _merged(spark, tables_dir))


def api_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The cut takes a few passes; checkpoint the filtered latest versions so
    # that the pages are parsed once.
    kept = materialize(cleaning.source_extract(_latest(spark, tables_dir)))
    return _stored(spark, tables_dir, "api_extract", cleaning.capped_extract(kept))


def refreshed_incident_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(spark, tables_dir, "refreshed_incident_features", lambda out: jobs.refresh_from_pages(
        spark, _raw(spark, tables_dir), _pages(spark, tables_dir), out, "features"))


def refreshed_district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(spark, tables_dir, "refreshed_district_summary", lambda out: jobs.refresh_from_pages(
        spark, _raw(spark, tables_dir), _pages(spark, tables_dir), out, "crime_by_district"))


# Model inputs, split and preprocessing.

def _inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(model_prep.model_inputs(_flagged(spark, tables_dir)))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.model_inputs(_flagged(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = model_prep.stratified_split(_inputs(spark, tables_dir))
    return split.select("id", F.col(model_prep.TARGET).alias("label"), "is_test")


def median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.median_fill_values(model_prep.model_inputs(_flagged(spark, tables_dir)))


def approx_median_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.median_fill_values(
        model_prep.model_inputs(_flagged(spark, tables_dir)), approx=True
    )


def mode_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.mode_fill_values(model_prep.model_inputs(_flagged(spark, tables_dir)))


def standardized_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.standardized_inputs(_inputs(spark, tables_dir))


def one_hot_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.one_hot_inputs(_inputs(spark, tables_dir))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_prep.balanced_weights(model_prep.model_inputs(_flagged(spark, tables_dir)))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = model_prep.stratified_split(_inputs(spark, tables_dir))
    model = forest.train_risk_model(split.where(~F.col("is_test")))
    return _published(spark, tables_dir, "feature_importance", forest.feature_importance(model, spark), forest.IMPORTANCE_ORDER)


# Whole jobs: their outputs replace those of the last run.

def clean_and_summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(spark, tables_dir, "clean_and_summarize",
                     lambda out: jobs.clean_and_summarize(spark, _raw(spark, tables_dir), out))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    def job(out: str) -> DataFrame:
        write_table(cleaning.clean_incidents(_raw(spark, tables_dir)), f"{out}/input/cleaned")
        return jobs.build_features(spark, f"{out}/input/cleaned", out)
    return _replaced(spark, tables_dir, "build_features", job)


def cleaned_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(spark, tables_dir, "cleaned_csv_export",
                     lambda out: jobs.cleaned_csv_export(spark, _raw(spark, tables_dir), out))


def risk_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    def job(out: str) -> DataFrame:
        write_table(_features(spark, tables_dir), f"{out}/input/features")
        return jobs.risk_model_run(spark, f"{out}/input/features", out)
    return _replaced(spark, tables_dir, "risk_model_run", job)


def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    def job(out: str) -> DataFrame:
        write_table(_features(spark, tables_dir), f"{out}/input/features")
        jobs.risk_model_run(spark, f"{out}/input/features", f"{out}/model")
        return jobs.dashboard_export(spark, f"{out}/input/features", f"{out}/model/predictions", out)
    return _replaced(spark, tables_dir, "dashboard_export", job)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    folder = hashlib.sha1(tables_dir.encode()).hexdigest()[:16]
    return jobs.full_refresh_run(spark, raw, f"{shared_root(spark)}/full_refresh_run/{folder}",
                                 state=jobs.input_state(raw))


def score_served_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replaced(spark, tables_dir, "score_served_incidents", lambda out: jobs.score_served_incidents(
        spark, _raw(spark, tables_dir), _pages(spark, tables_dir), out))


def rolling_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test the risk model on the last four quarters; a run that was stopped goes on with the quarters left."""
    tested = _resumable(spark, tables_dir, "rolling_model_backtest", _raw(spark, tables_dir),
                        lambda run: backtests.rolling_model_backtest(spark, _flagged(spark, tables_dir), run))
    return _stored(spark, tables_dir, "rolling_model_backtest", tested)


def monthly_pull_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed month by month; a run that was stopped goes on where it was."""
    feed = _pages(spark, tables_dir)
    return _resumable(spark, tables_dir, "monthly_pull_load", feed,
                      lambda run: pulls.load_monthly_pulls(spark, feed, run))


# Streams: each run processes the files present now, with its checkpoint
# and sink in a folder under the shared root; a stopped run resumes there.

def _summary_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _resumable(
        spark, tables_dir, f"streaming_{name}", _raw(spark, tables_dir),
        lambda run: stream_summaries.keep_summary_current(
            spark, tables_dir, name, run, file_pattern="incidents.parquet"))


def streaming_crime_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary_stream(spark, tables_dir, "crime_by_district")


def streaming_crime_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary_stream(spark, tables_dir, "crime_by_hour")


def streaming_crime_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary_stream(spark, tables_dir, "crime_hotspots")


def streaming_risk_summary_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary_stream(spark, tables_dir, "risk_summary_by_district")


def streaming_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resumable(
        spark, tables_dir, "streaming_page_ingest", _pages(spark, tables_dir),
        lambda run: stream_pages.ingest_page_stream(spark, tables_dir, run, file_pattern="incident_pages.parquet",
                                                    max_files_per_trigger=None))


# Dashboard views beyond the published summaries.

def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.weekday_hour_heatmap(_flagged(spark, tables_dir))


def monthly_district_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_district_trend(_cleaned(spark, tables_dir))


def district_area_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.district_area_mismatch(_cleaned(spark, tables_dir))


def hotspot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.hotspot_drift(materialize(pages.api_page_ingest(_pages(spark, tables_dir))))


def beat_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "beat_hotspots", summaries.beat_hotspots(_flagged(spark, tables_dir)))


def arrest_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "arrest_rate_by_type", summaries.arrest_rate_by_type(_cleaned(spark, tables_dir)))


def risk_quality_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.quality_by_district(_scores(spark, tables_dir), _raw(spark, tables_dir))


def district_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.district_spike_alerts(_cleaned(spark, tables_dir))


def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.hotspot_regions(_features(spark, tables_dir))


def district_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "district_forecast", forecast.district_forecast(_cleaned(spark, tables_dir)))


def near_repeat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby.near_repeat_pairs(_cleaned(spark, tables_dir))


def hotspot_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots.hotspot_significance(_cleaned(spark, tables_dir))


def hotspot_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "hotspot_backtest", hotspots.hotspot_backtest(_cleaned(spark, tables_dir)))


def adaptive_density_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots.adaptive_density_cells(_cleaned(spark, tables_dir))


def district_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points.district_change_points(_cleaned(spark, tables_dir))


def offence_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.offence_patterns(_cleaned(spark, tables_dir))


def summary_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary per district and month, then answer from the stored summaries alone."""
    return sketches.yearly_risk(_stored(spark, tables_dir, "summary_sketches", sketches.district_month_sketches(_features(spark, tables_dir))))


# How good the stored scores are.

def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.ranking_quality(_scores(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the calibration steps for later scores, and apply them to the present ones."""
    scores = _scores(spark, tables_dir)
    steps = _stored(spark, tables_dir, "calibration_steps", ranking.calibration_steps(scores))
    return ranking.calibrate(scores.select("id", "actual_target", "predicted_probability").distinct(), steps)
