"""The risk model judged on quarters it has not seen."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from precinct.config import DEFAULT
from precinct.operators import cleaning, features, forest, model_prep
from precinct.plans import backtests
from precinct.sources.files import read_table

SMALL = replace(DEFAULT, num_trees=20, max_depth=6)


@pytest.fixture(scope="module")
def flagged(spark, tables_root):
    return features.row_flags(cleaning.clean_incidents(read_table(spark, f"{tables_root}/sf0.01", "incidents")))


def _quarter(day):
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def test_each_quarter_is_judged_by_its_past(spark, flagged, tmp_path, monkeypatch):
    train, trained = forest.train_risk_model, []

    def stops_at_third(rows, config):
        trained.append(rows.agg(F.max("date_ts"), F.count("*")).first())
        if len(trained) == 3:
            raise RuntimeError("stopped")
        return train(rows, config)

    monkeypatch.setattr(forest, "train_risk_model", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        backtests.rolling_model_backtest(spark, flagged, f"{tmp_path}/run", SMALL)
    found = backtests.rolling_model_backtest(spark, flagged, f"{tmp_path}/run", SMALL).orderBy("quarter").collect()
    assert len(trained) == 5  # two quarters, the one that stopped, and the two left
    rows = [(_quarter(r.date_ts), r.target) for r in model_prep.model_inputs(flagged, also=["date_ts"]).collect()]
    quarters = sorted({q for q, _ in rows})[-5:-1]
    assert [r.quarter for r in found] == quarters
    for r, (last, n) in zip(found, trained[:2] + trained[3:]):
        assert last.date() < r.quarter and n == r.n_train == sum(q < r.quarter for q, _ in rows)
        assert r.n_scored == sum(q == r.quarter for q, _ in rows)
        assert r.n_positive == sum(t for q, t in rows if q == r.quarter) >= r.tp
        scores = spark.read.parquet(f"{tmp_path}/run/scores/{r.quarter}").select("actual_target", "predicted_probability").collect()
        assert (r.tp, r.fp) == tuple(sum(s[0] == t and s[1] > 0.3 for s in scores) for t in (1, 0))
        high, low = ([s[1] for s in scores if s[0] == t] for t in (1, 0))
        assert r.auc == pytest.approx(sum((h > s) + (h == s) / 2 for h in high for s in low) / len(high) / len(low))
    assert sum(r.auc for r in found) / len(found) > 0.5


def test_quarters_without_a_past_are_left_out(spark, flagged, tmp_path):
    """Cut to two quarters and one class in the first: nothing can be fitted."""
    recent = flagged.where("date_ts >= '2025-07-01' AND date_ts < '2026-01-01' AND (high_severity_target = 0 OR date_ts >= '2025-10-01')")
    for name, rows in (("one class", recent), ("empty", flagged.limit(0))):
        assert backtests.rolling_model_backtest(spark, rows, f"{tmp_path}/{name}", SMALL).count() == 0
