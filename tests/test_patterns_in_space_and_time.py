"""Close pairs, change points, calibration and sketches against brute force. The reports here are made up for the tests."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from precinct.operators import change_points, hotspots, ranking, sketches

REPORTS = "id long, primary_type string, latitude double, longitude double, date_ts timestamp_ntz"


def test_cuts_equal_every_division():
    def cost(part):
        return -2 * sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0

    rng = np.random.default_rng(3)
    for _ in range(40):
        n = int(rng.integers(1, 11))
        counts = np.concatenate([rng.poisson(level, n) for level in rng.integers(0, 30, 3)])[:11]
        costs = {cuts: sum(map(cost, np.split(counts, cuts))) + 2 * math.log(len(counts)) * len(cuts)
                 for size in range(len(counts)) for cuts in itertools.combinations(range(1, len(counts)), size)}
        assert costs[tuple(change_points.best_cuts(counts))] == pytest.approx(min(costs.values()))
    assert change_points.best_cuts(np.full(50, 7)) == [] and change_points.best_cuts(np.zeros(0, int)) == []


def test_change_points_of_a_step(spark):
    """Two incidents a day from a Wednesday on, then ten; district 2 is silent but for one day."""
    first = dt.datetime(2024, 5, 1, 23, 59)
    rows, number = [], itertools.count()
    for day in range(100):
        rows += [(next(number), 1, first + dt.timedelta(days=day)) for _ in range(2 if day < 47 else 10)]
    rows += [(-1, 2, first + dt.timedelta(days=60)), (-1, 2, first + dt.timedelta(days=60)), (-2, None, first)]
    table = spark.createDataFrame(rows, "id long, district int, date_ts timestamp_ntz")
    found = [tuple(r) for r in change_points.district_change_points(table).where("district = 1").collect()]
    assert found == [(1, dt.date(2024, 6, 17), 14.0, 70.0)]
    assert change_points.district_change_points(table.limit(0)).count() == 0


def test_calibration_steps_serve_later_scores(spark):
    rows = [(1, 0, 0.1), (2, 1, 0.2), (3, 0, 0.3), (4, 1, 0.6), (5, 1, 0.6), (6, 0, 0.6), (6, 0, 0.6)]
    steps = ranking.calibration_steps(spark.createDataFrame(rows, "id long, actual_target int, predicted_probability double"))
    assert [(r.from_probability, r.to_probability, r.calibrated_probability) for r in steps.orderBy("n").collect()] == [
        (0.1, 0.1, 0.0), (0.2, 0.3, 0.5), (0.6, 0.6, pytest.approx(2 / 3))]
    later = spark.createDataFrame([(0.0,), (0.25,), (0.59,), (0.99,)], "predicted_probability double")
    assert [r[1] for r in ranking.calibrate(later, steps).collect()] == [0.0, 0.5, 0.5, pytest.approx(2 / 3)]


def test_ranking_needs_both_classes(spark):
    schema = "id long, actual_target int, predicted_probability double"
    for rows, want in (([], (0, 0, None, None)), ([(1, 0, 0.5)], (1, 0, None, None)), ([(1, 1, 0.5)], (1, 1, None, 1.0)),
                       ([(1, 1, 0.5), (2, 0, 0.5)], (2, 1, 0.5, 0.5))):
        assert tuple(ranking.ranking_quality(spark.createDataFrame(rows, schema)).first()) == want


def test_sketches_answer_within_their_bounds(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(30_000), rng.choice([1, 2, None]), dt.datetime(2024 + k % 2, 1 + k % 12, 3), rng.lognormvariate(2, 1))
            for k in range(60_000)]
    table = spark.createDataFrame(rows, "id long, district int, date_ts timestamp_ntz, risk_score double").repartition(7)
    found = sketches.yearly_risk(sketches.district_month_sketches(table)).collect()
    assert len(found) == 6
    for r in found:
        mine = [x for x in rows if x[1] is not None and x[1] == (r.district or x[1]) and x[2].year == r.crime_year]
        distinct = len({x[0] for x in mine})
        assert abs(r.n_incidents - distinct) <= 0.05 * distinct
        risks = np.array([x[3] for x in mine])
        for q, value in ((0.5, r.median_risk), (0.95, r.p95_risk)):
            assert (risks < value).mean() <= q + 0.02 and (risks <= value).mean() >= q - 0.02


def test_hotspots_do_not_depend_on_repeated_rows(spark):
    rng = random.Random(2)
    rows = [(k, "THEFT", 41 + rng.random() ** 3 / 5, -87 - rng.random() ** 2 / 5, dt.datetime(2025, 1, 1)) for k in range(3000)]
    once = spark.createDataFrame(rows, REPORTS)
    one, two = ({(r.lat_cell, r.lon_cell): r.z_score for r in hotspots.hotspot_significance(t).collect()} for t in (once, once.union(once)))
    assert one.keys() == two.keys() and all(one[k] == pytest.approx(two[k]) for k in one)
    cells, doubled = ({(r.level, r.lat_cell, r.lon_cell): r.crime_count for r in hotspots.adaptive_density_cells(t).collect()}
                      for t in (once, once.union(once)))
    assert doubled == {k: 2 * n for k, n in cells.items()} and sum(cells.values()) == 3000
