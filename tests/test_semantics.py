"""Hand-written boundary rows: dates, flags, severity, weekend, null keys, risk score, metrics."""

import math

import pytest
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions import exact_mean
from precinct.operators import cleaning, evaluation, features, model_prep

# Invented incidents exercising the cleaning and feature rules; ids 9-12 must be dropped.
EDGE_ROWS = [
    (1, "2024-01-05T00:00:00.000", "HOMICIDE", "true", "false", 1, 10, 41.80, -87.60),
    (2, "2024-01-06T04:59:59.000", "BURGLARY", "True", "true", 1, 10, 41.82, -87.62),
    (3, "2024-01-07T05:00:00.000", "ASSAULT", "false", None, 1, 20, 41.90, -87.70),
    (4, "2024-01-08T06:00:00.000", "AGGRAVATED ASSAULT", None, "false", 2, 20, 41.92, -87.72),
    (5, "2024-01-04T12:00:00.000", "robbery", "TRUE", "junk", 2, None, 41.70, -87.65),
    (6, "2024-02-29T18:00:00.000", "THEFT", "false", "false", None, 30, 41.75, -87.55),
    (7, "2023-12-31T20:00:00.000", "ROBBERY", "false", "true", None, None, 41.85, -87.75),
    (8, "2024-03-10T02:30:00.000", "MOTOR VEHICLE THEFT", "false", "false", 2, 10, 41.84, -87.64),
    (9, "2024", "THEFT", "false", "false", 1, 10, 41.80, -87.60),
    (10, "2024-01-09T10:00:00.000", None, "false", "false", 1, 10, 41.80, -87.60),
    (11, "2024-01-09T10:00:00.000", "THEFT", "false", "false", 1, 10, None, -87.60),
    (12, "2024-01-09T10:00:00.000", "THEFT", "false", "false", 1, 10, 41.80, None),
]

# id: hour, dow, bucket, arrest, domestic, severity, weekend, night, target, d count, a count, risk
EXPECTED = {
    1: (0, 5, "Late Night", 1, 0, 3, 1, 1, 1, 3, 3, 2.506),
    2: (4, 6, "Late Night", 1, 1, 2, 1, 1, 1, 3, 3, 2.006),
    3: (5, 7, "Late Night", 0, 0, 1, 0, 0, 0, 3, 2, 0.505),
    4: (6, 1, "Morning", 0, 0, 2, 0, 0, 1, 3, 2, 1.005),
    5: (12, 4, "Afternoon", 1, 0, 1, 0, 0, 0, 3, 0, 0.503),
    6: (18, 4, "Evening", 0, 0, 1, 0, 0, 0, 0, 1, 0.501),
    7: (20, 7, "Evening", 0, 1, 3, 0, 1, 1, 0, 0, 2.5),
    8: (2, 7, "Late Night", 0, 0, 2, 0, 1, 1, 3, 3, 2.006),
}


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = [
        (i, d, t, "x", "STREET", a, dm, 100, dist, 1, area, 2024, lat, lon)
        for i, d, t, a, dm, dist, area, lat, lon in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, schemas.RAW)


def test_edge_features(edge_raw):
    got = {
        r.id: (r.crime_hour, r.crime_dayofweek, r.time_bucket, r.arrest_flag, r.domestic_flag,
               r.severity_score, r.is_weekend, r.high_risk_time, r.high_severity_target,
               r.district_crime_count, r.community_crime_count, r.risk_score)
        for r in features.incident_features(cleaning.clean_incidents(edge_raw)).collect()
    }
    assert got == EXPECTED


def test_edge_rejections(edge_raw):
    reasons = {r.id: r.reason for r in cleaning.rejected_incidents(edge_raw).collect()}
    assert reasons == {9: "bad_date", 10: "no_type", 11: "no_coordinates", 12: "no_coordinates"}


def test_dates_are_zone_free_and_strict(spark):
    texts = ["2024-03-10T02:30:00.000", "2024-02-30T10:00:00.000", "2024", " 2024-01-01T10:00:00",
             "2024-01-01 10:00:00", "2024-11-31T00:00:00", "2024-01-01T25:00:00", "13/01/2024 10:00",
             "2024-01-01T10:00:00.123456", None, "N/A", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, date string")
    got = {r.id: r.date_ts for r in cleaning.parse_incident_timestamps(df).collect()}
    assert got[0].hour == 2 and got[0].minute == 30
    assert got[4].hour == 10
    assert got[8].microsecond == 123456
    assert [i for i, v in got.items() if v is None] == [1, 2, 3, 5, 6, 7, 9, 10, 11]


def test_day_of_week_law(spark, edge_raw):
    for r in cleaning.day_of_week_conventions(cleaning.clean_incidents(edge_raw)).collect():
        assert r.dow_sunday_first == r.dow_iso % 7 + 1
        assert r.is_weekend == (1 if r.dow_iso in (5, 6) else 0)


def test_flag_values_counts_each_column(spark, edge_raw):
    got = {r.value: (r.flag, r.n_arrest, r.n_domestic) for r in cleaning.flag_values(edge_raw).collect()}
    assert got["true"] == (1, 1, 2) and got["True"] == (1, 1, 0) and got["TRUE"] == (1, 1, 0)
    assert got["junk"] == (0, 0, 1) and got[None] == (0, 1, 1)


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1,)] * 199 + [(2,)], "x int")
    assert df.agg(exact_mean(F.col("x"), 2)).first()[0] == 1.01
    ties = spark.createDataFrame([(0.125,), (-0.125,), (-0.135,)], "x double")
    got = ties.select(F.col("x")).groupBy(F.col("x")).agg(exact_mean(F.col("x"), 2, scale=9).alias("m"))
    assert {r.x: r.m for r in got.collect()} == {0.125: 0.13, -0.125: -0.13, -0.135: -0.14}
    assert spark.createDataFrame([(None,)], "x int").agg(exact_mean(F.col("x"), 2)).first()[0] is None


def _expanded(spark, tn, fp, fn, tp):
    # Invented scores: one row per cell member, probability 0.1 or 0.9.
    rows = [(0, 0.1)] * tn + [(0, 0.9)] * fp + [(1, 0.1)] * fn + [(1, 0.9)] * tp
    return spark.createDataFrame(
        [(i, a, p) for i, (a, p) in enumerate(rows)], schemas.RISK_SCORES
    )


def test_published_metrics(spark):
    scores = _expanded(spark, 2678, 5661, 84, 1577)
    m = evaluation.binary_metrics(scores).first()
    assert (round(m.accuracy, 4), round(m.precision, 4), round(m.recall, 4), round(m.f1, 4)) == (
        0.4255, 0.2179, 0.9494, 0.3544)
    rep = {r.label: r for r in evaluation.classification_report(scores).collect()}
    assert (round(rep["0"].precision, 4), round(rep["0"].recall, 4), round(rep["0"].f1_score, 4)) == (
        0.9696, 0.3211, 0.4825)
    assert rep["accuracy"].precision is None and rep["accuracy"].support == 10000
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(scores).collect()}
    assert cm == {(0, 0): 2678, (0, 1): 5661, (1, 0): 84, (1, 1): 1577}


def test_no_predicted_positives_gives_zero_not_error(spark):
    scores = _expanded(spark, 10, 0, 5, 0)
    m = evaluation.binary_metrics(scores).first()
    assert m.precision == 0.0 and m.f1 == 0.0
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(scores).collect()}
    assert cm[(0, 1)] == 0 and cm[(1, 1)] == 0


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 1, 0.29), (2, 1, 0.30), (3, 1, 0.31), (3, 1, 0.31)], schemas.RISK_SCORES)
    got = {r.id: r.predicted_target for r in evaluation.apply_threshold(df).collect()}
    assert got == {1: 0, 2: 0, 3: 1}
    sweep = evaluation.threshold_sweep(df).collect()
    assert [r.threshold for r in sweep] == [k / 20 for k in range(21)]
    assert all(r.tp + r.fp + r.fn + r.tn == 3 for r in sweep)
    recalls = [r.recall for r in sweep]
    assert recalls == sorted(recalls, reverse=True)


def test_split_quotas_and_weights():
    assert model_prep.class_quotas({0: 41693, 1: 8307}, 0.2) == {0: 8339, 1: 1661}
    # 7 rows, 3 test rows: shares 1.2857 and 1.7143, the remainder goes to class 1.
    assert model_prep.class_quotas({0: 3, 1: 4}, 0.4) == {0: 1, 1: 2}


def test_balanced_weights(spark):
    rows = [(i, 0) for i in range(33354)] + [(33354 + i, 1) for i in range(6646)]
    df = spark.createDataFrame(rows, "id bigint, target int")
    got = {r.label: (r.n, round(r.weight, 4)) for r in model_prep.balanced_weights(df).collect()}
    assert got == {0: (33354, 0.5996), 1: (6646, 3.0093)}


def test_fill_values_and_scaling(spark):
    cols = ", ".join(f"{c} int" for c in ("crime_hour", "crime_month", "crime_dayofweek", "arrest_flag",
                                           "domestic_flag", "is_weekend", "high_risk_time"))
    schema = f"id bigint, district int, community_area int, time_bucket string, {cols}"
    rows = [
        (1, 2, 5, "b", 1, 1, 1, 1, 1, 1, 1),
        (2, 1, 5, "a", 2, 1, 2, 1, 1, 1, 1),
        (3, 3, 6, "c", 3, 1, 3, 1, 1, 1, 1),
        (4, None, 6, None, 4, 1, 4, 1, 1, 1, 1),
        (5, 2, 7, "a", None, 1, None, 1, 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, schema)
    med = {r.feature: (r.median, r.n_null) for r in model_prep.median_fill_values(df).collect()}
    assert med["crime_hour"] == (2.5, 1)
    modes = {r.feature: (r.mode, r.n_null) for r in model_prep.mode_fill_values(df).collect()}
    assert modes["district"] == ("2", 1) and modes["time_bucket"] == ("a", 1)
    assert modes["community_area"] == ("5", 0)
    scaled = {r.id: r for r in model_prep.standardized_inputs(df).collect()}
    assert all(scaled[i].crime_month == 0.0 for i in scaled)
    # Filled hours 1, 2, 3, 4, 2.5: mean 2.5, population sd 1.
    assert math.isclose(scaled[1].crime_hour, -1.5)
    four = model_prep.standardized_inputs(df.where("id <= 4"))
    assert math.isclose(four.where("id = 1").first().crime_hour, -1.5 / 1.118033988749895)
    enc = model_prep.one_hot_inputs(df, fit_rows=df.where("id <= 3"))
    slots = {(r.id, r.feature) for r in enc.where(F.col("feature").startswith("cat__")).collect()}
    assert (3, "cat__time_bucket_c") in slots and (5, "cat__time_bucket_a") in slots
    # Area 7 was not seen when fitting: it sets no slot.
    assert not any(i == 5 and f.startswith("cat__community_area") for i, f in slots)


def test_approx_median_within_rank_error(spark):
    rows = [(i, i % 24) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, crime_hour int")
    for c in ("crime_month", "crime_dayofweek", "arrest_flag", "domestic_flag", "is_weekend", "high_risk_time"):
        df = df.withColumn(c, F.lit(1))
    got = {r.feature: r.median for r in model_prep.median_fill_values(df, approx=True).collect()}
    values = [i % 24 for i in range(5000)]
    v = got["crime_hour"]
    n = len(values)
    assert sum(1 for x in values if x < v) <= n / 2 + 0.001 * n
    assert sum(1 for x in values if x > v) <= n / 2 + 0.001 * n
