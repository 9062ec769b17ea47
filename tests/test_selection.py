"""Exact cut selection against sorting, on skewed and repeated keys."""

import random

import pytest

from precinct.operators.selection import at_or_below, kth_smallest, lexicographic_cuts
from pyspark.sql import functions as F


@pytest.mark.parametrize("buckets", [4, 1 << 16])
def test_kth_smallest_matches_sort(spark, buckets):
    rng = random.Random(7)
    # A third of the rows share one hot key; the rest are spread over a wide range.
    values = [5] * 300 + [rng.randrange(-(1 << 62), 1 << 62) for _ in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "k bigint")
    ordered = sorted(values)
    for k in (1, 2, 299, 300, 301, 450, 899, 900):
        value, below = kth_smallest(df, "k", k, buckets)
        assert value == ordered[k - 1]
        assert below == sum(1 for v in values if v < value)
    assert kth_smallest(df, "k", 901, buckets) is None


def test_lexicographic_cuts_per_group(spark):
    rng = random.Random(3)
    rows = [(g, rng.randrange(0, 50), i) for i in range(2000) for g in [i % 3]]
    df = spark.createDataFrame(rows, "g int, h bigint, id bigint")
    ks = {0: 100, 1: 1, 2: 666}
    cuts = lexicographic_cuts(df, "g", ["h", "id"], ks, buckets=8)
    for g, k in ks.items():
        want = sorted((h, i) for gg, h, i in rows if gg == g)[k - 1]
        assert cuts[g][0] == want
        picked = df.where((F.col("g") == g) & at_or_below([F.col("h"), F.col("id")], want)).count()
        assert picked == k


def test_crowded_lead_value_resolves_on_next_key(spark):
    # A third of the rows share one lead value; the cut falls inside them.
    rows = [(0, 7, i) for i in range(300)] + [(0, i % 5, 1000 + i) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, h bigint, id bigint")
    for k in (50, 400, 700, 900):
        found = lexicographic_cuts(df, "g", ["h", "id"], {0: k}, buckets=16)[0]
        want = sorted((h, i) for _, h, i in rows)[k - 1]
        assert found[0] == want
        assert found[1] == k - 1
