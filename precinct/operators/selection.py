"""Exact k-th smallest selection without a global sort.

Finding "the n smallest ids" or "the q smallest hashes of each class" with
``orderBy().limit()`` or a window per class funnels rows into one task. Here
the cut is found in a few passes instead. The first pass gives each
group's key range and size; each next pass counts rows per bucket of the
remaining range (a partial aggregate with a tiny shuffle) and narrows the
range to the bucket holding the k-th row. As soon as that bucket holds at
most ``buckets`` rows, their key tuples are fetched and the cut is read off
them directly. All groups (for example the classes of a split) advance in
the same passes. Only bucket counts and at most ``buckets`` key tuples per
group ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
_ALL = "_all"


def _group_is(group: str, g) -> Column:
    return F.col(group).isNull() if g is None else F.col(group) == F.lit(g)


def group_sizes(df: DataFrame, group: str, key: str, max_groups: int = 10_000) -> dict:
    """Per group: row count and the range of ``key`` (one pass)."""
    col = F.col(key)
    rows = (
        df.groupBy(group)
        .agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count("*").alias("n"))
        .limit(max_groups + 1)
        .collect()
    )
    if len(rows) > max_groups:
        raise ValueError("too many groups to select in")
    return {r[group]: (int(r["lo"]), int(r["hi"]), r["n"]) for r in rows}


def lexicographic_cuts(
    df: DataFrame,
    group: str,
    keys: Sequence[str],
    ks: Mapping[Hashable, int],
    buckets: int = BUCKETS,
    sizes: dict | None = None,
) -> dict[Hashable, tuple | None]:
    """Per group g, ``(cut, below)``: the key tuple of its k_g-th smallest row
    under the order of ``keys``, and the number of rows strictly below it.

    The first key must be a non-null integral column. When key tuples are
    unique, ``at_or_below`` with the cut selects exactly k_g rows; with
    repeated tuples, k_g - below copies of the cut tuple complete them.
    None for a group with fewer than k_g rows (all rows are within the cut).
    """
    lead = F.col(keys[0])
    sizes = sizes if sizes is not None else group_sizes(df, group, keys[0])
    state: dict = {}
    result: dict = {}
    for g, k in ks.items():
        if k <= 0:
            raise ValueError("k must be positive")
        lo, hi, n = sizes.get(g, (0, 0, 0))
        if n < k:
            result[g] = None
        else:
            state[g] = {"lo": lo, "hi": hi, "need": k, "k": k, "count": n}
    while state:
        small = {g: s for g, s in state.items() if s["count"] <= buckets or s["lo"] == s["hi"]}
        if small:
            _read_off(df, group, keys, small, result, buckets)
            for g in small:
                del state[g]
            continue
        cond, bucket = None, None
        for g, s in state.items():
            s["width"] = -(-(s["hi"] - s["lo"] + 1) // buckets)
            in_range = _group_is(group, g) & lead.between(s["lo"], s["hi"])
            # A range wider than a bigint takes decimals, which are far slower.
            kind = "bigint" if s["hi"] - s["lo"] < 1 << 63 else "decimal(20,0)"
            b = F.call_function("div", lead.cast(kind) - F.lit(s["lo"]).cast(kind), F.lit(s["width"]))
            cond = in_range if cond is None else cond | in_range
            bucket = F.when(_group_is(group, g), b) if bucket is None else bucket.when(_group_is(group, g), b)
        hist = df.where(cond).groupBy(F.col(group).alias("g"), bucket.alias("b")).count().collect()
        per_group: dict = {}
        for row in hist:
            per_group.setdefault(row["g"], []).append((int(row["b"]), row["count"]))
        for g, s in state.items():
            seen = 0
            for b, count in sorted(per_group.get(g, [])):
                if seen + count >= s["need"]:
                    break
                seen += count
            s["need"] -= seen
            s["count"] = count
            lo = s["lo"] + b * s["width"]
            s["lo"], s["hi"] = lo, min(s["hi"], lo + s["width"] - 1)
    return result


def _read_off(df: DataFrame, group: str, keys: Sequence[str], small: dict, result: dict,
              buckets: int = BUCKETS) -> None:
    """Fetch the key tuples of each group's remaining range and pick the cut.

    A group whose range is a single lead value shared by more rows than
    ``buckets`` is resolved on the next key instead, so no more than
    ``buckets`` tuples per group are ever fetched.
    """
    lead = F.col(keys[0])
    crowded = {g: s for g, s in small.items()
               if s["lo"] == s["hi"] and s["count"] > buckets and len(keys) > 1}
    for g, s in crowded.items():
        rest = df.where(_group_is(group, g) & (lead == s["lo"]))
        found = lexicographic_cuts(rest, group, keys[1:], {g: s["need"]}, buckets)[g]
        cut, below = found
        result[g] = ((s["lo"],) + tuple(cut), s["k"] - s["need"] + below)
    small = {g: s for g, s in small.items() if g not in crowded}
    if not small:
        return
    cond = None
    for g, s in small.items():
        c = _group_is(group, g) & lead.between(s["lo"], s["hi"])
        cond = c if cond is None else cond | c
    if all(s["lo"] == s["hi"] for s in small.values()) and len(keys) == 1:
        for g, s in small.items():
            result[g] = ((s["lo"],), s["k"] - s["need"])
        return
    rows = df.where(cond).select(F.col(group).alias("g"), *keys).collect()
    tuples: dict = {}
    for r in rows:
        tuples.setdefault(r["g"], []).append(tuple(r[k] for k in keys))
    for g, s in small.items():
        ordered = sorted(tuples[g])
        cut = ordered[s["need"] - 1]
        result[g] = (cut, s["k"] - s["need"] + sum(1 for t in ordered if t < cut))


def kth_smallest(df: DataFrame, key: str, k: int, buckets: int = BUCKETS) -> tuple[int, int] | None:
    """``(v, below)`` with ``count(key < v) == below < k <= count(key <= v)``; None if fewer rows.

    For a key with repeats, ``below`` tells how many copies of ``v`` complete
    the k rows.
    """
    one = df.select(F.lit(0).alias(_ALL), F.col(key))
    found = lexicographic_cuts(one, _ALL, [key], {0: k}, buckets)[0]
    if found is None:
        return None
    cut, below = found
    return cut[0], below


def at_or_below(keys: Sequence[Column], cut: Sequence) -> Column:
    """Predicate: the row's key tuple is lexicographically at or below ``cut``."""
    cond = keys[-1] <= cut[-1]
    for key, value in zip(reversed(keys[:-1]), reversed(cut[:-1])):
        cond = (key <= value) & ((key < value) | cond)  # most rows are past the cut and compared once
    return cond
