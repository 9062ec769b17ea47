"""A random forest for inputs with few values each, grown level by level over equal rows taken together.

Most incidents of a large table share all inputs with others, so the forest is grown on the distinct rows and their
counts. In a bootstrap sample, n equal rows together occur as often as one Poisson draw of mean n says, just as if each
had been drawn alone. The work is thus bounded by the number of possible inputs, not by that of incidents.

For each level of all trees, every partition counts its rows per node and candidate split, one task per tree adds the
counts up and picks the splits, and only these come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A row goes to the node after ``child`` when low < input <= high, else to ``child``; a leaf is its own child.
NODE = np.dtype([("input", "i4"), ("child", "i4"), ("low", "f8"), ("high", "f8"), ("probability", "f8"), ("open", "?")])


@dataclass
class Splits:
    """All candidate splits: one per value of each input, in the order of the inputs and their values."""

    values: list[np.ndarray]  # the sorted values of each input
    ordered: int  # so many inputs, the first ones, split between values; the others split one value off
    slot: np.ndarray  # the encoded slot that a split asks for; the last number stands for none
    input: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def offered(self, nodes: int, seed: Sequence[int]) -> np.ndarray:
        """Which splits each node may use: those of a random set of slots, the square root of their number."""
        slots = int(self.slot.max())
        keys = np.random.default_rng(seed).random((nodes, slots), dtype=np.float32)
        size = math.ceil(math.sqrt(slots))
        chosen = np.zeros((nodes, slots + 1), dtype=bool)
        np.put_along_axis(chosen, np.argpartition(keys, size - 1, axis=1)[:, :size], True, axis=1)
        return chosen[:, self.slot]


def candidate_splits(ordered: list[list[float]], categories: list[int]) -> Splits:
    """Splits between the values of each ordered input, and of each single category (numbered from 0) from the others."""
    values, slot, low, high = [], [], [], []
    for i, seen in enumerate(ordered):
        v = np.sort(np.array(seen, dtype=float))
        values.append(v)
        slot.append(np.full(len(v), i))
        low.append(np.append((v[1:] + v[:-1]) / 2, np.inf))
        high.append(np.full(len(v), np.inf))
    slots = len(ordered) + sum(categories)
    first = len(ordered)
    for n in categories:
        v = np.arange(n + 1.0)  # the last one: no known category
        values.append(v)
        slot.append(np.append(np.arange(first, first + n), slots))
        low.append(v - 0.5)
        high.append(v + 0.5)
        first += n
    inputs = np.repeat(np.arange(len(values)), [len(v) for v in values])
    return Splits(values, len(ordered), np.concatenate(slot), inputs, np.concatenate(low), np.concatenate(high))


def reached(nodes: np.ndarray, values: np.ndarray, steps: int) -> np.ndarray:
    """The node that each row (a column of ``values``) reaches after so many steps from the root."""
    rows = values.shape[1]
    at, place, flat = np.zeros(rows, dtype=np.int64), np.arange(rows), values.ravel()
    first, child, low, high = nodes["input"] * np.int64(rows), nodes["child"].astype(np.int64), nodes["low"].copy(), nodes["high"].copy()
    for _ in range(steps):
        x = flat.take(first.take(at) + place)
        at = child.take(at) + ((low.take(at) < x) & (x <= high.take(at)))
    return at


def _draws(n: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A Poisson draw of mean ``n`` each. For the many rows that occur once, a uniform number is looked up in the distribution."""
    u = random.random(len(n))
    drawn, term, below = np.zeros(len(n), dtype=np.int64), math.exp(-1), 0.0
    for k in range(1, 18):  # beyond, the chance is under the step of a double
        below += term
        term /= k
        more = u > below
        if not more.any():
            break
        drawn += more
    many = np.flatnonzero(n > 1)
    drawn[many] = random.poisson(n[many])
    return drawn


def _count_level(batches: Iterator[pa.RecordBatch], forest: list[np.ndarray], splits: Splits, level: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Per tree, the drawn rows of this partition by class: in each open node, then on each split offered there."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    *columns, target, n = (table.column(i).to_numpy() for i in range(table.num_columns))
    values = np.stack(columns)
    codes = [np.searchsorted(v, c).astype(np.int32) for v, c in zip(splits.values, columns)]
    for tree, nodes in enumerate(forest):
        still = np.flatnonzero(nodes["open"])
        if not len(still):
            continue
        drawn = _draws(n, np.random.default_rng([seed, tree, TaskContext.get().partitionId()]))
        place = np.full(len(nodes), -1)
        place[still] = np.arange(len(still))
        node = place.take(reached(nodes, values, level))
        cell, times = np.maximum(node, 0) * 2 + target, np.where(node >= 0, drawn, 0.0)
        found = np.concatenate([
            np.bincount(cell * len(v) + code, times, len(still) * 2 * len(v)).reshape(len(still), 2, len(v))
            for v, code in zip(splits.values, codes)], axis=2)
        total = found[:, :, :len(splits.values[0])].sum(axis=2)
        counts = np.concatenate([total, found.transpose(0, 2, 1)[splits.offered(len(still), [seed, tree, level])]])
        yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["tree", "counts"])


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times weight."""
    weight = counts.sum(axis=-1)
    return 2 * counts[..., 0] * counts[..., 1] / np.where(weight > 0, weight, 1)


def best_splits(counts: np.ndarray, offered: np.ndarray, splits: Splits, weights: Sequence[float]) -> np.ndarray:
    """Per node: its best split, the gain, and the weight of both classes on the left and on the right."""
    total = counts[:len(offered), None]
    right = np.zeros((*offered.shape, 2))
    right[offered] = counts[len(offered):]
    for i in range(splits.ordered):
        right[:, splits.input == i] = total - right[:, splits.input == i].cumsum(axis=1)
    left = total - right
    usable = offered & (left.sum(axis=2) > 0) & (right.sum(axis=2) > 0)
    total, left, right = total * weights, left * weights, right * weights
    gain = np.where(usable, _impurity(total) - _impurity(left) - _impurity(right), 0)
    best, each = gain.argmax(axis=1), np.arange(len(gain))
    return np.column_stack([best, gain[each, best], left[each, best], right[each, best]])


def _grown(nodes: np.ndarray, found: np.ndarray, splits: Splits, last: bool) -> np.ndarray:
    """The tree with two children under each open node whose best split gains anything."""
    useful = found[:, 1] > 1e-9 * found[:, 2:].sum(axis=1)
    parents, chosen = np.flatnonzero(nodes["open"])[useful], found[useful, 0].astype(int)
    if len(nodes) == 1 and found[0, 2:].any():  # the root may stay a leaf; all others know their share
        nodes["probability"] = found[0, 3::2].sum() / found[0, 2:].sum()
    nodes["open"] = False
    for c in ("input", "low", "high"):
        nodes[c][parents] = getattr(splits, c)[chosen]
    nodes["child"][parents] = len(nodes) + 2 * np.arange(len(parents))
    classes = found[useful, 2:].reshape(-1, 2)
    return np.concatenate([nodes, _leaves(classes, len(nodes), last)])


def _leaves(classes: np.ndarray, first: int, closed: bool) -> np.ndarray:
    leaves = np.zeros(len(classes), NODE)
    leaves["child"], leaves["low"] = first + np.arange(len(classes)), np.inf
    leaves["probability"] = classes[:, 1] / classes.sum(axis=1)
    leaves["open"] = (classes > 0).all(axis=1) & (not closed)
    return leaves


def grow_forest(rows: DataFrame, splits: Splits, weights: Sequence[float], trees: int, depth: int, seed: int) -> tuple[list[np.ndarray], list[float]]:
    """The trees, and the importance of each slot.

    ``rows`` holds the inputs as doubles in the order of ``splits``, the target (0 or 1) and the count of such rows, and must
    keep its rows and their order in each partition. ``weights`` are those of the two classes.
    """
    spark = rows.sparkSession
    forest = [_leaves(np.ones((1, 2)), 0, False) for _ in range(trees)]
    gains = np.zeros((trees, int(splits.slot.max()) + 1))
    for level in range(depth):
        shared = spark.sparkContext.broadcast(forest)

        def choose(parts: pd.DataFrame) -> pd.DataFrame:
            tree = int(parts["tree"].iloc[0])
            counts = sum(np.frombuffer(c).reshape(-1, 2) for c in parts["counts"])
            offered = splits.offered(int(shared.value[tree]["open"].sum()), [seed, tree, level])
            return pd.DataFrame({"tree": [tree], "found": [best_splits(counts, offered, splits, weights).tobytes()]})

        counted = rows.mapInArrow(lambda batches: _count_level(batches, shared.value, splits, level, seed), "tree int, counts binary")
        chosen = (counted.repartition(min(trees, 4 * spark.sparkContext.defaultParallelism), "tree")
                  .groupBy("tree").applyInPandas(choose, "tree int, found binary").collect())
        shared.destroy()
        for tree, found in chosen:
            found = np.frombuffer(found).reshape(-1, 6)
            np.add.at(gains[tree], splits.slot[found[:, 0].astype(int)], found[:, 1])
            forest[tree] = _grown(forest[tree], found, splits, level + 1 == depth)
        if not any(nodes["open"].any() for nodes in forest):
            break
    per_tree = gains[:, :-1] / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return forest, (per_tree.sum(axis=0) / max(per_tree.sum(), 1e-300)).tolist()


class ForestModel(Model, MLWritable, MLReadable):
    """Adds ``probability``, the mean over the trees of the share of class 1 in the leaf that a row reaches."""

    def __init__(self, inputs: list[str], depth: int, importances: list[float], forest: list[np.ndarray]):
        super().__init__()
        self.inputs, self.depth, self.importances, self.forest = inputs, depth, importances, forest

    def _transform(self, df: DataFrame) -> DataFrame:
        forest, depth = self.forest, self.depth

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            values = np.stack([c.to_numpy(dtype=float) for c in columns])
            return pd.Series(sum(nodes["probability"][reached(nodes, values, depth)] for nodes in forest) / len(forest))

        return df.withColumn("probability", probability(*self.inputs))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        about = {"inputs": m.inputs, "depth": m.depth, "importances": m.importances}
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata=about)
        trees = [(i, nodes.tobytes()) for i, nodes in enumerate(m.forest)]
        self.sparkSession.createDataFrame(trees, "tree int, nodes binary").write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark = SparkSession.active()
        about = DefaultParamsReader.loadMetadata(path, spark)
        trees = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
        return ForestModel(about["inputs"], about["depth"], about["importances"], [np.frombuffer(t.nodes, NODE) for t in trees])
