"""The trie of conversation openings, with subtree totals passed up by time-forward processing.

Each distinct sequence of first turns is a node. Nodes are sorted by reverse level order, deepest
first. A node that has been visited sends its totals to its parent through a priority queue, ordered
like the nodes, so they are on top when the parent's turn comes. No node is looked up.

The trie is cut where subtrees become small. Its top is the root and the nodes that over one in
``SHARDS`` conversations pass, fewer than ``SHARDS`` at each depth. Below hang the shards, complete
subtrees. Shards are processed side by side, then their roots' sums go up through the top.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from hashlib import sha256
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.operators.lookup import broadcast_if_small
from precinct.session import materialize

SHARDS = 1024
MAX_BROADCAST_NODES = 500_000
QUEUE_MESSAGES = 500_000
ENDS_PER_ROW = 10_000
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_MIX = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_PATHS = "conv_id long, depth int, hi long, lo long, up_hi long, up_lo long, n_bytes long, ends boolean"
_TOTALS = ("hi long, lo long, up_hi long, up_lo long, depth int, conv_id long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_bytes long")


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node of every turn; rows come sorted by conversation and turn.

    A node is named by the exclusive or of 128-bit codes, each made of a turn's digest and its place.
    The last row of a batch waits for the next batch, which shows whether its conversation ends there.
    """
    names = [part.split()[0] for part in _PATHS.split(", ")]
    conv, depth, path, waiting = None, 0, np.zeros(2, np.uint64), None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        convs = batch.column("conv_id").to_numpy()
        digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), "<u8").reshape(n, 2)
        at = np.arange(n)
        start = np.maximum.accumulate(np.where(np.append(convs[0] != conv, convs[1:] != convs[:-1]), at, -1))
        depths = np.where(start < 0, depth + at + 1, at - start + 1)
        codes = digests ^ (depths.astype(np.uint64)[:, None] * _PLACE)
        for factor in _MIX:
            codes = (codes ^ (codes >> np.uint64(33))) * factor
        codes ^= codes >> np.uint64(29)
        sums = np.vstack([np.zeros((1, 2), np.uint64), np.bitwise_xor.accumulate(codes, axis=0)])
        nodes = sums[1:] ^ np.where(start[:, None] < 0, path, sums[np.maximum(start, 0)])
        above = nodes ^ codes
        rows = [convs, depths, *nodes.view(np.int64).T, *above.view(np.int64).T, batch.column("n_bytes").to_numpy()]
        if waiting is not None:
            rows = [np.append(a, b) for a, b in zip(waiting, rows)]
        conv, depth, path = convs[-1], depths[-1], nodes[-1]
        ends = rows[0][1:] != rows[0][:-1]
        waiting = [column[-1:] for column in rows]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c[:-1].astype(np.int32) if k == 1 else c[:-1]) for k, c in enumerate(rows)), pa.array(ends)], names)
    if waiting is not None:
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c.astype(np.int32) if k == 1 else c) for k, c in enumerate(waiting)), pa.array([True])], names)


class MessageQueue:
    """A priority queue of integer tuples that writes sorted runs to disk when it grows past ``limit``."""

    def __init__(self, limit: int = QUEUE_MESSAGES):
        self.limit, self.held, self.runs = limit, [], []

    def push(self, message: tuple[int, ...]) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.limit:
            self._add_run(self._spilled(sorted(self.held)))
            self.held = []

    def _spilled(self, messages: list[tuple[int, ...]]) -> Iterator[tuple[int, ...]]:
        width, file = len(messages[0]), TemporaryFile()
        file.write(np.array(messages, np.int64))
        file.seek(0)

        def read() -> Iterator[tuple[int, ...]]:
            with file:
                while part := file.read(8 * width * 4096):
                    yield from map(tuple, np.frombuffer(part, np.int64).reshape(-1, width).tolist())
        return read()

    def _add_run(self, run: Iterator[tuple[int, ...]]) -> None:
        head = next(run, None)
        if head is not None:
            heapq.heappush(self.runs, (head, id(run), run))

    def take(self, key: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Remove and give all messages that begin with ``key``, which nothing in the queue precedes."""
        while self.held and self.held[0][:len(key)] == key:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][:len(key)] == key:
            head, _, run = heapq.heappop(self.runs)
            yield head
            self._add_run(run)


def _pass_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of every node; rows come sorted by depth, deepest first, then by node.

    ``sent_...`` columns hold what arrives from outside. A node's row is given when its parent is
    visited and known; the roots' rows have no parent.
    """
    names = [part.split()[0] for part in _TOTALS.split(", ")]
    types = [pa.int32() if name == "depth" else pa.int64() for name in names]
    queue, out = MessageQueue(), []

    def full() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
        out.clear()
        return batch

    for batch in batches:
        for (hi, lo, up_hi, up_lo, depth, conv_id, n_convs, n_bytes, is_root, children, leaves, saved
             ) in zip(*(column.to_pylist() for column in batch.columns)):
            for _, _, _, child_hi, child_lo, child_conv, *totals in queue.take((-depth, hi, lo)):
                children, leaves, saved = children + 1, leaves + totals[2], saved + totals[3]
                out.append((child_hi, child_lo, hi, lo, depth + 1, child_conv, conv_id, *totals))
                if len(out) == 8192:
                    yield full()
            totals = n_convs, children, leaves or 1, saved + (n_convs - 1) * n_bytes
            if is_root:
                out.append((hi, lo, up_hi, up_lo, depth, conv_id, None, *totals))
            else:
                queue.push((1 - depth, up_hi, up_lo, hi, lo, conv_id, *totals))
    if out:
        yield full()


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    order = [F.col("depth").desc(), "hi", "lo"]
    return nodes.sortWithinPartitions(*order).select(
        "hi", "lo", "up_hi", "up_lo", "depth", "conv_id", "n_convs", "n_bytes", "is_root", "sent_children", "sent_leaves",
        "sent_bytes").mapInArrow(_pass_up, _TOTALS)


def _by_node(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int | str]]:
    for batch in batches:
        hi, lo, value = (column.to_pylist() for column in batch.columns[:2] + batch.columns[-1:])
        yield from zip(zip(hi, lo), value)


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted ids of each node in comma-joined parts of at most ``ENDS_PER_ROW``."""
    out, node, ids = [], None, []
    for key, conv_id in _by_node(batches):
        if key != node or len(ids) == ENDS_PER_ROW:
            if ids:
                out.append((*node, ids[0], ",".join(map(str, ids))))
            if len(out) == 4096 or len(ids) == ENDS_PER_ROW:
                yield _part(out)
                out = []
            node, ids = key, []
        ids.append(conv_id)
    if ids:
        yield _part([*out, (*node, ids[0], ",".join(map(str, ids)))])


def _part(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["hi", "lo", "first_id", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's parts in order."""
    out, node, digest = [], None, None
    for key, part in _by_node(batches):
        if key == node:
            digest.update(b"," + part.encode())
            continue
        if node is not None:
            out.append((*node, digest.hexdigest()))
        node, digest = key, sha256(part.encode())
        if len(out) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["hi", "lo", "ends_sha256"])
            out = []
    if node is not None:
        out.append((*node, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["hi", "lo", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node.

    Ids are sorted and joined in many tasks, so a node where a third of all conversations end sends
    one row for every ``ENDS_PER_ROW`` of them to the task that digests them in order.
    """
    key = ["hi", "lo"]
    parts = (ends.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
             .mapInArrow(_joined_ids, "hi long, lo long, first_id long, ids string"))
    return (parts.repartition(*key).sortWithinPartitions(*key, "first_id")
            .mapInArrow(_digests, "hi long, lo long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shards: int = SHARDS) -> DataFrame:
    """One row per node of the trie over rows (conv_id, turn, role, text).

    A node is a distinct sequence of the first ``depth`` turns (role and text); the root has depth 0.
    It is named by its smallest member: turns 1 to ``depth`` of conversation ``conv_id`` are its
    sequence. Returns ``conv_id``, ``depth``, ``parent_conv_id`` (the parent's name, null for the
    root), ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes
    below, or itself), ``saved_bytes`` (text bytes saved below and here if each node's last text is
    stored once) and ``ends_sha256`` (digest of the comma-joined ids that end here, ascending).

    ``members`` (conv_id) adds conversations without turns; by default all are in ``turns``. Turns go
    by number, nulls first, equal ones by content. Null roles and texts count as empty, rows without
    a conversation are left out, and other columns are ignored. No conversations give no rows.
    Only digests of the turns are shuffled. One task reads a conversation in order, in constant memory.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"),
                        F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
                        F.octet_length(text).cast("long").alias("n_bytes")).where("conv_id is not null")
    paths = materialize(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
                        .select("conv_id", "digest", "n_bytes").mapInArrow(_paths, _PATHS))
    ends = paths.where("ends").select("hi", "lo", "conv_id")
    if members is not None:
        everyone = members.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = everyone.join(ends, "conv_id", "left_anti")
        ends = materialize(ends.union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id")))
    total, first = ends.agg(F.count("*"), F.min("conv_id")).first()
    spark = turns.sparkSession
    constant = [F.min(c).alias(c) for c in ("up_hi", "up_lo", "depth", "n_bytes")]
    nodes = paths.groupBy("hi", "lo").agg(*constant, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = spark.createDataFrame([(0, 0, 0, 0, 0, 0, first, total)] if total else [], nodes.schema)
    nodes = materialize(nodes.union(root))

    heavy = (F.col("depth") == 0) | (F.col("n_convs") * shards > total)
    top, _ = broadcast_if_small(nodes.where(heavy), MAX_BROADCAST_NODES)
    names = top.select("hi", "lo", F.col("conv_id").alias("top_conv_id"))
    over = names.select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), "top_conv_id")
    shard_of = (paths.join(over, ["up_hi", "up_lo"], "left_semi").join(names, ["hi", "lo"], "left_anti")
                .select("conv_id", F.col("hi").alias("shard_hi"), F.col("lo").alias("shard_lo")))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("sent_children", "sent_leaves", "sent_bytes")]
    below = (nodes.where(~heavy).join(shard_of, "conv_id")
             .withColumn("is_root", (F.col("hi") == F.col("shard_hi")) & (F.col("lo") == F.col("shard_lo")))
             .select("*", *nothing).repartition("shard_hi", "shard_lo"))
    shard_totals = materialize(_subtree_totals(below))

    roots = shard_totals.where("parent_conv_id is null")
    sent = roots.groupBy(F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo")).agg(
        F.count("*").alias("sent_children"), F.sum("n_leaves").alias("sent_leaves"), F.sum("saved_bytes").alias("sent_bytes"))
    above = (top.join(sent, ["hi", "lo"], "left").fillna(0, ["sent_children", "sent_leaves", "sent_bytes"])
             .withColumn("is_root", F.col("depth") == 0).repartition(1))
    named_roots = roots.join(over, ["up_hi", "up_lo"]).withColumn("parent_conv_id", F.col("top_conv_id")).select(shard_totals.columns)
    everything = shard_totals.where("parent_conv_id is not null").union(named_roots).union(_subtree_totals(above))
    return everything.join(_end_digests(ends), ["hi", "lo"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
