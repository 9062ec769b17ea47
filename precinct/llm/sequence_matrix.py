"""Token-id matrices for training: documents packed best-fit-decreasing into fixed-length rows."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from precinct.llm.texts import blocks, id_and_text, read_documents
from precinct.llm.word_tokens import word_encoder

WINDOW_TOKENS = 4 << 20

ROWS = ("sequence_id long, n_tokens int, input_ids binary, position_ids binary, doc_ids array<long>, "
        "starts array<long>, cu_seqlens array<int>")
_ARROW = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("input_ids", pa.binary()),
                    ("position_ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                    ("starts", pa.list_(pa.int64())), ("cu_seqlens", pa.list_(pa.int32()))])


class CapacityTree:
    """A segment tree over free space: finds the fullest open row that still has room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free, row) with the least free space of at least ``need``."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.rows[free].pop()


def pack_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers: longest first, each into the fullest row with room, else a new one."""
    tree, rows = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[item])
        free, row = found or (capacity, len(rows))
        if found is None:
            rows.append([])
        rows[row].append(item)
        tree.add(free - lengths[item], row)
    return rows


def _matrix(path: str, length: int, end_id: int, window_tokens: int):
    def row(number: int, pieces: list[tuple[int, int, np.ndarray]]) -> tuple:
        ids, positions = np.full(length, end_id, "<u4"), np.zeros(length, "<u4")
        edges = np.cumsum([0, *(len(p[2]) for p in pieces)])
        ids[:edges[-1]] = np.concatenate([p[2] for p in pieces])
        positions[:edges[-1]] = np.concatenate([np.arange(len(p[2])) for p in pieces])
        return (number, int(edges[-1]), ids.tobytes(), positions.tobytes(), [p[0] for p in pieces],
                [p[1] for p in pieces], edges.tolist())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path), np.array([end_id], "<u4").tobytes()
        number, waiting, tokens = TaskContext.get().partitionId() << 33, [], 0

        def flush(keep_open: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, waiting, tokens
            packs = [[waiting[k] for k in items] for items in pack_decreasing([len(p[2]) for p in waiting], length)]
            open_rows = [p for p in packs if keep_open and sum(len(x[2]) for x in p) < 0.99 * length]
            done = [p for p in packs if not keep_open or sum(len(x[2]) for x in p) >= 0.99 * length]
            if not done:
                open_rows, done = [], packs
            for at in range(0, len(done), 256):
                rows = [row(number + k, p) for k, p in enumerate(done[at:at + 256])]
                number += len(rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)],
                                                 schema=_ARROW)
            waiting = [x for p in open_rows for x in p]
            tokens = sum(len(x[2]) for x in waiting)

        for block in blocks(batches):
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = np.frombuffer(encode(text) + end, "<u4")
                waiting += [(doc_id, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                tokens += len(ids)
                if tokens >= window_tokens:
                    yield from flush(keep_open=True)
        if waiting:
            yield from flush(keep_open=False)
    return run


def packed_matrix(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """One row per training sequence of ``length`` tokens, from all documents.

    ``input_ids`` and ``position_ids`` are rows of little-endian unsigned 32-bit matrices, padded
    with ``end_id`` and 0 after ``n_tokens``. ``cu_seqlens`` has the segments' cumulative lengths,
    from 0; positions restart at each. ``doc_ids`` and ``starts`` say which document each segment
    is from, and the number of its first token there. Every document ends with ``end_id``. A
    longer document is cut into full rows and a rest, so its segments join to all of its ids.

    Each task packs its own documents in windows of about ``window_tokens`` tokens and carries rows
    that are not full into the next window: nothing is shuffled, and memory is bounded. Rows are
    the same when a lost task runs again. Null and empty texts are one ``end_id``. Repeated rows
    stay repeated, an empty table gives no rows, and other columns are ignored.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(_matrix(tokenizer_path, length, end_id, window_tokens), ROWS)


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Write the rows as Parquet files of binary columns, which loaders map straight into arrays."""
    matrix.write.mode("errorifexists").parquet(path)


def document_matrix(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """The packed matrix of the documents table."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_matrix(read_documents(spark, tables), path)
