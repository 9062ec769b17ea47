"""Text handling shared by the corpus operators: bounded Arrow blocks and vectorised word codes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators.lookup import broadcast_if_small

BLOCK_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 500_000
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

_random = np.random.default_rng(20240501)
_BYTE_CODES = _random.integers(1, 2**63, 256, np.uint64)
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of a tables folder."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def known_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row as one struct ``row``, with its ``doc_id`` and ``text`` as in ``id_and_text``.

    Whatever the columns of ``docs`` are called, they cannot clash with those of a join; ``row.*`` gives them back.
    """
    return docs.select(F.struct("*").alias("row"), docs[f"`{id_col}`"].cast("long").alias("doc_id"),
                       F.coalesce(docs[f"`{text_col}`"], F.lit("")).alias("text"))


def without(rows: DataFrame, dropped: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose ``keys`` are not among ``dropped``. Texts only move if there is too much to drop to broadcast it."""
    return rows.join(broadcast_if_small(dropped, MAX_BROADCAST_ROWS)[0], keys, "left_anti")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id, as a long named ``doc_id``, and the text, empty where it was null."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and the offset at which each begins (and the end)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row blocks of at most ``limit`` text bytes; a longer text is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of the first word of each text (and the end)."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each word's bytes, the same in every process."""
    codes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        sizes = ends[at:end] - starts[at:end]
        heads = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(heads, sizes)
        steps = np.full(sizes.max(), _BYTE_STEP)
        steps[0] = 1
        values = _BYTE_CODES[data[place + np.repeat(starts[at:end], sizes)]] * np.cumprod(steps)[place]
        codes[at:end] = np.add.reduceat(values, heads)
        at = end
    return codes ^ (codes >> np.uint64(29))


def window_codes(codes: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit code of the ``words`` words from each position that has so many after it."""
    out = np.zeros(max(0, len(codes) - words + 1), np.uint64)
    for k in range(words):
        out = out * _WORD_STEP + codes[k:k + len(out)]
    return out ^ (out >> np.uint64(31))
