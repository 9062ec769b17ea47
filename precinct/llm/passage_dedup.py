"""Repeated passages across documents, found with a sparse suffix array over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.llm.texts import (MAX_BROADCAST_ROWS, blocks, id_and_text, known_rows, read_documents, utf8, window_codes,
                                word_bounds, word_codes)
from precinct.operators.lookup import broadcast_if_small
from precinct.session import materialize

MINIMISER_WORDS = 4
_PLACE_BITS = np.uint64(30)
NEIGHBOURS = 8
MAX_BROADCAST_CODES = 2_000_000
SUFFIX_BLOCK_BYTES = 1 << 20  # a block's suffixes take many times its size
SALTS = 32
_SUFFIX = "code long, doc_id long, pos int, open long, around binary"
_FOUND = f"{_SUFFIX}, source_id long, start int, end int"
_NAMES = ["code", "doc_id", "pos", "open", "around", "source_id", "start", "end"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:len(values) - step], values[step:])
        reach += step
    return values


def _kept_positions(codes: np.ndarray, bounds: np.ndarray, window: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes, and which runs of ``min_words`` words belong to each.

    A run belongs to the first of the smallest word-group codes in its first ``window`` positions,
    which its own words decide. Bit k of a suffix's mask stands for the run that begins k words before it.
    """
    sizes = np.diff(bounds)
    room = np.repeat(bounds[1:], sizes) - np.arange(len(codes))
    begins = np.flatnonzero(room >= min_words)
    marks = window_codes(codes, MINIMISER_WORDS)
    place = np.arange(len(marks), dtype=np.uint64)  # in the low bits, it breaks ties and names the position
    marks = marks >> _PLACE_BITS << _PLACE_BITS | place
    owner = (_smallest(marks, window)[begins] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    at, first, count = np.unique(owner, return_index=True, return_counts=True)
    one = np.int64(1)
    farthest = at - begins[first]
    return at, (one << (farthest + 1)) - (one << (farthest - count + 1))


def _suffixes(min_words: int, window: int, cores_only: bool = False):
    """The kept suffixes with the codes of the words around their cores, or the cores alone."""
    core = min_words - window + 1
    side = window - 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, SUFFIX_BLOCK_BYTES):
            data, offsets = utf8(block.column("text"))
            starts, ends, bounds = word_bounds(data, offsets)
            if len(starts) < min_words:
                continue
            codes = word_codes(data, starts, ends)
            at, runs = _kept_positions(codes, bounds, window, min_words)
            if not len(at):
                continue
            row = np.searchsorted(bounds, at, "right") - 1
            if cores_only:
                ids = block.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window_codes(codes, core)[at].view(np.int64)), pa.array(ids[row])], _NAMES[:2])
                continue
            reach = np.concatenate([-1 - np.arange(side), core + np.arange(side)])
            places = at[:, None] + reach
            outside = (places < bounds[row][:, None]) | (places >= bounds[row + 1][:, None])
            around = codes[np.clip(places, 0, len(codes) - 1)]
            around = np.hstack([around.view(np.uint8), np.packbits(outside, axis=1)])
            width = around.shape[1]
            binary = pa.Array.from_buffers(pa.binary(), len(at), [
                None, pa.py_buffer(np.arange(0, width * len(at) + 1, width, dtype=np.int32)),
                pa.py_buffer(np.ascontiguousarray(around))])
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_codes(codes, core)[at].view(np.int64)), pa.array(ids[row]),
                 pa.array((at - bounds[row]).astype(np.int32)), pa.array(runs), binary], _NAMES[:5])
    return run


def _equal_run(mine: np.ndarray, other: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """How many leading columns are equal and lie inside both documents."""
    differs = np.hstack([(mine != other) | outside, np.ones((len(mine), 1), bool)])
    return differs.argmax(1)


def _surroundings(column: pa.ChunkedArray | pa.Array, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Word codes on the left and right of each suffix's core, nearest first, and which lie outside its document."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    codes = np.ascontiguousarray(raw[:, :16 * side]).view("<u8")
    return codes, np.unpackbits(raw[:, 16 * side:], axis=1)[:, :2 * side].astype(bool)


def _mask(left: np.ndarray, right: np.ndarray, side: int) -> np.ndarray:
    """Bit k is set if the run that begins k words before the core lies within ``left`` and ``right`` words of it."""
    one = np.int64(1)
    return ((one << (left + 1)) - 1) & ~((one << (side - right)) - 1)


def _compare_neighbours(min_words: int, window: int):
    """Compare each suffix with its nearest neighbours and the first of its equals; rows come sorted.

    A suffix of a later document is a repeat when the shared words before, in and after the core
    number at least ``min_words``. A run of ``min_words`` words is settled once an earlier document is
    known to have it. Suffixes that have more equals than they were compared with, or equals in
    another task, are passed on with their open runs. Settled runs show later documents nothing new.
    """
    core = min_words - window + 1
    side = window - 1

    def passed_on(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for batch in table.filter(pc.not_equal(table["open"], 0)).combine_chunks().to_batches():
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, none, none.cast(pa.int32()), none.cast(pa.int32())], _NAMES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first_code = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            skip = 0 if held is None else held.num_rows
            table = pa.Table.from_batches([batch])
            table = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
            code, doc, pos = (table.column(k).to_numpy() for k in range(3))
            first_code = code[0] if held is None else first_code
            n = len(code)
            left_open = table.column(3).to_numpy().copy()
            around, outside = _surroundings(table.column(4), side)
            fresh = np.concatenate([[True], code[1:] != code[:-1]])
            head = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
            reach, longest, source = np.zeros((2, n), np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            rows = np.arange(skip, n)
            for step in range(NEIGHBOURS + 1):
                rows = rows[(rows - step >= head[rows]) & (left_open[rows] != 0)]
                other = rows - step if step else head[rows]
                apart = outside[rows] | outside[other]
                ends = np.stack([_equal_run(around[rows, :side], around[other, :side], apart[:, :side]),
                                 _equal_run(around[rows, side:], around[other, side:], apart[:, side:])])
                total = np.where(doc[other] != doc[rows], ends.sum(0) + core, 0)
                shared = total >= min_words
                reach[:, rows[shared]] = np.maximum(reach[:, rows[shared]], ends[:, shared])
                longer = shared & (total > longest[rows])
                longest[rows[longer]], source[rows[longer]] = total[longer], doc[other[longer]]
                left_open[rows[shared]] &= ~_mask(*ends[:, shared], side)
            hit = np.flatnonzero(longest)
            if len(hit):
                nothing = pa.nulls(len(hit), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [nothing, pa.array(doc[hit]), nothing.cast(pa.int32()), nothing, pa.nulls(len(hit), pa.binary()),
                     pa.array(source[hit]), pa.array((pos[hit] - reach[0, hit]).astype(np.int32)),
                     pa.array((pos[hit] + core + reach[1, hit]).astype(np.int32))], _NAMES)
            many = np.bincount(np.cumsum(fresh))[np.cumsum(fresh)] > NEIGHBOURS + 1
            table = table.set_column(3, "open", pa.array(left_open))
            yield from passed_on(table.filter(pa.array(many | (code == first_code))))
            last = np.unique([head[-1], *range(max(head[-1], n - NEIGHBOURS), n)])
            held = table.take(pa.array(last))
        if held is not None:
            yield from passed_on(held)
    return run


def _runs(min_words: int, window: int):
    """A 64-bit code of every open run of ``min_words`` words around a suffix's core."""
    side = window - 1

    def prefixes(codes: np.ndarray) -> np.ndarray:
        out = np.zeros((len(codes), side + 1), np.uint64)
        for k in range(side):
            out[:, k + 1] = (out[:, k] + codes[:, k] + np.uint64(1)) * _STEP
        return out ^ (out >> np.uint64(31))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code, doc, pos = (batch.column(k).to_numpy() for k in range(3))
            around, _ = _surroundings(batch.column(4), side)
            is_open = (batch.column(3).to_numpy()[:, None] >> np.arange(side + 1) & 1).astype(bool)
            runs = ((code.view(np.uint64)[:, None] + prefixes(around[:, :side])) * _STEP
                    + prefixes(around[:, side:])[:, ::-1])
            row, left = np.nonzero(is_open)
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[is_open].view(np.int64)), pa.array(doc[row]), pa.array((pos[row] - left).astype(np.int32))],
                ["run", "doc_id", "start"])
    return run


def repeated_passages(docs: DataFrame, min_words: int = 50, window: int = 25, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (smaller id) also has.

    Returns ``doc_id``, ``source_id`` (an earlier document with the passage), ``start`` (number of
    its first word, from 0) and ``n_words``; overlapping passages of a document are one row.

    Only suffixes at minimiser positions are kept: those with the smallest code of four words among
    the first ``window`` positions of some run of ``min_words`` words. A run that two documents share
    keeps the same suffix in both. Suffixes are sorted by a 64-bit code of their first words, then by document, and
    compared with the first and the nearest ``NEIGHBOURS`` of their equals; matches are extended
    left and right word by word. Sorting by range splits a passage that a third of all documents
    share over many tasks.

    Where a suffix has more equals than that, or some in another task, its runs of ``min_words``
    words without a match are looked up among those of all its equals, so no match is lost in a
    large group. ``window`` is at most 62, and leaves a core of at least ``MINIMISER_WORDS``. Words are
    compared by 64-bit codes. Suffixes whose core no other document has are left out before the sort.

    Repeats inside one document do not count, nor do those between rows of equal id. Rows without an
    id and null, empty and short texts have no passages. Other columns are ignored.
    """
    if not 1 < window <= min(62, min_words - MINIMISER_WORDS + 1):
        raise ValueError(f"no window of {window} words fits passages of {min_words}")
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    shared = (texts.mapInArrow(_suffixes(min_words, window, cores_only=True), "code long, doc_id long").groupBy("code")
              .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id"))
    shared, small = broadcast_if_small(shared.select("code"), MAX_BROADCAST_CODES)
    suffixes = texts.mapInArrow(_suffixes(min_words, window), _SUFFIX)
    if small:
        suffixes = suffixes.join(shared, "code", "left_semi")
    order = ["code", "doc_id", "pos"]
    found = materialize(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(_compare_neighbours(min_words, window), _FOUND))
    runs = (found.where("code is not null").select("code", "doc_id", "pos", "open", "around")
            .mapInArrow(_runs(min_words, window), "run long, doc_id long, start int"))
    firsts = (runs.groupBy("run").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
              .where("source_id < last_id"))
    # A passage that very many documents share is one run with very many rows: they stay where they
    # are when the firsts are few, and are spread over tasks otherwise.
    firsts, small = broadcast_if_small(firsts, MAX_BROADCAST_CODES)
    if not small:
        runs = runs.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)))
        firsts = firsts.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    looked_up = (runs.join(firsts, ["run"] if small else ["run", "salt"]).where("source_id < doc_id")
                 .select("doc_id", "source_id", "start", (F.col("start") + min_words).alias("end")))
    hits = found.where("code is null").select("doc_id", "source_id", "start", "end").union(looked_up)
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (hits.groupBy("doc_id", "start", "end").agg(F.min("source_id").alias("source_id"))
            .withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(by_start))
            .groupBy("doc_id", "passage")
            .agg(F.min("source_id").alias("source_id"), F.min("start").alias("start"),
                 (F.max("end") - F.min("start")).alias("n_words"))
            .select("doc_id", "source_id", "start", "n_words"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words of its spans; null where it has none."""
    out = []
    for text, cuts in zip(texts, spans):
        if not cuts.is_valid:
            out.append(None)
            continue
        data = np.frombuffer(text.as_py().encode(), np.uint8)
        starts, _, _ = word_bounds(data, np.array([0, len(data)]))
        edges, keep, at = np.append(starts, len(data)), [], 0
        for span in sorted(cuts.as_py(), key=lambda s: s["start"]):
            start, end = (min(k, len(starts)) for k in (span["start"], span["start"] + span["n_words"]))
            keep.append(data[at:edges[start]])
            at = edges[end]
        out.append(np.concatenate([*keep, data[at:]]).tobytes().decode())
    return pa.array(out, pa.string())


def cut_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents without the passages that an earlier document has, with all their columns.

    A document of which no word is left goes; one that had no word to begin with stays as it is.
    Rows that repeat an id are cut at the same words. Only texts with a passage to cut leave the JVM, and texts are
    shuffled only when the passages are too many to broadcast.
    """
    passages, small = broadcast_if_small(repeated_passages(docs, min_words, id_col=id_col, text_col=text_col), MAX_BROADCAST_ROWS)
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))
    # Nondeterministic, so that the filter below does not run the function a second time.
    cut = F.arrow_udf(_cut, "string").asNondeterministic()
    rows = (known_rows(docs, id_col, text_col).join(F.broadcast(spans) if small else spans, "doc_id", "left")
            .select("row", cut(F.when(F.col("spans").isNotNull(), F.col("text")), "spans").alias("rest"))
            .where(F.col("rest").isNull() | F.col("rest").rlike(r"[^\x20\x09-\x0D]")))
    return rows.select(F.when(F.col("rest").isNull(), F.col("row")).otherwise(
        F.col("row").withField(f"`{text_col}`", F.col("rest"))).alias("row")).select("row.*")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(read_documents(spark, tables))
