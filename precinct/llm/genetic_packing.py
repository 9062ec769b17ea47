"""Packing documents into few training sequences with a grouping genetic algorithm on islands."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.texts import blocks, id_and_text, read_documents
from precinct.llm.word_tokens import word_encoder
from precinct.session import materialize

BLOCK_PIECES = 8192

Bins = list[list[int]]


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path), np.array([end_id], "<u4").tobytes()
        for block in blocks(batches):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token run, closed by ``end_id`` and cut where it is longer than ``capacity``."""
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _pieces(tokenizer_path, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(items: Iterable[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Add items to bins in the given order, each to the fullest bin with room, else to a new one."""
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set while some bin has room r
    for number, members in enumerate(bins):
        room = capacity - sum(lengths[k] for k in members)
        by_room.setdefault(room, []).append(number)
        open_rooms |= 1 << room
    for item in items:
        fitting = open_rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        by_room.setdefault(room - lengths[item], []).append(number)
        open_rooms |= 1 << (room - lengths[item])
    return bins


def _fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones."""
    return -len(bins), sum(sum(lengths[k] for k in members) ** 2 for members in bins)


def cross(one: Bins, two: Bins, lengths: list[int], capacity: int, random: np.random.Generator) -> Bins:
    """Inject well-filled bins of ``two`` into ``one``.

    Bins of ``one`` that share a document with them go; their other documents are put back best-fit,
    longest first.
    """
    fills = np.array([sum(lengths[k] for k in members) for members in two])
    chosen = np.flatnonzero((fills >= np.quantile(fills, 0.3)) & (random.random(len(two)) < 0.5))
    injected = [list(two[k]) for k in chosen]
    taken = {k for members in injected for k in members}
    kept, displaced = [], []
    for members in one:
        if taken.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [k for k in members if k not in taken]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    return best_fit(displaced, lengths, capacity, kept + injected)


def evolve(lengths: list[int], capacity: int, seed: int, guests: list[Bins], population: int = 4,
           generations: int = 12) -> Bins:
    """The best packing that one island finds, starting from its guests and from noisy orders."""
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    sizes = np.array(lengths)
    people = list(guests)
    while len(people) < population:
        noise = 0.0 if not people else 0.1
        order = np.argsort(-sizes * (1 + noise * random.random(len(sizes))), kind="stable").tolist()
        people.append(best_fit(order, lengths, capacity, []))
    people.sort(key=lambda b: _fitness(b, lengths), reverse=True)
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        one, two = random.choice(population, 2, replace=False)
        people[-1] = cross(people[one], people[two], lengths, capacity, random)
        people.sort(key=lambda b: _fitness(b, lengths), reverse=True)
    return people[0]


_ISLAND = "block int, island int, rows array<long>, lengths array<int>, bin_of array<int>, n_bins int, fill double"


def _as_bins(bin_of: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(bin_of) + 1)]
    for item, number in enumerate(bin_of):
        bins[number].append(item)
    return bins


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state in batch.to_pylist():
                lengths = state["lengths"]
                guests = [_as_bins(b) for b in (state["bin_of"], state["guest"]) if b]
                bins = evolve(lengths, capacity, hash((state["block"], state["island"], epoch)) % 2**32, guests)
                bin_of = np.zeros(len(lengths), np.int32)
                for number, members in enumerate(bins):
                    bin_of[members] = number
                count, fill = _fitness(bins, lengths)
                yield pa.RecordBatch.from_pylist(
                    [{**{k: state[k] for k in ("block", "island", "rows", "lengths")}, "bin_of": bin_of.tolist(),
                      "n_bins": -count, "fill": fill / capacity**2}],
                    pa.schema([("block", pa.int32()), ("island", pa.int32()), ("rows", pa.list_(pa.int64())),
                               ("lengths", pa.list_(pa.int32())), ("bin_of", pa.list_(pa.int32())),
                               ("n_bins", pa.int32()), ("fill", pa.float64())]))
    return run


def pack_pieces(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2) -> DataFrame:
    """``pieces`` (with a column ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces are dealt at random into blocks of about ``BLOCK_PIECES``, each a packing problem of its
    own. Several islands evolve packings of every block; after each epoch an island also gets the
    elite of its neighbour. The best island's packing counts. Only lengths travel, never texts.
    """
    numbered = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    count = numbered.count()
    n_blocks = -(-count // BLOCK_PIECES) or 1
    blocks_of = (numbered.select("row", F.col("length").cast("int").alias("length"),
                                 F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int").alias("block"))
                 .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("p"))
                 .select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         F.col("p.row").alias("rows"), F.col("p.length").alias("lengths")))
    state = blocks_of.withColumn("bin_of", F.lit(None).cast("array<int>")).withColumn("guest", F.col("bin_of"))
    for epoch in range(epochs):
        if epoch:
            elite = state.select("block", ((F.col("island") + 1) % islands).alias("island"),
                                 F.col("bin_of").alias("guest"))
            state = state.join(elite, ["block", "island"])
        state = materialize(state.select("block", "island", "rows", "lengths", "bin_of", "guest")
                            .repartition(n_blocks * islands, "block", "island")
                            .mapInArrow(_epoch(capacity, epoch), _ISLAND))
    best = state.groupBy("block").agg(
        F.min_by("island", F.struct("n_bins", -F.col("fill"), "island")).alias("island"))
    placed = (state.join(best, ["block", "island"], "left_semi")
              .mapInArrow(_offsets, "row long, sequence_id long, offset long"))
    return numbered.join(placed, "row").drop("row")


def _offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every piece in its sequence, in the order of the pieces."""
    for batch in batches:
        for state in batch.to_pylist():
            bin_of, lengths = np.array(state["bin_of"]), np.array(state["lengths"], np.int64)
            order = np.argsort(bin_of, kind="stable")
            ends = np.cumsum(lengths[order])
            heads = np.concatenate([[True], bin_of[order][1:] != bin_of[order][:-1]])
            offset = ends - lengths[order]
            offset -= np.maximum.accumulate(np.where(heads, offset, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(state["rows"])[order]), pa.array((state["block"] << 32) + bin_of[order].astype(np.int64)),
                 pa.array(offset)], ["row", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """All documents in sequences of at most ``capacity`` tokens, one row per piece of a document.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null and empty texts are one closing token. Repeated rows are packed each on their
    own, an empty table gives no rows, and other columns are ignored.
    """
    return pack_pieces(document_pieces(docs, tokenizer_path, capacity, id_col=id_col, text_col=text_col), capacity)


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """The packing of the documents table."""
    return pack_documents(read_documents(spark, tables), tokenizer_path or default_tokenizer())
