"""SimHash near-duplicate detection by covering the fingerprint space with anchor points."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from precinct.llm.texts import blocks, id_and_text, known_rows, read_documents, utf8, without, word_bounds
from precinct.operators.components import connected_components
from precinct.session import materialize

SHINGLE_SEED = 42
CODE_BITS = 63
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _majority(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes, as a signed long."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            starts, ends, first = word_bounds(data, offsets)
            lowered = data.tobytes().lower().translate(_SPACES)
            gaps = np.zeros(len(starts), np.int64)
            gaps[1:] = np.cumsum(starts[1:] - ends[:-1] != 1)
            bits = []
            for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
                if lo == hi:
                    bits.append(0)
                    continue
                size = min(shingle_words, hi - lo)
                heads, tails = starts[lo:hi - size + 1].tolist(), ends[lo + size - 1:hi].tolist()
                if gaps[lo] == gaps[hi - 1]:  # words lie one space apart, so a shingle is a slice
                    hashes = [xxh64_intdigest(lowered[a:b], SHINGLE_SEED) for a, b in zip(heads, tails)]
                else:
                    hashes = [xxh64_intdigest(b" ".join(lowered[a:b].split()), SHINGLE_SEED)
                              for a, b in zip(heads, tails)]
                bits.append(_majority(np.array(hashes, np.uint64)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``bits`` of every whole text (a signed long)."""
    return id_and_text(docs, id_col, text_col).mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long")


def _to_anchors(distinct: DataFrame) -> DataFrame:
    """Each fingerprint with all codewords of the Hamming code that lie within two bits of its low 63 bits.

    Position i (from 1) of the code is bit i - 1. The syndrome is the exclusive or of the set
    positions, 0 for a codeword. Flipping positions whose exclusive or is the syndrome gives a
    codeword; position 0 stands for no flip.
    """
    low = F.col("bits").bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    syndrome = F.lit(0)
    for k in range(6):
        mask = sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1)
        syndrome = syndrome + F.bit_count(low.bitwiseAND(F.lit(mask))) % 2 * (1 << k)

    def flip(position: F.Column) -> F.Column:
        return F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(
            F.lit(0).cast("long"))

    one, two = F.col("one"), F.col("two")
    return (distinct.select("bits", syndrome.alias("syndrome"),
                            F.explode(F.sequence(F.lit(0), F.lit(CODE_BITS))).alias("one"))
            .withColumn("two", one.bitwiseXOR(F.col("syndrome")))
            .where((two < one) | ((one == 0) & (two == 0)))
            .select(low.bitwiseXOR(flip(one)).bitwiseXOR(flip(two)).alias("anchor"), "bits"))


def _compare(max_bits: int):
    """Links among the fingerprints of each anchor; rows come sorted by anchor."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in _with_end(batches):
            rows = held if batch is None else np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            if not rows.shape[1]:
                continue
            cut = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1]))
            (anchors, bits), held = rows[:, :cut], rows[:, cut:]
            live, step = np.arange(len(anchors)), 1
            found = []
            while len(live := live[live + step < len(anchors)]) and len(
                    live := live[anchors[live + step] == anchors[live]]):
                near = live[np.bitwise_count((bits[live] ^ bits[live + step]).view(np.uint64)) <= max_bits]
                found.append(np.stack([bits[near], bits[near + step]]))
                step += 1
            if found:
                links = np.unique(np.hstack(found), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])
    return run


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (``a``, ``b``) of distinct fingerprints in column ``bits`` that differ in 1 to ``max_bits`` bits.

    The anchors are the codewords of the perfect Hamming code on 63 of the 64 bits: every point
    lies within one bit of an anchor. Two fingerprints that differ in two bits or fewer have a
    midpoint within one bit of both, so the anchor that covers the midpoint is within two bits of
    both. Each fingerprint is therefore copied to its 32 anchors within covering radius plus half
    the threshold, and compared with the others there on all 64 bits. An anchor has at most
    4,034 distinct fingerprints around it, whatever the table's size.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the anchors cover differences of at most 2 bits")
    return (_to_anchors(distinct).repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest id that can be reached over links of at most ``max_bits``
    differing bits, the document itself included. Equal fingerprints are joined before the search,
    so a group of copies costs as much as one document.

    Texts with fewer words than a shingle hash their whole word sequence. Null texts and texts
    without words have fingerprint 0 and are linked like any others. Repeated rows stay repeated.
    An empty table gives an empty result. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(distinct, max_bits))
    joined = distinct.join(groups, distinct.bits == groups.node, "left")
    lowest = (joined.where("component is not null").groupBy("component").agg(F.min("first_id").alias("lowest_id")))
    named = (joined.join(lowest, "component", "left")
             .select("bits", F.coalesce("lowest_id", "first_id").alias("component_id")))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns; rows without an id stay."""
    dropped = (near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
               .where("doc_id <> component_id").select("doc_id").distinct())
    return without(known_rows(docs, id_col, text_col).select("row", "doc_id"), dropped, ["doc_id"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_documents(spark, tables))
