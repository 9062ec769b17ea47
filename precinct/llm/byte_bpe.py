"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.piece_splitter import PieceCache, packed, pair_merger, read_ranks, split_pieces
from precinct.llm.texts import blocks, id_and_text, read_documents

BLOCK_BYTES = 1 << 20
DECODED_ROWS = 64


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceCache, np.ndarray]:
    """Packed ids by piece, and the byte length of each token."""
    ranks = read_ranks(path)
    merge = pair_merger(ranks)
    lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return PieceCache(lambda piece: packed(merge(piece.encode())), limit=200_000), lengths


@lru_cache(maxsize=2)
def _tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).astype(np.int32)))


def _encode(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, lengths = _encoder(path)
        for block in blocks(batches, BLOCK_BYTES):
            ids = [np.frombuffer(b"".join(map(cache.__getitem__, pieces)), "<u4")
                   for pieces in split_pieces(block.column("text").to_pylist())]
            offsets = [np.cumsum(lengths[x]) - lengths[x] for x in ids]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), _lists(ids), _lists(offsets)],
                                             ["doc_id", "ids", "offsets"])
    return run


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, token ``ids`` and the byte ``offsets`` of the tokens in the text, for every document.

    ``ranks_path`` is a ``.tiktoken`` or byte-level ``.json`` file that every executor can read.
    Special tokens are ordinary text. Null and empty texts have no tokens. Repeated rows stay
    repeated; other columns are ignored.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _encode(ranks_path), "doc_id long, ids array<int>, offsets array<int>")


def _decode(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(path)
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
            texts = [b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else None
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])
    return run


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The same rows with the bytes that ``ids`` stand for, in column ``decoded`` (null ids: null)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decode(ranks_path), f"{schema}, decoded binary")


def _decode_range(path: str, start: int, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(path)
        for batch in batches:
            parts = []
            for ids, offsets in zip(batch.column("ids"), batch.column("offsets")):
                ids, offsets = ids.values.to_numpy(), offsets.values.to_numpy()
                first, last = max(np.searchsorted(offsets, start, "right") - 1, 0), np.searchsorted(offsets, end)
                skip = start - int(offsets[first]) if len(offsets) else 0
                parts.append(b"".join(map(tokens.__getitem__, ids[first:last].tolist()))[skip:][:end - start])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(parts, pa.binary())], ["doc_id", "part"])
    return run


def decode_range(encoded: DataFrame, ranks_path: str, start: int, end: int) -> DataFrame:
    """``doc_id`` and the bytes ``start`` to ``end`` (exclusive) of every encoded text, in column ``part``.

    The offsets that ``encode_texts`` gives lead to the tokens of that range; no others are decoded. A text that ends
    earlier gives what it has there.
    """
    if not 0 <= start <= end:
        raise ValueError(f"no range from {start} to {end}")
    return encoded.select("doc_id", "ids", "offsets").where("ids is not null").mapInArrow(
        _decode_range(ranks_path, start, end), "doc_id long, part binary")


def document_encodings(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_documents(spark, tables), path).select("doc_id", "ids")
    return decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
