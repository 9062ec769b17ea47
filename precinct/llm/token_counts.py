"""Token counts from a finite-state transducer whose transitions carry the tokens they emit."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.piece_splitter import PieceCache, pair_merger, read_ranks, split_pieces
from precinct.llm.texts import blocks, id_and_text, read_documents, utf8


def compile_counts(ranks: dict[bytes, int]) -> Callable[[bytes], int]:
    """A function that counts a piece's tokens by the transitions it takes.

    The states are the beginnings of all tokens. Each transition carries the change of the token count
    from one beginning to the next, so the sum along a path is the count of what was read. A piece
    that leaves the states is merged instead.
    """
    merge = pair_merger(ranks)
    transitions: dict[tuple[int, int], tuple[int, int]] = {}
    counts = [0]
    for token in ranks:
        state = 0
        for k, byte in enumerate(token):
            if (state, byte) not in transitions:
                counts.append(len(merge(token[:k + 1])))
                transitions[state, byte] = len(counts) - 1, counts[-1] - counts[state]
            state = transitions[state, byte][0]

    def count(piece: bytes) -> int:
        state = total = 0
        for byte in piece:
            found = transitions.get((state, byte))
            if found is None:
                return len(merge(piece))
            state, total = found[0], total + found[1]
        return total
    return count


@lru_cache(maxsize=2)
def _transducer(path: str) -> tuple[PieceCache, list[str]]:
    """The tokens that each piece emits, and the special strings."""
    count = compile_counts(read_ranks(path))
    with open(path, encoding="utf-8") as file:
        special = [token["content"] for token in json.load(file)["added_tokens"]]
    return PieceCache(lambda piece: count(piece.encode())), special


def _segments(text: str, special: list[str]) -> list[str]:
    parts = [text]
    for token in special:
        parts = [x for part in parts for x in part.split(token)]
    return parts


def _count(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emitted, special = _transducer(path)
        for block in blocks(batches):
            parts = [_segments(text, special) for text in block.column("text").to_pylist()]
            sizes = np.array([len(p) for p in parts])
            counts = [sum(map(emitted.__getitem__, pieces)) for pieces in split_pieces([x for p in parts for x in p])]
            total = np.add.reduceat(np.array(counts, np.int64), np.cumsum(sizes) - sizes) + sizes - 1
            n_bytes = np.diff(utf8(block.column("text"))[1])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n_bytes), pa.array(total)],
                                             ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of every whole text under a byte-level BPE ``.json`` tokenizer.

    One automaton splits a text into pieces, a second one has the emitted tokens on its transitions
    inside a piece; a text's count is the sum along its path. The state maps of chunks
    compose, so a long text is read side by side. A special string inside a text is one token.
    Null and empty texts have none. Repeated rows stay repeated; other columns are ignored.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(_count(tokenizer_path),
                                                    "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str, tokenizer_path: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, tables), path).withColumn("over_limit", F.col("n_tokens") > limit)
