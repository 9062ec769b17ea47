"""BPE encoding and decoding with word ends, merged through a segment tree of pair ranks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from precinct.llm.piece_splitter import PieceCache, packed
from precinct.llm.texts import blocks, id_and_text, read_documents

WORD = re.compile("[^ \t-\r]+")
PLAIN = re.compile("([A-Za-z]+)([.,;:!?]?)")
BLOCK_BYTES = 1 << 20
DECODED_ROWS = 64


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge the leftmost pair of lowest rank until no pair has one; ``merged[rank]`` is the new symbol.

    Leaf k of a segment tree holds rank * n + k for the pair that begins with symbol k, or ``none``;
    every inner node holds the smaller value of its two children. The root thus names the next pair.
    A merge changes three leaves at most, and the nodes above them.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols, rank_of, none = list(symbols), ranks.get, len(merged) * n
    leaves = 1 << (n - 2).bit_length()
    tree = [none] * (2 * leaves)
    for left, pair in enumerate(zip(symbols, symbols[1:])):
        rank = rank_of(pair)
        if rank is not None:
            tree[leaves + left] = rank * n + left
    for node in range(leaves - 1, 0, -1):
        one, two = tree[2 * node], tree[2 * node + 1]
        tree[node] = one if one < two else two
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while tree[1] < none:
        rank, left = divmod(tree[1], n)
        gone = after[left]
        symbols[left], symbols[gone] = merged[rank], -1
        follower, previous = after[gone], before[left]
        after[left] = follower
        changed = [(gone, None)] if gone < n - 1 else []
        if follower < n:
            before[follower] = left
            changed.append((left, rank_of((symbols[left], symbols[follower]))))
        else:
            changed.append((left, None))
        if previous >= 0:
            changed.append((previous, rank_of((symbols[previous], symbols[left]))))
        for place, rank in changed:
            low, node = none if rank is None else rank * n + place, place + leaves
            if tree[node] == low:
                continue
            tree[node] = low
            while node > 1:
                beside = tree[node ^ 1]
                low = beside if beside < low else low
                node >>= 1
                if tree[node] == low:
                    break
                tree[node] = low
    return [s for s in symbols if s >= 0]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a BPE ``.json`` tokenizer that drops white space.

    The file's own normaliser and splitting rules make the pieces of a word; pieces are merged here. Ids of
    pieces and words are kept between texts. The strings of added tokens become those tokens wherever they stand.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    vocabulary, end = described["model"]["vocab"], described["model"]["end_of_word_suffix"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in described["model"]["merges"]]
    ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
    merged = [vocabulary[a + b] for a, b in pairs]
    library = Tokenizer.from_file(path)
    normalise, split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
    added = {token["content"]: token["id"] for token in described["added_tokens"]}
    parts = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def of_piece(piece: str) -> bytes:
        return packed(merge_pairs([vocabulary[s] for s in [*piece[:-1], piece[-1] + end]], ranks, merged))

    def of_word(word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:  # the file's rules would only lower the letters and part them from the mark
            letters, mark = plain.groups()
            return pieces[letters.lower()] + (pieces[mark] if mark else b"")
        return b"".join(pieces[piece] for piece, _ in split(normalise(word)))

    pieces, cache = PieceCache(of_piece), PieceCache(of_word)

    def encode(text: str) -> np.ndarray:
        segments = parts.split(text) if parts else [text]
        found = (packed([added[segment]]) if k % 2 else b"".join(cache[m.group()] for m in WORD.finditer(segment))
                 for k, segment in enumerate(segments))
        return np.frombuffer(b"".join(found), "<u4")
    return encode


def _encode(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for block in blocks(batches, BLOCK_BYTES):
            ids = [encode(text.as_py()) for text in block.column("text")]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists], ["doc_id", "ids"])
    return run


def encode_words(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text.

    ``tokenizer_path`` is a file that every executor can read. No special tokens are added, nothing is
    cut or padded. Null, empty and blank texts have no tokens. Repeated rows stay repeated, an empty
    table gives no rows, and other columns are ignored. One text at a time is held in memory with its ids.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(_encode(tokenizer_path), "doc_id long, ids array<int>")


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, str]:
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    return ({number: token for token, number in described["model"]["vocab"].items()}
            | {token["id"]: token["content"] for token in described["added_tokens"]})


def _decode(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(path).__getitem__
        for batch in (b.slice(at, DECODED_ROWS) for b in batches for at in range(0, b.num_rows, DECODED_ROWS)):
            texts = [" ".join(map(token, x.values.to_numpy().tolist())) if x.is_valid else None
                     for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])
    return run


def decode_words(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` with the ``decoded`` text (null ids: null).

    The tokenizer file names no decoder, so the text is that of the tokens with one space between
    them; word ends stay visible and special tokens are kept.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(tokenizer_path), "doc_id long, ids array<int>, decoded string")


def document_word_encodings(spark: SparkSession, tables: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_words(encode_words(read_documents(spark, tables), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
