"""Encoding, counting, packing and matrices against the tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from precinct.llm import byte_bpe, genetic_packing, piece_splitter, sequence_matrix, token_counts
from precinct.llm.word_tokens import word_encoder
from tests.llm.corpus import odd_documents, texts_of

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["'", "s", "t", "re", "ll", "ve", "m", " ", "  ", "\n", "\t", " ", "é", "É", "1", "²", "!", ".", "\0", "漢",
         "😀", "\r", "_", "́", "ß", "Σ"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(SIGNS, k=rng.randint(0, 40))) for _ in range(count)]


def test_pieces_are_those_of_the_pattern():
    texts = random_texts(20_000)
    assert piece_splitter.split_pieces(texts) == [regex.findall(PATTERN, t) for t in texts]
    assert piece_splitter.split_pieces([]) == []


def test_encoding_round_trip(spark):
    docs = odd_documents(spark)
    ranks = piece_splitter.read_ranks(path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path("byte_bpe_50k.tiktoken"))
    rows = byte_bpe.decode_ids(encoded, path("byte_bpe_50k.tiktoken")).collect()
    assert sorted((r.doc_id, r.ids) for r in rows) == [(i, library.encode_ordinary(t)) for i, t in texts_of(docs)]
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in rows) == texts_of(docs)
    for row in rows:
        if row.ids:  # a token's offset points at its bytes
            last = library.decode_single_token_bytes(row.ids[-1])
            assert bytes(row.decoded)[row.offsets[-1]:] == last


def test_token_counts(spark):
    docs = odd_documents(spark)
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = token_counts.count_tokens(docs, path("byte_bpe_50k.json")).collect()
    assert sorted(map(tuple, found)) == [
        (i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs)]


def test_transitions_add_up_to_token_counts():
    """Also for pieces that leave the states."""
    ranks = piece_splitter.read_ranks(path("byte_bpe_50k.json"))
    count, merge = token_counts.compile_counts(ranks), piece_splitter.pair_merger(ranks)
    rng = random.Random(3)
    tokens = rng.sample(sorted(ranks), 3000)
    pieces = [t[:rng.randint(1, len(t))] for t in tokens] + [a + b for a, b in zip(tokens, tokens[1:])]
    assert all(count(piece) == len(merge(piece)) for piece in pieces)


@pytest.mark.parametrize("start, end", [(0, 5), (3, 3), (7, 60), (1999, 100_000)])
def test_byte_ranges_are_decoded_by_offset(spark, start, end):
    docs, ranks = odd_documents(spark), path("byte_bpe_50k.tiktoken")
    found = byte_bpe.decode_range(byte_bpe.encode_texts(docs, ranks), ranks, start, end).collect()
    assert sorted((r.doc_id, bytes(r.part)) for r in found) == sorted((i, t.encode()[start:end]) for i, t in texts_of(docs))


def test_digests_and_limits_of_the_documents_table(spark, tables_root):
    tables, library = f"{tables_root}/sf0.001", Tokenizer.from_file(path("byte_bpe_50k.json"))
    texts = dict(texts_of(spark.read.parquet(f"{tables}/documents.parquet")))
    counts = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in token_counts.document_token_counts(spark, tables).collect()} == {
        i: (n, n > 1024) for i, n in counts.items()}
    ranks = piece_splitter.read_ranks(path("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.document_encodings(spark, tables).collect():
        ids = plain.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def word_ids(text: str) -> list[int]:
    return Tokenizer.from_file(path("word_bpe_49k.json")).encode(text, add_special_tokens=False).ids


def test_word_ids():
    library, encode = Tokenizer.from_file(path("word_bpe_49k.json")), word_encoder(path("word_bpe_49k.json"))
    for text in random_texts(3000):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_holds_every_token_once(spark, capacity):
    docs = odd_documents(spark)
    rows = genetic_packing.pack_documents(docs, path("word_bpe_49k.json"), capacity).collect()
    want = []
    for doc_id, text in texts_of(docs):
        ids = np.array([*word_ids(text), 0], "<u4")
        want += [(doc_id, k, at, len(ids[at:at + capacity]), zlib.crc32(ids[at:at + capacity].tobytes()))
                 for k, at in enumerate(range(0, len(ids), capacity))]
    assert sorted(tuple(r)[:5] if r.__fields__[0] == "doc_id" else () for r in rows) == sorted(want)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    fewest = -(-sum(w[3] for w in want) // capacity)
    assert len(sequences) <= 1.02 * fewest + 1


def test_crossover_keeps_every_item():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 300).tolist()
    one = genetic_packing.best_fit(range(300), lengths, 100, [])
    two = genetic_packing.best_fit(reversed(range(300)), lengths, 100, [])
    child = genetic_packing.cross(one, two, lengths, 100, rng)
    assert sorted(k for members in child for k in members) == list(range(300))
    assert max(sum(lengths[k] for k in members) for members in child) <= 100


def test_search_beats_best_fit_where_that_wastes_room():
    """Forty triples fill forty sequences exactly; longest-first best-fit needs 47."""
    rng = np.random.default_rng(0)
    lengths = []
    for _ in range(40):
        one = int(rng.integers(380, 490))
        two = int(rng.integers(250, (1000 - one) // 2 + 1))
        lengths += [one, two, 1000 - one - two]
    plain = genetic_packing.best_fit(sorted(range(120), key=lambda k: -lengths[k]), lengths, 1000, [])
    found = genetic_packing.evolve(lengths, 1000, 0, [], population=12, generations=400)
    assert len(found) <= len(plain) - 2
    assert sorted(k for members in found for k in members) == list(range(120))
    assert max(sum(lengths[k] for k in members) for members in found) <= 1000


def test_written_matrix_maps_into_arrays(spark, tmp_path):
    """With windows so small that rows are carried from one to the next."""
    docs = odd_documents(spark).distinct().coalesce(1)
    matrix = sequence_matrix.packed_matrix(docs, path("word_bpe_49k.json"), 256, window_tokens=1000)
    sequence_matrix.write_matrix(matrix, f"{tmp_path}/matrix")
    table = pq.read_table(f"{tmp_path}/matrix")
    ids = np.frombuffer(b"".join(table["input_ids"].to_pylist()), "<u4").reshape(-1, 256)
    found = {}
    for row, edges, doc_ids, starts in zip(ids, *(table[c].to_pylist() for c in ("cu_seqlens", "doc_ids", "starts"))):
        for a, b, doc_id, start in zip(edges, edges[1:], doc_ids, starts):
            found.setdefault(doc_id, {})[start] = row[a:b].tolist()
    assert {i: [x for at in sorted(parts) for x in parts[at]] for i, parts in found.items()} == {
        i: [*word_ids(t), 0] for i, t in texts_of(docs)}


def test_matrix_rows(spark):
    docs = odd_documents(spark)
    found = {}
    for row in sequence_matrix.packed_matrix(docs.distinct(), path("word_bpe_49k.json"), 256).collect():
        ids, positions = (np.frombuffer(x, "<u4") for x in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == 256 and row.cu_seqlens[-1] == row.n_tokens
        for a, b, doc_id, start in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.starts):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    joined = {i: [x for at in sorted(parts) for x in parts[at]] for i, parts in found.items()}
    assert joined == {i: [*word_ids(t), 0] for i, t in texts_of(docs)}


def test_best_fit_takes_the_fullest_row():
    rows = sequence_matrix.pack_decreasing([60, 50, 40, 30, 20], 100)
    assert [sorted(r) for r in rows] == [[0, 2], [1, 3, 4]]


def test_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert genetic_packing.pack_documents(docs, path("word_bpe_49k.json")).count() == 0
    assert sequence_matrix.packed_matrix(docs, path("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(docs, path("byte_bpe_50k.json")).count() == 0
    assert byte_bpe.encode_texts(docs, path("byte_bpe_50k.json")).count() == 0
