"""BPE through a segment tree, against the tokenizer library and a plain merging loop."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from precinct.llm import word_bpe
from tests.llm.corpus import odd_documents, texts_of


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_merge(symbols, ranks, merged):
    """Look at all pairs again after every merge."""
    symbols = list(symbols)
    while True:
        found = [(ranks[p], k) for k, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        if not found:
            return symbols
        rank, k = min(found)
        symbols[k:k + 2] = [merged[rank]]


def test_merging_equals_a_plain_loop():
    rng = random.Random(2)
    pairs = [(a, b) for a in range(30) for b in range(30)]
    for _ in range(400):
        chosen = rng.sample(pairs, 60)
        ranks, merged = {p: r for r, p in enumerate(chosen)}, [rng.randrange(30) for _ in chosen]
        symbols = [rng.randrange(6) for _ in range(rng.randint(0, 40))]
        assert word_bpe.merge_pairs(symbols, ranks, merged) == plain_merge(symbols, ranks, merged)


def test_ids_and_text_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>x <|EndOfText|>", "don't WORLD'S ½ ① İ ß ﬁ", "é ́a Σας ΣΑΣ", "a b c\x85d\x1c",
           "日本語 한국어 🏳️‍🌈", "<|startoftext|><|endoftext|>", "''' 'll''re !!!???", "1234.5e6"]
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, text) for k, text in enumerate(odd)], "doc_id long, text string"))
    found = sorted((r.doc_id, list(r.ids), r.decoded) for r in word_bpe.decode_words(
        word_bpe.encode_words(docs, path), path).collect())
    want = []
    for doc_id, text in texts_of(docs):
        ids = library.encode(text, add_special_tokens=False).ids
        want.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert found == sorted(want)


def test_digests_of_the_documents_table(spark, path, tables_root):
    tables, library = f"{tables_root}/sf0.001", Tokenizer.from_file(path)
    found = {r.doc_id: r for r in word_bpe.document_word_encodings(spark, tables, path).collect()}
    docs = texts_of(spark.read.parquet(f"{tables}/documents.parquet"))
    assert len(found) == len(docs)
    for doc_id, text in docs:
        ids = library.encode(text, add_special_tokens=False).ids
        row = found[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table(spark, path):
    docs = odd_documents(spark).limit(0)
    assert word_bpe.decode_words(word_bpe.encode_words(docs, path), path).count() == 0
