"""Language ID by held-out accuracy, quality counts by brute force, and shard placement."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from precinct.llm import language_id, quality_divergence, sharding
from tests.llm.corpus import odd_documents, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = language_id.document_languages(spark, tables).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


FOREIGN = {  # made up, in languages or codes that no document is in
    "fi": "Vanha mies istui järven rannalla ja katseli, kuinka aurinko laski hitaasti metsän taakse. " * 6,
    "ru": "Старик сидел на берегу озера и смотрел, как солнце медленно садится за лес. " * 6,
    "code": "qXz7+Jk/93vBwpQ0zTgHkWx4/" * 30,
    "consonants": "bvxk zqtrp wkrst gfhjk lmnbv cxzpq rtklp sdfgh jklzx cvbnm " * 10,
}


def test_foreign_texts_are_rejected_and_others_stay(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.fit_languages(docs)
    foreign = spark.createDataFrame(list(enumerate(FOREIGN.values())), "doc_id long, text string")
    assert all(r.rejected for r in language_id.identify_languages(foreign, model).collect())
    assert language_id.keep_identified(foreign, model).count() == 0
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns and kept.count() >= 0.995 * docs.count()
    rejected = {r.doc_id for r in language_id.identify_languages(docs, model).where("rejected").collect()}
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == rejected


def test_texts_without_letters_are_undetermined(spark):
    docs = odd_documents(spark)
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert len(found) == docs.count()
    lacking = {i for i, t in texts_of(docs) if not any(map(str.isalpha, t))}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == lacking
    assert all(0 <= r.score <= 1 and (r.rejected or r.lang_pred == "en") for r in found)
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), nothing).count() == 0


def counts(text: str) -> tuple[int, ...]:
    words, windows, covered = WORD.findall(text), defaultdict(list), set()
    for k in range(len(words) - 7):
        windows[tuple(words[k:k + 8])].append(k)
    for places in windows.values():
        if len(places) > 1:
            covered |= {j for k in places for j in range(k, k + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_quality_counts(spark):
    docs = odd_documents(spark)
    found = quality_divergence.judge_quality(docs, quality_divergence.language_references(docs)).collect()
    assert sorted(tuple(r)[:6] for r in found) == [(i, *counts(t)) for i, t in texts_of(docs)]
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    empty = quality_divergence.language_references(docs.limit(0))
    assert quality_divergence.judge_quality(docs, empty).where("kept = base_failed").count() == 0


def test_symbols_and_missing_common_words_fail(spark):
    clean = [(k, f"the cat and the dog are in the house of number {'abcdefghij'[k % 10]} " * 3 + w, "en")
             for k, w in enumerate(["and the rest of it is in the garden by the old stone wall near " + str(n) * 3
                                    for n in range(40)])]
    texts = [" ".join(f"{w}{s}" for w, s in zip(t.split(), "### $$$ &&& ***".split() * 99)) for _, t, _ in clean[:2]]
    docs = spark.createDataFrame([*clean, *[(100 + k, t * 3, "en") for k, t in enumerate(texts)]],
                                 "doc_id long, text string, lang string")
    references = quality_divergence.language_references(docs)
    distances = {r.doc_id: r.character_distance for r in quality_divergence.judge_quality(docs, references).collect()}
    assert min(distances[100], distances[101]) > 0.3 > max(distances[k] for k in range(40))


def test_jensen_shannon_bounds():
    one, other = np.array([[1.0, 0.0]]), np.array([[0.0, 1.0]])
    assert quality_divergence.jensen_shannon(one, other)[0] == 1
    assert quality_divergence.jensen_shannon(one, one)[0] == 0


def test_shards_are_even_and_gapless(spark):
    docs = odd_documents(spark)
    rows = sharding.assign_shards(docs, 5).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts_of(docs)]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(5)]
    assert max(sizes) - min(sizes) <= 1
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0


def test_more_shards_move_few_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 10, slack=0.25).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 11, slack=0.25).collect()}
    assert max(Counter(before.values()).values()) <= 2500
    assert sum(before[k] != after[k] for k in before) < 0.2 * len(before)
