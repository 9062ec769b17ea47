"""Every stage of the corpus pipeline on its own input."""

import os
import re
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from precinct.llm import genetic_packing, language_id, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents before the first stage and after each."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, root = spark.read.parquet(f"{tables}/documents.parquet"), tmp_path_factory.mktemp("stages")
    found = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, found[-1], tables).write.parquet(f"{root}/{name}")
        found.append(spark.read.parquet(f"{root}/{name}"))
    assert all(after.schema == docs.schema for after in found[1:-1])
    return found


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_rejected_languages_go(spark, stages):
    found = language_id.identify_languages(stages[0], language_id.fit_languages(stages[0]))
    assert set(texts(stages[1])) == {r.doc_id for r in found.where("not rejected").collect()}


def test_one_copy_and_one_near_copy_stay(stages):
    before, unique, apart = map(texts, stages[1:4])
    assert set(unique.values()) == set(before.values()) and max(Counter(unique.values()).values()) == 1
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(stages[2]).collect()}
    assert set(apart) == set(groups.values())


def test_no_long_passage_stays_twice(stages):
    before, after = map(texts, stages[3:5])
    def runs(text):
        words = WORD.findall(text)
        return {tuple(words[k:k + 50]) for k in range(len(words) - 49)}
    seen, repeats = set(), 0
    for doc_id in sorted(before):
        mine = runs(before[doc_id])
        if mine & seen:
            repeats += 1
            assert len(after.get(doc_id, "")) < len(before[doc_id])
        else:
            assert after[doc_id] == before[doc_id]
        seen |= mine
    assert repeats
    assert all(r.n_chars == len(r.text or "") for r in stages[4].collect() if after[r.doc_id] != before[r.doc_id])


def test_all_tokens_are_packed(stages):
    library = Tokenizer.from_file(genetic_packing.default_tokenizer())
    lengths = Counter()
    for r in stages[5].collect():
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts(stages[4]).items()}
