"""Exact copies, near-duplicates and shared passages against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

from precinct.llm import exact_dedup, passage_dedup, simhash
from precinct.operators import components
from tests.llm.corpus import odd_documents, sentence, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components_of(nodes, linked):
    """The smallest node that each node reaches, by comparing all pairs."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and lowest[a] != lowest[b]:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                    changed = True
    return lowest


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_copies(spark, keep, best):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for doc_id, text in texts_of(docs):
        groups[text].append(doc_id)
    want = sorted((i, best(ids), len(ids), i == best(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.find_copies(docs, keep=keep).collect())) == want
    kept = exact_dedup.drop_copies(docs, keep=keep)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {best(ids) for ids in groups.values()}


def test_dropping_copies_loses_no_text(spark):
    """Ids with several texts, a repeated row, and columns named like those of a join. The rows are made up for the test."""
    rows = [(5, "A", 1, "x"), (5, "B", 2, "x"), (3, "B", 3, "x"), (7, "C", 4, "x"), (7, "C", 4, "x"), (None, "B", 5, "x"),
            (8, None, 6, "x"), (9, "", 7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped int, `row.text_sha256` string")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(5, "A", 1, "x"), (3, "B", 3, "x"), (7, "C", 4, "x"), (None, "B", 5, "x"), (8, None, 6, "x")], key=str)
    assert simhash.drop_near_duplicates(docs).columns == passage_dedup.cut_repeated_passages(docs).columns == docs.columns


def test_only_texts_whose_hash_repeats_are_shuffled(spark):
    rows = [(k, "same" if k > 97 else f"text {k} " * 500) for k in range(100)]
    plan = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan.split("HashAggregate(keys=[hash")[-1]


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(500, k) for k in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 101 for k in [*range(101, 140), 500]}
    assert components.connected_components(links.limit(0)).count() == 0


def test_anchors_find_every_close_pair(spark):
    rng = random.Random(3)
    points = set()
    for _ in range(60):
        point = rng.getrandbits(64)
        points |= {point}
        for _ in range(6):
            points.add(point ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long"))
    found = {frozenset((r.a, r.b)) for r in links.collect()}
    want = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert found == want and len(want) > 50


def test_near_duplicates(spark):
    docs = odd_documents(spark)
    prints = {}
    for doc_id, text in texts_of(docs):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    lowest = components_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", lowest[i]) for i, p in prints.items()}


def shared_words(words, size):
    """(document, word number) of all words in runs of ``size`` words that an earlier document has."""
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    return {(i, j) for i in words for k in range(len(words[i]) - size + 1)
            if first[tuple(words[i][k:k + size])] != i for j in range(k, k + size)}


@pytest.mark.parametrize("most", [passage_dedup.MAX_BROADCAST_CODES, 0])
def test_passages_are_those_of_brute_force(spark, monkeypatch, most):
    """With shared codes broadcast, and with too many for that."""
    monkeypatch.setattr(passage_dedup, "MAX_BROADCAST_CODES", most)
    rng = random.Random(11)
    shared = [sentence(rng, n) for n in (50, 55, 70, 120, 49)]
    rows = []
    for doc_id in range(60):
        parts = [sentence(rng, rng.randint(0, 80))]
        for passage in rng.sample(shared, rng.randint(0, 2)):
            parts += [passage, sentence(rng, rng.randint(1, 40))]
        rows.append((doc_id, " ".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    words = {i: WORD.findall(t) for i, t in rows}
    want = shared_words(words, 50)
    found = passage_dedup.repeated_passages(docs).collect()
    got = {(r.doc_id, j) for r in found for j in range(r.start, r.start + r.n_words)}
    assert got == want
    assert all(r.source_id < r.doc_id for r in found)


@pytest.mark.parametrize("most", [passage_dedup.MAX_BROADCAST_CODES, 0])
def test_passages_inside_a_large_group_of_equal_cores(spark, monkeypatch, most):
    """All documents share 30 words; those with the same words around them lie far apart in the group."""
    monkeypatch.setattr(passage_dedup, "MAX_BROADCAST_CODES", most)
    rng = random.Random(5)
    core = sentence(rng, 30)
    sides = [(sentence(rng, 14), sentence(rng, 14)) for _ in range(40)]
    rows = []
    for doc_id in range(160):
        left, right = sides[doc_id % 40]
        rows.append((doc_id, " ".join([sentence(rng, 20), left, core, right, sentence(rng, 20)])))
    rows.append((None, rows[0][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    words = {i: WORD.findall(t) for i, t in rows if i is not None}
    want = shared_words(words, 50)
    got = {(r.doc_id, j) for r in passage_dedup.repeated_passages(docs).collect()
           for j in range(r.start, r.start + r.n_words)}
    assert got == want and len(want) == 120 * 58


def test_cutting_passages_keeps_the_rest(spark):
    docs = odd_documents(spark)
    cut = passage_dedup.cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    texts = dict(texts_of(cut))
    before = dict(texts_of(docs))
    assert 6 not in texts and texts[7].strip() == "tail"
    assert texts[10].split() == before[10].split()[60:]
    assert all(texts[k] == before[k] for k in (1, 2, 3, 4, 5, 8, 9, 11, 12, 13, 14))


def test_empty_table(spark):
    docs = odd_documents(spark).limit(0)
    assert exact_dedup.find_copies(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert passage_dedup.repeated_passages(docs).count() == 0
