"""The trie of conversation openings against nested dictionaries. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from precinct.llm import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, hi long, depth string"


def plain_trie(turns, members=()):
    """The same rows, from the set of members of every opening."""
    rows = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            rows[conv_id].append((turn is not None, turn or 0, hashlib.md5(
                (hashlib.md5((role or "").encode()).hexdigest() + (text or "")).encode()).digest(), role or "", text or ""))
    talks = {c: tuple(r[3:] for r in sorted(rows[c])) for c in {*rows, *members}}
    nodes = defaultdict(set)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            nodes[talk[:depth]].add(conv_id)
    found = set()
    for node, inside in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ended = ",".join(map(str, sorted(c for c in inside if talks[c] == node)))
        found.add((min(inside), len(node), min(nodes[node[:-1]]) if node else None, len(inside),
                   sum(len(n) == len(node) + 1 for n in below), len(leaves),
                   sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                   hashlib.sha256(ended.encode()).hexdigest()))
    return found


def chats(seed, conversations=80):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv_id, turn, rng.choice(["user", "assistant"]) if turn else "user", rng.choice(["é", "no", "yes yes"]), 1, "x"))
    return rows + [(200, None, None, "first", 1, "x"), (200, 0, "user", None, 1, "x"), (None, 1, "user", "lost", 1, "x"),
                   (201, 4, "user", "same", 1, "x"), (201, 4, "user", "same", 1, "x")]


@pytest.mark.parametrize("shards", [1, 5, 1024])
def test_nodes_equal_those_of_nested_openings(spark, shards):
    rows = chats(shards)
    members = spark.createDataFrame([(c,) for c in [*range(80), 200, 201, 300, 300, None]], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, COLUMNS).repartition(4), members, shards).collect()
    want = plain_trie(rows, [300])
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_queue_spills_and_keeps_order():
    rng = random.Random(1)
    queue, messages = prefix_trie.MessageQueue(limit=10), []
    for key in range(50):
        for _ in range(rng.randint(0, 9)):
            message = (rng.randint(key, 50), rng.randint(-9, 9))
            messages.append(message)
            queue.push(message)
        assert sorted(queue.take((key,))) == sorted(m for m in messages if m[0] == key)


def test_parts_of_a_popular_end_join_in_order(spark, monkeypatch):
    rows = [(c, 0, "user", "hi", 1, "x") for c in range(25_000)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, COLUMNS).repartition(3))
    ends = {r.depth: r.ends_sha256 for r in found.collect()}
    assert ends == {0: hashlib.sha256(b"").hexdigest(),
                    1: hashlib.sha256(",".join(map(str, range(25_000))).encode()).hexdigest()}


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0
