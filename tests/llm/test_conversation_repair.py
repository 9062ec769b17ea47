"""Conversation repair against a search over all edits. All chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

from precinct.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def every_repair(codes):
    """The least (cost, audit) over every choice of edits with at most two insertions in a gap."""
    gaps = [("", 0, "")] + [(r, 3 * len(r), "I" * len(r)) for r in ("u", "a", "ua", "au")]
    choices = []
    for code in codes:
        options = [("", 4, "D")]
        if code != "x":
            extra = 3 if code.isupper() or code == "=" else 0
            options += [("u", 3 + extra, "R"), ("a", 3 + extra, "R")]
            if code.lower() in "sua":
                options.append((code.lower(), extra, "K"))
        choices += [options, gaps]
    found = []
    for edits in itertools.product(gaps, *choices):
        if SOUND.fullmatch("".join(e[0] for e in edits)):
            found.append((sum(e[1] for e in edits), "".join(e[2] for e in edits)))
    return min(found)


def test_cheapest_repair_equals_a_full_search():
    for length in range(3):
        for codes in itertools.product("suaSUA-=x", repeat=length):
            assert repair.cheapest_repair("".join(codes)) == every_repair(codes), codes
    rng = random.Random(4)
    for _ in range(60):
        codes = rng.choices("suaSUA-=x", k=3)
        assert repair.cheapest_repair("".join(codes)) == every_repair(codes), codes


def test_long_conversations_are_joined_from_halves(monkeypatch):
    rng = random.Random(9)
    long = ["".join(rng.choices("suaUAx-", k=rng.randint(10, 40))) for _ in range(25)]
    found = [repair.cheapest_repair(codes) for codes in long]
    monkeypatch.setattr(repair, "FULL_SPANS", 1000)
    assert found == [repair.cheapest_repair(codes) for codes in long]
    monkeypatch.setattr(repair, "FULL_SPANS", 16)
    cost, audit = repair.cheapest_repair("ua" * 50_000 + "u")
    assert cost == 3 and audit == "K" * 100_001 + "I"


ROWS = [  # made-up chat turns
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, None, "user", "First."), (2, 3, "user", "Second"), (2, 3, "user", "Second"), (2, 7, "assistant", " \n"),
    (3, 0, None, None), (4, 5, "tool", "Done."), (4, 6, "assistant", "Fine."), (None, 1, "user", "Lost."),
]


def test_report_and_turns(spark):
    turns = spark.createDataFrame([(*row, "x") for row in ROWS], "conv_id long, turn long, role string, text string, audit string")
    report = {r.conv_id: r for r in repair.repair_report(turns).collect()}
    assert set(report) == {1, 2, 3, 4}
    counts = {k: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
              for k, r in report.items()}
    assert counts[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts[2] == (3, 1, 1, 1, 2, 14, "KRDD")
    assert counts[3] == (0, 1, 0, 0, 0, 4, "D")
    assert counts[4] == (0, 0, 0, 0, 1, 3, "RK")
    lines = {}
    for r in sorted(repair.repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.step)):
        lines.setdefault(r.conv_id, []).extend([f"{r.role}:{r.text}"] if r.edit != "D" else [])
    assert lines[2] == ["user:First.", "assistant:Second"] and lines[4] == ["user:Done.", "assistant:Fine."] and lines[3] == []
    assert all(hashlib.sha256("\n".join(lines[k]).encode()).hexdigest() == r.repaired_sha256 for k, r in report.items())


def test_texts_that_outgrow_the_spool_and_an_empty_table(spark):
    text = "long words " * 1_000_000 + "."
    turns = spark.createDataFrame([(1, k, role, text + str(k) + "!") for k, role in enumerate(["user", "assistant", "user"])],
                                  "conv_id long, turn long, role string, text string")
    [row] = repair.repair_report(turns).collect()
    kept = "\n".join([f"user:{text}0!", f"assistant:{text}1!", f"user:{text}2!", "assistant:"])
    assert row.audit == "KKKI" and row.repaired_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert repair.repair_report(turns.limit(0)).count() == 0
