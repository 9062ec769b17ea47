"""Repairing the structure of conversations with a weighted interval parser.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. A broken one is repaired by the cheapest edits, each written as one letter:

* ``K`` keeps a turn; a truncated one that is kept or given a new role adds ``TRUNCATED_COST``,
* ``R`` gives a turn the role user or assistant,
* ``D`` deletes a turn; blank turns and repeats of an earlier turn must go,
* ``I`` inserts an empty user or assistant turn.

The repair grammar is in Chomsky normal form. A symbol names what a span of turns becomes: nothing
(the empty text), a system turn alone, or an alternating run by the initials of its first and last
role. Two symbols join to one where the roles may follow each other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b, sha256
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SYMBOLS = ["", "s", "uu", "ua", "au", "aa", "su", "sa"]
SOUND = ["", "ua", "sa"]
FOLLOWS = {"su", "ua", "au"}
WHITE = " \t\n\v\f\r"
FULL_SPANS = 16  # up to so many turns every split of every span is tried
SPOOL_BYTES = 16 << 20
EMIT_ROWS = 1024

Cell = dict[str, tuple[int, str]]


def _joined() -> dict[tuple[str, str], str]:
    """The grammar's binary rules: the symbol of two neighbouring spans."""
    rules = {(one, two): one[0] + two[-1] for one in SYMBOLS[1:] for two in SYMBOLS[1:] if one[-1] + two[0] in FOLLOWS}
    return rules | {(one, ""): one for one in SYMBOLS} | {("", two): two for two in SYMBOLS}


JOINED = _joined()
INSERTED: Cell = {"uu": (INSERT_COST, "I"), "aa": (INSERT_COST, "I")}


def _join(into: Cell, left: Cell, right: Cell) -> bool:
    """Add the joins of two neighbouring spans; each symbol keeps its least (cost, audit)."""
    better = False
    for one, (cost, audit) in left.items():
        for two, (more, rest) in right.items():
            symbol = JOINED.get((one, two))
            if symbol is not None:
                found = (cost + more, audit + rest)
                if symbol not in into or found < into[symbol]:
                    into[symbol] = found
                    better = True
    return better


def _turn_cell(code: str) -> Cell:
    """What one turn can become, with turns inserted before and after it as long as that helps.

    ``code`` is the initial of the role, in upper case for a truncated turn, ``-`` for any other role
    (``=`` if truncated), or ``x`` for a turn that must go.
    """
    cell: Cell = {"": (DELETE_COST, "D")}
    if code != "x":
        extra = TRUNCATED_COST if code.isupper() or code == "=" else 0
        cell |= {"uu": (extra + REROLE_COST, "R"), "aa": (extra + REROLE_COST, "R")}
        kept = {"s": "s", "u": "uu", "a": "aa"}.get(code.lower())
        if kept:
            cell[kept] = (extra, "K")
    while _join(cell, dict(cell), INSERTED) | _join(cell, INSERTED, dict(cell)):
        pass
    return cell


@lru_cache(maxsize=100_000)
def _parse(codes: str) -> Cell:
    """The cell of a whole span, from those of all shorter spans, bottom-up by length."""
    spans: list[list[Cell]] = [[], [_turn_cell(code) for code in codes]]
    for length in range(2, len(codes) + 1):
        row: list[Cell] = []
        for start in range(len(codes) - length + 1):
            cell: Cell = {}
            for left in range(1, length):
                _join(cell, spans[left][start], spans[length - left][start + left])
            row.append(cell)
        spans.append(row)
    return spans[-1][0]


def cheapest_repair(codes: str) -> tuple[int, str]:
    """The least (cost, audit) that makes a conversation sound; ``codes`` as in ``_turn_cell``.

    Any split of a span leads to the same best cell, since the grammar has a symbol for every piece
    of a sound conversation. Past ``FULL_SPANS`` turns each span is therefore joined from two halves
    only, and the work grows with the length of the conversation instead of its cube.
    """
    if not codes:
        return 0, ""
    cells = [_parse(codes[at:at + FULL_SPANS]) for at in range(0, len(codes), FULL_SPANS)]
    while len(cells) > 1:
        joined = []
        for left, right in zip(cells[::2], cells[1::2]):
            cell: Cell = {}
            _join(cell, left, right)
            joined.append(cell)
        cells = joined + cells[2 * len(joined):]
    return min(cells[0][symbol] for symbol in SOUND if symbol in cells[0])


@dataclass
class _Conversation:
    """The turns of one conversation as they arrive in order; long texts wait in a spool that spills."""

    conv_id: int
    codes: list[str] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0
    last_initial: str | None = None

    def __post_init__(self) -> None:
        self.spool = SpooledTemporaryFile(max_size=SPOOL_BYTES)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in FOLLOWS:
            self.counts["illegal"] += 1
        self.last_initial = initial
        said = text.rstrip(WHITE)
        key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not said else "duplicate" if key in self.seen
                 else "truncated" if said[-1] not in ".!?" else None)
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        if fault in ("blank", "duplicate"):
            self.codes.append("x")
        else:
            code = initial if initial in ("s", "u", "a") else "-"
            self.codes.append(code if not fault else "=" if code == "-" else code.upper())
        pickle.dump((turn, role, text, fault), self.spool)

    def edits(self, audit: str) -> Iterator[tuple]:
        """(edit, turn, role, text, fault) of every letter of the audit; a deleted turn keeps its role and text."""
        self.spool.seek(0)
        before = "a"
        for edit in audit:
            turn, role, text, fault = (None, "", "", None) if edit == "I" else pickle.load(self.spool)
            if edit in "RI":
                role = "assistant" if before == "u" else "user"
            if edit != "D":
                before = role[:1]
            yield edit, turn, role, text, fault
        self.spool.close()

    @property
    def gaps(self) -> int:
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[_Conversation]:
    """Whole conversations, from rows sorted by conversation and turn."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id)
            current.add(turn, role, text)
    if current is not None:
        yield current


_EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()),
                    ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
_REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _batches(rows: Iterable[tuple], schema: pa.Schema, text_at: int | None = None) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at]) if text_at else 0
        if len(held) == EMIT_ROWS or size > SPOOL_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _edit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(((c.conv_id, step, *edit) for c in _conversations(batches)
                         for step, edit in enumerate(c.edits(cheapest_repair("".join(c.codes))[1]))), _EDITS, 5)


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conversation in _conversations(batches):
            cost, audit = cheapest_repair("".join(conversation.codes))
            digest, between = sha256(), b""
            for edit, _, role, text, _ in conversation.edits(audit):
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield (conversation.conv_id, conversation.gaps, *conversation.counts.values(), cost, audit, digest.hexdigest())
    yield from _batches(rows(), _REPORT)


def _in_order(turns: DataFrame) -> DataFrame:
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
                        F.coalesce(turns["role"], F.lit("")).alias("role"),
                        F.coalesce(turns["text"], F.lit("")).alias("text")).where("conv_id is not null")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, one row per edit in order, from rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``step`` (from 0), ``edit`` (``K``, ``R``, ``D`` or ``I``), the original
    ``turn``, the ``role`` and ``text`` after the edit, and the turn's first ``fault``: ``blank``,
    ``duplicate`` (of an earlier role and text), ``truncated`` (no closing mark at the end) or null.
    The rows whose edit is not ``D`` are the repaired conversation.

    Turns go by number, nulls first, then by role and text. Null roles and texts count as empty. Only
    roles that begin with s, u or a can be kept. Rows without a conversation are left out; other columns are
    ignored. One task reads a conversation in order: it holds a few bytes per turn, and texts beyond
    16 MB wait on disk until the edits are known.
    """
    return _in_order(turns).mapInArrow(
        _edit_rows, "conv_id long, step long, edit string, turn long, role string, text string, fault string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and result of its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles may not follow each other, and ``blank``, ``duplicate`` and ``truncated``
    the turns by their first fault. ``audit`` has the letter of every edit in order; of equally cheap
    repairs the alphabetically first counts. ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. Odd rows are treated as in ``repaired_turns``.
    """
    return _in_order(turns).mapInArrow(
        _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                  "audit string, repaired_sha256 string")
