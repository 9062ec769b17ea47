"""Splitting texts into byte-level BPE pieces without a regular expression.

The pieces are those of the usual byte-level pattern: English contractions, runs of letters, of
digits and of other signs, each with one space before it, and runs of white space that leave their
last character to what follows. A finite automaton over classes of code points finds them. All
characters of a block are read side by side: each chunk's map from entry state to exit state is
built first, the maps are composed by a prefix scan, and a second reading starts every chunk in its
true state.
"""

from __future__ import annotations

import base64
import json
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

# Classes of code points; SPACE and BLANK are the last white space before another character.
LETTER, DIGIT, OTHER, WHITE, SPACE, BLANK, SHORT, LONG, END = range(9)
# States: a new piece must begin; inside white space; after a joining space; inside letters, digits
# or other signs; one or two more characters of a contraction to come.
NEW, IN_WHITE, JOIN, IN_LETTERS, IN_DIGITS, IN_OTHERS, ONE_MORE, TWO_MORE = range(8)

CHUNK = 64
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state: the next state, and whether a piece begins at the character."""
    following, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, run in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHERS)):
        following[kind] = run
        begins[kind, [JOIN, run]] = False
    following[WHITE], following[SPACE], following[BLANK], following[END] = IN_WHITE, JOIN, NEW, NEW
    begins[WHITE, IN_WHITE] = False
    for kind, rest in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        following[kind] = rest
        following[kind, [JOIN, IN_OTHERS]] = IN_OTHERS
        begins[kind, [JOIN, IN_OTHERS]] = False
    following[:END, ONE_MORE], following[:END, TWO_MORE] = NEW, ONE_MORE
    begins[:END, [ONE_MORE, TWO_MORE]] = False
    return following, begins


FOLLOWING, BEGINS = _automaton()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(k))[0], OTHER) for k in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = WHITE
    return table


def _read(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every character; ``ends`` are the places of the marks that close each text."""
    kinds = _classes()[codes]
    kinds[ends] = END
    ahead = np.append(kinds[1:], np.uint8(END))
    last = (kinds == WHITE) & (ahead != WHITE) & (ahead != END)
    kinds[last] = np.where(codes[last] == 32, SPACE, BLANK)
    quotes = np.flatnonzero((codes == 39) & (kinds == OTHER))
    if len(quotes):
        padded = np.append(codes, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            pairs |= (one == ord(a)) & (two == ord(b))
        kinds[quotes[pairs]] = LONG
    return kinds


def _states(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state before each character, by a prefix scan over the maps of chunks."""
    n = -(-len(kinds) // CHUNK)
    steps = np.ascontiguousarray(np.pad(kinds, (0, n * CHUNK - len(kinds)), constant_values=END).reshape(n, CHUNK).T)
    table = FOLLOWING.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (n, 1))
    for kind in steps:
        maps = table[(kind.astype(np.intp) * 8)[:, None] + maps]
    reach = 1
    while reach < n:  # maps[k] becomes the map of all chunks up to k
        maps = np.vstack([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)])
        reach *= 2
    state = np.concatenate([[NEW], maps[:-1, NEW]]).astype(np.uint8)
    states = np.empty((CHUNK, n), np.uint8)
    for k, kind in enumerate(steps):
        states[k] = state
        state = table[kind.astype(np.intp) * 8 + state]
    return states.T.ravel()[:len(kinds)]


def split_pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of every text, in order; they join to the text."""
    joined = "\0".join([*texts, ""])
    if not joined:
        return []
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _read(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
    cuts = np.flatnonzero(BEGINS.ravel()[kinds.astype(np.intp) * 8 + _states(kinds)])
    places = cuts.tolist()
    pieces = [joined[a:b] for a, b in zip(places, places[1:])]
    closing = np.searchsorted(cuts, ends).tolist()
    return [pieces[a:b] for a, b in zip([0, *(k + 1 for k in closing)], closing)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks by token bytes, from a ``.tiktoken`` file or a byte-level BPE ``.json``."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    return {token_bytes(token): rank for token, rank in described["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level ``.json`` vocabulary stands for."""
    return bytes(map(_byte_of().__getitem__, token))


def pair_merger(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """A function that merges the bytes of one piece by rank."""
    whole = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return whole._encode_single_piece


class PieceCache(dict):
    """What ``make`` returns for each piece, kept for at most ``limit`` pieces at a time."""

    def __init__(self, make: Callable, limit: int = 500_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, piece: str):
        if len(self) >= self.limit:
            self.clear()
        value = self[piece] = self.make(piece)
        return value


def packed(ids: list[int]) -> bytes:
    """Ids as unsigned little-endian 32-bit numbers."""
    return array("I", ids).tobytes()
