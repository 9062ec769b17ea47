"""Token ids of a word-level BPE tokenizer, one white-space-delimited word at a time."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

from precinct.llm.piece_splitter import PieceCache, packed, pair_merger, token_bytes

WORD = re.compile("[^ \t-\r]+")
WORD_END = "</w>"
_PLAIN = re.compile(r"[A-Za-zß-öø-ÿ]+[.,;:]?")
_END_MARK = b"\xff"  # never part of UTF-8 text


@lru_cache(maxsize=1)
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, packed as little-endian unsigned 32-bit numbers.

    ``path`` is a ``tokenizers`` JSON file whose tokenizer drops white space and never joins
    characters across it, so a text's ids are those of its words in order. Ids of words are kept
    between texts. Words of plain letters, with at most one sign after them, are merged by rank;
    all others go through the tokenizer itself.
    """
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    ranks = {}
    for token, rank in described["model"]["vocab"].items():
        if token not in special:
            ends = token.endswith(WORD_END) and token != WORD_END
            ranks[token_bytes(token.removesuffix(WORD_END)) + _END_MARK if ends else token_bytes(token)] = rank
    merge = pair_merger(ranks)

    def encode(word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            return packed(tokenizer.encode(word, add_special_tokens=False).ids)
        letters, sign = (word, "") if word[-1].isalpha() else (word[:-1], word[-1])
        ids = merge(letters.lower().encode() + _END_MARK)
        return packed(ids + merge(sign.encode() + _END_MARK) if sign else ids)

    cache = PieceCache(encode)
    return lambda text: b"".join(map(cache.__getitem__, WORD.findall(text)))
