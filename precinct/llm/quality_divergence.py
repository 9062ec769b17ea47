"""Quality rules: how far a document's characters and common words diverge from its language's."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.texts import IS_SPACE, blocks, read_documents, utf8, window_codes, word_bounds, word_codes

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

# Character classes: lower case, upper case, digits, spaces, line feeds, punctuation, other ASCII, beyond ASCII.
CLASSES = 8
_CLASS = np.full(256, 6)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[IS_SPACE] = 0, 1, 2, 3
_CLASS[10] = 4
_CLASS[list(b".,;:!?'\"()-")] = 5
_CLASS[192:] = 7
_CLASS[128:192] = CLASSES  # continuation bytes count for no character

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class References:
    """Per language, the share of each character class and of each common word (the last: all other words)."""

    languages: list[str]
    characters: np.ndarray
    word_codes: np.ndarray
    words: np.ndarray


def _prepared(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       docs[lang_col].alias("lang"))


def _frequent(min_share: float):
    """Per block and language: counts of the words with at least ``min_share`` of all, and of all words (no item)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            languages = np.array([x or "" for x in block.column("lang").to_pylist()])
            data, offsets = utf8(block.column("text"))
            starts, ends, bounds = word_bounds(data, offsets)
            codes = word_codes(data, starts, ends)
            of = np.repeat(languages, np.diff(bounds))
            for language in np.unique(of[of != ""]):
                values, counts = np.unique(codes[of == language], return_counts=True)
                often = counts >= min_share * counts.sum()
                items = pa.array([None, *values[often].view(np.int64).tolist()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(items)), items, pa.array([counts.sum(), *counts[often]], pa.int64())],
                    ["lang", "item", "n"])
    return run


def _tally(common: np.ndarray):
    """Per block and language: counts of character classes (items from 0) and common words (after them)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            names = np.array([x or "" for x in block.column("lang").to_pylist()])
            characters, words = _histograms(block, common)[:2]
            for language in np.unique(names[names != ""]):
                mine = names == language
                sums = np.concatenate([characters[mine].sum(0), words[mine].sum(0)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(sums)), pa.array(np.arange(len(sums))), pa.array(sums)],
                    ["lang", "item", "n"])
    return run


def _histograms(block: pa.RecordBatch, common: np.ndarray) -> tuple:
    """Character-class counts and common-word counts of each text, and the parts they were made from."""
    data, offsets = utf8(block.column("text"))
    rows = len(offsets) - 1
    of_byte = np.repeat(np.arange(rows), np.diff(offsets))
    characters = np.bincount(of_byte * (CLASSES + 1) + _CLASS[data], minlength=rows * (CLASSES + 1))
    starts, ends, bounds = word_bounds(data, offsets)
    codes = word_codes(data, starts, ends)
    place = np.minimum(np.searchsorted(common, codes), max(0, len(common) - 1))
    item = np.where(common[place] == codes, place, len(common)) if len(common) else np.zeros(len(codes), np.int64)
    of_word = np.repeat(np.arange(rows), np.diff(bounds))
    words = np.bincount(of_word * (len(common) + 1) + item, minlength=rows * (len(common) + 1))
    return (characters.reshape(rows, -1)[:, :CLASSES], words.reshape(rows, -1), data, offsets, bounds, codes, of_word)


def language_references(docs: DataFrame, min_share: float = 0.002, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang") -> References:
    """Histograms of each language over all documents that name one.

    A common word has at least ``min_share`` of its language's words. The first pass adds up the
    words that have half that share in a block of documents. What a word loses in other blocks is
    under half the share, so every common word keeps half of it in the sum, and at most
    2 / ``min_share`` words per language do. The second pass counts those exactly. Only these
    counts reach Spark's driver.
    """
    rows = _prepared(docs, id_col, text_col, lang_col)
    sums = (rows.mapInArrow(_frequent(min_share / 2), "lang string, item long, n long")
            .groupBy("lang", "item").agg(F.sum("n").alias("n")))
    totals = sums.where("item is null").select("lang", F.col("n").alias("total"))
    seen = (sums.where("item is not null").join(totals, "lang")
            .where(F.col("n") >= F.col("total") * (min_share / 2)).select("item").distinct())
    blocks_seen = np.array([r.item for r in seen.collect()], np.int64)
    common = np.sort(blocks_seen.view(np.uint64))
    counts = rows.mapInArrow(_tally(common), "lang string, item long, n long").groupBy("lang", "item").agg(
        F.sum("n").alias("n")).where("n > 0").collect()
    languages = sorted({r.lang for r in counts})
    table = np.zeros((len(languages), CLASSES + len(common) + 1))
    for r in counts:
        table[languages.index(r.lang), r.item] = r.n
    characters, words = table[:, :CLASSES], table[:, CLASSES:]
    often = (words[:, :-1] >= min_share * words.sum(1, keepdims=True)).any(0)
    words = np.hstack([words[:, :-1][:, often], words[:, :-1][:, ~often].sum(1, keepdims=True) + words[:, -1:]])
    return References(languages, _shares(characters), common[often], _shares(words))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``p`` from the row of ``q`` beside it, from 0 to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(terms.sum(1) / 2, 0, 1))


def _repeated_words(codes: np.ndarray, bounds: np.ndarray, of_word: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows of ``REPEAT_WORDS`` words that the text has twice or more."""
    windows = window_codes(codes, REPEAT_WORDS)
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(windows):
        at = np.flatnonzero(of_word[:len(windows)] == of_word[REPEAT_WORDS - 1:])
        keys = windows[at] + of_word[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        covered += np.bincount(at[twice], minlength=len(covered))
        covered -= np.bincount(at[twice] + REPEAT_WORDS, minlength=len(covered))
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    return inside[bounds[1:]] - inside[bounds[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _judge(references: References, max_character_distance: float, max_word_distance: float,
           min_characters: int, min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            characters, words, data, offsets, bounds, codes, of_word = _histograms(block, references.word_codes)
            until = lambda flags: np.concatenate([[0], np.cumsum(flags)])[offsets]
            n_words = np.diff(bounds)
            n_repeat = _repeated_words(codes, bounds, of_word)
            failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
            known = {x: k for k, x in enumerate(references.languages)}
            own = np.array([known.get(x, -1) for x in block.column("lang").to_pylist()])
            distances = np.zeros((2, len(own)))
            for row, (mine, theirs) in enumerate(((characters, references.characters), (words, references.words))):
                if len(theirs):
                    each = np.stack([jensen_shannon(_shares(mine), np.broadcast_to(t, mine.shape)) for t in theirs])
                    distances[row] = np.where(own >= 0, each[own, np.arange(len(own))], each.min(0))
            far = ((distances[0] > max_character_distance) & (characters.sum(1) >= min_characters)) | (
                (distances[1] > max_word_distance) & (n_words >= min_words))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n_words),
                 pa.array(np.diff(until(~IS_SPACE[data] & (data & 0xC0 != 0x80)))), pa.array(np.diff(until(_IS_SYMBOL[data]))),
                 pa.array([_repeated_lines(t) for t in block.column("text").to_pylist()], pa.int64()),
                 pa.array(n_repeat), pa.array(failed), pa.array(~failed & ~far), pa.array(distances[0]),
                 pa.array(distances[1])], _COLUMNS)
    return run


_COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "character_distance", "word_distance"]
_RESULT = (", ".join(f"{c} long" for c in _COLUMNS[:6]) + ", base_failed boolean, kept boolean, "
           "character_distance double, word_distance double")


def judge_quality(docs: DataFrame, references: References, max_character_distance: float = 0.3,
                  max_word_distance: float = 0.5, min_characters: int = 200, min_words: int = 50,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, Jensen-Shannon distances and the verdict ``kept`` for every whole document.

    A document fails the base rules with fewer than 20 words, or with over 30% of its words in
    windows of eight words that it repeats. Of the others, those go whose character classes or
    common words lie farther from their language's than the given distances. Each distance needs a
    minimum length, below which its histogram says too little. A document without a known language
    is held against the nearest one; without any reference only the base rules hold.

    A null text has no words. Repeated rows stay repeated; other columns are ignored.
    """
    return _prepared(docs, id_col, text_col, lang_col).mapInArrow(
        _judge(references, max_character_distance, max_word_distance, min_characters, min_words), _RESULT)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdict of every document against the references of the same table."""
    docs = read_documents(spark, tables)
    return judge_quality(docs, language_references(docs))
