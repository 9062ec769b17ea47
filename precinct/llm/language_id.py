"""Language identification by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.texts import MAX_BROADCAST_ROWS, blocks, id_and_text, read_documents, utf8
from precinct.operators.lookup import broadcast_if_small

FEATURES = 1 << 12
UNDETERMINED = "und"
LENGTHS = (50, 100, 200, 400, 800, 1600, 3200)
MARGIN = 0.8

_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
for _code in range(97, 123):
    _FOLD[[_code, _code - 32]] = _code


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each, of length 1), the language of each, and the feature weights.

    ``nearness`` has the least cosine that a text of the learned languages is expected to reach, for each
    of ``LENGTHS`` in bytes.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    nearness: np.ndarray


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed three-byte groups of each text; letters in lower case, other signs as spaces."""
    rows = len(offsets) - 1
    folded = _FOLD[data]
    groups = ((folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    blank = (folded[:-2] == 32) & (folded[1:-1] == 32)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    inside = (row[:-2] == row[2:]) & ~blank
    keys = row[:-2][inside] * FEATURES + groups[inside]
    return np.bincount(keys, minlength=rows * FEATURES).reshape(rows, FEATURES)


def _vectors(block: pa.RecordBatch, weights: np.ndarray | None = None, rows: int = 256) -> Iterator[np.ndarray]:
    """Term-frequency vectors of a block's texts; with weights also of length 1."""
    for at in range(0, block.num_rows, rows):
        padded = pc.binary_join_element_wise("", block.column("text").slice(at, rows), "", " ")
        counts = np.log1p(_counts(*utf8(padded)).astype(np.float32))
        if weights is not None:
            counts *= weights
            counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        yield counts


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centre is the mean direction, each next the vector farthest from all."""
    centres = vectors.mean(0, keepdims=True)
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else centres[k]
                            for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def _nearness(texts: list[str], centres: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each of ``LENGTHS``, a cosine that one in 500 openings of that length of held-out texts falls short of, less a margin.

    Short texts lie far from every centroid whatever their language, so each length has its own. A
    length that no text has gives 0: nothing is rejected for its distance there.
    """
    limits = []
    for length in LENGTHS:
        parts = [text.encode()[:length].decode(errors="ignore") for text in texts if len(text.encode()) >= length]
        near = [vectors @ centres.T for vectors in _vectors(pa.record_batch([pa.array(parts, pa.string())], ["text"]), weights)]
        limits.append(MARGIN * np.quantile(np.vstack(near).max(1), 0.002) if parts else 0.0)
    return np.array(limits)


def _fit(clusters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, languages, texts = [], [], []
        for block in blocks(batches):
            parts += _vectors(block)
            languages += block.column("lang").to_pylist()
            texts += block.column("text").to_pylist()
        if not parts:
            return
        counts, languages = np.vstack(parts), np.array(languages, object)
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        vectors = counts * weights
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        for language in sorted(set(languages)):
            mine = np.flatnonzero(languages == language)
            # The distances to expect are those of texts that the centroids have not seen.
            seen = mine[np.arange(len(mine)) % 5 != 0]
            limits = _nearness([texts[k] for k in mine[::5]], _cluster(vectors[seen], clusters), weights) if len(seen) else np.zeros(len(LENGTHS))
            centres = _cluster(vectors[mine], clusters)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(centres)), pa.array([c.astype("<f4").tobytes() for c in centres]),
                 pa.array([weights.astype("<f4").tobytes()] * len(centres)), pa.array([limits.tolist()] * len(centres))],
                ["lang", "centroid", "weights", "nearness"])
    return run


def fit_languages(labelled: DataFrame, rows_per_language: int = 1000, clusters: int = 3,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from rows with a text and a language.

    The model is fitted by one task on a bounded sample: about ``rows_per_language`` whole texts of
    each language, chosen by a hash of the id. Rows without a text or a language are left out.
    """
    rows = (labelled.select(labelled[id_col].cast("long").alias("doc_id"), labelled[text_col].alias("text"),
                            labelled[lang_col].alias("lang")).where("text is not null and lang is not null"))
    sizes = rows.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (rows.join(broadcast_if_small(sizes, MAX_BROADCAST_ROWS)[0], "lang").where(share * F.col("count") < rows_per_language)
              .select("text", "lang").repartition(1))
    found = sample.mapInArrow(_fit(clusters), "lang string, centroid binary, weights binary, nearness array<double>").collect()
    if not found:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros(len(LENGTHS)))
    return LanguageModel([r.lang for r in found], np.stack([np.frombuffer(r.centroid, "<f4") for r in found]),
                         np.frombuffer(found[0].weights, "<f4"), np.min([r.nearness for r in found], axis=0))


def _classify(block: pa.RecordBatch, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and rejection of each text of a block."""
    languages = np.array([*model.languages, UNDETERMINED], object)
    best, score = [], []
    for vectors in _vectors(block, model.weights):
        near = np.hstack([vectors @ model.centroids.T, np.full((len(vectors), 1), -1, np.float32)])
        best.append(near.argmax(1))
        score.append(near.max(1))
    best, score = np.concatenate(best), np.clip(np.concatenate(score), 0, 1).astype(float)
    found = languages[best]
    for k in np.flatnonzero(score < 0.2):  # only these can lack letters
        if not any(map(str.isalpha, block.column("text")[int(k)].as_py())):
            found[k], score[k] = UNDETERMINED, 0.0
    sizes = np.diff(utf8(block.column("text"))[1])
    least = np.interp(np.log(np.maximum(sizes, 1)), np.log(LENGTHS), model.nearness, left=0.0)
    return found, score, (found == UNDETERMINED) | (score < least)


def _predict(model: LanguageModel) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, score, rejected = _classify(block, model)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(found, pa.string()), pa.array(score), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every document, from its whole text.

    The score is the cosine between the text's vector and the nearest centroid. A text farther from
    every centroid than held-out texts of its length were is rejected, though it keeps the nearest
    language; texts under ``LENGTHS[0]`` bytes say too little to be rejected so. Null texts and texts without a letter are
    ``und``, with score 0, and rejected; so is everything when the model has no language. Repeated
    rows stay repeated; other columns are ignored.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows that ``identify_languages`` does not reject, with all their columns; no row is shuffled."""
    def known(texts: pa.Array) -> pa.Array:
        whole = pa.record_batch([pc.fill_null(texts, "")], ["text"])
        return pa.array(np.concatenate([~_classify(block, model)[2] for block in blocks([whole])]).astype(bool) if len(texts) else [],
                        pa.bool_())

    return docs.where(F.arrow_udf(known, "boolean")(docs[f"`{text_col}`"]))


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_documents(spark, tables)
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                                                  "rejected")
