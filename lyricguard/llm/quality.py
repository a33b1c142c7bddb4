"""Judging document quality from random-indexing word vectors.

Every word gets a sparse random index vector.  A word's own vector is the sum
of the index vectors of the words around it, so words used alike point the same
way; no matrix of word pairs is ever factored.  Rare words share the vector of
their shape, and a word that repeats the one before it has a vector for that.  A
document is the mean of its words' vectors, and a small two-layer network turns
that into a probability, calibrated by one temperature on documents the network
did not see.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import in_bucket, map_batches, table

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 6_000
DIMENSIONS = 64
#: Non-zero entries of an index vector, and words on each side that count as context.
INDEX_ENTRIES = 8
CONTEXT = 2
#: A word of fewer training occurrences is represented by its shape.
LEAST_OCCURRENCES = 5
HIDDEN = 24
EPOCHS = 60
REMEMBERED_WORDS = 200_000
#: Stands for any word equal to the one before it.
REPEATED = " repeated"


class QualityModel(NamedTuple):
    """``ids`` maps words and shapes to rows of ``vectors``; row 0 is for all others."""

    ids: dict[str, int]
    vectors: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float


def shape(word: str) -> str:
    """Kinds of characters in ``word``, runs as one: ``Hello!!`` is ``Aa!``."""
    if word.isalpha() and (word.islower() or word.isupper()):
        return " a" if word.islower() else " A"
    kinds = []
    for char in word:
        kind = "A" if char.isupper() else "a" if char.isalpha() else "0" if char.isdigit() else char
        if not kinds or kinds[-1] != kind:
            kinds.append(kind)
            if len(kinds) == 6:
                break
    return " " + "".join(kinds)


class WordIds(dict):
    """Row of a word in the model's vectors: its own, else that of its shape, else 0."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        row = self.known.get(word)
        row = self[word] = self.known.get(shape(word), 0) if row is None else row
        return row


def rows_in(text: list[str], rows_of: WordIds) -> np.ndarray:
    """Rows of a text's words in order."""
    rows = np.fromiter(map(rows_of.__getitem__, text), np.int64, len(text))
    if len(text) > 1:
        repeated = np.fromiter(map(operator.eq, text[1:], text), bool, len(text) - 1)
        rows[1:][repeated] = rows_of.known[REPEATED]
    return rows


def word_vectors(texts: list[list[str]], seed: int) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of the words and shapes of ``texts``."""
    counts = Counter(word for text in texts for word in text)
    kept = sorted(word for word, n in counts.items() if n >= LEAST_OCCURRENCES)
    shapes = Counter()
    for word, n in counts.items():
        shapes[shape(word)] += n
    kept += sorted(form for form, n in shapes.items() if n >= LEAST_OCCURRENCES)
    kept.append(REPEATED)
    ids = {word: row for row, word in enumerate(kept, 1)}
    rng = np.random.default_rng(seed)
    index = np.zeros((len(ids) + 1, DIMENSIONS), np.float32)
    for _ in range(INDEX_ENTRIES):
        index[np.arange(len(index)), rng.integers(0, DIMENSIONS, len(index))] = rng.choice([-1, 1], len(index))
    vectors, rows_of = index.copy(), WordIds(ids)
    for text in texts:
        rows = rows_in(text, rows_of)
        if not len(rows):
            continue
        around = np.zeros((len(rows), DIMENSIONS), np.float32)
        for step in range(1, CONTEXT + 1):
            around[step:] += index[rows[:-step]]
            around[:-step] += index[rows[step:]]
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        vectors[rows[order][starts]] += np.add.reduceat(around[order], starts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return ids, vectors


def pooled(text: list[str], rows_of: WordIds, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a text's words; zeros without words."""
    if not text:
        return np.zeros(vectors.shape[1], np.float32)
    return vectors[rows_in(text, rows_of)].mean(axis=0)


def _logits(features: np.ndarray, model: QualityModel) -> np.ndarray:
    return np.maximum(features @ model.hidden + model.hidden_bias, 0) @ model.out + model.out_bias


def probabilities(features: np.ndarray, model: QualityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_logits(features, model) / model.temperature, -30, 30)))


def fit(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit word vectors, network and temperature on labelled texts.

    Without texts, or with one class only, every document gets the share of
    label 1 (one half without any).
    """
    split = [text.split() for text in texts]
    ids, vectors = word_vectors(split, seed)
    rows_of = WordIds(ids)
    x = np.array([pooled(text, rows_of, vectors) for text in split], np.float64).reshape(-1, DIMENSIONS)
    y = np.array(labels, np.float64)
    rng = np.random.default_rng(seed)
    share = (y.sum() + 1) / (len(y) + 2)
    parts = [rng.normal(0, 0.3, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share))]
    model = QualityModel(ids, vectors, *parts, 1.0)
    if len(set(labels)) < 2:
        return model
    parts[2] = rng.normal(0, 0.3, HIDDEN)
    apart = rng.random(len(y)) < 0.2  # for the temperature
    fitted = np.flatnonzero(~apart)
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 64)):
            model, step = QualityModel(ids, vectors, *parts, 1.0), step + 1
            inner = x[batch] @ parts[0] + parts[1]
            error = (probabilities(x[batch], model) - y[batch]) / len(batch)
            back = np.outer(error, parts[2]) * (inner > 0)
            gradients = [x[batch].T @ back, back.sum(0), np.maximum(inner, 0).T @ error, error.sum()]
            for i, gradient in enumerate(gradients):  # Adam
                means[i] = 0.9 * means[i] + 0.1 * gradient
                squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
                parts[i] = parts[i] - 0.01 * (means[i] / (1 - 0.9**step)) / (
                    np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8
                )
    model = QualityModel(ids, vectors, *parts, 1.0)
    if len(set(y[apart])) < 2:
        return model
    logits = _logits(x[apart], model)
    losses = {t: np.logaddexp(0, np.where(y[apart] > 0, -1, 1) * logits / t).mean() for t in np.geomspace(0.5, 8, 41)}
    return model._replace(temperature=float(min(losses, key=losses.get)))


def training_texts(docs: DataFrame, labels: DataFrame, usable: Column, limit: int) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``limit`` labelled documents, chosen by a hash of their ids."""
    chosen = (
        labels.where(usable & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = sorted((row.doc_id, row.text, row.quality) for row in rows.collect())
    return [text for _, text, _ in found], [int(label) for _, _, label in found]


def _scorer(model: QualityModel, spark: SparkSession) -> Callable[[], Callable[[pa.Array], np.ndarray]]:
    """For use in tasks: gives a function from texts to their scores."""
    shared = spark.sparkContext.broadcast(tuple(model))

    def make() -> Callable[[pa.Array], np.ndarray]:
        fitted = QualityModel(*shared.value)
        rows_of = WordIds(fitted.ids)

        def scores(texts: pa.Array) -> np.ndarray:
            features = [pooled((text.as_py() or "").split(), rows_of, fitted.vectors) for text in texts]
            return probabilities(np.array(features).reshape(len(texts), -1), fitted)

        return scores

    return make


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row: how likely its whole text has quality 1.

    Null and empty texts have no words and get the network's value for an empty
    document; repeated rows are scored alike; other columns are ignored.
    """
    make = _scorer(model, docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = make()
        for batch in batches:
            found = pa.array(scores(batch.column(1)), pa.float64())
            yield pa.record_batch([batch.column(0), found], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""
    make = _scorer(model, docs.sparkSession)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = make()
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(at)) >= least))

    return map_batches(docs, keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = table(spark, folder, "documents"), in_bucket("doc_id", 5, 0)
    model = fit(*training_texts(docs, table(spark, folder, "labels"), ~held_out, TRAINING_DOCUMENTS))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
