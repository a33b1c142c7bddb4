"""Scoring texts with a hashed maximum-entropy language model.

The next word depends on the previous word, the one before it (a skip feature)
and both together, hashed to rows of a weight table.  The softmax is factored:
first the word's class, then its slot among the frequent words of that class.
The last slot stands for the rare words of the class, which share its
probability by their smoothed counts, so the model gives every word a
probability however large the vocabulary is.

Training runs where the text is: each task updates its copy of the weights on
its documents, and Spark averages the copies after every round.  Word counts are
a distributed table; only the most frequent words are sent to the tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import in_bucket, map_batches, stored, table, text_bytes, words

CLASSES, SLOTS = 64, 64
#: Rows of the two weight tables that features are hashed to.
ROWS = 1 << 13
#: Words whose counts are sent to every task; counts of rarer words are joined.
FREQUENT_WORDS = 150_000
#: Passes of averaged updates; each reads its own share of the training documents.
ROUNDS = 2
BATCH_TOKENS = 2_048
LEARNING_RATE = 0.1
#: Words that a task remembers or counts before it starts afresh.
REMEMBERED_WORDS = 200_000
CHUNK = 1 << 16
#: The token after the last word of a text.
END = b""


def class_of(word: bytes) -> int:
    """Class of a word, by its ending."""
    return zlib.crc32(word[-2:]) % CLASSES


class Vocabulary(NamedTuple):
    """``counts`` has the frequent words only; the arrays count all words by class."""

    counts: dict[bytes, int]
    slots: dict[bytes, int]
    rare_tokens: np.ndarray
    rare_words: np.ndarray
    n_tokens: int
    n_words: int


class Tokens(dict):
    """A word as one number: its hash, its class and slot, and its place in ``ranks`` (0: none)."""

    def __init__(self, slots: dict[bytes, int], ranks: dict[bytes, int]):
        super().__init__()
        self.slots, self.ranks = slots, ranks

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        place = class_of(word) * SLOTS + self.slots.get(word, SLOTS - 1)
        number = self[word] = zlib.crc32(word) << 30 | place << 18 | self.ranks.get(word, 0)
        return number


def parts_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class, slot and rank of each token."""
    place = tokens >> 18 & 0xFFF
    return tokens >> 30, place // SLOTS, place % SLOTS, tokens & 0x3FFFF


class Weights(NamedTuple):
    by_class: np.ndarray
    by_slot: np.ndarray


def no_weights() -> Weights:
    return Weights(np.zeros((ROWS, CLASSES), np.float32), np.zeros((ROWS, SLOTS), np.float32))


def biases(vocabulary: Vocabulary) -> Weights:
    """Log-frequencies of classes and slots: the model before it has learned anything."""
    by_slot = np.full((CLASSES, SLOTS), 0.01, np.float64)
    for word, slot in vocabulary.slots.items():
        by_slot[class_of(word), slot] += vocabulary.counts[word]
    by_slot[:, -1] += vocabulary.rare_tokens + 1
    by_class = by_slot.sum(1, keepdims=True)
    shares = np.log((by_class / by_class.sum())[:, 0]), np.log(by_slot / by_class)
    return Weights(*(share.astype(np.float32) for share in shares))


def features(hashes: np.ndarray, own_class: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows of the class table (three per token) and of the slot table (one).

    The tokens are whole texts, each closed by the end token.
    """
    end = zlib.crc32(END)
    before = np.concatenate([[end], hashes[:-1]])
    skipped = np.concatenate([[end], before[:-1]])
    skipped[before == end] = end
    keys = before, skipped + 0x51ED270, before * 31 + skipped + 0x2545F49, before + own_class * 0x85EBCA6
    *by_class, by_slot = (((key * 0x9E3779B1 & 0xFFFFFFFF) >> 7) % ROWS for key in keys)
    return by_class, by_slot


def logits(rows: tuple, own_class: np.ndarray, weights: Weights, bias: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Logits of all classes, and of all slots of each token's own class."""
    by_class = weights.by_class.take(rows[0][0], 0)
    for row in rows[0][1:]:
        by_class += weights.by_class.take(row, 0)
    by_class += bias.by_class
    by_slot = weights.by_slot.take(rows[1], 0)
    by_slot += bias.by_slot.take(own_class, 0)
    return by_class, by_slot


def log_probability(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural log of the softmax of ``scores`` at ``chosen``; ``scores`` are overwritten."""
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


def errors(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Softmax of ``scores`` less the observed choice: the gradient of the loss."""
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    scores[np.arange(len(scores)), chosen] -= 1
    return scores


def update(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """One adaptive gradient step on the rows that occur."""
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    at, total = rows[order][starts], np.add.reduceat(gradient.take(order, 0), starts)
    squares[at] += (total**2).mean(axis=1)
    weights[at] -= LEARNING_RATE * total / np.sqrt(squares[at] + 1.0)[:, None]


def token_runs(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of ``texts`` in runs of whole texts, each of ``BATCH_TOKENS`` or one text more."""
    run: list[bytes] = []
    for text in texts:
        run += words(text.as_py())
        run.append(END)
        if len(run) >= BATCH_TOKENS:
            yield run
            run = []
    if run:
        yield run


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, its ``class`` and count ``n`` over ``texts``, whose only column is ``text``; ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words(text.as_py()))
            counts[END] += batch.num_rows
            if len(counts) >= REMEMBERED_WORDS:
                yield rows(counts)
                counts.clear()
        if counts:
            yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(counts, pa.binary()), pa.array(map(class_of, counts), pa.int32())]
        return pa.record_batch([*columns, pa.array(counts.values(), pa.int64())], names=["word", "class", "n"])

    return map_batches(texts, count, "word binary, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task needs to know of the counted words."""
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    slots, taken = {}, Counter()
    for row in frequent:
        if taken[row["class"]] < SLOTS - 1:
            slots[bytes(row.word)] = taken[row["class"]]
            taken[row["class"]] += 1
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in counts.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).collect():
        tokens[row["class"]], distinct[row["class"]] = row.tokens, row.distinct
    n_tokens, n_words = int(tokens.sum()), int(distinct.sum())
    by_word = {bytes(row.word): row.n for row in frequent}
    for word in slots:
        tokens[class_of(word)] -= by_word[word]
        distinct[class_of(word)] -= 1
    return Vocabulary(by_word, slots, tokens, distinct, n_tokens, n_words)


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """Weights after ``rounds`` of distributed updates on ``texts``, whose only column is ``text``."""
    context = texts.sparkSession.sparkContext
    weights, bias, slots = no_weights(), tuple(biases(vocabulary)), context.broadcast(vocabulary.slots)
    for turn in range(rounds):
        current = context.broadcast(tuple(weights))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, known, seen = Weights(*(part.copy() for part in current.value)), Tokens(slots.value, {}), 0
            squares = [np.zeros(ROWS, np.float32), np.zeros(ROWS, np.float32)]
            for batch in batches:
                for run in token_runs(batch.column(0)):
                    tokens = np.fromiter(map(known.__getitem__, run), np.int64, len(run))
                    hashes, own_class, slot, _ = parts_of(tokens)
                    rows = features(hashes, own_class)
                    for begin in range(0, len(run), BATCH_TOKENS):
                        at = slice(begin, begin + BATCH_TOKENS)
                        here = [row[at] for row in rows[0]], rows[1][at]
                        by_class, by_slot = logits(here, own_class[at], own, Weights(*bias))
                        errors(by_class, own_class[at]), errors(by_slot, slot[at])
                        for row in here[0]:
                            update(own.by_class, squares[0], row, by_class)
                        update(own.by_slot, squares[1], here[1], by_slot)
                    seen += len(run)
            if seen:
                flat = np.concatenate([part.ravel() for part in own])
                for chunk in range(0, len(flat), CHUNK):
                    values = pa.array([flat[chunk : chunk + CHUNK].tobytes()], pa.binary())
                    yield pa.record_batch([pa.array([chunk]), pa.array([seen]), values], names=["chunk", "seen", "part"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            totals: Counter = Counter()
            for batch in batches:
                for chunk, seen, values in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    sums[chunk] = sums.get(chunk, 0) + np.frombuffer(values, np.float32).astype(np.float64) * seen
                    totals[chunk] += seen
            for chunk, total in sums.items():
                values = pa.array([(total / totals[chunk]).astype(np.float32).tobytes()], pa.binary())
                yield pa.record_batch([pa.array([chunk]), pa.array([0]), values], names=["chunk", "seen", "part"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        schema = "chunk long, seen long, part binary"
        learned = map_batches(map_batches(share, learn, schema).repartition("chunk"), average, schema).collect()
        if learned:
            flat = np.concatenate([np.frombuffer(r.part, np.float32) for r in sorted(learned, key=lambda r: r.chunk)])
            weights = Weights(flat[: ROWS * CLASSES].reshape(ROWS, CLASSES), flat[ROWS * CLASSES :].reshape(ROWS, SLOTS))
    return weights


SCORES = "row_id long, doc_id long, n_tokens long, n_known long, base double, model double, rare array<binary>"


def score_texts(
    docs: DataFrame, learned_from: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Train on the rows of ``docs`` for which ``learned_from`` holds, then score every row.

    Returns per row ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in the training texts), ``train_tokens``, ``base_score``
    (smoothed word frequencies) and ``score`` (the model), both as log10 of the
    text's probability.  Null and empty texts are the end alone; repeated rows
    count and are scored one by one; other columns are ignored.
    """
    texts = docs.where(learned_from).select(text_bytes(text_col).alias("text"))
    counts = stored(count_words(texts), "word-counts")
    vocabulary = read_vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((tuple(vocabulary), tuple(train(texts, vocabulary)), tuple(biases(vocabulary))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, bias = (kind(*v) for kind, v in zip((Vocabulary, Weights, Weights), shared.value))
        ranks = {word: rank for rank, word in enumerate(vocabulary.counts, 1)}
        log_counts = np.log10([0, *vocabulary.counts.values()] + np.float64(1))
        rare_total = np.log10(vocabulary.rare_tokens + vocabulary.rare_words + 1)
        known, row_id = Tokens(vocabulary.slots, ranks), TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for run in token_runs(batch.column(1)):
                tokens = np.fromiter(map(known.__getitem__, run), np.int64, len(run))
                hashes, own_class, slot, rank = parts_of(tokens)
                rows, model = features(hashes, own_class), np.empty(len(run))
                for begin in range(0, len(run), BATCH_TOKENS):
                    at = slice(begin, begin + BATCH_TOKENS)
                    here = [row[at] for row in rows[0]], rows[1][at]
                    by_class, by_slot = logits(here, own_class[at], weights, bias)
                    model[at] = log_probability(by_class, own_class[at]) + log_probability(by_slot, slot[at])
                model /= np.log(10)
                # Words in a class's last slot share its probability by their counts.
                base, last = log_counts[rank], slot == SLOTS - 1
                model[last] += base[last] - rare_total[own_class[last]]
                ends = np.flatnonzero(hashes == zlib.crc32(END))
                ends = ends[[run[i] == END for i in ends]] + 1
                begins = np.concatenate([[0], ends[:-1]])
                rare = np.flatnonzero(rank == 0)
                per_text = (
                    np.arange(row_id, row_id + len(ends)),
                    batch.column(0)[done : done + len(ends)],
                    ends - begins,
                    np.add.reduceat((rank > 0).astype(np.int64), begins),
                    np.add.reduceat(base, begins),
                    np.add.reduceat(model, begins),
                )
                offsets = pa.array(np.searchsorted(rare, [0, *ends]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array([run[i] for i in rare], pa.binary()))
                names = [field.split()[0] for field in SCORES.split(", ")]
                yield pa.record_batch([*map(pa.array, per_text), lists], names=names)
                done += len(ends)
                row_id += len(ends)

    rows = docs.select(F.col(id_col).cast("long"), text_bytes(text_col).alias("text"))
    scored = stored(map_batches(rows, score, SCORES), "text-scores")
    # A word without a count adds log10(0 + 1) = 0, so the others suffice.
    joined = (
        scored.select("row_id", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row_id")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("*").alias("known"))
    )
    logs, all_tokens = F.coalesce("logs", F.lit(0.0)), vocabulary.n_tokens + vocabulary.n_words + 1
    return scored.join(joined, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(all_tokens))).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them."""
    held_out = in_bucket("doc_id", 7, 2)
    scores = score_texts(table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
