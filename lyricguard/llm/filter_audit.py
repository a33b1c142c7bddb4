"""How quality filters interact: what each removes in every order of application.

Texts are measured by a byte transducer: a table gives the meaning of each of the
256 bytes, and the state after a byte (inside or outside a word) depends on that
byte alone, so numpy takes a block of texts through it in one pass.  Word spans go
into a hash table whose entries are compared with the word itself.  A document is
then no more than the set of filters it fails, and all orders follow from the
counts of these sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyricguard.llm.common import map_batches, table, text_bytes

#: Filters by letter: too few words, too few distinct words, too many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
#: Bytes of text that numpy takes at a time; one longer text is taken alone.
BLOCK_BYTES = 1 << 20

SPACE, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8
MEASURES = ("words", "distinct_words", "capitals", "symbols", "code_points")


def byte_table() -> np.ndarray:
    """The meaning of each byte of UTF-8: white space, A-Z, one of ``#$%&*|``, start of a code point."""
    meaning = np.zeros(256, np.uint8)
    meaning[[byte for byte in range(256) if byte & 0xC0 != 0x80]] |= CODE_POINT
    meaning[[*range(9, 14), 32]] |= SPACE
    meaning[ord("A") : ord("Z") + 1] |= CAPITAL
    meaning[list(b"#$%&*|")] |= SYMBOL
    return meaning


TABLE = byte_table()


def measure(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``MEASURES`` for each of the UTF-8 texts that lie one after the other in ``data``; ``ends`` are their ends."""
    texts, filled = len(ends), ends[np.diff(ends, prepend=0) > 0]
    meaning = TABLE[data]
    inside = meaning & SPACE == 0
    before, behind = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], behind[:-1] = inside[:-1], inside[1:]
    before[filled[:-1]] = behind[filled - 1] = False
    first, after = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~behind) + 1
    owner = np.searchsorted(ends, first, "right")
    distinct = np.bincount(owner[distinct_words(data, first, after, owner)], minlength=texts)

    def count(flag: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(meaning & flag), np.concatenate([[0], ends])))

    counts = [np.bincount(owner, minlength=texts), distinct, count(CAPITAL), count(SYMBOL), count(CODE_POINT)]
    return np.stack(counts, axis=1)


def distinct_words(data: np.ndarray, first: np.ndarray, after: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Indexes of one span for each different word of each text.

    All spans enter an open hash table together.  A span stays out if the slot
    has an equal word of the same text, and moves on if it has any other word.
    """
    size = after - first
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    head = eights[first].view("<u8").ravel()
    head &= np.where(size < 8, (np.uint64(1) << (8 * np.minimum(size, 7)).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
    tail = np.where(size > 8, eights[np.maximum(after - 8, 0)].view("<u8").ravel(), np.uint64(0))
    with np.errstate(over="ignore"):
        key = head * np.uint64(0x9E3779B97F4A7C15) ^ tail * np.uint64(0xC2B2AE3D27D4EB4F)
        key = (key ^ (size.astype(np.uint64) << np.uint64(32)) ^ owner.astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
    bits = max(4, int(2 * len(first)).bit_length())
    slot = (key >> np.uint64(64 - bits)).astype(np.int64)
    entries = np.full(1 << bits, -1)
    waiting = np.arange(len(first))
    while len(waiting):
        at = slot[waiting]
        free = entries[at] < 0
        entries[at[free]] = waiting[free]
        there = entries[at]
        same = (head[there] == head[waiting]) & (tail[there] == tail[waiting])
        same &= (size[there] == size[waiting]) & (owner[there] == owner[waiting])
        # The first and last eight bytes are all of a word of up to sixteen.
        for i in np.flatnonzero(same & (size[waiting] > 16) & (there != waiting)):
            a, b = there[i], waiting[i]
            same[i] = np.array_equal(data[first[a] : after[a]], data[first[b] : after[b]])
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (len(entries) - 1)
    return entries[entries >= 0]


def measured_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """One row per document: ``doc_id``, ``part``, the SHA-256 of the text and its ``MEASURES``; null texts are empty."""
    schema = "doc_id long, part string, digest binary, " + ", ".join(f"{name} long" for name in MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, texts = batch.columns
            ends = np.cumsum([len(text.as_buffer()) for text in texts])
            begin = 0
            while begin < len(texts):
                start = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, "right")))
                block = [text.as_py() for text in texts[begin:end]]
                counts = measure(np.frombuffer(b"".join(block), np.uint8), ends[begin:end] - start)
                digests = pa.array([hashlib.sha256(text).digest() for text in block], pa.binary())
                columns = [ids[begin:end], parts[begin:end], digests, *map(pa.array, counts.T)]
                yield pa.record_batch(columns, names=["doc_id", "part", "digest", *MEASURES])
                begin = end

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    return map_batches(docs.select(F.col(id_col).cast("long"), part, text_bytes(text_col)), run, schema)


def failed_bits() -> Column:
    """The filters A to D that a measured text fails, as bits from the lowest."""
    fails = (
        F.col("words") < LEAST_WORDS,
        100 * F.col("distinct_words") < LEAST_DISTINCT * F.col("words"),
        100 * F.col("capitals") > MOST_CAPITALS * F.col("code_points"),
        F.col("symbols") > 0,
    )
    return sum((fail.cast("int") * (1 << bit) for bit, fail in enumerate(fails)), F.lit(0))


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail exactly the filters ``failed``: ``n``, ``good`` and ``toxic`` ones.

    Of equal texts all but the one with the smallest id fail the last filter; a
    repeated row is a copy.  Documents without a label are neither good nor toxic.
    """
    marks = labels.groupBy("doc_id").agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic"))
    )
    rows = measured_texts(docs).select("doc_id", "part", "digest", failed_bits().alias("failed")).join(marks, "doc_id", "left")
    # Copies are counted before they meet, so a text in any number of documents is a few rows.
    groups = rows.groupBy("digest", "part", "failed", "quality", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "failed", "quality", "toxic")
    groups = groups.withColumn("originals", (F.row_number().over(order) == 1).cast("long"))
    originals = F.struct("failed", F.col("originals").alias("n"))
    copies = F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))
    return (
        groups.select("part", "quality", "toxic", F.inline(F.array(originals, copies)))
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def filter_steps(sets: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, for each ``part`` of ``sets`` (see :func:`failed_sets`).

    ``kept`` and ``removed`` count documents after and at the step.  ``redundant``
    ones would have failed, too, but were gone; ``unique_fails`` fail this filter
    alone.  ``shapley`` is what the filter removes in all orders together.
    """
    orders = list(permutations(range(len(filters))))
    steps = [
        ("".join(filters[f] for f in order), at + 1, 1 << f, sum(1 << earlier for earlier in order[:at]))
        for order in orders
        for at, f in enumerate(order)
    ]
    # Few pairs of a filter and the set before it stand for all steps.
    pairs = sorted({step[2:] for step in steps})
    pair = F.inline(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(earlier).alias("earlier")) for own, earlier in pairs)))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(condition: Column, count: Column | str = "n") -> Column:
        return F.sum(F.when(condition, count if isinstance(count, Column) else F.col(count)).otherwise(0)).cast("long")

    share = F.col("n") * (len(orders) / F.greatest(F.bit_count("failed"), F.lit(1)))
    effects = (
        sets.select("*", pair)
        .groupBy("part", "own", "earlier")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("failed") == F.col("own")).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
            total(fails, share).alias("shapley"),
        )
    )
    steps = sets.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    return effects.join(F.broadcast(steps), ["own", "earlier"]).select("part", "filter_order", "step", *effects.columns[3:])


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The effects of the five filters on the documents of each source."""
    return filter_steps(failed_sets(table(spark, folder, "documents"), table(spark, folder, "labels")))
