"""Finding benchmark items in training documents.

The benchmark is indexed, not the corpus: every passage of every document is a
BM25 query against an inverted index of the items.  Scores are shares of an
item's own score, so one threshold fits items of any length.  As in block-max
WAND, items lie in blocks with the highest impact of each term, and a block is
opened only if a passage's summed maxima reach the threshold.  Items retrieved
are then verified word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import map_batches, stored, table, text_bytes, word_array, words

#: BM25 parameters.
K1, B = 1.2, 0.75
#: Least share of an item's own score that a passage must reach to be verified.
LEAST_SCORE = 0.6
#: Words of a shingle, and the share of an item's shingles that a leak holds.
SHINGLE, OVERLAP = 5, 0.8
BLOCK_ITEMS = 8
#: Items of one index; a larger benchmark is searched index by index.
INDEX_ITEMS = 4_096
#: Shortest distance between the starts of two passages, in words.
LEAST_STRIDE = 32

LEAKS = "doc_id long, item_id long, passage_start long, score double, question_overlap double, answer_overlap double"


class ItemIndex(NamedTuple):
    """Inverted index of benchmark items; ``maxima`` has a row per term and a column per block."""

    terms: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    maxima: np.ndarray
    ids: list[int]
    questions: list[list[bytes]]
    answers: list[list[bytes]]


def item_indexes(items: DataFrame, index_items: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes of at most about ``index_items`` items each, with statistics over all items.

    ``items`` has ``item_id``, ``question`` and optionally ``answer``.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None)
    each = items.select(
        F.col("item_id").cast("long"),
        F.coalesce(word_array(F.col("question").cast("string")), F.array().cast("array<string>")).alias("question"),
        F.coalesce(word_array(answer.cast("string")), F.array().cast("array<string>")).alias("answer"),
    ).distinct()
    each = each.withColumn("words", F.concat("question", "answer")).where("item_id is not null and size(words) > 0")
    total = each.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    if not total.n:
        return
    number = -(-total.n // index_items)
    each = stored(
        each.withColumn("part", F.pmod(F.xxhash64("item_id", "words"), F.lit(number))), "benchmark-items"
    )
    spread = each.select("part", "item_id", "words", F.explode(F.array_distinct("words")).alias("term"))
    frequent = spread.groupBy("term").agg(F.count(F.lit(1)).alias("n_items"))
    for part in range(number):
        own = each.where(F.col("part") == part).collect()
        own.sort(key=lambda row: (row.item_id, row.words))
        needed = spread.where(F.col("part") == part).select("term").distinct()
        counts = {row.term.encode(): row.n_items for row in frequent.join(needed, "term").collect()}
        yield _index(own, counts, total.n, total.mean)


def _index(rows: list, counts: dict[bytes, int], n_items: int, mean_length: float) -> ItemIndex:
    encoded = [([w.encode() for w in row.question], [w.encode() for w in row.answer]) for row in rows]
    terms = {term: i for i, term in enumerate(sorted(counts))}
    postings = []
    for item, (question, answer) in enumerate(encoded):
        both = question + answer
        tf = {term: both.count(term) for term in set(both)}
        norm = K1 * (1 - B + B * len(both) / mean_length)
        impact = {
            t: np.log1p((n_items - counts[t] + 0.5) / (counts[t] + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in tf.items()
        }
        whole = sum(impact.values())
        postings += [(terms[t], item, value / whole) for t, value in impact.items()]
    postings.sort()
    of_term, item, impact = (np.array(column) for column in zip(*postings))
    maxima = np.zeros((len(terms), -(-len(rows) // BLOCK_ITEMS)), np.float32)
    np.maximum.at(maxima, (of_term, item // BLOCK_ITEMS), impact)
    return ItemIndex(
        terms,
        np.searchsorted(of_term, np.arange(len(terms) + 1)),
        item,
        impact,
        maxima,
        [row.item_id for row in rows],
        *map(list, zip(*encoded)),
    )


def shingles(text: list[bytes]) -> set[bytes]:
    """Distinct runs of ``SHINGLE`` words; a shorter text is one run."""
    if not text:
        return set()
    return {b" ".join(text[i : i + SHINGLE]) for i in range(max(1, len(text) - SHINGLE + 1))}


def _share(part: set[bytes], whole: set[bytes]) -> float:
    return len(part & whole) / len(part) if part else 1.0


class Searcher:
    """Looks texts up in one index."""

    def __init__(self, index: ItemIndex, least_score: float):
        self.index, self.least_score = index, least_score
        longest = max(len(q) + len(a) for q, a in zip(index.questions, index.answers))
        self.stride = max(LEAST_STRIDE, longest)  # any item lies whole in some passage of two strides

    def leaks(self, text: bytes) -> list[tuple]:
        """``(item_id, passage_start, score, question_overlap, answer_overlap)`` per item, of its best passage."""
        found = words(text)
        index, stride = self.index, self.stride
        rows = np.fromiter((index.terms.get(word, -1) for word in found), np.int64, len(found))
        at = np.flatnonzero(rows >= 0)
        if not len(at):
            return []
        last = max(0, -(-len(found) // stride) - 2)
        passage = np.minimum(at // stride, last)
        earlier = (at // stride > 0) & (at // stride - 1 < passage)
        keys = np.concatenate([passage, at[earlier] // stride - 1]) * len(index.terms)
        keys = np.unique(keys + np.concatenate([rows[at], rows[at[earlier]]]))
        passages, terms = np.divmod(keys, len(index.terms))
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        open_ = np.add.reduceat(index.maxima[terms], starts) >= self.least_score - 1e-4
        best: dict[int, tuple] = {}
        for i in np.flatnonzero(open_.any(axis=1)):
            own = terms[starts[i] : starts[i + 1] if i + 1 < len(starts) else None]
            lists = [slice(index.starts[t], index.starts[t + 1]) for t in own]
            items = np.concatenate([index.items[s] for s in lists])
            kept = open_[i][items // BLOCK_ITEMS]
            impacts = np.concatenate([index.impacts[s] for s in lists])
            scores = np.bincount(items[kept], impacts[kept])
            begin = int(passages[starts[i]]) * stride
            window = None
            for item in np.flatnonzero(scores >= self.least_score):
                if window is None:
                    held = found[begin : begin + 2 * stride]
                    window, held = shingles(held), set(held)
                question = _share(shingles(index.questions[item]) if index.questions[item] else set(), window)
                answer = _share(set(index.answers[item]), held)
                if min(question, answer) >= OVERLAP:
                    row = (index.ids[item], begin, float(scores[item]), question, answer)
                    best[item] = max(best.get(item, row), row, key=lambda r: (r[3] + r[4], r[2], -r[1]))
        return list(best.values())


def _searcher(spark: SparkSession, index: ItemIndex, least_score: float) -> Callable[[], Searcher]:
    shared = spark.sparkContext.broadcast(tuple(index))
    return lambda: Searcher(ItemIndex(*shared.value), least_score)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = LEAST_SCORE,
    index_items: int = INDEX_ITEMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    An item counts as held if some passage has 80% of its question's five-word
    shingles and 80% of its answer's words.  Null and empty texts and items hold
    nothing; repeated rows are reported again; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    leaks = docs.sparkSession.createDataFrame([], LEAKS)
    kinds = [pa.int64()] * 3 + [pa.float64()] * 3

    def search_with(make: Callable[[], Searcher]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = make()
            for batch in batches:
                found = [
                    (doc, *leak)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for leak in searcher.leaks(text.as_py())
                ]
                if found:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
                    yield pa.record_batch(columns, names=[field.split()[0] for field in LEAKS.split(", ")])

        return search

    for index in item_indexes(items, index_items):
        search = search_with(_searcher(docs.sparkSession, index, least_score))
        leaks = leaks.unionByName(map_batches(rows, search, LEAKS))
    return leaks


def drop_leaking(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    at = docs.columns.index(text_col)

    def keep_with(make: Callable[[], Searcher]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = make()
            for batch in batches:
                clean = [not searcher.leaks((text.as_py() or "").encode()) for text in batch.column(at)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return keep

    for index in item_indexes(items):
        docs = map_batches(docs, keep_with(_searcher(docs.sparkSession, index, LEAST_SCORE)), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    items = table(spark, folder, "benchmark").select("item_id", F.col("text").alias("question"))
    return find_leaks(table(spark, folder, "documents"), items)
