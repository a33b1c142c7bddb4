"""Exact top-k search by inner product over an impact-ordered index.

A vector's components are postings, kept in segments by how large they are.  The
segments are added to all scores from the largest impact down.  What the smaller
ones can still change is bounded by the lengths of the unread rests, so reading
stops as soon as few vectors can be among the best k; exactly those are scored
again in whole numbers.

Queries meet candidates block by block, so a task holds two bounded blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lyricguard.functions.python_side import ship_package
from lyricguard.llm.common import table

#: Candidates and queries of one task.
CANDIDATES, QUERIES = 8_192, 1_024
#: Queries scored together.
TOGETHER = 256
#: Reading stops when at most this share of a block can still be among the best.
FEW = 1 / 64


def segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings by descending impact, each segment with the length of every vector's unread rest."""
    sizes = np.abs(vectors)
    limit, rest, found = sizes.max(initial=0), vectors.astype(np.float64), []
    while limit > 0:
        lower = int(limit * 0.6)
        inside = sizes > lower
        segment = np.where(inside & (sizes <= limit), vectors, 0).astype(np.float64)
        rest = np.where(inside, 0, rest)
        found.append((segment, np.sqrt((rest**2).sum(axis=1))))
        limit = lower
    return found


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best vectors; ties go to the smaller id."""
    index, found = segments(vectors), []
    for begin in range(0, len(queries), TOGETHER):
        asked, asking = queries[begin : begin + TOGETHER], query_ids[begin : begin + TOGETHER]
        as_float = asked.astype(np.float64)
        lengths = np.sqrt((as_float**2).sum(axis=1))[:, None]
        scores = np.zeros((len(asked), len(vectors)))
        scores[asking[:, None] == ids] = -np.inf
        possible = scores > -np.inf
        for segment, rest in index:
            scores += as_float @ segment.T
            open_ = lengths * rest * (1 + 1e-9)
            if len(ids) > k:
                proven = np.partition(scores - open_, -k, axis=1)[:, -k]
                possible = (scores + open_ >= proven[:, None]) & (scores > -np.inf)
            if possible.sum(axis=1).max() <= max(k, FEW * len(ids)):
                break
        for query, query_id, members in zip(asked, asking, possible):
            at = np.flatnonzero(members)
            exact = vectors[at] @ query
            for i in np.lexsort((ids[at], -exact))[:k]:
                found.append((int(query_id), int(ids[at[i]]), int(exact[i])))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` for the rows for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.
    Vectors that are null or hold a null, and rows without an id, take no part.
    Only vectors of one length are compared.  A query's own id is not a result;
    repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(
        "vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    ).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("asks"))
    usable = usable.dropDuplicates(["vec_id", "vector"]).withColumn("size", F.size("vector"))
    total = usable.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    parts = {"candidates": -(-total.n // CANDIDATES) or 1, "queries": -(-total.asking // QUERIES) or 1}
    own = {side: F.pmod(F.xxhash64("vec_id", F.lit(side)), F.lit(n)) for side, n in parts.items()}
    every = {side: F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, n - 1)))) for side, n in parts.items()}
    columns = ["vec_id", "vector", "size"]
    candidates = usable.select(*columns, F.lit(False).alias("asks"), own["candidates"].alias("c"), every["queries"].alias("q"))
    queries = usable.where("asks").select(
        *columns, F.lit(True).alias("asks"), every["candidates"].alias("c"), own["queries"].alias("q")
    )

    def search(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        ids = cell["vec_id"].to_numpy()
        flat = cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        rows = best_in_block(flat[asks], ids[asks], flat[~asks], ids[~asks], k) if (~asks).any() else []
        columns = list(zip(*rows)) or [()] * 3
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["query_id", "vec_id", "score"])

    found = candidates.union(queries).groupBy("size", "c", "q").applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, in steps of 1/64."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x * 64))
    return top_k(vectors.where(finite).select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0, 20)
