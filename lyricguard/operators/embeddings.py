"""Encoder outputs: sentence vectors, pooled token vectors, quality and coverage.

Token-level vectors are pooled inside the row that carries them with
higher-order array functions, before any shuffle, so they are never stored
or moved between tasks; deduplication happens on the pooled rows.  Copies of an encoder row are
identical, so deduplication is a ``distinct`` over the derived columns (a
hash aggregate) rather than ``first()`` over nested arrays (a sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricguard.functions.scores import first_annotation

EMBEDDING_DIM = 512
SENTENCE_USE = "sentence_use"
SENTENCE_BERT = "sentence_bert"
TOKEN_BERT = "token_bert"
SENTENCE_ENCODERS = (SENTENCE_USE, SENTENCE_BERT)
ENCODERS = (SENTENCE_USE, SENTENCE_BERT, TOKEN_BERT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_dim(vector: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """True when the array is non-null and exactly ``dim`` long."""
    v = _col(vector)
    return v.isNotNull() & (F.size(v) == dim)


def filter_embedding_dim(df: DataFrame, col: str = "embedding", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Drop rows whose vector is null or not ``dim`` long."""
    return df.where(has_dim(col, dim))


def is_finite(col: str = "embedding") -> Column:
    """Whether every element of a vector is a finite number."""
    return F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def sentence_vector(annotations: Column | str = "annotations") -> Column:
    """The first annotation's embedding."""
    return first_annotation(annotations).getField("embeddings")


def mean_pool(annotations: Column | str = "annotations") -> Column:
    """Element-wise mean of the annotations' embeddings, as array<float>.

    Null when there are no annotations, or their vectors are missing, differ
    in length or are empty.  A NaN element makes its position NaN.
    """
    anns = _col(annotations)
    lengths = F.transform(anns, lambda a: F.coalesce(F.size(a.getField("embeddings")), F.lit(-1)))
    dim = F.get(lengths, 0)
    consistent = (F.size(anns) > 0) & (F.size(F.array_distinct(lengths)) == 1) & (dim > 0)
    zero = F.array_repeat(F.lit(0.0), dim)
    total = F.aggregate(
        anns,
        zero,
        lambda acc, a: F.zip_with(acc, a.getField("embeddings"), lambda x, y: x + y.cast("double")),
    )
    count = F.size(anns).cast("double")
    pooled = F.transform(total, lambda x: (x / count).cast("float"))
    return F.when(anns.isNotNull() & consistent, pooled)


def pooled_token_vectors(outputs: DataFrame, encoder: str = TOKEN_BERT) -> DataFrame:
    """(song_id, encoded_at, dim, pooled) per distinct token-encoder row."""
    pooled = outputs.where(F.col("encoder") == encoder).select(
        "song_id", "encoded_at", mean_pool("annotations").alias("pooled")
    )
    return pooled.distinct().select(
        "song_id", "encoded_at", F.when(F.col("pooled").isNotNull(), F.size("pooled")).alias("dim"), "pooled"
    )


def sentence_embeddings(outputs: DataFrame, encoders: Sequence[str] = SENTENCE_ENCODERS, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(song_id, encoder, encoded_at, embedding) for well-formed ``dim``-long sentence vectors."""
    return (
        outputs.where(F.col("encoder").isin(*encoders))
        .select("song_id", "encoder", "encoded_at", sentence_vector("annotations").alias("embedding"))
        .where(has_dim("embedding", dim))
        .distinct()
    )


def embedding_quality(outputs: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per encoder: rows, and how many are null, empty, bad length, NaN-bearing or valid.

    Each row falls into the first category that applies, in that order.
    """
    anns = F.col("annotations")
    bad_length = F.exists(anns, lambda a: ~has_dim(a.getField("embeddings"), dim))
    has_nan = F.exists(anns, lambda a: F.exists(a.getField("embeddings"), lambda x: F.isnan(x)))
    status = (
        F.when(anns.isNull(), F.lit("null"))
        .when(F.size(anns) == 0, F.lit("empty"))
        .when(bad_length, F.lit("bad_length"))
        .when(has_nan, F.lit("nan"))
        .otherwise(F.lit("valid"))
    )
    rows = outputs.select("song_id", "encoder", "encoded_at", status.alias("status")).distinct()
    return rows.groupBy("encoder").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("null", "empty", "bad_length", "nan", "valid")],
    )


def usable_vector(encoder: Column, annotations: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Whether an encoder row carries a usable vector for training.

    Sentence encoders: the first annotation's vector is ``dim`` long.  Token
    encoder: at least one annotation and all of them ``dim`` long.
    """
    token_ok = (F.size(annotations) > 0) & F.forall(annotations, lambda a: has_dim(a.getField("embeddings"), dim))
    sentence_ok = has_dim(first_annotation(annotations).getField("embeddings"), dim)
    return F.coalesce(F.when(encoder == TOKEN_BERT, token_ok).otherwise(sentence_ok), F.lit(False))


def embedding_coverage(corpus: DataFrame, outputs: DataFrame, encoders: Sequence[str] = ENCODERS) -> DataFrame:
    """Corpus documents and those with a usable vector, per (encoder, split, label), zeros included.

    The usable (song, encoder) pairs are distinct before the join on
    ``song_id``; the output grid (encoders x splits x labels) is a fixed
    12-row frame.
    """
    spark = corpus.sparkSession
    usable = (
        outputs.where(F.col("encoder").isin(*encoders))
        .where(usable_vector(F.col("encoder"), F.col("annotations")))
        .select("song_id", "encoder")
        .distinct()
    )
    docs = corpus.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_docs"))
    covered = (
        corpus.select("song_id", "split", "label")
        .join(usable, on="song_id", how="inner")
        .groupBy("encoder", "split", "label")
        .agg(F.count(F.lit(1)).alias("n_with_vector"))
    )
    grid = spark.createDataFrame(
        [(e, s, lbl) for e in encoders for s in ("train", "test") for lbl in (0, 1)],
        "encoder string, split string, label int",
    )
    return (
        grid.join(docs, on=["split", "label"], how="left")
        .join(covered, on=["encoder", "split", "label"], how="left")
        .select(
            "encoder",
            "split",
            "label",
            F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
            F.coalesce("n_with_vector", F.lit(0)).cast("bigint").alias("n_with_vector"),
        )
    )


def latest_vectors(vectors: DataFrame, vector_col: str, time_col: str = "encoded_at") -> DataFrame:
    """Keep each song's vector with the latest ``time_col`` (ties: any one of the copies).

    ``max_by`` over a struct is an algebraic aggregate, so a song encoded many
    times is reduced map-side.
    """
    return vectors.groupBy("song_id").agg(
        F.max_by(F.col(vector_col), F.col(time_col)).alias(vector_col)
    )


def to_feature_vector(col: str = "embedding", output: str = "features") -> Column:
    """array<float> to an ML dense vector."""
    return array_to_vector(F.col(col)).alias(output)

