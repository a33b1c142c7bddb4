"""Text features: tokens, stop words, TF-IDF by term or by hash bucket, Word2Vec.

Feature statistics (document frequencies, the Word2Vec vocabulary) are fitted
on the train split only and applied to every document.  Term statistics are
aggregates combined map-side; joins against the fitted term table are plain
equi-joins, which adaptive execution turns into broadcasts when the table
is measured small and splits when a common term skews a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricguard.operators.word_vectors import SkipGram

NUM_HASH_BUCKETS = 20000
MIN_DOC_FREQ = 5
W2V_SIZE = 128
W2V_MIN_COUNT = 10
W2V_WINDOW = 5
SEED = 42


def token_stages(input_col: str = "text") -> list:
    """Tokenizer (lower-case, split on each white-space character) and English stop-word removal."""
    return [
        Tokenizer(inputCol=input_col, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered_words"),
    ]


def tokenize(df: DataFrame, input_col: str = "text") -> DataFrame:
    """Add ``words`` and ``filtered_words`` (stop words removed, order and repeats kept)."""
    for stage in token_stages(input_col):
        df = stage.transform(df)
    return df


def token_rows(
    docs: DataFrame, key_col: str = "song_id", text_col: str = "text", keep: Sequence[str] = (), distinct: bool = False
) -> DataFrame:
    """(key, kept columns, pos, token): one row per white-space token of each document, in order.

    The long form some encoders take as input; empty tokens are skipped.  With
    ``distinct``, each word of a document has one row and ``pos`` numbers these.
    """
    tokens = F.split(F.lower(F.col(text_col)), r"\s")
    if distinct:
        tokens = F.array_distinct(tokens)
    # The outer form, as for other tokens below.
    rows = docs.select(key_col, *keep, F.posexplode_outer(tokens).alias("pos", "token"))
    return rows.where(F.col("token").isNotNull() & (F.col("token") != ""))


def word_association(corpus: DataFrame) -> DataFrame:
    """How many explicit and clean documents use each word, and how far it raises the explicit share.

    (word, n_explicit, n_clean, n_occurrences, explicit_share, lift).  Documents
    and occurrences are counted apart, both combined before the shuffle.
    """
    documents = token_rows(corpus, keep=["label"], distinct=True).groupBy(F.col("token").alias("word")).agg(
        F.count_if(F.col("label") == 1).alias("n_explicit"), F.count_if(F.col("label") == 0).alias("n_clean")
    )
    occurrences = token_rows(corpus).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n_occurrences"))
    overall = corpus.select(F.avg((F.col("label") == 1).cast("double"))).scalar()
    share = F.col("n_explicit") / (F.col("n_explicit") + F.col("n_clean"))
    return documents.join(occurrences, "word").select(
        "word", "n_explicit", "n_clean", "n_occurrences", share.alias("explicit_share"), F.try_divide(share, overall).alias("lift")
    )


def _row_count(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def idf_value(doc_freq: Column, n_docs: Column, min_doc_freq: int = MIN_DOC_FREQ) -> Column:
    """ln((n + 1) / (df + 1)), or 0 for terms in fewer than ``min_doc_freq`` documents."""
    return F.when(
        doc_freq >= min_doc_freq, F.log((n_docs.cast("double") + 1.0) / (doc_freq.cast("double") + 1.0))
    ).otherwise(F.lit(0.0))


def _explode_terms(tokens: DataFrame, array: Column, *keep: str, name: str = "term") -> DataFrame:
    """One row per array element.

    ``explode_outer`` and a null filter, rather than ``explode``: for a plain
    explode Catalyst infers a ``size(array) > 0`` filter that evaluates the
    tokenizer a second time.
    """
    return tokens.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def term_idf(train_tokens: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(term, doc_freq, idf) over the train documents' filtered words."""
    n_docs = _row_count(train_tokens)
    return (
        _explode_terms(train_tokens, F.array_distinct("filtered_words"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .select("term", "doc_freq", idf_value(F.col("doc_freq"), n_docs, min_doc_freq).alias("idf"))
    )


def term_counts(tokens: DataFrame, key_col: str = "song_id") -> DataFrame:
    """(key, term, tf) for every distinct term of every document."""
    return (
        _explode_terms(tokens, F.col("filtered_words"), key_col)
        .groupBy(key_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf_weights(tokens: DataFrame, idf: DataFrame, key_col: str = "song_id") -> DataFrame:
    """(key, term, tf, weight); terms unseen in train, or too rare there, weigh 0."""
    return (
        term_counts(tokens, key_col)
        .join(idf.select("term", "idf"), on="term", how="left")
        .select(key_col, "term", "tf", (F.col("tf") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("weight"))
    )


def hashed_tfidf_stages(num_features: int = NUM_HASH_BUCKETS, min_doc_freq: int = MIN_DOC_FREQ) -> list:
    """HashingTF (MurmurHash3 of the UTF-8 term, seed 42) and IDF stages."""
    return [
        HashingTF(inputCol="filtered_words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
    ]


def fit_tfidf(train: DataFrame, num_features: int = NUM_HASH_BUCKETS, min_doc_freq: int = MIN_DOC_FREQ) -> PipelineModel:
    """Fit tokenisation and hashed TF-IDF on the train documents."""
    return Pipeline(stages=token_stages() + hashed_tfidf_stages(num_features, min_doc_freq)).fit(train)


def vector_entries(vector_col: str) -> Column:
    """The stored entries of an ML vector as array<struct<index int, value double>>; dense vectors list every position."""
    parts = F.unwrap_udt(vector_col)
    dense_index = F.sequence(F.lit(0), F.size(parts["values"]) - 1)
    indices = F.when(parts["type"] == 0, parts["indices"]).otherwise(dense_index)
    return F.arrays_zip(indices.alias("index"), parts["values"].alias("value"))


def hashed_tfidf_rows(model: PipelineModel, docs: DataFrame, key_col: str = "song_id") -> DataFrame:
    """(key, bucket, tf, weight) for each document's non-empty hash buckets.

    IDF scales the stored TF entries in place, so the two vectors list the
    same buckets in the same order.
    """
    scored = model.transform(docs)
    tf = vector_entries("tf")
    weight = vector_entries("features")
    return scored.select(
        key_col,
        F.inline(
            F.arrays_zip(
                F.transform(tf, lambda e: e.getField("index")).alias("bucket"),
                F.transform(tf, lambda e: e.getField("value")).alias("tf"),
                F.transform(weight, lambda e: e.getField("value")).alias("weight"),
            )
        ),
    )


def word2vec_vocabulary(train_tokens: DataFrame, min_count: int = W2V_MIN_COUNT) -> DataFrame:
    """(word, n_occurrences) for train tokens seen at least ``min_count`` times."""
    return (
        _explode_terms(train_tokens, F.col("filtered_words"), name="word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
        .where(F.col("n_occurrences") >= min_count)
    )


def word2vec_estimator(input_col: str = "filtered_words", output_col: str = "features") -> SkipGram:
    """128-d skip-gram word vectors: min count 10, window 5, one pass, seed 42."""
    return SkipGram(
        inputCol=input_col, outputCol=output_col, size=W2V_SIZE, min_count=W2V_MIN_COUNT, window=W2V_WINDOW, seed=SEED
    )
