"""Sampling, feature and encoder-output jobs over the stored corpus."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.operators import embeddings as E
from lyricguard.operators import features as FT
from lyricguard.operators import sampling as S
from lyricguard.plans.corpus_jobs import stored_corpus
from lyricguard.sources.sinks import materialize
from lyricguard.sources.tables import read_table
from lyricguard.sources.workspace import job_dir

ENCODER_OUTPUTS = "encoder_outputs"
INFERENCE_BATCHES = 4


def stratified_train_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2.52% same-fraction sample of the train split used by the sampled classifier."""
    train = stored_corpus(spark, source_dir, "train")
    return S.stratified_sample(train, S.SAMPLED_CLASSIFIER_FRACTION).select("song_id", "text", "label")


def sample_to_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus reduced to about 100,000 rows, or whole when smaller."""
    return S.sample_to_target(stored_corpus(spark, source_dir), S.SAMPLE_TARGET_ROWS).select(
        "song_id", "text", "label", "split"
    )


def limit_for_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 1,000 test rows with the lowest song_id, spread over four partitions."""
    test = stored_corpus(spark, source_dir, "test").select("song_id", "text", "label")
    return S.limit_for_inference(test, S.INFERENCE_LIMIT, S.INFERENCE_PARTITIONS)


def split_inference_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows with their inference batch in 0..3."""
    test = stored_corpus(spark, source_dir, "test").select("song_id", "text", "label")
    return S.split_batches(test, INFERENCE_BATCHES)


def _tokens(spark: SparkSession, source_dir: str, split: str | None = None) -> DataFrame:
    return FT.tokenize(stored_corpus(spark, source_dir, split))


def tokenize_and_filter_stopwords(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tokens(spark, source_dir).select("song_id", "words", "filtered_words")


def term_idf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document frequency and idf of each filtered word of the train split."""
    return FT.term_idf(_tokens(spark, source_dir, "train"))


def tfidf_document_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """tf and tf x train-idf for each (document, term) of the whole corpus."""
    tokens = _tokens(spark, source_dir)
    idf = FT.term_idf(tokens.where(F.col("split") == "train"))
    return FT.tfidf_weights(tokens, idf)


def explicit_word_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that set explicit lyrics apart, over the whole corpus."""
    return FT.word_association(stored_corpus(spark, source_dir))


def hashed_tfidf_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """20,000-bucket hashed TF-IDF entries per document, IDF fitted on train."""
    corpus = stored_corpus(spark, source_dir)
    model = FT.fit_tfidf(corpus.where(F.col("split") == "train"))
    return FT.hashed_tfidf_rows(model, corpus).select(
        "song_id", F.col("bucket").cast("int").alias("bucket"), "tf", "weight"
    )


def word2vec_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train words seen at least 10 times; an empty vocabulary is an error."""
    vocab = FT.word2vec_vocabulary(_tokens(spark, source_dir, "train"))
    if vocab.isEmpty():
        raise ValueError("the train split yields an empty Word2Vec vocabulary")
    return vocab


def _word2vec(spark: SparkSession, source_dir: str):
    tokens = _tokens(spark, source_dir)
    model = FT.word2vec_estimator().fit(tokens.where(F.col("split") == "train"))
    return model, tokens


def word2vec_word_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One learned 128-d vector per vocabulary word of the train split."""
    model, _ = _word2vec(spark, source_dir)
    return model.vectors().select("word", "vector")


def word2vec_document_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each corpus document's mean word vector (unknown words count in the divisor)."""
    model, tokens = _word2vec(spark, source_dir)
    return model.transform(tokens).select(
        "song_id", "split", "label", vector_to_array("features").alias("vector")
    )


def _encoder_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ENCODER_OUTPUTS, ["song_id", "encoder", "annotations", "encoded_at"])


def mean_pool_token_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.pooled_token_vectors(_encoder_outputs(spark, source_dir))


def extract_sentence_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed 512-d sentence vectors, stored as an intermediate feature table."""
    vectors = E.sentence_embeddings(_encoder_outputs(spark, source_dir))
    return materialize(vectors, job_dir(spark, source_dir, "sentence_embeddings")).select(
        "song_id", "encoder", "encoded_at", "embedding"
    )


def embedding_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.embedding_quality(_encoder_outputs(spark, source_dir))


def embedding_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.embedding_coverage(stored_corpus(spark, source_dir), _encoder_outputs(spark, source_dir))
