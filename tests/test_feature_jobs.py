"""Sampling, feature and encoder-output jobs against reference SQL and brute force."""

import math
import os
from collections import Counter

import pytest

from lyricguard.plans import feature_jobs as J
from lyricguard.plans import feature_sql as S
from lyricguard.plans.corpus_sql import PREPARE_CORPUS_SQL
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (J.stratified_train_sample, S.STRATIFIED_TRAIN_SAMPLE_SQL),
    (J.sample_to_target, S.SAMPLE_TO_TARGET_SQL),
    (J.limit_for_inference, S.LIMIT_FOR_INFERENCE_SQL),
    (J.split_inference_batches, S.SPLIT_INFERENCE_BATCHES_SQL),
    (J.tokenize_and_filter_stopwords, S.TOKENIZE_AND_FILTER_STOPWORDS_SQL),
    (J.term_idf, S.TERM_IDF_SQL),
    (J.tfidf_document_weights, S.TFIDF_DOCUMENT_WEIGHTS_SQL),
    (J.explicit_word_association, S.EXPLICIT_WORD_ASSOCIATION_SQL),
    (J.word2vec_vocabulary, S.WORD2VEC_VOCABULARY_SQL),
    (J.mean_pool_token_embeddings, S.MEAN_POOL_TOKEN_EMBEDDINGS_SQL),
    (J.extract_sentence_embeddings, S.EXTRACT_SENTENCE_EMBEDDINGS_SQL),
    (J.embedding_quality_audit, S.EMBEDDING_QUALITY_AUDIT_SQL),
    (J.embedding_coverage, S.EMBEDDING_COVERAGE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_stop_word_constant_is_the_spark_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(S.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    mask = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & mask
    n = len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4:]
    k = 0
    for j, b in enumerate(tail):
        k ^= b << (8 * j)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_tfidf_matches_brute_force(spark, sf001):
    cols, rows = duckdb_rows(sf001, PREPARE_CORPUS_SQL)
    docs = [dict(zip(cols, r)) for r in rows]
    stop = set(S.ENGLISH_STOP_WORDS)
    buckets = {}
    for d in docs:
        words = [w for w in d["text"].lower().split(" ") if w not in stop]
        buckets[d["song_id"]] = Counter(_murmur3_32(w.encode("utf-8")) % 20000 for w in words)
    train = [d["song_id"] for d in docs if d["split"] == "train"]
    df = Counter(b for s in train for b in buckets[s])
    n = len(train)
    want = {}
    for song, counts in buckets.items():
        for b, tf in counts.items():
            idf = math.log((n + 1) / (df[b] + 1)) if df[b] >= 5 else 0.0
            want[(song, b)] = (float(tf), tf * idf)
    got = {(r["song_id"], r["bucket"]): (r["tf"], r["weight"]) for r in J.hashed_tfidf_features(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (tf, w) in want.items():
        assert got[key][0] == tf
        assert math.isclose(got[key][1], w, rel_tol=1e-9, abs_tol=1e-12)


def test_word2vec_vectors_cover_the_vocabulary(spark, sf001):
    vocab = {r["word"] for r in J.word2vec_vocabulary(spark, sf001).collect()}
    vectors = J.word2vec_word_vectors(spark, sf001).collect()
    assert {r["word"] for r in vectors} == vocab
    assert all(len(r["vector"]) == 128 for r in vectors)


def test_word2vec_document_vectors_one_per_document(spark, sf001):
    rows = J.word2vec_document_vectors(spark, sf001).collect()
    _, corpus = duckdb_rows(sf001, PREPARE_CORPUS_SQL)
    assert len(rows) == len(corpus) == len({r["song_id"] for r in rows})
    assert all(len(r["vector"]) == 128 for r in rows)
