"""Every training and encoding job on the smallest tables, and what their saved models do."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lyricguard.functions.text import clean_text, normalize_label
from lyricguard.operators.models import TFIDF_MODELS
from lyricguard.plans import model_jobs as J
from lyricguard.plans.corpus_jobs import stored_corpus
from lyricguard.sources.run_log import logged_runs

TFIDF_JOBS = [J.naive_bayes_tfidf, J.logistic_regression_tfidf, J.linear_svm_tfidf, J.random_forest_tfidf, J.gbt_tfidf]


def check_test_split(spark, source, predictions):
    """One prediction per test song, its label copied."""
    rows = predictions.select("song_id", "label", "prediction", "score").collect()
    labels = {r["song_id"]: r["label"] for r in stored_corpus(spark, source, "test").collect()}
    assert {r["song_id"]: r["label"] for r in rows} == labels and len(rows) == len(labels)
    assert all(r["prediction"] in (0.0, 1.0) for r in rows)
    return rows


@pytest.mark.parametrize("job", TFIDF_JOBS, ids=lambda job: job.__name__)
def test_tfidf_jobs(spark, sf0001, job):
    check_test_split(spark, sf0001, job(spark, sf0001))
    record = logged_runs(spark, sf0001).where(F.col("run") == job.__name__.removesuffix("_tfidf")).first()
    # The total covers the features as well.
    assert record["total_time_s"] >= record["train_time_s"] and '"features_time_s"' in record["settings"]


def test_classifier_comparison(spark, sf0001):
    rows = J.tfidf_classifier_comparison(spark, sf0001).collect()
    assert {r["model"] for r in rows} == set(TFIDF_MODELS)


def test_sampled_classifier(spark, sf0001, sf001):
    for source in (sf0001, sf001):
        rows = J.sampled_embedding_classifier(spark, source)
        found = check_test_split(spark, source, rows)
        assert all(r["score"] == r["prediction"] for r in found)
        assert rows.where("prediction_str NOT IN ('0', '1')").isEmpty()


def test_main_models_and_their_reload(spark, sf0001):
    rows = {r["model"]: r for r in J.main_model_comparison(spark, sf0001).collect()}
    assert set(rows) == set(J.MAIN_MODELS)
    split = {r["split"]: r["count"] for r in stored_corpus(spark, sf0001).groupBy("split").count().collect()}
    assert all((r["train_rows"], r["test_rows"]) == (split["train"], split["test"]) for r in rows.values())
    for reload, train in (
        (J.reload_model_and_rescore, J.word2vec_mlp_training),
        (J.reload_encoder_model_and_rescore, J.encode_and_train_mlp),
    ):
        before = {r["song_id"]: r["score"] for r in train(spark, sf0001).collect()}
        after = {r["song_id"]: r["score"] for r in reload(spark, sf0001).collect()}
        assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-6 for k in before)


def test_changed_songs_never_get_an_older_model(spark, sf0001, tmp_path):
    source = tmp_path / "songs"
    source.mkdir()
    table = source / "songs_raw.parquet"
    shutil.copyfile(f"{sf0001}/songs_raw.parquet", table)
    J.encoder_model(spark, str(source))
    loaded = []
    train = J.encode_and_train_mlp
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(J, "encode_and_train_mlp", lambda *args: loaded.append(args) or train(*args))
        J.encoder_model(spark, str(source))
        assert not loaded
        songs = pq.read_table(table)
        pq.write_table(songs.slice(0, songs.num_rows // 2), table)
        J.encoder_model(spark, str(source))
        assert len(loaded) == 1


def test_unlabelled_songs_get_labels(spark, sf001):
    got = {r["song_id"]: (r["prediction"], r["score"]) for r in J.label_unlabelled_songs(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet").where(F.col("text").isNotNull() & normalize_label("Explicit").isNull())
    texts = {r[0]: r[1] for r in raw.select("song_id", clean_text("text")).collect()}
    assert set(got) == {song for song, text in texts.items() if len(text.split(" ")) >= 5}
    by_text = {}
    for song, found in got.items():
        assert by_text.setdefault(texts[song], found) == found
        assert found[0] == float(found[1] > 0.5)
