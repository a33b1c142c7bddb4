"""Model invariants on a separable corpus built for the test."""

import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lyricguard.operators import features as FT
from lyricguard.operators import models as MD

# Made-up vocabulary: each class has its own marker words among shared filler.
FILLER = [f"filler{i}" for i in range(20)]
MARKERS = {1: ["rough", "harsh", "brutal", "savage"], 0: ["gentle", "calm", "sweet", "tender"]}


def _corpus(spark, n=400, positive_share=0.28):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        label = 1 if i < int(n * positive_share) else 0
        words = [rng.choice(FILLER) for _ in range(16)] + [rng.choice(MARKERS[label]) for _ in range(4)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), label, "test" if i % 5 == 0 else "train"))
    return spark.createDataFrame(rows, "song_id long, text string, label int, split string")


def _check_predictions(preds, test):
    rows = preds.select("song_id", "label", "prediction", "score").collect()
    assert len(rows) == test.count() == len({r["song_id"] for r in rows})
    accuracy = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    majority = max(sum(r["label"] for r in rows), sum(1 - r["label"] for r in rows)) / len(rows)
    assert accuracy > majority
    return rows


def test_tfidf_models_beat_majority_and_fit_on_train_only(spark):
    corpus = _corpus(spark)
    train, test = corpus.where("split = 'train'"), corpus.where("split = 'test'")
    features = FT.fit_tfidf(train)
    assert features.stages[-1].numDocs == train.count()
    train_f = MD.with_label_value(features.transform(train))
    test_f = MD.with_label_value(features.transform(test))
    for name in ("naive_bayes", "logistic_regression"):
        model = MD.tfidf_classifier(name).fit(train_f)
        rows = _check_predictions(MD.predict_with_score(model, test_f), test)
        assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    svm = MD.tfidf_classifier("linear_svm").fit(train_f)
    rows = _check_predictions(MD.predict_with_score(svm, test_f, margin=True), test)
    assert all((r["score"] > 0) == (r["prediction"] == 1.0) for r in rows)


def test_word2vec_mlp_survives_save_and_load(spark, tmp_path):
    corpus = _corpus(spark)
    train = MD.with_label_value(corpus.where("split = 'train'"))
    test = corpus.where("split = 'test'")
    model = MD.word2vec_mlp_pipeline().fit(train)
    before = MD.predict_with_score(model, test).select("song_id", "prediction", "score")
    _check_predictions(MD.predict_with_score(model, test), test)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    after = MD.predict_with_score(PipelineModel.load(path), test).select("song_id", "prediction", "score")
    joined = before.join(after.withColumnsRenamed({"prediction": "p2", "score": "s2"}), "song_id")
    assert joined.count() == test.count()
    assert joined.where((F.col("prediction") != F.col("p2")) | (F.abs(F.col("score") - F.col("s2")) > 1e-12)).count() == 0


def test_boosted_trees_on_informative_buckets_decide_alike(spark):
    corpus = _corpus(spark, n=200)
    train, test = corpus.where("split = 'train'"), corpus.where("split = 'test'")
    features = FT.fit_tfidf(train)
    buckets = MD.informative_buckets(features)
    assert 0 < len(buckets) < FT.NUM_HASH_BUCKETS
    train_f = MD.keep_informative(MD.with_label_value(features.transform(train)), buckets)
    test_f = MD.keep_informative(MD.with_label_value(features.transform(test)), buckets)
    full = MD.predict_with_score(MD.tfidf_classifier("gbt").fit(train_f), test_f).select("song_id", "prediction", "score")
    narrow = MD.predict_with_score(MD.tfidf_classifier("gbt", MD.INFORMATIVE).fit(train_f), test_f)
    narrow = narrow.select("song_id", F.col("prediction").alias("p2"), F.col("score").alias("s2"))
    joined = full.join(narrow, "song_id")
    assert joined.count() == test.count()
    assert joined.where((F.col("prediction") != F.col("p2")) | (F.abs(F.col("score") - F.col("s2")) > 1e-9)).count() == 0
