"""Metrics on hand-built predictions, and exact AUC against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from lyricguard.operators import metrics as M

SCHEMA = "g int, label int, prediction double, score double"


def _fixture(spark):
    pos = [0.9, 0.6, 0.4]
    neg = [0.7, 0.6, 0.3, 0.2, 0.1]
    rows = [(0, 1, 1.0 if s >= 0.5 else 0.0, s) for s in pos] + [(0, 0, 1.0 if s >= 0.5 else 0.0, s) for s in neg]
    return spark.createDataFrame(rows, SCHEMA)


def test_fixture_values(spark):
    r = M.evaluate(_fixture(spark), ["g"]).collect()[0]
    c = M.confusion_counts(_fixture(spark), ["g"]).collect()[0]
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 2, 1, 3)
    assert r["accuracy"] == 0.625
    assert r["f1_explicit"] == 0.5714 and r["f1_not_explicit"] == 0.6667
    assert r["f1_macro"] == 0.619 and r["f1_weighted"] == 0.631
    assert r["precision_weighted"] == 0.6563 and r["recall_weighted"] == 0.625
    assert r["auc_roc"] == 0.7667


def test_one_class_and_no_positive_predictions(spark):
    one_class = spark.createDataFrame([(0, 0, 0.0, 0.1), (0, 0, 1.0, 0.9)], SCHEMA)
    r = M.evaluate(one_class, ["g"]).collect()[0]
    assert r["f1_explicit"] is None and r["f1_macro"] is None and r["auc_roc"] is None
    none_predicted = spark.createDataFrame([(0, 1, 0.0, 0.2), (0, 0, 0.0, 0.1)], SCHEMA)
    r = M.evaluate(none_predicted, ["g"]).collect()[0]
    assert r["f1_explicit"] == 0.0 and r["auc_roc"] == 1.0


def test_equal_scores_give_half_and_single_row(spark):
    ties = spark.createDataFrame([(0, 1, 1.0, 0.5), (0, 0, 1.0, 0.5), (0, 1, 1.0, 0.5)], SCHEMA)
    assert M.evaluate(ties, ["g"]).collect()[0]["auc_roc"] == 0.5
    single = spark.createDataFrame([(0, 1, 1.0, 0.5)], SCHEMA)
    r = M.evaluate(single, ["g"]).collect()[0]
    assert r["n_rows"] == 1 and r["accuracy"] == 1.0
    empty = spark.createDataFrame([], SCHEMA)
    assert M.evaluate(empty, ["g"]).count() == 0


def _brute_auc(rows):
    pos = [s for _, y, _, s in rows if y == 1 and s is not None and s == s]
    neg = [s for _, y, _, s in rows if y == 0 and s is not None and s == s]
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_exact_auc_matches_brute_force_with_a_hot_group(spark, parts):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 0 if i % 3 == 0 else rng.randint(1, 6)  # group 0 holds a third of all rows
        y = rng.randint(0, 1)
        s = round(rng.random(), 2) if rng.random() > 0.05 else (None if rng.random() < 0.5 else float("nan"))
        rows.append((g, y, 1.0 if (s or 0) >= 0.5 else 0.0, s))
    rows.append((99, 1, 1.0, 0.3))  # one class only
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {r["g"]: r["auc_roc"] for r in M.auc_exact(df, ["g"], num_ranges=parts).collect()}
    binned = {r["g"]: r["auc_roc"] for r in M.auc_binned(df, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        want = _brute_auc([r for r in rows if r[0] == g])
        if want is None:
            assert got[g] is None and binned[g] is None
        else:
            assert abs(got[g] - want) < 1e-12
            assert abs(binned[g] - want) <= 0.01


def test_auc_matches_mllib_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(3)
    rows = [(0, rng.randint(0, 1), 0.0, rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, SCHEMA)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", numBins=0)
    want = ev.evaluate(df.withColumn("y", F.col("label").cast("double")))
    got = M.auc_exact(df).collect()[0]["auc_roc"]
    assert abs(got - want) < 1e-9


def test_classification_report_rows(spark):
    counts = M.confusion_counts(_fixture(spark), ["g"])
    rows = {r["report_row"]: r for r in M.classification_report(counts, ["g"]).collect()}
    assert set(rows) == {"Clean", "Explicit", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1"] == 0.625
    assert rows["Explicit"]["support"] == 3 and rows["Clean"]["support"] == 5
    assert rows["weighted avg"]["recall"] == pytest.approx(0.625)


def test_binned_auc_falls_back_to_exact_for_crowded_scores(spark):
    rng = random.Random(5)
    rows = [(1, rng.randint(0, 1), 0.0, 0.5 + rng.random() * 1e-6) for _ in range(400)]
    rows += [(2, rng.randint(0, 1), 0.0, rng.random()) for _ in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {r["g"]: r["auc_roc"] for r in M.auc_exact(df, ["g"]).collect()}
    binned = {r["g"]: r["auc_roc"] for r in M.auc_binned(df, ["g"]).collect()}
    assert abs(binned[1] - exact[1]) < 1e-12
    assert abs(binned[2] - exact[2]) <= 0.01
    overall = M.auc_binned(df.where("g = 1")).collect()[0]["auc_roc"]
    assert abs(overall - exact[1]) < 1e-12


def test_best_threshold_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(g, int(rng.random() < 0.3), float(rng.random() < 0.5), rng.choice([0.5, round(rng.random(), 2)])) for g in (0, 1, 1, 1) for _ in range(400)]
    rows += [(2, 0, 0.0, 0.1), (3, 1, 1.0, None), (4, 1, 0.0, 0.3), (4, 0, 1.0, float("nan"))]
    ranges = M.score_ranges(spark.createDataFrame(rows, SCHEMA).repartition(7), ["g"]).cache()
    assert ranges.select("chunk").distinct().count() > 1 or ranges.count() < 300
    got = {r["g"]: tuple(r)[1:] for r in M.best_thresholds(ranges, ["g"]).collect()}
    assert got.keys() == {0, 1, 2, 4}
    assert got[2] == (1, None, None, None, None, None)
    for group in (0, 1, 4):
        own = [r for r in rows if r[0] == group and r[3] is not None and r[3] == r[3]]
        positives = sum(r[1] for r in own)

        def f1(picked):
            return 2 * sum(r[1] for r in picked) / (len(picked) + positives)

        best, threshold = max((f1([r for r in own if r[3] >= t]), t) for t in {r[3] for r in own})
        picked = [r for r in own if r[3] >= threshold]
        hits = sum(r[1] for r in picked)
        assert got[group] == (len(own), threshold, hits / len(picked), hits / positives, best, f1([r for r in own if r[2] == 1.0]))
