"""Evaluation and decision jobs against their reference SQL."""

import os

import pytest

from lyricguard.plans import evaluation_jobs as J
from lyricguard.plans import evaluation_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (J.confusion_matrix_per_run, S.CONFUSION_MATRIX_PER_RUN_SQL),
    (J.per_class_metrics, S.PER_CLASS_METRICS_SQL),
    (J.weighted_metrics, S.WEIGHTED_METRICS_SQL),
    (J.auc_roc_exact, S.AUC_ROC_EXACT_SQL),
    (J.evaluate_runs, S.EVALUATE_RUNS_SQL),
    (J.best_explicit_threshold, S.BEST_EXPLICIT_THRESHOLD_SQL),
    (J.classification_report_per_run, S.CLASSIFICATION_REPORT_PER_RUN_SQL),
    (J.decode_zero_shot, S.DECODE_ZERO_SHOT_SQL),
    (J.decode_toxicity, S.DECODE_TOXICITY_SQL),
    (J.threshold_category_decision, S.THRESHOLD_CATEGORY_DECISION_SQL),
    (J.batched_decision_writes, S.BATCHED_DECISION_WRITES_SQL),
    (J.pretrained_model_evaluation, S.PRETRAINED_MODEL_EVALUATION_SQL),
    (J.evaluate_by_inference_batch, S.EVALUATE_BY_INFERENCE_BATCH_SQL),
    (J.threshold_sensitivity, S.THRESHOLD_SENSITIVITY_SQL),
    (J.preview_first_prediction, S.PREVIEW_FIRST_PREDICTION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r["run_id"]: r["auc_roc"] for r in J.auc_roc_exact(spark, sf001).collect()}
    binned = {r["run_id"]: r["auc_roc"] for r in J.auc_roc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for run, value in exact.items():
        if value is None:
            assert binned[run] is None
        else:
            assert abs(binned[run] - value) <= 0.01


def test_retried_batch_leaves_the_table_unchanged(spark, sf001, tmp_path):
    from lyricguard.operators import decisions as D

    decisions = D.decide_outputs(J._outputs(spark, sf001)).select(*D.DECISION_COLUMNS)
    path = str(tmp_path / "decisions")
    J.write_decision_batches(decisions, path, fresh=True)

    def table():
        return sorted(tuple(r) for r in spark.read.parquet(path).select(*D.DECISION_COLUMNS).collect())

    before = table()
    J.write_decision_batches(decisions.where("batch = 0"), path, fresh=False)
    J.write_decision_batches(decisions.where("batch IN (1, 2)"), path, fresh=False)
    assert table() == before
    assert len(before) == len({(r[0], r[1], r[2]) for r in before})
