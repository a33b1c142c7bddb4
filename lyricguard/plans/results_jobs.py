"""The results review: stored run records, model comparison, best model, per-class reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyricguard.operators import metrics as M
from lyricguard.plans.evaluation_jobs import run_predictions
from lyricguard.sources import metric_files as MF
from lyricguard.sources.sinks import materialize
from lyricguard.sources.tables import read_table
from lyricguard.sources.workspace import job_dir

log = logging.getLogger(__name__)

METRIC_FILES = "metric_files"


def _files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, METRIC_FILES, ["path", "body"])


def read_metric_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All readable run records; the paths that gave none are stored as a side table."""
    files = _files(spark, source_dir)
    records = MF.metric_records(files)
    out = job_dir(spark, source_dir, "metric_records")
    stored = materialize(records, f"{out}/records")
    unreadable = materialize(MF.unreadable_paths(files, stored), f"{out}/unreadable")
    for row in unreadable.limit(20).collect():
        log.warning("no metrics record in %s", row["path"])
    return stored.select(*MF.RECORD_COLUMNS)


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return MF.model_comparison(MF.metric_records(_files(spark, source_dir)))


def best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return MF.best_record(MF.metric_records(_files(spark, source_dir)))


def results_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class reports of each model's best run, flagged with the overall best stored model.

    Runs are evaluated from their stored predictions in one confusion-count
    aggregate; each model's run with the highest weighted F1 (ties: lowest
    run_id) is chosen, and its five report rows are returned with
    ``is_best_model`` set for the model of the best stored record.  The
    ranking window holds one row per run.
    """
    best = MF.best_record(MF.metric_records(_files(spark, source_dir))).select(F.col("model").alias("best_model"))
    preds = run_predictions(spark, source_dir)
    counts = M.confusion_counts(preds, ["run_id", "model"])
    per_run = M.weighted_metrics(counts, ["run_id", "model"])
    rank = Window.partitionBy("model").orderBy(F.col("f1_weighted").desc_nulls_last(), "run_id")
    chosen = per_run.withColumn("rank", F.row_number().over(rank)).where("rank = 1").select("run_id", "model")
    report = M.classification_report(counts.join(chosen, on=["run_id", "model"], how="left_semi"), ["run_id", "model"])
    return report.join(best, F.col("model") == F.col("best_model"), "left").select(
        "model",
        "run_id",
        "report_row",
        "precision",
        "recall",
        "f1",
        "support",
        F.col("best_model").isNotNull().alias("is_best_model"),
    )
