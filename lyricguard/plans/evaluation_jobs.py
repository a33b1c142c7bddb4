"""Evaluation jobs over stored predictions and pretrained classifier outputs.

Training runs leave test predictions in ``run_predictions`` (one model per
run); pretrained classifiers leave raw annotations in ``classifier_outputs``.
These jobs turn both into decisions, confusion counts, the eight metrics,
reports and run records.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lyricguard.operators import decisions as D
from lyricguard.operators import metrics as M
from lyricguard.sources.keyed_table import VERSION, KeyedTable
from lyricguard.sources.run_log import latest
from lyricguard.sources.sinks import export_preview, materialize, read_preview, staged_table, write_partitions, write_records
from lyricguard.sources.tables import read_table
from lyricguard.sources.workspace import job_dir

PREDICTIONS = "run_predictions"
OUTPUTS = "classifier_outputs"
SENSITIVITY_THRESHOLDS = (0.5, 0.6)
PREVIEW_ROWS = 10


def run_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored test predictions, one row per (run_id, song_id).

    Rows repeated within a run are identical copies, so ``distinct`` (a hash
    aggregate) removes them.
    """
    cols = ["run_id", "model", "song_id", "label", "prediction", "score"]
    return read_table(spark, source_dir, PREDICTIONS, cols).distinct()


def _with_all_runs(counts: DataFrame, per_run: DataFrame) -> DataFrame:
    """Left-join a per-run result onto every run, so runs without scores keep a row."""
    return counts.select("run_id").join(per_run, on="run_id", how="left")


def confusion_matrix_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = M.confusion_counts(run_predictions(spark, source_dir), ["run_id", "model"])
    return counts.select("run_id", "model", "tp", "fp", "fn", "tn")


def per_class_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = M.confusion_counts(run_predictions(spark, source_dir), ["run_id"])
    return M.per_class_metrics(counts, ["run_id"])


def weighted_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = M.confusion_counts(run_predictions(spark, source_dir), ["run_id"])
    return M.weighted_metrics(counts, ["run_id"])


def auc_roc_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    preds = run_predictions(spark, source_dir)
    runs = preds.select("run_id").distinct()
    auc = M.auc_exact(preds, ["run_id"])
    return _with_all_runs(runs, auc).select(
        "run_id", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"), "auc_roc"
    )


def auc_roc_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    preds = run_predictions(spark, source_dir)
    runs = preds.select("run_id").distinct()
    return _with_all_runs(runs, M.auc_binned(preds, ["run_id"])).select("run_id", "auc_roc")


def evaluate_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight metrics per run, stored as one record per run.

    A run replaces its own earlier record; those of runs that are not evaluated
    this time stay.
    """
    metrics = M.evaluate(run_predictions(spark, source_dir), ["run_id", "model"])
    metrics = metrics.select("run_id", "model", "n_rows", *M.METRIC_COLUMNS)
    records = KeyedTable(spark, job_dir(spark, source_dir, "run_metrics"), "run_id", metrics.schema, latest)
    version = records.merge(metrics, "evaluation", records.version)
    return records.read().where(F.col(VERSION) == version).drop(VERSION)


def best_explicit_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The score threshold with the best F1 for explicit songs per run, beside the F1 of its own predictions."""
    out = job_dir(spark, source_dir, "thresholds")
    with staged_table(M.score_ranges(run_predictions(spark, source_dir), ["run_id"]), out) as ranges:
        return materialize(M.best_thresholds(ranges, ["run_id"]), f"{out}/best")


def classification_report_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = M.confusion_counts(run_predictions(spark, source_dir), ["run_id"])
    return M.classification_report(counts, ["run_id"])


def _outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, OUTPUTS, ["song_id", "label", "model", "batch", "scored_at", "annotations"])


def decode_zero_shot(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.decode_model(_outputs(spark, source_dir), D.ZERO_SHOT)


def decode_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.decode_model(_outputs(spark, source_dir), D.TOXICITY)


def threshold_category_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.decode_model(_outputs(spark, source_dir), D.TOXIC_CATEGORIES, D.DEFAULT_THRESHOLD)


def pretrained_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decide, store the predictions, read them back and evaluate each pretrained model.

    A run record per model (metrics, threshold, timings) is written as one
    JSON list, replacing the previous one.
    """
    out = job_dir(spark, source_dir, "pretrained_evaluation")
    started = time.time()
    decisions = D.decide_outputs(_outputs(spark, source_dir), D.DEFAULT_THRESHOLD)
    write_partitions(decisions, f"{out}/predictions", ["model"], replace_all=True)
    infer_s = time.time() - started
    stored = spark.read.parquet(f"{out}/predictions")
    metrics = M.evaluate(stored, ["model"]).select("model", "n_rows", *M.METRIC_COLUMNS)
    rows = metrics.collect()
    eval_s = time.time() - started - infer_s
    records = [
        {
            **row.asDict(),
            "threshold": D.DEFAULT_THRESHOLD if row["model"] == D.TOXIC_CATEGORIES else None,
            "infer_time_s": round(infer_s, 1),
            "eval_time_s": round(eval_s, 1),
            "total_time_s": round(time.time() - started, 1),
        }
        for row in rows
    ]
    write_records(spark, records, f"{out}/records")
    return spark.createDataFrame(rows, metrics.schema)


def threshold_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category rule evaluated at the documented 0.60 and the default 0.50 thresholds."""
    sweep = D.threshold_sweep(_outputs(spark, source_dir), SENSITIVITY_THRESHOLDS)
    metrics = M.evaluate(sweep, ["threshold"])
    predicted = sweep.groupBy("threshold").agg(F.count_if(F.col("prediction") == 1.0).alias("n_predicted_explicit"))
    return metrics.join(predicted, "threshold").select(
        "threshold", "n_rows", "n_predicted_explicit", *M.METRIC_COLUMNS
    )


def evaluate_by_inference_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    decisions = D.decode_model(_outputs(spark, source_dir), D.TOXIC_CATEGORIES)
    return M.evaluate(decisions, ["batch"]).select("batch", "n_rows", *M.METRIC_COLUMNS)


PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("prediction_str", T.StringType()),
        T.StructField("trigger_label", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def preview_first_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the first category decisions by song_id as JSON lines and read back the first."""
    out = job_dir(spark, source_dir, "preview")
    decisions = D.decode_model(_outputs(spark, source_dir), D.TOXIC_CATEGORIES)
    cols = [f.name for f in PREVIEW_SCHEMA.fields]
    export_preview(decisions.select(*cols), out, ["song_id", "scored_at"], PREVIEW_ROWS)
    first = read_preview(spark, out, PREVIEW_SCHEMA, ["song_id", "scored_at"])
    return first.select("song_id", "label", "prediction", "prediction_str", "trigger_label", "score")


def write_decision_batches(decisions: DataFrame, path: str, fresh: bool = True) -> None:
    """Store decisions with each inference batch in its own partition.

    A fresh run clears the target; a retry (``fresh=False``) replaces only the
    partitions of the batches it writes, so it never adds rows.
    """
    write_partitions(decisions, path, ["batch"], replace_all=fresh)


def batched_decision_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    out = job_dir(spark, source_dir, "decision_batches")
    decisions = D.decide_outputs(_outputs(spark, source_dir)).select(*D.DECISION_COLUMNS)
    write_decision_batches(decisions, out, fresh=True)
    return spark.read.parquet(out).select(*D.DECISION_COLUMNS)
