"""Run records: each run keeps its latest one."""

from lyricguard.operators import metrics as M
from lyricguard.plans import evaluation_jobs as J
from lyricguard.sources.keyed_table import KeyedTable
from lyricguard.sources.run_log import latest, log_run, logged_runs
from lyricguard.sources.workspace import job_dir


def test_a_run_replaces_only_its_own_record(spark, tmp_path):
    source = str(tmp_path / "songs")
    log_run(spark, source, "a", {"model": "a", "accuracy": 0.5, "layers": [2, 1]})
    log_run(spark, source, "b", {"model": "b", "accuracy": 0.6, "train_rows": 7})
    log_run(spark, source, "a", {"model": "a", "accuracy": 0.7})
    rows = {r["run"]: r for r in logged_runs(spark, source).collect()}
    assert {run: r["accuracy"] for run, r in rows.items()} == {"a": 0.7, "b": 0.6}
    assert rows["b"]["train_rows"] == 7 and rows["a"]["settings"] == "{}"


def test_runs_that_are_not_evaluated_again_keep_their_records(spark, tmp_path):
    source, schema = str(tmp_path / "runs"), "run_id long, model string, song_id long, label int, prediction double, score double"

    def evaluate(rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{source}/run_predictions.parquet")
        return {r["run_id"]: r["accuracy"] for r in J.evaluate_runs(spark, source).collect()}

    assert evaluate([(1, "m", 5, 1, 1.0, 0.9), (2, "m", 5, 1, 0.0, 0.1)]) == {1: 1.0, 2: 0.0}
    assert evaluate([(2, "m", 5, 1, 1.0, 0.9)]) == {2: 1.0}
    schema = M.evaluate(spark.createDataFrame([], schema), ["run_id", "model"]).schema
    stored = KeyedTable(spark, job_dir(spark, source, "run_metrics"), "run_id", schema, latest).read()
    assert {r["run_id"]: r["accuracy"] for r in stored.collect()} == {1: 1.0, 2: 1.0}
