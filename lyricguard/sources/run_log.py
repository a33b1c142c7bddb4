"""The latest record of every training and evaluation run.

Jobs write their record here as well as to their own metrics file, so models are
compared without looking through job folders.  A run replaces its own earlier
record and leaves those of all others.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.operators.metrics import METRIC_COLUMNS
from lyricguard.sources.keyed_table import VERSION, KeyedTable
from lyricguard.sources.workspace import job_dir

SCHEMA = (
    "run string, model string, train_rows long, test_rows long, "
    + "".join(f"{name} double, " for name in METRIC_COLUMNS)
    + "train_time_s double, total_time_s double, finished_at timestamp, settings string"
)


def latest(rows: DataFrame) -> DataFrame:
    """Each run's record of the highest version."""
    key, *rest = rows.columns
    return rows.groupBy(key).agg(F.max_by(F.struct(*rest), VERSION).alias("record")).select(key, "record.*")


def run_log(spark: SparkSession, source_dir: str) -> KeyedTable:
    return KeyedTable(spark, job_dir(spark, source_dir, "run_log"), "run", SCHEMA, latest, buckets=4)


def log_run(spark: SparkSession, source_dir: str, run: str, record: Mapping) -> None:
    """Store ``record`` as the latest of ``run``; entries without a column of their own go to ``settings`` as JSON."""
    log = run_log(spark, source_dir)
    columns = spark.createDataFrame([], SCHEMA).columns
    row = dict(record) | {"run": run, "finished_at": dt.datetime.now(dt.timezone.utc)}
    row["settings"] = json.dumps({key: value for key, value in record.items() if key not in columns}, sort_keys=True)
    log.merge(spark.createDataFrame([tuple(row.get(name) for name in columns)], SCHEMA), "runs", log.version)


def logged_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per run with its latest record."""
    return run_log(spark, source_dir).read().drop(VERSION)
