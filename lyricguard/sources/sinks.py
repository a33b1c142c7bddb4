"""Writers: raw zone, corpus splits, staged tables, batch partitions, previews, records.

Every writer replaces what it owns instead of appending, so a rerun or a
retried task leaves the same table behind.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lyricguard.sources.files import delete_folder


#: Setting by which Spark deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Writes inside the block remove their shuffle files when they end, not when Python lets go of their plans."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def land_raw(raw: DataFrame, path: str) -> None:
    """Overwrite the raw zone with every row and column of ``raw``."""
    raw.write.mode("overwrite").parquet(path)


def write_splits(corpus: DataFrame, path: str) -> None:
    """Store the corpus partitioned by ``split`` so readers of one side prune the other."""
    with shuffles_removed(corpus.sparkSession):
        corpus.write.mode("overwrite").partitionBy("split").parquet(path)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    This cuts the lineage at a shared-storage table: later stages read the
    stored result instead of recomputing it, and a lost executor only costs
    the files it had not yet written.  The shuffle files of the write go with it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged_table(df: DataFrame, parent: str, partition_by: Sequence[str] = ()):
    """Write ``df`` to a new folder under ``parent``, yield it read back, and remove the folder on exit.

    For intermediate results that only the current job reads (vectors
    before training, features before fitting).  Only the folder created
    here is removed.
    """
    path = f"{parent.rstrip('/')}/staged-{uuid.uuid4().hex}"
    try:
        yield materialize(df, path, partition_by)
    finally:
        delete_folder(df.sparkSession, path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], replace_all: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    With ``replace_all`` the whole target is cleared first (a fresh run);
    otherwise dynamic partition overwrite replaces exactly the partitions
    present in ``df``, so a retried batch replaces its earlier output.
    """
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def export_preview(df: DataFrame, path: str, order_by: Sequence[str], n: int = 1) -> None:
    """Write the first ``n`` rows in ``order_by`` order as one JSON-lines file."""
    df.orderBy(*order_by).limit(n).coalesce(1).write.mode("overwrite").json(path)


def read_preview(spark: SparkSession, path: str, schema: T.StructType, order_by: Sequence[str]) -> DataFrame:
    """The first line of a preview as a one-row DataFrame; empty when missing or empty."""
    try:
        df = spark.read.schema(schema).json(path)
    except Exception as exc:  # a missing preview folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.orderBy(*order_by).limit(1)


def write_records(spark: SparkSession, records: Mapping | Iterable[Mapping], path: str) -> None:
    """Replace a run's metrics file with one JSON record or a list of records.

    A list is written as one JSON array document, one object per model.
    """
    if isinstance(records, Mapping):
        body = json.dumps(dict(records), allow_nan=True)
    else:
        body = json.dumps([dict(r) for r in records], allow_nan=True)
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("overwrite").text(path)
