"""Shared pieces of the streaming jobs: idempotent micro-batch writes and stream sources."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under ``batch_id=<id>``, replacing that partition if it exists.

    A batch replayed after a restart therefore overwrites its earlier output.
    """
    (
        df.withColumn(BATCH_ID, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``path`` (empty with ``schema`` when none were written)."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())]))
        raise


def parquet_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    """Parquet files landing in ``landing_dir``, oldest first, ``files_per_trigger`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def relative_path(file_path: Column, root: str) -> Column:
    """A source file's path relative to ``root`` (the landing folder)."""
    tail = re.escape(root.rstrip("/").split("://")[-1].lstrip("/")) + "/(.*)$"
    return F.regexp_extract(file_path, tail, 1)


def run_available(query_builder, checkpoint_dir: str) -> StreamingQuery:
    """Start a query that processes everything available now, then wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
