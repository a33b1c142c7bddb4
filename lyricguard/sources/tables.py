"""Reading the input tables.

Tables are Parquet, one file or folder per table under a base folder.  Readers
select only the columns a job needs so the scan's ``ReadSchema`` is pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lyricguard.sources.files import exists


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: the folder ``name`` where there is one, else ``name.parquet``."""
    folder = f"{base_dir.rstrip('/')}/{name}"
    return folder if exists(spark, folder) else f"{folder}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than cores.

    A Parquet file is split by row group, so a small table written as one
    row group scans as a single task and every per-row step after it (the
    regex cleaning, model inference) would run on one core.  Large inputs
    already span many partitions and pass through untouched, so this never
    adds a shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the input as it is
        return df
    return df.repartition(target) if current < target else df


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    spread_out: bool = False,
) -> DataFrame:
    """Read one table, optionally keeping only ``columns``.

    ``spread_out`` spreads a table that scans as too few tasks before heavy
    per-row work (see :func:`spread`).
    """
    df = spark.read.parquet(table_path(spark, base_dir, name))
    if columns:
        df = df.select(*columns)
    return spread(df) if spread_out else df
