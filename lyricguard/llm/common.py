"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyricguard.functions.python_side import ship_package
from lyricguard.sources.files import delete_folder
from lyricguard.sources.sinks import shuffles_removed
from lyricguard.sources.workspace import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, by any path Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def in_bucket(id_column: str, buckets: int, bucket: int) -> Column:
    """Whether crc32 of the id, written as text, falls in ``bucket`` of ``buckets``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets == bucket, F.lit(False))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back; the shuffle files of the write are removed with it."""
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts the lineage: losing an executor later repeats only
    the reading.
    """
    return write_and_read(df, shared_path(df.sparkSession, name))


class Scratch:
    """Tables stored for the steps of one job and deleted when its ``with`` block ends."""

    def __init__(self) -> None:
        self.paths: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure: object) -> None:
        self.discard()

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function of this name, for a table that only later steps of the same job read."""
        path = shared_path(df.sparkSession, name)
        self.paths.append((df.sparkSession, path))
        return write_and_read(df, path)

    def discard(self) -> None:
        """Delete the tables stored so far."""
        while self.paths:
            delete_folder(*self.paths.pop())


def map_batches(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with this package's code sent along to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def words(text: bytes) -> list[bytes]:
    """Words of a text: A-Z lower-cased, split at ASCII white space only."""
    return text.lower().split()


def word_array(column: Column) -> Column:
    """The same words as an array column."""
    lowered = F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda word: word != "")
