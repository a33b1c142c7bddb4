"""Small files and folder checks through Spark's own file systems, so that any path works that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _located(spark, path)
    return fs.exists(at)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end; a writer that was stopped leaves no ``_SUCCESS`` file."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to one file, replacing it."""
    fs, at = _located(spark, path)
    stream = fs.create(at, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of one file; null when there is none."""
    fs, at = _located(spark, path)
    if not fs.exists(at):
        return None
    stream = fs.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made."""
    fs, at = _located(spark, path)
    fs.delete(at, True)
