"""The labelled corpus as a stored table that new songs are merged into.

The table has one row per cleaned text.  A text keeps the lowest song id seen so
far, so a merge never needs the raw rows of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.functions.hashing import split_of
from lyricguard.functions.text import word_count
from lyricguard.operators.corpus import CORPUS_COLUMNS, MIN_WORDS, labelled_candidates
from lyricguard.sources.keyed_table import VERSION, KeyedTable

SCHEMA = "text string, song_id long, label int"


def lowest_songs(rows: DataFrame) -> DataFrame:
    """The row with the lowest song id of each text; of copies, the one merged first."""
    # One number orders by song and version: for a struct, Spark would sort all texts.
    order = F.col("song_id").cast("decimal(20,0)") * F.lit(1 << 31) + F.col(VERSION)
    return rows.groupBy("text").agg(
        F.min("song_id").alias("song_id"), F.min_by("label", order).alias("label"), F.min_by(VERSION, order).alias(VERSION)
    )


def corpus_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "text", SCHEMA, lowest_songs)


def merge_candidates(table: KeyedTable, candidates: DataFrame, source: str, batch: int) -> int:
    """Merge cleaned and labelled songs (song_id, label, text), leaving out texts that are too short."""
    long_enough = candidates.select("text", "song_id", "label").where(word_count("text") >= MIN_WORDS)
    return table.merge(long_enough, source, batch)


def merge_songs(table: KeyedTable, raw: DataFrame, source: str, batch: int) -> int:
    """Merge raw song rows and return the table's version."""
    return merge_candidates(table, labelled_candidates(raw), source, batch)


def corpus_of(table: KeyedTable) -> DataFrame:
    """The corpus (song_id, text, label, split) with the ``version`` in which each row last changed."""
    return table.read().withColumn("split", split_of("text")).select(*CORPUS_COLUMNS, VERSION)
