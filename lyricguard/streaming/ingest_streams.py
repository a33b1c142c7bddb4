"""Streaming ingest: lyric CSV files and raw song rows as they land.

* CSV files: each landed file is read whole (``wholetext``) and parsed with
  the same function as the batch ingest; records and per-file drop counts
  go to two tables keyed by micro-batch.
* Song rows: each micro-batch is merged into a stored corpus table that
  keeps the lowest song id per cleaned text, whatever order rows land in and
  however often a batch is replayed.  Rows failing a row-level check are
  quarantined with a reason.
* Daily submissions: deduplicated song rows counted per event day, with
  rows that landed more than seven days late set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lyricguard.functions.python_side import ship_package
from lyricguard.functions.text import clean_text, normalize_label
from lyricguard.operators.corpus import reject_reason
from lyricguard.sources.corpus_table import corpus_of, corpus_table, merge_candidates
from lyricguard.sources.csv_bodies import AUDIT_SCHEMA, RECORD_SCHEMA, audit_csv_files, parse_csv_files
from lyricguard.streaming.common import parquet_stream, read_batches, relative_path, run_available, write_batch

LATE_AFTER = "7 days"

RAW_SONG_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("artist", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("Explicit", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("album", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("length", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)


# --- CSV files ---------------------------------------------------------------


def csv_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """(file_name, body) of CSV files landing anywhere under ``landing_dir``."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_dir)
    )
    return files.select(
        relative_path(F.col("_metadata.file_path"), landing_dir).alias("file_name"), F.col("value").alias("body")
    )


def run_csv_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                   files_per_trigger: int = 1) -> StreamingQuery:
    """Parse every newly landed CSV file into ``out_dir/records`` and ``out_dir/audit``."""
    ship_package(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(parse_csv_files(batch), f"{out_dir}/records", batch_id)
            write_batch(audit_csv_files(batch), f"{out_dir}/audit", batch_id)
        finally:
            batch.unpersist()

    builder = csv_file_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(write)
    return run_available(builder, checkpoint_dir)


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/records", RECORD_SCHEMA).select(*RECORD_SCHEMA.fieldNames())


def ingest_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/audit", AUDIT_SCHEMA).select(*AUDIT_SCHEMA.fieldNames())


# --- corpus ------------------------------------------------------------------


def run_corpus_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1) -> StreamingQuery:
    """Merge song rows landing in ``landing_dir`` into a corpus table and quarantine those it cannot take.

    One query cleans each text once.  The table itself is the state, so the
    query keeps none, and repeating a micro-batch after a restart changes
    nothing.  The ids of songs that pass the row-level checks are stored as
    well, so duplicates can be named later.
    """
    checked = parquet_stream(spark, landing_dir, RAW_SONG_SCHEMA, files_per_trigger).select(
        "*", normalize_label("Explicit").alias("label"), clean_text("text").alias("clean")
    )
    corpus = corpus_table(spark, f"{out_dir}/corpus")

    def write(batch: DataFrame, batch_id: int) -> None:
        reason = reject_reason(F.col("text"), F.col("Explicit"), F.col("label"), F.col("clean"))
        batch = batch.withColumn("reason", reason).persist()
        try:
            rejected, passed = batch.where("reason IS NOT NULL"), batch.where("reason IS NULL")
            write_batch(rejected.drop("label", "clean"), f"{out_dir}/quarantine", batch_id)
            write_batch(passed.select("song_id"), f"{out_dir}/candidates", batch_id)
            # Named by the query, whose batch numbers start anew with a new checkpoint.
            query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or checkpoint_dir
            merge_candidates(corpus, passed.select("song_id", "label", F.col("clean").alias("text")), query, batch_id)
        finally:
            batch.unpersist()

    return run_available(checked.writeStream.foreachBatch(write), checkpoint_dir)


def streamed_corpus(spark: SparkSession, out_dir: str) -> DataFrame:
    """The corpus as of the last processed micro-batch."""
    return corpus_of(corpus_table(spark, f"{out_dir}/corpus")).drop("version")


def streamed_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """(song_id, reason) for every song the streamed corpus does not keep.

    Row-level reasons come from the quarantine; a song that passed them but
    is not the survivor of its text is a ``duplicate``.  That can only be
    known for the rows processed so far, so it is derived when read.
    """
    quarantine = read_batches(spark, f"{out_dir}/quarantine", T.StructType([*RAW_SONG_SCHEMA.fields, T.StructField("reason", T.StringType())]))
    candidates = read_batches(spark, f"{out_dir}/candidates", T.StructType([T.StructField("song_id", T.LongType())]))
    kept = streamed_corpus(spark, out_dir).select("song_id")
    duplicates = (
        candidates.select("song_id")
        .join(kept, on="song_id", how="left_anti")
        .select("song_id", F.lit("duplicate").alias("reason"))
    )
    return quarantine.select("song_id", "reason").unionByName(duplicates).distinct()


# --- daily submissions -------------------------------------------------------


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def run_daily_submissions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_trigger: int = 1) -> StreamingQuery:
    """Count distinct submissions per event day; rows landing over seven days late go to a side table.

    Copies are recognised by ``song_id`` however far apart they land, so the
    state holds one key per song; large streams keep it in RocksDB.
    """
    raw = parquet_stream(spark, landing_dir, RAW_SONG_SCHEMA, files_per_trigger)
    rows = (
        raw.where(F.col("submitted_at").isNotNull())
        .dropDuplicates(["song_id"])
        .select(
            "*",
            utc_day("submitted_at").alias("day"),
            (F.col("landed_at") > F.col("submitted_at") + F.expr(f"INTERVAL {LATE_AFTER}")).alias("late"),
            (normalize_label("Explicit") == 1).alias("is_explicit"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.where("late").drop("late", "is_explicit", "day"), f"{out_dir}/late", batch_id)
            counts = batch.groupBy("day").agg(
                F.count_if(~F.col("late")).alias("n_on_time"),
                F.count_if(~F.col("late") & F.coalesce(F.col("is_explicit"), F.lit(False))).alias("n_explicit"),
                F.count_if(F.col("late")).alias("n_late"),
            )
            write_batch(counts, f"{out_dir}/daily", batch_id)
        finally:
            batch.unpersist()

    return run_available(rows.writeStream.foreachBatch(write), checkpoint_dir)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_on_time", T.LongType()),
        T.StructField("n_explicit", T.LongType()),
        T.StructField("n_late", T.LongType()),
    ]
)


def daily_submissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-day totals over all processed micro-batches."""
    parts = read_batches(spark, f"{out_dir}/daily", DAILY_SCHEMA)
    return parts.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_on_time", "n_explicit", "n_late")]
    )

