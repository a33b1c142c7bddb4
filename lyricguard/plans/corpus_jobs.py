"""The corpus job and the reports around it.

``prepare_corpus`` is the project's first job: land the raw rows, clean and
label them, deduplicate, split 80/20 and store train and test partitioned by
split.  Jobs further down read the stored corpus (``stored_corpus``) instead
of recomputing the regex chain and the deduplication shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.operators import corpus as C
from lyricguard.sources.corpus_table import corpus_of, corpus_table, merge_songs
from lyricguard.sources.files import is_complete
from lyricguard.sources.sinks import land_raw, materialize, write_splits
from lyricguard.sources.tables import read_table, spread, table_path
from lyricguard.sources.workspace import job_dir

log = logging.getLogger(__name__)

RAW_TABLE = "songs_raw"
MERGE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Raw song rows, spread over the cluster when the scan alone would not be."""
    return read_table(spark, source_dir, RAW_TABLE, columns, spread_out=True)


def prepare_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw rows, build the labelled corpus and store it split by train/test.

    Steps: overwrite the raw zone with every column; read back only the id,
    text and label columns (failing with the column list when text or
    Explicit is missing); build the corpus; log rows per label; overwrite the
    split tables.  Returns the stored corpus.
    """
    out = job_dir(spark, source_dir, "corpus")
    land_raw(read_table(spark, source_dir, RAW_TABLE), f"{out}/raw")
    landed = spark.read.parquet(f"{out}/raw")
    found = C.resolve_columns(landed, ("text", "explicit"))
    slim = spread(landed.select("song_id", found["text"], found["explicit"]))
    corpus = C.build_corpus(slim, text_col=found["text"], label_col=found["explicit"])
    write_splits(corpus, f"{out}/splits")
    stored = spark.read.parquet(f"{out}/splits").select(*C.CORPUS_COLUMNS)
    for row in C.row_counts(landed, stored).collect():
        log.info("%s rows: %d", row["table"], row["n_rows"])
    for row in C.label_distribution(stored).collect():
        log.info("label %s: %d documents (%.4f)", row["label"], row["n_docs"], row["share"])
    return stored


def _rules_fingerprint() -> str:
    """Digest of every rule that decides the corpus, so a rule change rebuilds it."""
    from lyricguard.functions import hashing, text

    parts = [
        text.TAG_PATTERN, text.URL_PATTERN, text.SYMBOL_RANGES, text.EDGE_WHITESPACE_PATTERN,
        *text.POSITIVE_SPELLINGS, "|", *text.NEGATIVE_SPELLINGS,
        hashing.SPLIT_SALT, str(hashing.TRAIN_BUCKETS), str(C.MIN_WORDS),
    ]
    return hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]


def input_signature(spark: SparkSession, path: str) -> str:
    """Digest of a table's files (path, length, modification time) and the corpus rules.

    The listing comes from the ``binaryFile`` source with only metadata
    columns selected, so no file content is read; the executors reduce it to
    a few numbers.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    keys = (F.xxhash64(F.lit(salt), "path", "length", "modificationTime") for salt in (0, 1))
    listing = files.agg(F.count("*"), F.sum("length"), *map(F.bit_xor, keys)).first()
    return hashlib.sha1((repr(tuple(listing)) + _rules_fingerprint()).encode("utf-8")).hexdigest()[:16]


def corpus_signature(spark: SparkSession, source_dir: str) -> str:
    """:func:`input_signature` of the raw songs."""
    return input_signature(spark, table_path(spark, source_dir, RAW_TABLE))


def stored_corpus(spark: SparkSession, source_dir: str, split: str | None = None) -> DataFrame:
    """The corpus as a stored table, built once per version of the raw input.

    The table lives under a folder named by the input's signature; jobs that
    need the corpus read it from there instead of repeating the cleaning and
    the deduplication shuffle, and a changed input or rule builds a new one.
    Reading one split prunes the other partition at the scan.
    """
    out = f"{job_dir(spark, source_dir, 'corpus_tables')}/{corpus_signature(spark, source_dir)}"
    if not is_complete(spark, out):
        write_splits(C.build_corpus(_raw(spark, source_dir, ["song_id", "text", "Explicit"])), out)
    # With its schema given, an empty corpus can be read as well.
    stored = spark.read.schema("song_id long, text string, label int, split string").parquet(out).select(*C.CORPUS_COLUMNS)
    if split is not None:
        stored = stored.where(F.col("split") == split)
    return stored


def raw_zone_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the raw zone with all raw rows and return the stored copy."""
    out = job_dir(spark, source_dir, "raw_zone")
    raw = read_table(spark, source_dir, RAW_TABLE)
    land_raw(raw, out)
    return spark.read.parquet(out).select(*raw.columns)


def clean_lyrics_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lyrics per distinct song."""
    return C.cleaned_per_song(_raw(spark, source_dir, ["song_id", "text"]))


def normalize_explicit_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised 0/1/null label per distinct song."""
    return C.label_per_song(read_table(spark, source_dir, RAW_TABLE, ["song_id", "Explicit"]))


def split_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corpus documents per split and label."""
    return C.split_label_counts(C.build_corpus(_raw(spark, source_dir, ["song_id", "text", "Explicit"])))


def label_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corpus documents per label with their share, ordered by label."""
    return C.label_distribution(C.build_corpus(_raw(spark, source_dir, ["song_id", "text", "Explicit"])))


def corpus_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw songs the corpus drops, with the first reason; also stored as a quarantine table."""
    raw = _raw(spark, source_dir)
    corpus = C.build_corpus(raw.select("song_id", "text", "Explicit"))
    rejects = C.corpus_rejects(raw, corpus)
    stored = materialize(rejects, job_dir(spark, source_dir, "quarantine"))
    return stored.select("song_id", "reason")


def label_spelling_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw label spellings with their counts and mapped labels."""
    return C.label_spelling_report(read_table(spark, source_dir, RAW_TABLE, ["Explicit"]))


def duplicate_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned texts shared by several songs and whether their labels disagree."""
    return C.duplicate_label_conflicts(_raw(spark, source_dir, ["song_id", "text", "Explicit"]))


def corpus_merge_after_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the rows landed before the cutoff into a stored corpus, then the later ones; mark what these changed.

    Both batches are merged once for each version of the raw songs, so a rerun
    returns the same rows without merging again.
    """
    table = corpus_table(spark, f"{job_dir(spark, source_dir, 'corpus_merge')}/{corpus_signature(spark, source_dir)}")
    if table.version < 2:
        raw = _raw(spark, source_dir, ["song_id", "text", "Explicit", "landed_at"])
        cutoff = F.lit(MERGE_CUTOFF).cast("timestamp")
        merge_songs(table, raw.where(F.col("landed_at") < cutoff), "landing", 1)
        merge_songs(table, raw.where(F.col("landed_at") >= cutoff), "landing", 2)
    return corpus_of(table).select(*C.CORPUS_COLUMNS, (F.col("version") == 2).alias("changed"))


def lyric_length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lyric lengths per split and label, and the share longer than one 512-token window."""
    return C.length_profile(stored_corpus(spark, source_dir))
