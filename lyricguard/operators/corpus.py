"""Corpus preparation: labels, cleaning, deduplication, split, reports.

The corpus has one row per distinct cleaned text: the row with the lowest
``song_id`` survives and keeps its label.  Deduplication is a single
``groupBy(text)`` with ``min(song_id)`` and ``min_by(label, song_id)``:
fixed-width buffers, so Spark plans a hash aggregate combined map-side, and a
text copied into a third of all rows still shuffles only one partial row per
task.

The word-count filter is evaluated on the aggregate's output.  A filter on
the cleaned text written before the aggregate would be pushed below the
projection by Catalyst together with its own copy of the regex chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyricguard.functions.hashing import SPLIT_SALT, TRAIN_BUCKETS, split_of
from lyricguard.functions.text import clean_text, normalize_label, word_count

MIN_WORDS = 5

CORPUS_COLUMNS = ("song_id", "text", "label", "split")

REJECT_REASONS = ("null_text", "null_label", "unknown_label", "too_short", "duplicate")


def resolve_columns(df: DataFrame, wanted: Sequence[str] = ("text", "explicit")) -> dict[str, str]:
    """Find each wanted column by case-insensitive name; the first match wins.

    Raises ``ValueError`` listing the available columns when one is missing.
    """
    found: dict[str, str] = {}
    for name in wanted:
        match = next((c for c in df.columns if c.lower() == name.lower()), None)
        if match is None:
            raise ValueError(f"column {name!r} not found; available columns: {', '.join(df.columns)}")
        found[name] = match
    return found


def _text_and_label(raw: DataFrame, text_col: str | None, label_col: str | None) -> tuple[str, str]:
    if text_col and label_col:
        return text_col, label_col
    found = resolve_columns(raw, ("text", "explicit"))
    return text_col or found["text"], label_col or found["explicit"]


def drop_incomplete(rows: DataFrame, text_col: str = "raw_text", label_col: str = "raw_label") -> DataFrame:
    """Drop rows whose text or raw label is null."""
    return rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())


def filter_min_words(corpus: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text") -> DataFrame:
    """Keep cleaned texts of at least ``min_words`` words (split on single spaces).

    Use it on stored or aggregated text; right after the cleaning projection
    Catalyst would push it below that projection with a second copy of the
    regex chain (the corpus builder filters on an aggregate instead).
    """
    return corpus.where(word_count(text_col) >= min_words)


def labelled_candidates(
    raw: DataFrame,
    id_col: str = "song_id",
    text_col: str | None = None,
    label_col: str | None = None,
) -> DataFrame:
    """Rows with text and a recognised label, cleaned: (song_id, label, text)."""
    text_c, label_c = _text_and_label(raw, text_col, label_col)
    rows = raw.select(
        F.col(id_col).alias("song_id"),
        F.col(text_c).alias("raw_text"),
        F.col(label_c).alias("raw_label"),
    )
    return (
        drop_incomplete(rows)
        .select("song_id", normalize_label("raw_label").alias("label"), clean_text("raw_text").alias("text"))
        .where(F.col("label").isNotNull())
    )


def deduplicate_texts(
    candidates: DataFrame,
    min_words: int = MIN_WORDS,
    salt: str = SPLIT_SALT,
    train_buckets: int = TRAIN_BUCKETS,
) -> DataFrame:
    """One row per cleaned text of at least ``min_words`` words, lowest song_id first.

    ``candidates`` has (song_id, label, text).  Repeated rows collapse because
    they share song_id and text.  The split is a hash of the text, so copies of
    a text can never land on both sides.
    """
    return (
        candidates.groupBy("text")
        .agg(
            F.min("song_id").alias("song_id"),
            F.min_by("label", "song_id").alias("label"),
            F.max(word_count("text")).alias("n_words"),
        )
        .where(F.col("n_words") >= min_words)
        .select("song_id", "text", "label", split_of("text", salt, train_buckets).alias("split"))
    )


def build_corpus(
    raw: DataFrame,
    id_col: str = "song_id",
    text_col: str | None = None,
    label_col: str | None = None,
    min_words: int = MIN_WORDS,
    salt: str = SPLIT_SALT,
) -> DataFrame:
    """The labelled corpus (song_id, text, label, split) from raw song rows."""
    return deduplicate_texts(labelled_candidates(raw, id_col, text_col, label_col), min_words, salt)


def reject_reason(raw_text: Column, raw_label: Column, label: Column, clean: Column, min_words: int = MIN_WORDS) -> Column:
    """First row-level reason a raw row cannot enter the corpus, or null."""
    return (
        F.when(raw_text.isNull(), F.lit("null_text"))
        .when(raw_label.isNull(), F.lit("null_label"))
        .when(label.isNull(), F.lit("unknown_label"))
        .when(word_count(clean) < min_words, F.lit("too_short"))
    )


def corpus_rejects(
    raw: DataFrame,
    corpus: DataFrame,
    id_col: str = "song_id",
    text_col: str | None = None,
    label_col: str | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Every distinct raw song the corpus does not keep, with all raw columns and ``reason``.

    Songs that pass every row-level check but lost to a lower song_id with the
    same cleaned text are ``duplicate``.  The anti-join is on ``song_id``,
    which is evenly spread, rather than on the (possibly very hot) text.
    """
    text_c, label_c = _text_and_label(raw, text_col, label_col)
    label = normalize_label(F.col(label_c))
    rows = raw.withColumn(
        "reason",
        reject_reason(F.col(text_c), F.col(label_c), label, clean_text(F.col(text_c)), min_words),
    )
    kept = corpus.select(F.col("song_id").alias(id_col))
    return (
        rows.join(kept, on=id_col, how="left_anti")
        .withColumn("reason", F.coalesce(F.col("reason"), F.lit("duplicate")))
        .distinct()
    )


def row_counts(raw: DataFrame, corpus: DataFrame) -> DataFrame:
    """Rows of the raw input and of each corpus split: (table, n_rows)."""
    raw_n = raw.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("raw").alias("table"), "n_rows")
    splits = corpus.groupBy(F.col("split").alias("table")).agg(F.count(F.lit(1)).alias("n_rows"))
    return raw_n.unionByName(splits)


def length_profile(corpus: DataFrame, window: int = 512) -> DataFrame:
    """Word counts of the cleaned lyrics per (split, label).

    n_docs, mean_words, approximate median, 90th and 99th percentile word
    counts, and the share of documents longer than one ``window``-token model
    window (those that pretrained models score in several windows).
    ``percentile_approx`` keeps a bounded sketch per group, so a group holding
    most of the corpus costs no more memory than a small one.
    """
    words = word_count("text")
    quantiles = F.percentile_approx(words, [0.5, 0.9, 0.99], 10000)
    return corpus.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg(words).alias("mean_words"),
        quantiles.getItem(0).cast("bigint").alias("p50_words"),
        quantiles.getItem(1).cast("bigint").alias("p90_words"),
        quantiles.getItem(2).cast("bigint").alias("p99_words"),
        F.avg((words > window).cast("double")).alias("share_over_window"),
    )


def split_label_counts(corpus: DataFrame) -> DataFrame:
    """Documents per (split, label) present in the corpus."""
    return corpus.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_docs"))


def label_distribution(corpus: DataFrame) -> DataFrame:
    """Documents per label with their share of the corpus, ordered by label.

    The share's denominator is the sum of these few counts, so the corpus is
    built only once.
    """
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    total = F.sum("n_docs").over(Window.partitionBy())
    return counts.select("label", "n_docs", (F.col("n_docs") / total).alias("share")).orderBy("label")


def label_spelling_report(raw: DataFrame, label_col: str | None = None) -> DataFrame:
    """Rows per exact raw label spelling (null included) and the label it maps to."""
    label_c = label_col or resolve_columns(raw, ("explicit",))["explicit"]
    return (
        raw.groupBy(F.col(label_c).cast("string").alias("explicit_raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("explicit_raw", normalize_label("explicit_raw").alias("label"), "n_rows")
    )


def duplicate_label_conflicts(
    raw: DataFrame,
    id_col: str = "song_id",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Cleaned texts held by two or more songs, with label counts and a conflict flag.

    Two aggregates: the first collapses repeated rows per (text, song), the
    second counts songs per text.  Both combine map-side.
    """
    per_song = (
        labelled_candidates(raw, id_col)
        .groupBy("text", "song_id")
        .agg(F.max("label").alias("label"), F.max(word_count("text")).alias("n_words"))
        .where(F.col("n_words") >= min_words)
    )
    return (
        per_song.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("n_songs"),
            F.count_if(F.col("label") == 1).alias("n_explicit"),
            F.count_if(F.col("label") == 0).alias("n_clean"),
            F.min("song_id").alias("kept_song_id"),
        )
        .where(F.col("n_songs") >= 2)
        .withColumn("conflict", (F.col("n_explicit") > 0) & (F.col("n_clean") > 0))
    )


def cleaned_per_song(raw: DataFrame, id_col: str = "song_id", text_col: str | None = None) -> DataFrame:
    """One row per distinct song with its cleaned lyrics."""
    text_c = text_col or resolve_columns(raw, ("text",))["text"]
    return raw.select(F.col(id_col).alias("song_id"), clean_text(F.col(text_c)).alias("clean_text")).distinct()


def label_per_song(raw: DataFrame, id_col: str = "song_id", label_col: str | None = None) -> DataFrame:
    """One row per distinct song with its normalised label."""
    label_c = label_col or resolve_columns(raw, ("explicit",))["explicit"]
    return raw.select(F.col(id_col).alias("song_id"), normalize_label(F.col(label_c)).alias("label")).distinct()
