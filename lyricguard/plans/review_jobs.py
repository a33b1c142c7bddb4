"""Jobs that help people review songs: doubtful labels, and where trained models err."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.functions.text import normalize_label, strip_unicode
from lyricguard.operators import decisions as D
from lyricguard.plans.evaluation_jobs import OUTPUTS, PREDICTIONS
from lyricguard.sources.tables import read_table


def label_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs whose label more than half of all votes by trained and pretrained models contradict.

    Each run and each pretrained output is one vote; outputs without annotations
    give none.  Votes are counted per song before they meet the songs.
    """
    trained = read_table(spark, source_dir, PREDICTIONS, ["run_id", "song_id", "prediction"]).distinct()
    columns = ["song_id", "label", "model", "batch", "scored_at", "annotations"]
    outputs = read_table(spark, source_dir, OUTPUTS, columns).where(F.size("annotations") > 0)
    votes = trained.select("song_id", "prediction").unionAll(D.decide_outputs(outputs).select("song_id", "prediction"))
    counts = votes.groupBy("song_id").agg(
        F.count("*").alias("n_votes"), F.count_if(F.col("prediction") == 1.0).alias("n_explicit")
    )
    songs = read_table(spark, source_dir, "songs_raw", ["song_id", "artist", "title", "Explicit"]).distinct()
    songs = songs.select("song_id", "artist", "title", normalize_label("Explicit").alias("label"))
    against = F.when(F.col("label") == 1, F.col("n_votes") - F.col("n_explicit")).otherwise(F.col("n_explicit"))
    return (
        songs.where(F.col("label").isNotNull())
        .join(counts, "song_id")
        .select("song_id", "artist", "title", "label", "n_votes", against.alias("n_against"))
        .where(2 * F.col("n_against") > F.col("n_votes"))
    )


def genre_list(genre: str) -> Column:
    """Distinct genres of a comma-separated list, trimmed and lower-cased; ``['']`` when it names none."""
    parts = F.transform(F.split(F.coalesce(genre, F.lit("")), ","), lambda part: F.lower(strip_unicode(part)))
    named = F.array_distinct(F.filter(parts, lambda part: part != ""))
    return F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("")))


def model_errors_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and genre the explicit songs a model missed and the clean ones it flagged.

    A song counts under each of its genres, under ``''`` when it has none.
    """
    predictions = read_table(spark, source_dir, PREDICTIONS, ["run_id", "model", "song_id", "label", "prediction"])
    songs = read_table(spark, source_dir, "songs_raw", ["song_id", "genre"]).distinct()
    explicit, flagged = F.coalesce(F.col("label") == 1, F.lit(False)), F.col("prediction") == 1.0
    rows = predictions.distinct().join(songs, "song_id", "left")
    counts = (
        rows.select("run_id", "model", explicit.alias("explicit"), flagged.alias("flagged"), F.explode(genre_list("genre")).alias("genre"))
        .groupBy("run_id", "model", "genre")
        .agg(
            F.count_if("explicit").alias("n_explicit"),
            F.count_if(~F.col("explicit")).alias("n_clean"),
            F.count_if(F.col("explicit") & ~F.col("flagged")).alias("n_missed"),
            F.count_if(~F.col("explicit") & F.col("flagged")).alias("n_wrongly_flagged"),
        )
    )
    return counts.withColumns(
        {
            "missed_share": F.try_divide("n_missed", "n_explicit"),
            "wrongly_flagged_share": F.try_divide("n_wrongly_flagged", "n_clean"),
        }
    )
