"""The corpus jobs against their reference SQL on the sf0.01 tables."""

import os
import shutil
from pathlib import Path

import pytest

from lyricguard.operators import corpus as C
from lyricguard.plans import corpus_jobs as J
from lyricguard.plans import corpus_sql as S
from lyricguard.sources.workspace import job_dir
from tests.oracle import assert_same_rows

CASES = [
    (J.prepare_corpus, S.PREPARE_CORPUS_SQL),
    (J.split_label_counts, S.SPLIT_LABEL_COUNTS_SQL),
    (J.label_distribution, S.LABEL_DISTRIBUTION_SQL),
    (J.corpus_rejects, S.CORPUS_REJECTS_SQL),
    (J.label_spelling_report, S.LABEL_SPELLING_REPORT_SQL),
    (J.duplicate_label_conflicts, S.DUPLICATE_LABEL_CONFLICTS_SQL),
    (J.clean_lyrics_text, S.CLEAN_LYRICS_TEXT_SQL),
    (J.normalize_explicit_label, S.NORMALIZE_EXPLICIT_LABEL_SQL),
    (J.raw_zone_landing, S.RAW_ZONE_LANDING_SQL),
    (J.corpus_merge_after_cutoff, S.CORPUS_MERGE_AFTER_CUTOFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_rerun_replaces_the_raw_zone(spark, sf0001):
    J.prepare_corpus(spark, sf0001)
    J.prepare_corpus(spark, sf0001)
    landed = spark.read.parquet(f"{job_dir(spark, sf0001, 'corpus')}/raw").count()
    assert landed == spark.read.parquet(f"{sf0001}/songs_raw.parquet").count()
    splits = spark.read.parquet(f"{job_dir(spark, sf0001, 'corpus')}/splits")
    assert splits.count() == splits.select("song_id").distinct().count()


def test_lyric_length_profile_matches_brute_force(spark, sf001):
    from tests.oracle import duckdb_rows

    cols, rows = duckdb_rows(sf001, S.PREPARE_CORPUS_SQL)
    docs = [dict(zip(cols, r)) for r in rows]
    got = {(r["split"], r["label"]): r for r in J.lyric_length_profile(spark, sf001).collect()}
    for key in {(d["split"], d["label"]) for d in docs}:
        lengths = sorted(len(d["text"].split(" ")) for d in docs if (d["split"], d["label"]) == key)
        row = got[key]
        assert row["n_docs"] == len(lengths)
        assert abs(row["mean_words"] - sum(lengths) / len(lengths)) < 1e-9
        assert abs(row["share_over_window"] - sum(n > 512 for n in lengths) / len(lengths)) < 1e-12
        assert lengths[0] <= row["p50_words"] <= row["p90_words"] <= row["p99_words"] <= lengths[-1]


def test_merge_laws(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from lyricguard.operators.corpus import CORPUS_COLUMNS, build_corpus
    from lyricguard.sources.corpus_table import corpus_of, corpus_table, merge_songs

    def rows(df):
        return {tuple(r) for r in df.select(*CORPUS_COLUMNS).collect()}

    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet").select("song_id", "text", "Explicit", "landed_at")
    before, after = raw.where("landed_at < '2026-04-01'"), raw.where("landed_at >= '2026-04-01'")
    table = corpus_table(spark, str(tmp_path / "corpus"))
    merge_songs(table, before, "test", 1)
    old = rows(corpus_of(table))
    assert old == rows(build_corpus(before.drop("landed_at")))
    merge_songs(table, after, "test", 2)
    merged = rows(corpus_of(table))
    assert merged == rows(build_corpus(raw.drop("landed_at")))
    assert rows(corpus_of(table).where(F.col("version") == 1)) == old & merged
    # The same rows again, as a new batch.
    merge_songs(table, raw, "test", 3)
    assert rows(corpus_of(table)) == merged and corpus_of(table).where("version = 3").isEmpty()


def test_a_stopped_corpus_is_built_again(spark, tmp_path):
    source = str(tmp_path / "songs")
    text = "one two three four five"
    spark.createDataFrame([(1, text, "yes"), (2, text + " six", "no")], "song_id long, text string, Explicit string").write.parquet(f"{source}/songs_raw")
    assert J.stored_corpus(spark, source).count() == 2
    (tables,) = Path(job_dir(spark, source, "corpus_tables")).iterdir()
    # As a writer leaves it that stopped on the way.
    (tables / "_SUCCESS").unlink()
    shutil.rmtree(next(tables.glob("split=*")))
    assert J.stored_corpus(spark, source).count() == 2


def test_label_shares_read_the_corpus_once(spark):
    corpus = spark.range(30).selectExpr("id", "cast(id % 3 = 0 as int) AS label")
    found = C.label_distribution(corpus)
    assert [tuple(row) for row in found.collect()] == [(0, 20, 20 / 30), (1, 10, 10 / 30)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
