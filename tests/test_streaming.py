"""Streaming jobs on hand-built landing files: restarts, replays and late lower ids."""

import datetime as dt

from lyricguard.streaming import decision_streams as DS
from lyricguard.streaming import ingest_streams as IS

T1 = dt.datetime(2026, 2, 1, 10, 0, 0)
T2 = dt.datetime(2026, 2, 1, 11, 0, 0)


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _ann(result, metadata):
    return [{"result": result, "metadata": metadata}]


def test_decision_stream_survives_restarts_and_retried_batches(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    first = [
        (1, 1, "zero_shot", 0, T1, _ann("explicit", {"explicit": "0.9"})),
        (2, 0, "toxicity", 0, T1, _ann("neutral", {"toxic": "0.1"})),
    ]
    second = [first[0], (3, 1, "toxic_categories", 1, T2, _ann("toxic", {"insult": "0.8"}))]
    _land(spark, first, DS.OUTPUT_SCHEMA, landing)
    DS.run_decisions(spark, landing, out, ckpt)
    _land(spark, second, DS.OUTPUT_SCHEMA, landing)
    DS.run_decisions(spark, landing, out, ckpt)
    DS.run_decisions(spark, landing, out, ckpt)
    rows = DS.streamed_decisions(spark, out).collect()
    assert sorted((r["model"], r["song_id"]) for r in rows) == [("toxic_categories", 3), ("toxicity", 2), ("zero_shot", 1)]
    by_id = {r["song_id"]: r for r in rows}
    assert by_id[1]["prediction"] == 1.0 and by_id[3]["prediction"] == 1.0 and by_id[2]["prediction"] == 0.0


def test_outputs_that_arrive_days_late_are_decided(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for song, days in ((1, 0), (2, -3), (3, 1), (2, -3)):
        row = (song, 1, "zero_shot", 0, T1 + dt.timedelta(days=days), _ann("explicit", {"explicit": "0.9"}))
        _land(spark, [row], DS.OUTPUT_SCHEMA, landing)
        DS.run_decisions(spark, landing, out, ckpt)
    assert sorted(r["song_id"] for r in DS.streamed_decisions(spark, out).collect()) == [1, 2, 3]


def test_running_counts_resume_from_the_checkpoint(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    wave = [(i, i % 2, "zero_shot", 0, T1 + dt.timedelta(minutes=i), _ann("explicit" if i % 2 else "clean", {})) for i in range(6)]
    _land(spark, wave[:3], DS.OUTPUT_SCHEMA, landing)
    DS.run_confusion_counts(spark, landing, out, ckpt)
    _land(spark, wave[3:] + wave[:1], DS.OUTPUT_SCHEMA, landing)
    DS.run_confusion_counts(spark, landing, out, ckpt)
    row = DS.running_metrics(spark, out).collect()[0]
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (3, 0, 0, 3)
    assert row["accuracy"] == 1.0


def _song(song_id, text, explicit, landed):
    return (song_id, None, "t", text, explicit, None, None, None, None, None, None, landed, landed, "f")


def test_corpus_stream_replaces_a_survivor_when_a_lower_id_lands_later(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    _land(spark, [_song(10, "One two three four five", "Yes", T1), _song(11, "too short", "no", T1)],
          IS.RAW_SONG_SCHEMA, landing)
    IS.run_corpus_ingest(spark, landing, out, ckpt)
    _land(spark, [_song(5, "[Intro] ONE two, three four five!", "No", T2), _song(10, "One two three four five", "Yes", T1)],
          IS.RAW_SONG_SCHEMA, landing)
    IS.run_corpus_ingest(spark, landing, out, ckpt)
    corpus = IS.streamed_corpus(spark, out).collect()
    assert [(r["song_id"], r["text"], r["label"]) for r in corpus] == [(5, "one two three four five", 0)]
    quarantine = spark.read.parquet(f"{out}/quarantine").select("song_id", "reason").distinct().collect()
    assert [(r["song_id"], r["reason"]) for r in quarantine] == [(11, "too_short")]
    rejects = sorted((r["song_id"], r["reason"]) for r in IS.streamed_rejects(spark, out).collect())
    assert rejects == [(10, "duplicate"), (11, "too_short")]


def _submission(song_id, explicit, submitted, landed):
    return (song_id, None, "t", "some text", explicit, None, None, None, None, None, None, submitted, landed, "f")


def test_daily_submissions_set_late_rows_aside(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    day = dt.datetime(2026, 3, 1, 23, 30)
    rows = [
        _submission(1, "Yes", day, day + dt.timedelta(hours=1)),
        _submission(1, "Yes", day, day + dt.timedelta(hours=1)),
        _submission(2, "no", day, day + dt.timedelta(days=8)),
        _submission(3, " E ", day + dt.timedelta(hours=1), day + dt.timedelta(days=1)),
        _submission(4, "yes", None, day),
    ]
    _land(spark, rows[:2], IS.RAW_SONG_SCHEMA, landing)
    IS.run_daily_submissions(spark, landing, out, ckpt)
    _land(spark, rows[2:], IS.RAW_SONG_SCHEMA, landing)
    IS.run_daily_submissions(spark, landing, out, ckpt)
    got = {r["day"]: (r["n_on_time"], r["n_explicit"], r["n_late"]) for r in IS.daily_submissions(spark, out).collect()}
    assert got == {dt.date(2026, 3, 1): (1, 1, 1), dt.date(2026, 3, 2): (1, 1, 0)}
    late = [r["song_id"] for r in spark.read.parquet(f"{out}/late").collect()]
    assert late == [2]


def test_csv_stream_parses_each_new_file_once(spark, tmp_path):
    import os

    from lyricguard.functions.python_side import ship_package

    ship_package(spark)
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    os.makedirs(f"{landing}/in/p0")
    # Made-up lyric files for the test.
    with open(f"{landing}/in/p0/a.csv", "w", newline="") as fh:
        fh.write('text,Explicit,song\r\n"la, la\nla",Yes,A\r\nshort\r\n')
    IS.run_csv_ingest(spark, landing, out, ckpt)
    with open(f"{landing}/in/p0/b.csv", "w", newline="") as fh:
        fh.write("﻿SONG,EXPLICIT,TEXT\nB,no,NA\n")
    IS.run_csv_ingest(spark, landing, out, ckpt)
    IS.run_csv_ingest(spark, landing, out, ckpt)
    records = sorted((r["file_name"], r["record_no"], r["title"], r["text"], r["explicit"]) for r in IS.ingested_records(spark, out).collect())
    assert records == [("in/p0/a.csv", 1, "A", "la, la\nla", "Yes"), ("in/p0/b.csv", 1, "B", None, "no")]
    audit = {r["file_name"]: (r["n_records"], r["n_kept"], r["n_short"]) for r in IS.ingest_audit(spark, out).collect()}
    assert audit == {"in/p0/a.csv": (2, 1, 1), "in/p0/b.csv": (1, 1, 0)}
