"""Cleaning, label spellings and the corpus rules on hand-built rows."""

import time

import pytest
from pyspark.sql import functions as F

from lyricguard.functions.text import SYMBOL_PATTERN, SYMBOL_RANGES, TAG_PATTERN, URL_PATTERN, clean_text, normalize_label
from lyricguard.operators.corpus import build_corpus, corpus_rejects

CLEAN_CASES = [
    (None, ""),
    ("[Verse 1]\nHello,  WORLD!", "hello world"),
    ("a [x] b [y] c", "a b c"),
    ("a [two\nlines] b", "a two lines b"),
    ("a [x\ry] b", "a b"),
    ("see https://example.org/a?b=1 now", "see now"),
    ("www.example.org next", "next"),
    ("awwww yeah", "a yeah"),
    ("http alone", "http alone"),
    ("Don't don’t", "don't don t"),
    ("CANCIÓN 2×3 cœur", "canción 2×3 c ur"),
    ("привет !!!", ""),
    ("no break　space\ttab", "no break space tab"),
    ("İstanbul", "i stanbul"),
    ("[unclosed tag and more", "unclosed tag and more"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = dict(df.select("i", clean_text("t").alias("c")).collect())
    for i, (_, want) in enumerate(CLEAN_CASES):
        assert got[i] == want, (CLEAN_CASES[i][0], got[i], want)


def test_clean_text_is_idempotent_and_tidy(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet").select("text")
    once = raw.select(clean_text("text").alias("c"))
    rows = once.select("c", clean_text("c").alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        assert "  " not in r["c"] and r["c"] == r["c"].strip()


def test_cleaning_is_faster_than_by_negation(spark):
    # Made-up lyrics, long enough for the cleaning to outweigh the start of a job.
    line = F.concat_ws(" ", F.lit("Don't go, [Verse 1] my CANCI\u00d3N \u2013 www.example.org\n"), F.col("id"))
    songs = spark.range(0, 8000, 1, 8).select(F.repeat(line, 30).alias("text")).persist()
    replaced = F.lower("text")
    for pattern in (TAG_PATTERN, URL_PATTERN, SYMBOL_PATTERN):
        replaced = F.regexp_replace(replaced, pattern, " ")
    replaced = F.trim(replaced)
    assert songs.where(clean_text("text") != replaced).isEmpty()

    def seconds(cleaned):
        started = time.perf_counter()
        songs.select(cleaned.alias("text")).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - started

    try:
        pairs = [(seconds(clean_text("text")), seconds(replaced)) for _ in range(4)]
    finally:
        songs.unpersist()
    assert min(own for own, _ in pairs) < 0.75 * min(other for _, other in pairs), pairs


POSITIVE = ["1", "true", " YES\t", "Explicit", "E", " yes\n"]
NEGATIVE = ["0", "false", "No", "non-explicit", "Non Explicit", "clean", "NE", "no "]
UNKNOWN = [None, "", "y", "2", "1.0", "not explicit", "non  explicit", "maybe"]


def test_symbol_ranges_hold_all_that_words_do_not(spark):
    places = [*range(0x3000), 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F600, 0x10FFFF]
    rows = spark.createDataFrame([(chr(place),) for place in places], "c string")
    assert rows.where(F.col("c").rlike(SYMBOL_RANGES) != F.col("c").rlike(SYMBOL_PATTERN)).isEmpty()


def test_label_spellings(spark):
    values = [(v,) for v in POSITIVE + NEGATIVE + UNKNOWN]
    got = [r[0] for r in spark.createDataFrame(values, "v string").select(normalize_label("v")).collect()]
    assert got == [1] * len(POSITIVE) + [0] * len(NEGATIVE) + [None] * len(UNKNOWN)


def test_corpus_rules(spark):
    rows = [
        (1, "One two three four five", "Yes"),
        (2, "[Intro] one, two, three, four, five!", "No"),
        (3, "one two three four", "No"),
        (4, None, "Yes"),
        (5, "six seven eight nine ten", "maybe"),
        (6, "six seven eight nine ten", "clean"),
        (6, "six seven eight nine ten", "clean"),
        (7, "seven words here but no label at all", None),
    ]
    raw = spark.createDataFrame(rows, "song_id long, text string, Explicit string")
    corpus = {r["song_id"]: r for r in build_corpus(raw).collect()}
    assert set(corpus) == {1, 6}
    assert corpus[1]["label"] == 1 and corpus[1]["text"] == "one two three four five"
    assert corpus[6]["label"] == 0
    rejects = {r["song_id"]: r["reason"] for r in corpus_rejects(raw, build_corpus(raw)).collect()}
    assert rejects == {2: "duplicate", 3: "too_short", 4: "null_text", 5: "unknown_label", 7: "null_label"}


def test_missing_columns_are_listed(spark):
    raw = spark.createDataFrame([(1, "x")], "song_id long, lyrics string")
    with pytest.raises(ValueError, match="lyrics"):
        build_corpus(raw)


def test_columns_found_in_any_case(spark):
    raw = spark.createDataFrame([(1, "a b c d e f", "YES")], "song_id long, TEXT string, explicit string")
    assert build_corpus(raw).select(F.col("label")).collect()[0][0] == 1


def test_row_counts_and_token_rows(spark):
    from lyricguard.operators.corpus import row_counts
    from lyricguard.operators.features import token_rows

    raw = spark.createDataFrame(
        [(1, "one two three four five", "Yes"), (2, "six seven eight nine ten", "no"), (3, None, "no")],
        "song_id long, text string, Explicit string",
    )
    counts = dict(row_counts(raw, build_corpus(raw)).collect())
    assert counts["raw"] == 3 and counts.get("train", 0) + counts.get("test", 0) == 2
    toks = token_rows(build_corpus(raw)).collect()
    assert [(r["pos"], r["token"]) for r in toks if r["song_id"] == 1] == list(enumerate("one two three four five".split()))


def test_filter_min_words(spark):
    from lyricguard.operators.corpus import filter_min_words

    df = spark.createDataFrame([("a b c d e",), ("a b c d",), ("",)], "text string")
    assert [r[0] for r in filter_min_words(df).collect()] == ["a b c d e"]
