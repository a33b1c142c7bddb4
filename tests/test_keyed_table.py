"""Merging batches into a keyed table, with stops and repeats, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from lyricguard.sources.files import read_small_file, write_small_file
from lyricguard.sources.keyed_table import KeyedTable

SCHEMA = "word string, n long"


def lowest(rows):
    return rows.groupBy("word").agg(F.min("n").alias("n"), F.min_by("version", F.struct("n", "version")).alias("version"))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "words"), "word", SCHEMA, lowest, buckets=8)


def test_one_row_per_key_after_every_batch(spark, table):
    rng = random.Random(1)
    want, since = {}, {}
    assert table.read().count() == 0
    for batch in range(6):
        rows = [(rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 2), rng.randint(0, 50)) for _ in range(rng.choice([0, 3, 30]))]
        version = table.merge(spark.createDataFrame(rows, SCHEMA), "test", batch)
        for word, n in rows:
            if n < want.get(word, 99):
                want[word], since[word] = n, version
        assert {tuple(r) for r in table.read().collect()} == {(w, n, since[w]) for w, n in want.items()}


def test_a_merge_rewrites_only_touched_folders(spark, table, tmp_path):
    table.merge(spark.createDataFrame([(str(i), i) for i in range(100)], SCHEMA), "test", 0)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    table.merge(spark.createDataFrame([("1", 0)], SCHEMA), "test", 1)
    after = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert before.items() <= after.items()
    assert len({f.parent for f in after.keys() - before.keys()}) == 1
    assert table.read().count() == 100


def test_a_repeated_or_stopped_merge_changes_nothing(spark, table):
    rows = spark.createDataFrame([("a", 3), ("b", 4)], SCHEMA)
    assert table.merge(rows, "test", 0) == table.merge(rows, "test", 0) == 1
    first = read_small_file(spark, f"{table.path}/state-1.json")
    table.merge(spark.createDataFrame([("a", 1), ("c", 1)], SCHEMA), "test", 1)
    # As if the merge had stopped while it wrote its state: the table is as before, and the batch can be repeated.
    write_small_file(spark, f"{table.path}/state-0.json", '{"version": 2, "pla')
    assert read_small_file(spark, f"{table.path}/state-1.json") == first
    assert {tuple(r) for r in table.read().collect()} == {("a", 3, 1), ("b", 4, 1)}
    table.merge(spark.createDataFrame([("a", 1), ("c", 1)], SCHEMA), "test", 1)
    assert {tuple(r) for r in table.read().collect()} == {("a", 1, 2), ("b", 4, 1), ("c", 1, 2)}
