"""Writers and fit helpers: staged tables, run records, partitions for iterative fits."""

import json
import os
import time

from lyricguard.operators.models import for_iterative_fit, for_tree_fit
from lyricguard.sources.sinks import materialize, staged_table, write_records


def test_staged_table_is_removed_after_use(spark, tmp_path):
    df = spark.range(10).withColumnRenamed("id", "song_id")
    with staged_table(df, str(tmp_path)) as stored:
        assert stored.count() == 10
        staged = [p for p in os.listdir(tmp_path) if p.startswith("staged-")]
        assert len(staged) == 1
    assert not [p for p in os.listdir(tmp_path) if p.startswith("staged-")]


def test_records_are_one_json_document(spark, tmp_path):
    path = str(tmp_path / "metrics")
    write_records(spark, [{"model": "a", "auc_roc": float("nan")}, {"model": "b", "auc_roc": None}], path)
    write_records(spark, {"model": "c", "f1_weighted": 0.5}, path)
    body = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert json.loads(body) == {"model": "c", "f1_weighted": 0.5}


def test_shuffle_files_go_with_the_write(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffles()
    stored = materialize(spark.range(1000).groupBy("id").count().repartition(3), str(tmp_path / "counts"))
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert stored.count() == 1000


def test_fit_rows_are_coalesced_by_row_count(spark):
    df = spark.range(1000).repartition(8)
    small = for_iterative_fit(df, rows_per_partition=300)
    assert small.rdd.getNumPartitions() == 4 and small.count() == 1000
    same = for_iterative_fit(df, rows_per_partition=10)
    assert same.rdd.getNumPartitions() == 8
    small.unpersist()
    same.unpersist()


def test_rows_for_trees_are_dealt_to_small_partitions(spark):
    packed = for_tree_fit(spark.range(1000).coalesce(1), rows_per_partition=300)
    assert packed.rdd.getNumPartitions() == 4 and packed.count() == 1000
    assert max(packed.rdd.glom().map(len).collect()) <= 300
    small = for_tree_fit(spark.range(1000).repartition(8), rows_per_partition=300)
    assert small.rdd.getNumPartitions() == 8
    packed.unpersist()
    small.unpersist()
