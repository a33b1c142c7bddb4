"""Inputs that are rare but legal: very long fields, late rows, strict formats, separate inputs."""

from lyricguard.functions.scores import parse_score
from lyricguard.operators.embeddings import is_finite
from lyricguard.sources.metric_files import metric_records
from lyricguard.sources.workspace import job_dir


def test_scores_are_decimal_text(spark):
    texts = ["0.5", " 1e-2 ", ".5", "0.5f", "0x1p3", "1d", "bad", "", None, "NaN"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_score(_col("t")).alias("s")).collect()
    assert [r.s for r in rows] == [0.5, 0.01, 0.5, None, None, None, None, None, None, None]


def _col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_metric_bodies_are_one_json_value(spark):
    # Made-up metrics files.
    bodies = {
        "single quotes": "{'model': 'a'}",
        "two objects": '{"model": "a"}\n{"model": "b"}',
        "text after": '{"model": "a"} done',
        "object": '{"model": "a", "accuracy": NaN}',
        "list": '[{"model": "a"}, {"model": "b"}]',
    }
    records = metric_records(spark.createDataFrame(list(bodies.items()), "path string, body string")).collect()
    assert sorted(r.path for r in records) == ["list", "list", "object"]


def test_vectors_with_nan_are_not_finite(spark):
    rows = [([1.0, 2.0],), ([1.0, float("nan")],), ([float("inf")],)]
    found = spark.createDataFrame(rows, "embedding array<float>").select(is_finite().alias("ok")).collect()
    assert [r.ok for r in found] == [True, False, False]


def test_inputs_of_the_same_name_have_separate_folders(spark):
    assert job_dir(spark, "/a/2026-01", "corpus") != job_dir(spark, "/b/2026-01", "corpus")
