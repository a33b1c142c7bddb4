"""Plan shapes: pruned scans, no Python in the hot path, cleaning computed once."""

from lyricguard.operators import decisions as D
from lyricguard.operators.corpus import build_corpus
from lyricguard.plans import evaluation_jobs


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_corpus_scan_reads_only_three_columns(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet")
    plan = _plan(build_corpus(raw))
    assert "ReadSchema: struct<song_id:bigint,text:string,Explicit:string>" in plan


def test_cleaning_regexes_appear_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet")
    plan = build_corpus(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(regexp_replace(regexp_replace(") == 1


def test_no_python_in_corpus_and_decisions(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet")
    outputs = evaluation_jobs._outputs(spark, sf001)
    for df in (build_corpus(raw), D.decide_outputs(outputs)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_decision_scan_is_pruned(spark, sf001):
    plan = _plan(evaluation_jobs.decode_toxicity(spark, sf001))
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,toxicity)]" in plan


def test_deduplicating_aggregates_hash(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/songs_raw.parquet")
    outputs = evaluation_jobs._outputs(spark, sf001)
    for df in (build_corpus(raw), D.decide_outputs(outputs), evaluation_jobs.run_predictions(spark, sf001)):
        plan = _plan(df)
        assert "HashAggregate" in plan and "SortAggregate" not in plan
