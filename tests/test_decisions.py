"""Decision rules on hand-built classifier outputs, including malformed ones."""

import datetime as dt

from lyricguard.operators import decisions as D

SCHEMA = (
    "song_id long, label int, model string, batch int, scored_at timestamp, "
    "annotations array<struct<result:string, metadata:map<string,string>>>"
)
T0 = dt.datetime(2026, 1, 1)


def _rows(spark, model, cases):
    data = [(i, 0, model, 0, T0, ann) for i, ann in enumerate(cases)]
    return spark.createDataFrame(data, SCHEMA)


def _ann(result, metadata):
    return [{"result": result, "metadata": metadata}]


def test_zero_shot(spark):
    cases = [_ann("explicit", {"explicit": "0.8"}), _ann("Explicit", {}), None, [], _ann("explicit", {"explicit": "NaN"})]
    got = {r["song_id"]: r for r in D.decode_model(_rows(spark, "zero_shot", cases), "zero_shot").collect()}
    assert (got[0]["prediction"], got[0]["score"]) == (1.0, 0.8)
    assert (got[1]["prediction"], got[1]["score"], got[1]["prediction_str"]) == (0.0, 0.5, "Explicit")
    assert (got[2]["prediction"], got[2]["score"]) == (0.0, 0.5)
    assert (got[3]["prediction"], got[3]["score"]) == (0.0, 0.5)
    assert (got[4]["prediction"], got[4]["score"]) == (1.0, 0.5)


def test_toxicity(spark):
    cases = [
        _ann("TOXIC", {"toxic": "0.9", "toxicity": "0.1"}),
        _ann("neutral", {"toxic": "bad", "toxicity": "0.2"}),
        _ann("toxic", {}),
        _ann("toxic", None),
        _ann(None, {"toxic": ""}),
    ]
    got = {r["song_id"]: r for r in D.decode_model(_rows(spark, "toxicity", cases), "toxicity").collect()}
    assert (got[0]["prediction"], got[0]["score"], got[0]["prediction_str"]) == (1.0, 0.9, "toxic")
    assert (got[1]["prediction"], got[1]["score"]) == (0.0, 0.2)
    assert (got[2]["prediction"], got[2]["score"]) == (1.0, 1.0)
    assert (got[3]["prediction"], got[3]["score"]) == (1.0, 1.0)
    assert (got[4]["prediction"], got[4]["score"]) == (0.0, 0.0)


def test_threshold_and_trigger(spark):
    cases = [
        _ann("threat", {"threat": "0.5"}),
        _ann("toxic", {"toxic": "0.7", "insult": "0.7"}),
        _ann("toxic", {"toxic": "0.49"}),
        None,
        _ann("toxic", {"toxic": "0.9"}),
        _ann("x", {"obscene": "0.6", "insult": "0.6", "threat": "NaN"}),
    ]
    got = {r["song_id"]: r for r in D.decode_model(_rows(spark, "toxic_categories", cases), "toxic_categories").collect()}
    assert (got[0]["prediction"], got[0]["score"], got[0]["trigger_label"]) == (1.0, 0.5, "threat")
    assert (got[1]["prediction"], got[1]["score"], got[1]["trigger_label"]) == (1.0, 0.7, "insult")
    assert (got[2]["prediction"], got[2]["score"], got[2]["trigger_label"]) == (0.0, 0.49, "clean_below_threshold")
    assert (got[3]["prediction"], got[3]["score"], got[3]["trigger_label"]) == (0.0, 0.0, "clean_below_threshold")
    assert got[4]["trigger_label"] == "toxic"
    assert got[5]["trigger_label"] == "obscene"


def test_repeated_outputs_count_once(spark):
    rows = _rows(spark, "zero_shot", [_ann("explicit", {"explicit": "0.8"})] * 3)
    same_key = rows.withColumn("song_id", rows.song_id * 0)
    assert D.decode_model(same_key, "zero_shot").count() == 1
