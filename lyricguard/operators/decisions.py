"""Decision rules that turn pretrained classifier outputs into 0/1 predictions.

Three models, three rules:

* ``zero_shot``: explicit when the result is exactly ``explicit``; the score
  is the ``explicit`` metadata score, else 0.5.
* ``toxicity``: explicit when the lower-cased result is ``toxic``; the score
  is ``toxic``, else ``toxicity``, else the prediction itself.
* ``toxic_categories``: explicit when the highest of six category scores
  reaches the threshold (missing scores count as 0); the model's own result
  is ignored and the category that fired is named.

The rules run in stages: one projection reads the first annotation's result
and parses each metadata score once, the next takes the top category score,
and the last applies the rules to those columns.  Writing the rules straight
over the annotation would repeat every parse inside each comparison and
outgrow the generated-code size limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricguard.functions.scores import first_annotation, metadata_score

ZERO_SHOT = "zero_shot"
TOXICITY = "toxicity"
TOXIC_CATEGORIES = "toxic_categories"
MODELS = (ZERO_SHOT, TOXICITY, TOXIC_CATEGORIES)

DEFAULT_THRESHOLD = 0.5
# The six toxicity categories scored by the category model.
CATEGORIES = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
# Order in which a tie for the top score names the category that fired;
# "toxic" is the fallback when none of these holds the top score.
TRIGGER_ORDER = ("obscene", "insult", "severe_toxic", "identity_hate", "threat")
BELOW_THRESHOLD = "clean_below_threshold"
POSITIVE_TOXICITY_RESULTS = ("toxic",)
# Metadata keys read by the rules.
SCORE_KEYS = ("explicit", "toxicity", *CATEGORIES)

DECISION_COLUMNS = ("model", "song_id", "scored_at", "batch", "label", "prediction", "prediction_str", "score")

RESULT = "_result"
TOP = "_top"


def _score(key: str) -> Column:
    return F.col(f"_s_{key}")


def with_parsed_scores(df: DataFrame, annotations: str = "annotations") -> DataFrame:
    """Add the first annotation's result and every metadata score the rules read, parsed once."""
    ann = first_annotation(annotations)
    parsed = df.select(
        "*",
        ann.getField("result").alias(RESULT),
        *[metadata_score(ann, k).alias(f"_s_{k}") for k in SCORE_KEYS],
    )
    top = F.greatest(*[F.coalesce(_score(c), F.lit(0.0)) for c in CATEGORIES])
    return parsed.withColumn(TOP, top)


def _drop_staging(df: DataFrame) -> DataFrame:
    return df.drop(RESULT, TOP, *[f"_s_{k}" for k in SCORE_KEYS])


def zero_shot_rule() -> tuple[Column, Column, Column]:
    """(prediction, prediction_str, score) over staged columns."""
    result = F.col(RESULT)
    prediction = F.when(result == F.lit("explicit"), F.lit(1.0)).otherwise(F.lit(0.0))
    return prediction, result, F.coalesce(_score("explicit"), F.lit(0.5))


def toxicity_rule() -> tuple[Column, Column, Column]:
    result = F.lower(F.col(RESULT))
    prediction = F.when(result.isin(*POSITIVE_TOXICITY_RESULTS), F.lit(1.0)).otherwise(F.lit(0.0))
    return prediction, result, F.coalesce(_score("toxic"), _score("toxicity"), prediction)


def threshold_rule(threshold: float | Column = DEFAULT_THRESHOLD) -> tuple[Column, Column, Column, Column]:
    """(prediction, prediction_str, score, trigger_label) of the category-threshold rule."""
    top = F.col(TOP)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    fired = top >= t
    trigger = F.when(~fired, F.lit(BELOW_THRESHOLD))
    for name in TRIGGER_ORDER:
        trigger = trigger.when(F.coalesce(_score(name), F.lit(0.0)) == top, F.lit(name))
    trigger = trigger.otherwise(F.lit("toxic"))
    prediction = F.when(fired, F.lit(1.0)).otherwise(F.lit(0.0))
    return prediction, F.lower(F.col(RESULT)), top, trigger


def decide(df: DataFrame, model: str, threshold: float = DEFAULT_THRESHOLD, annotations: str = "annotations") -> DataFrame:
    """``df`` plus prediction, prediction_str, score (and trigger_label for the category model)."""
    staged = with_parsed_scores(df, annotations)
    if model == ZERO_SHOT:
        cols = dict(zip(("prediction", "prediction_str", "score"), zero_shot_rule()))
    elif model == TOXICITY:
        cols = dict(zip(("prediction", "prediction_str", "score"), toxicity_rule()))
    elif model == TOXIC_CATEGORIES:
        cols = dict(zip(("prediction", "prediction_str", "score", "trigger_label"), threshold_rule(threshold)))
    else:
        raise ValueError(f"unknown model {model!r}")
    return _drop_staging(staged.withColumns(cols)).drop(annotations)


def model_outputs(outputs: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Classifier outputs of ``models`` (filter pushed to the scan)."""
    return outputs.where(F.col("model").isin(*models))


def apply_rules(outputs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Apply each model's rule to its own rows: DECISION_COLUMNS plus ``trigger_label``.

    Row-wise only, so it serves batch jobs and streaming micro-batches alike.
    ``trigger_label`` is only set for the category model.
    """
    staged = with_parsed_scores(outputs)
    model = F.col("model")
    zp, zs, zsc = zero_shot_rule()
    tp, ts, tsc = toxicity_rule()
    cp, cs, csc, ctrig = threshold_rule(threshold)

    def by_model(z: Column, t: Column, c: Column) -> Column:
        return F.when(model == ZERO_SHOT, z).when(model == TOXICITY, t).otherwise(c)

    return staged.select(
        "model",
        "song_id",
        "scored_at",
        "batch",
        "label",
        by_model(zp, tp, cp).alias("prediction"),
        by_model(zs, ts, cs).alias("prediction_str"),
        by_model(zsc, tsc, csc).cast("double").alias("score"),
        F.when(model == TOXIC_CATEGORIES, ctrig).alias("trigger_label"),
    )


def decide_outputs(outputs: DataFrame, threshold: float = DEFAULT_THRESHOLD, models: Sequence[str] = MODELS) -> DataFrame:
    """Outputs of ``models`` decided by their rules, one row per (model, song_id, scored_at).

    Rows sharing those keys are copies (a retried batch) and decide alike, so
    the rules run first, row by row, and ``distinct`` then collapses the
    small decided rows: a hash aggregate combined map-side, with the bulky
    annotation arrays already dropped before the shuffle.
    """
    return apply_rules(model_outputs(outputs, models), threshold).distinct()


def decode_model(outputs: DataFrame, model: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Decisions of one model without the model column."""
    cols = ["song_id", "scored_at", "batch", "label", "prediction", "prediction_str", "score"]
    if model == TOXIC_CATEGORIES:
        cols.append("trigger_label")
    return decide(model_outputs(outputs, (model,)), model, threshold).select(*cols).distinct()


def threshold_sweep(outputs: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Category-model decisions at several thresholds in one pass.

    The top category score is computed once per row; each row is then
    repeated per threshold with ``explode`` (a fixed, small fan-out), giving
    (threshold, song_id, scored_at, batch, label, prediction, score).
    """
    rows = with_parsed_scores(model_outputs(outputs, (TOXIC_CATEGORIES,))).select(
        "song_id", "scored_at", "batch", "label", F.col(TOP).alias("score")
    ).distinct()
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    return rows.select(
        F.explode(ts).alias("threshold"), "song_id", "scored_at", "batch", "label", "score"
    ).withColumn("prediction", F.when(F.col("score") >= F.col("threshold"), F.lit(1.0)).otherwise(F.lit(0.0)))


def decode_class_label(predictions: DataFrame, category_col: str = "category") -> DataFrame:
    """String class outputs ('0'/'1') to a numeric prediction; the score is the hard prediction.

    A class text that is not a number gives a null prediction and score.
    """
    numeric = F.col(category_col).try_cast("double")
    return predictions.withColumn("prediction_str", F.col(category_col)).withColumn(
        "prediction", numeric
    ).withColumn("score", numeric)
