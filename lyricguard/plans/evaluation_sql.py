"""Reference SQL (DuckDB dialect) for the evaluation jobs, used to test them.

The AUC here is the pairwise definition (every positive against every
negative), a brute-force statement of what the distributed computation in
``lyricguard.operators.metrics`` returns; it is only meant for test-sized
tables.
"""

from __future__ import annotations

from lyricguard.operators.decisions import BELOW_THRESHOLD, CATEGORIES, TRIGGER_ORDER

_METRICS = "f1_weighted, f1_macro, f1_explicit, f1_not_explicit, accuracy, precision_weighted, recall_weighted, auc_roc"


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END)"


def _f1(p: str, r: str) -> str:
    return f"(CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2.0 * ({p}) * ({r}) / (({p}) + ({r})) END)"


def metric_ctes(source: str, group: str) -> str:
    """CTEs ``cnt`` (confusion cells), ``m`` (unrounded metrics) and ``auc`` per ``group`` over ``source``."""
    p1, r1 = _ratio("tp", "tp + fp"), _ratio("tp", "tp + fn")
    p0, r0 = _ratio("tn", "tn + fn"), _ratio("tn", "tn + fp")
    return f"""
cnt AS (
    SELECT {group}, count(*)::BIGINT AS n_rows,
           count(*) FILTER (WHERE label = 1 AND prediction = 1.0)::BIGINT AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1.0)::BIGINT AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0.0)::BIGINT AS fn,
           count(*) FILTER (WHERE label = 0 AND prediction = 0.0)::BIGINT AS tn
    FROM {source} GROUP BY {group}
),
pr AS (
    SELECT *, {p1} AS p1, {r1} AS r1, {p0} AS p0, {r0} AS r0, tp + fn AS n1, tn + fp AS n0 FROM cnt
),
m AS (
    SELECT *, {_f1('p1', 'r1')} AS f1_1raw, {_f1('p0', 'r0')} AS f1_0raw FROM pr
),
scored AS (
    SELECT {group}, score, label FROM {source} WHERE score IS NOT NULL AND NOT isnan(score)
),
auc AS (
    SELECT {', '.join('a.' + g.strip() for g in group.split(','))},
           avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc_roc
    FROM scored a JOIN scored b ON {' AND '.join(f'a.{g.strip()} = b.{g.strip()}' for g in group.split(','))}
    WHERE a.label = 1 AND b.label = 0
    GROUP BY {', '.join('a.' + g.strip() for g in group.split(','))}
),
metrics AS (
    SELECT m.*,
           CASE WHEN n1 > 0 THEN f1_1raw END AS f1_explicit,
           CASE WHEN n0 > 0 THEN f1_0raw END AS f1_not_explicit,
           {_ratio('tp + tn', 'n1 + n0')} AS accuracy,
           {_ratio('n1 * p1 + n0 * p0', 'n1 + n0')} AS precision_weighted,
           {_ratio('n1 * r1 + n0 * r0', 'n1 + n0')} AS recall_weighted,
           {_ratio('n1 * f1_1raw + n0 * f1_0raw', 'n1 + n0')} AS f1_weighted,
           auc.auc_roc
    FROM m LEFT JOIN auc USING ({group})
)"""


def _rounded() -> str:
    return ", ".join(
        f"round({c}, 4) AS {c}" if c != "f1_macro" else "round((f1_explicit + f1_not_explicit) / 2.0, 4) AS f1_macro"
        for c in _METRICS.split(", ")
    )


RUN_PREDICTIONS_CTE = """
p AS (
    SELECT DISTINCT ON (run_id, song_id) run_id, model, song_id, label, prediction, score
    FROM run_predictions
)"""

CONFUSION_MATRIX_PER_RUN_SQL = f"""
WITH {RUN_PREDICTIONS_CTE}, {metric_ctes('p', 'run_id, model')}
SELECT run_id, model, tp, fp, fn, tn FROM cnt
"""

PER_CLASS_METRICS_SQL = f"""
WITH {RUN_PREDICTIONS_CTE}, {metric_ctes('p', 'run_id')}
SELECT run_id, p1 AS precision_1, r1 AS recall_1, f1_explicit AS f1_1,
       p0 AS precision_0, r0 AS recall_0, f1_not_explicit AS f1_0,
       (f1_explicit + f1_not_explicit) / 2.0 AS f1_macro
FROM metrics
"""

WEIGHTED_METRICS_SQL = f"""
WITH {RUN_PREDICTIONS_CTE}, {metric_ctes('p', 'run_id')}
SELECT run_id, accuracy, precision_weighted, recall_weighted, f1_weighted FROM metrics
"""

AUC_ROC_EXACT_SQL = f"""
WITH {RUN_PREDICTIONS_CTE}, {metric_ctes('p', 'run_id')}
SELECT c.run_id,
       (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.label IN (0, 1))::BIGINT AS n_scored,
       auc.auc_roc
FROM cnt c LEFT JOIN auc USING (run_id)
"""

EVALUATE_RUNS_SQL = f"""
WITH {RUN_PREDICTIONS_CTE}, {metric_ctes('p', 'run_id, model')}
SELECT run_id, model, n_rows, {_rounded()} FROM metrics
"""

CLASSIFICATION_REPORT_PER_RUN_SQL = f"""
WITH {RUN_PREDICTIONS_CTE}, {metric_ctes('p', 'run_id')}
SELECT run_id, 'Clean' AS report_row, p0 AS precision, r0 AS recall, f1_0raw AS f1, n0::BIGINT AS support FROM metrics
UNION ALL SELECT run_id, 'Explicit', p1, r1, f1_1raw, n1::BIGINT FROM metrics
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, (n0 + n1)::BIGINT FROM metrics
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0raw + f1_1raw) / 2.0, (n0 + n1)::BIGINT FROM metrics
UNION ALL SELECT run_id, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, (n0 + n1)::BIGINT FROM metrics
"""


def _num(expr: str) -> str:
    return f"(CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END)"


def _cat(c: str) -> str:
    return f"coalesce({_num(f'a.metadata[{chr(39)}{c}{chr(39)}]')}, 0.0)"


_TOP = "greatest(" + ", ".join(_cat(c) for c in CATEGORIES) + ")"


def _trigger(t: str) -> str:
    whens = " ".join(f"WHEN {_cat(c)} = {_TOP} THEN '{c}'" for c in TRIGGER_ORDER)
    return f"(CASE WHEN {_TOP} < {t} THEN '{BELOW_THRESHOLD}' {whens} ELSE 'toxic' END)"


OUTPUTS_CTE = """
o AS (
    SELECT DISTINCT ON (model, song_id, scored_at) model, song_id, scored_at, batch, label, annotations[1] AS a
    FROM classifier_outputs
    WHERE model IN ('zero_shot', 'toxicity', 'toxic_categories')
)"""

DECISIONS_CTE = f"""
{OUTPUTS_CTE},
d AS (
    SELECT model, song_id, scored_at, batch, label,
           CASE model
             WHEN 'zero_shot' THEN (CASE WHEN a.result = 'explicit' THEN 1.0 ELSE 0.0 END)
             WHEN 'toxicity' THEN (CASE WHEN lower(a.result) = 'toxic' THEN 1.0 ELSE 0.0 END)
             ELSE (CASE WHEN {_TOP} >= 0.5 THEN 1.0 ELSE 0.0 END) END AS prediction,
           CASE model WHEN 'zero_shot' THEN a.result ELSE lower(a.result) END AS prediction_str,
           CASE model
             WHEN 'zero_shot' THEN coalesce({_num("a.metadata['explicit']")}, 0.5)
             WHEN 'toxicity' THEN coalesce({_num("a.metadata['toxic']")}, {_num("a.metadata['toxicity']")},
                                           CASE WHEN lower(a.result) = 'toxic' THEN 1.0 ELSE 0.0 END)
             ELSE {_TOP} END AS score,
           CASE WHEN model = 'toxic_categories' THEN {_trigger('0.5')} END AS trigger_label
    FROM o
)"""

DECODE_ZERO_SHOT_SQL = f"""
WITH {DECISIONS_CTE}
SELECT song_id, scored_at, batch, label, prediction, prediction_str, score FROM d WHERE model = 'zero_shot'
"""

DECODE_TOXICITY_SQL = f"""
WITH {DECISIONS_CTE}
SELECT song_id, scored_at, batch, label, prediction, prediction_str, score FROM d WHERE model = 'toxicity'
"""

THRESHOLD_CATEGORY_DECISION_SQL = f"""
WITH {DECISIONS_CTE}
SELECT song_id, scored_at, batch, label, prediction, prediction_str, score, trigger_label
FROM d WHERE model = 'toxic_categories'
"""

BATCHED_DECISION_WRITES_SQL = f"""
WITH {DECISIONS_CTE}
SELECT model, song_id, scored_at, batch, label, prediction, prediction_str, score FROM d
"""

PRETRAINED_MODEL_EVALUATION_SQL = f"""
WITH {DECISIONS_CTE}, {metric_ctes('d', 'model')}
SELECT model, n_rows, {_rounded()} FROM metrics
"""

EVALUATE_BY_INFERENCE_BATCH_SQL = f"""
WITH {DECISIONS_CTE}, cat AS (SELECT * FROM d WHERE model = 'toxic_categories'), {metric_ctes('cat', 'batch')}
SELECT batch, n_rows, {_rounded()} FROM metrics
"""

THRESHOLD_SENSITIVITY_SQL = f"""
WITH {OUTPUTS_CTE},
sweep AS (
    SELECT t.threshold, o.label, {_TOP} AS score,
           CASE WHEN {_TOP} >= t.threshold THEN 1.0 ELSE 0.0 END AS prediction
    FROM o, (VALUES (0.5::DOUBLE), (0.6::DOUBLE)) t(threshold)
    WHERE o.model = 'toxic_categories'
), {metric_ctes('sweep', 'threshold')}
SELECT threshold, n_rows, (tp + fp)::BIGINT AS n_predicted_explicit, {_rounded()} FROM metrics
"""

PREVIEW_FIRST_PREDICTION_SQL = f"""
WITH {DECISIONS_CTE}
SELECT song_id, label, prediction, prediction_str, trigger_label, score
FROM d WHERE model = 'toxic_categories'
ORDER BY song_id, scored_at LIMIT 1
"""

BEST_EXPLICIT_THRESHOLD_SQL = """
WITH p AS (
    SELECT DISTINCT run_id, song_id, label, prediction, score FROM run_predictions
    WHERE score IS NOT NULL AND NOT isnan(score)
),
runs AS (
    SELECT run_id, count(*) AS n_scored, sum(label) AS positives, sum(prediction) AS called, sum(label * prediction) AS hits
    FROM p GROUP BY run_id
),
cuts AS (
    SELECT t.run_id, t.score AS threshold, count(*) AS picked, sum(p.label) AS tp
    FROM (SELECT DISTINCT run_id, score FROM p) t JOIN p ON p.run_id = t.run_id AND p.score >= t.score
    GROUP BY t.run_id, t.score
),
best AS (
    SELECT cuts.*, row_number() OVER (
        PARTITION BY run_id ORDER BY 2 * tp / (picked + positives) DESC, threshold DESC) AS place
    FROM cuts JOIN runs USING (run_id) WHERE positives > 0
)
SELECT run_id, n_scored, threshold, tp / picked AS precision, tp / positives AS recall,
       2 * tp / (picked + positives) AS f1,
       CASE WHEN positives > 0 THEN 2 * hits / (called + positives) END AS f1_as_predicted
FROM runs LEFT JOIN (SELECT * FROM best WHERE place = 1) USING (run_id)
"""
