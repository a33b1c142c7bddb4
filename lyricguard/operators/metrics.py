"""Evaluation metrics as DataFrames, one row per group (run, model, batch, ...).

Count-based metrics come from one aggregate of four ``count_if`` cells per
group, so any number of groups is evaluated in a single pass with map-side
combining.  The area under the ROC curve is computed exactly without ever
sorting a whole group in one task (see :func:`auc_exact`), or approximately
from fixed-width score histograms (:func:`auc_binned`).

Conventions: label 1 and prediction 1.0 are the positive class.  A zero
denominator gives 0.0; a class with no true rows has a null F1 and makes the
macro F1 null; AUC is null when either class is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = (
    "f1_weighted",
    "f1_macro",
    "f1_explicit",
    "f1_not_explicit",
    "accuracy",
    "precision_weighted",
    "recall_weighted",
    "auc_roc",
)

DEFAULT_AUC_BINS = 10000


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(F.try_divide(2.0 * p * r, p + r), F.lit(0.0))


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """tp, fp, fn, tn and n_rows per group; absent cells are 0."""
    pos_label = F.col(label_col) == 1
    neg_label = F.col(label_col) == 0
    pos_pred = F.col(prediction_col) == 1.0
    neg_pred = F.col(prediction_col) == 0.0
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pos_label & pos_pred).alias("tp"),
        F.count_if(neg_label & pos_pred).alias("fp"),
        F.count_if(pos_label & neg_pred).alias("fn"),
        F.count_if(neg_label & neg_pred).alias("tn"),
    )


def class_metric_columns() -> dict[str, Column]:
    """Per-class and weighted metrics from columns tp, fp, fn, tn (unrounded)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n1, n0 = tp + fn, tn + fp
    n = n1 + n0
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    f1_explicit = F.when(n1 > 0, f1_1)
    f1_clean = F.when(n0 > 0, f1_0)
    return {
        "precision_1": p1,
        "recall_1": r1,
        "f1_1": f1_explicit,
        "precision_0": p0,
        "recall_0": r0,
        "f1_0": f1_clean,
        "f1_macro": (f1_explicit + f1_clean) / 2.0,
        "accuracy": _ratio(tp + tn, n),
        "precision_weighted": _ratio(n1 * p1 + n0 * p0, n),
        "recall_weighted": _ratio(n1 * r1 + n0 * r0, n),
        "f1_weighted": _ratio(n1 * f1_1 + n0 * f1_0, n),
    }


def per_class_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    m = class_metric_columns()
    return counts.select(
        *group_cols,
        *[m[k].alias(k) for k in ("precision_1", "recall_1", "f1_1", "precision_0", "recall_0", "f1_0", "f1_macro")],
    )


def weighted_metrics(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    m = class_metric_columns()
    return counts.select(
        *group_cols,
        *[m[k].alias(k) for k in ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")],
    )


def _scored(df: DataFrame, group_cols: Sequence[str], label_col: str, score_col: str) -> DataFrame:
    score = F.col(score_col).cast("double")
    return df.where(score.isNotNull() & ~F.isnan(score)).select(
        *group_cols,
        score.alias("score"),
        (F.col(label_col) == 1).cast("long").alias("pos"),
        (F.col(label_col) == 0).cast("long").alias("neg"),
    )


def auc_exact(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    score_col: str = "score",
    num_ranges: int | None = None,
) -> DataFrame:
    """Exact ROC AUC per group, ties counting half: (group..., n_scored, auc_roc).

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N), over rows with a non-null, non-NaN score.

    1. Count positives and negatives per (group, distinct score): a
       map-side-combined aggregate.
    2. Range-partition those rows on (group, score).  A large group is cut
       into many ordered chunks, each its own task.
    3. Within each chunk a window gives the negatives below each score; each
       chunk reports its partial sum and totals.
    4. Per group, a window over the chunk totals (one row per chunk) adds the
       negatives of all earlier chunks.

    No step holds more than one chunk of one group in a task.
    """
    scored = _scored(df, group_cols, label_col, score_col)
    per_score = scored.groupBy(*group_cols, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    if num_ranges:
        ranged = per_score.repartitionByRange(num_ranges, *group_cols, "score")
    else:
        # No fixed count: adaptive execution may merge adjacent ranges, which keeps chunk ids in order.
        ranged = per_score.repartitionByRange(*group_cols, "score")
    ranged = ranged.withColumn("chunk", F.spark_partition_id())
    in_chunk = Window.partitionBy("chunk", *group_cols).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("neg_below", F.coalesce(F.sum("neg").over(in_chunk), F.lit(0)))
    chunks = local.groupBy("chunk", *group_cols).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("inner"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    )
    earlier = Window.partitionBy(*group_cols).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("neg_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    totals = chunks.groupBy(*group_cols).agg(
        F.sum(F.col("inner") + F.col("pos").cast("double") * F.col("neg_before")).alias("num"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return totals.select(
        *group_cols,
        (F.col("P") + F.col("N")).alias("n_scored"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias(
            "auc_roc"
        ),
    )


def auc_binned(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    score_col: str = "score",
    bins: int = DEFAULT_AUC_BINS,
    max_error: float = 0.01,
) -> DataFrame:
    """ROC AUC per group from a histogram of ``bins`` equal-width score bins on [0, 1], within ``max_error``.

    Scores outside [0, 1] fall in the edge bins.  Pairs in the same bin count
    half, so the error is at most half the share of positive-negative pairs
    that share a bin; that bound comes out of the same histogram.  Groups
    whose bound exceeds ``max_error`` (scores crowded into few bins) are
    computed exactly instead, so every value is within ``max_error``.  Each
    group's window sees at most ``bins`` rows, and when no group needs the
    exact path adaptive execution skips it as an empty join.
    """
    scored = _scored(df, group_cols, label_col, score_col)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1))
    hist = scored.groupBy(*group_cols, b.alias("bin")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    below = Window.partitionBy(*group_cols).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = hist.groupBy(*group_cols).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("num"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("shared"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    pairs = F.col("P").cast("double") * F.col("N")
    both = (F.col("P") > 0) & (F.col("N") > 0)
    approx = totals.select(
        *group_cols,
        F.when(both, F.col("num") / pairs).alias("auc_roc"),
        F.when(both, F.col("shared") / pairs / 2.0).alias("bound"),
    )
    close = F.col("bound").isNull() | (F.col("bound") <= max_error)
    if not group_cols:
        row = approx.first()
        if row is None or row["bound"] is None or row["bound"] <= max_error:
            return approx.select("auc_roc")
        return auc_exact(df, (), label_col, score_col).select("auc_roc")
    crowded = approx.where(~close).select(*group_cols)
    exact = auc_exact(df.join(crowded, on=list(group_cols), how="left_semi"), group_cols, label_col, score_col)
    return approx.where(close).select(*group_cols, "auc_roc").unionByName(exact.select(*group_cols, "auc_roc"))


def score_ranges(
    df: DataFrame, group_cols: Sequence[str], label_col: str = "label", prediction_col: str = "prediction", score_col: str = "score"
) -> DataFrame:
    """Counts per group and distinct score, cut into ordered ranges of scores numbered by ``chunk``.

    Store the result before it is used twice: the cuts come from a sample and
    may differ from one run to the next.
    """
    score = F.col(score_col).cast("double")
    explicit, called = F.col(label_col) == 1, F.col(prediction_col) == 1.0
    counts = df.where(score.isNotNull() & ~F.isnan(score)).groupBy(*group_cols, score.alias("score")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(explicit).alias("pos"),
        F.count_if(called).alias("called"),
        F.count_if(explicit & called).alias("called_pos"),
    )
    return counts.repartitionByRange(*group_cols, "score").withColumn("chunk", F.spark_partition_id())


def best_thresholds(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group the score from which on calling rows explicit gives the best F1; of ties the highest.

    ``ranges`` comes from :func:`score_ranges`.  Each task counts down the scores
    of one range, starting from the counts of all higher ranges.  With it come
    precision and recall there and the F1 of the stored predictions; all are null
    for a group without explicit rows.
    """
    higher = Window.partitionBy(*group_cols).orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy(*group_cols)
    chunks = ranges.groupBy(*group_cols, "chunk").agg(*(F.sum(c).alias(c) for c in ("n", "pos", "called", "called_pos")))
    chunks = chunks.select(
        *group_cols,
        "chunk",
        *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("n", "pos")),
        *(F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "pos", "called", "called_pos")),
    )
    down = Window.partitionBy(*group_cols, "chunk").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    picked, tp = (F.col(f"{c}_above") + F.sum(c).over(down) for c in ("n", "pos"))
    rows = ranges.join(chunks, [*group_cols, "chunk"]).withColumns({"picked": picked, "tp": tp})
    some = F.col("pos_all") > 0
    # 2 tp + fp + fn is all that is picked and all that is explicit.
    f1 = 2 * F.col("tp") / (F.col("picked") + F.col("pos_all"))
    best = rows.groupBy(*group_cols).agg(
        F.max("n_all").alias("n_scored"),
        F.max(
            F.when(
                some,
                F.struct(
                    f1.alias("f1"),
                    F.col("score").alias("threshold"),
                    (F.col("tp") / F.col("picked")).alias("precision"),
                    (F.col("tp") / F.col("pos_all")).alias("recall"),
                    (2 * F.col("called_pos_all") / (F.col("called_all") + F.col("pos_all"))).alias("f1_as_predicted"),
                ),
            )
        ).alias("best"),
    )
    return best.select(*group_cols, "n_scored", *(f"best.{c}" for c in ("threshold", "precision", "recall", "f1", "f1_as_predicted")))


def evaluate(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
    score_col: str | None = "score",
    digits: int | None = 4,
) -> DataFrame:
    """The eight evaluation metrics and n_rows per group, rounded half-up once at the end.

    With ``score_col=None`` the AUC is skipped and left null.
    """
    counts = confusion_counts(df, group_cols, label_col, prediction_col)
    m = class_metric_columns()
    values = {
        "f1_weighted": m["f1_weighted"],
        "f1_macro": m["f1_macro"],
        "f1_explicit": m["f1_1"],
        "f1_not_explicit": m["f1_0"],
        "accuracy": m["accuracy"],
        "precision_weighted": m["precision_weighted"],
        "recall_weighted": m["recall_weighted"],
    }
    base = counts.select(*group_cols, "n_rows", *[v.alias(k) for k, v in values.items()])
    if score_col is None:
        out = base.withColumn("auc_roc", F.lit(None).cast("double"))
    elif group_cols:
        auc = auc_exact(df, group_cols, label_col, score_col).drop("n_scored")
        out = base.join(auc, on=list(group_cols), how="left")
    else:
        auc_value = auc_exact(df, (), label_col, score_col).select("auc_roc").scalar()
        out = base.withColumn("auc_roc", auc_value)
    cols = [F.col(c) if digits is None else F.round(F.col(c), digits).alias(c) for c in METRIC_COLUMNS]
    return out.select(*group_cols, "n_rows", *cols)


def classification_report(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Five report rows per group: Clean, Explicit, accuracy, macro avg, weighted avg.

    Class rows carry precision, recall, F1 (0.0 on zero denominators) and
    support; the accuracy row carries only f1 = accuracy and support n.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n1, n0 = tp + fn, tn + fp
    n = n1 + n0
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    null = F.lit(None).cast("double")

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("report_row"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("Clean", p0, r0, f1_0, n0),
        row("Explicit", p1, r1, f1_1, n1),
        row("accuracy", null, null, _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, n),
        row("weighted avg", _ratio(n0 * p0 + n1 * p1, n), _ratio(n0 * r0 + n1 * r1, n), _ratio(n0 * f1_0 + n1 * f1_1, n), n),
    )
    return counts.select(*group_cols, F.inline(rows))
