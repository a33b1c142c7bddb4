"""Reading stored run-metrics JSON files.

A run writes one JSON object (model, eight metrics, timings, parameters) or,
for the classifier comparison, a list of them.  Bodies are normalised (outer
white space stripped, blank lines dropped) and parsed with ``from_json``
against a declared schema, so nothing is inferred and a malformed file only
loses its own records.  A single object parses as a one-element list, so both
shapes go through the same ``posexplode``.  ``NaN`` tokens read as NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lyricguard.functions.text import WHITESPACE_CLASS, strip_unicode
from lyricguard.operators.metrics import METRIC_COLUMNS

TIMING_COLUMNS = ("train_time_s", "total_time_s")

RECORD_SCHEMA = T.ArrayType(
    T.StructType(
        [T.StructField("model", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in (*METRIC_COLUMNS, *TIMING_COLUMNS)]
    )
)

RECORD_COLUMNS = ("path", "record_no", "model", *METRIC_COLUMNS, *TIMING_COLUMNS)


def normalized_body(body: Column) -> Column:
    """Strip the body, drop blank lines and join the rest with newlines."""
    lines = F.split(strip_unicode(body), r"\r?\n")
    kept = F.filter(lines, lambda line: F.regexp_replace(line, "[" + WHITESPACE_CLASS + "]", "") != "")
    return F.array_join(kept, "\n")


def metric_records(files: DataFrame) -> DataFrame:
    """One row per record of each readable (path, body) file; RECORD_COLUMNS."""
    body = normalized_body(F.col("body"))
    # A body is one JSON value: as the only element of an array it leaves nothing over.
    inside = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    parsed = files.where(F.size(inside) == 1).select("path", F.from_json(body, RECORD_SCHEMA).alias("records"))
    return (
        parsed.select("path", F.posexplode("records").alias("record_no", "r"))
        .where(F.col("r").isNotNull())
        .select("path", F.col("record_no").cast("int").alias("record_no"), "r.*")
        .select(*RECORD_COLUMNS)
    )


def unreadable_paths(files: DataFrame, records: DataFrame) -> DataFrame:
    """Paths of files that gave no record."""
    return files.select("path").join(records.select("path").distinct(), on="path", how="left_anti")


def model_comparison(records: DataFrame) -> DataFrame:
    """Accuracy, weighted F1, macro F1 and AUC per record, absent or null shown as 0 (NaN kept)."""
    shown = ("accuracy", "f1_weighted", "f1_macro", "auc_roc")
    return records.select(
        "path", "record_no", "model", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in shown]
    )


def best_record(records: DataFrame) -> DataFrame:
    """The record with the highest weighted F1 (absent, null or NaN as 0); ties by path, record_no.

    ``orderBy().limit(1)`` plans as a per-partition top-1 and a merge, not a sort.
    """
    ranked = F.coalesce(F.nanvl(F.col("f1_weighted"), F.lit(0.0)), F.lit(0.0))
    return (
        records.select("path", "record_no", "model", ranked.alias("f1_weighted"))
        .orderBy(F.col("f1_weighted").desc(), "path", "record_no")
        .limit(1)
    )
