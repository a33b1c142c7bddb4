"""Reading model outputs: first annotation, metadata scores, finite numbers.

Written for ANSI mode: ``get`` returns null past the end of an array,
``try_cast`` returns null for text that is not a number, and a missing map
key reads as null, so malformed outputs fall through to the documented
fallbacks instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_annotation(annotations: Column | str = "annotations") -> Column:
    """Element 0 of an annotation array; null when the array is null or empty."""
    col = F.col(annotations) if isinstance(annotations, str) else annotations
    return F.get(col, 0)


def finite_or_null(value: Column) -> Column:
    """``value`` when it is a finite number, else null (NaN and infinities included)."""
    return F.when(
        value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value
    )


#: A decimal number; casts also read forms such as ``0.5f`` and ``0x1p3``.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_score(text: Column) -> Column:
    """A metadata score text as a double; text that is no finite decimal number gives null."""
    return finite_or_null(F.when(text.rlike(DECIMAL), text.try_cast("double")))


def metadata_score(annotation: Column, key: str) -> Column:
    """Score stored under ``key`` in an annotation's metadata map, or null."""
    return parse_score(annotation.getField("metadata")[key])
