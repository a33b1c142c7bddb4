"""Deterministic hash buckets for splits, samples and batches.

All draws use the first 8 hex digits of ``md5(salt + ':' + key)`` read as an
unsigned 32-bit integer.  The value depends only on the row, never on the
partitioning or on the order rows arrive in, so a rerun on a resized cluster
selects exactly the same rows.  Each use has its own salt so the split, the
samples and the batches are uncorrelated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "42"
TRAIN_BUCKETS = 8000  # of 10,000: an 80/20 split
SPLIT_MODULUS = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_u32(salt: str, key: Column | str) -> Column:
    """First 32 bits of md5(salt:key) as a non-negative bigint."""
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(salt: str, key: Column | str) -> Column:
    """A reproducible pseudo-uniform number in [0, 1) for each key."""
    return md5_u32(salt, key) / F.lit(4294967296.0)


def split_of(text: Column | str, salt: str = SPLIT_SALT, train_buckets: int = TRAIN_BUCKETS) -> Column:
    """'train' or 'test' from the cleaned text, so exact copies share a side."""
    bucket = md5_u32(salt, text) % SPLIT_MODULUS
    return F.when(bucket < train_buckets, F.lit("train")).otherwise(F.lit("test"))


def batch_of(key: Column | str, k: int, salt: str = "batch") -> Column:
    """Batch number in 0..k-1 for a row key."""
    return (md5_u32(salt, key) % k).cast("int")
