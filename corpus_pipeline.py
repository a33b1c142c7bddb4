"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.llm.common import in_bucket, stored, table
from lyricguard.llm.decontamination import drop_leaking
from lyricguard.llm.line_templates import drop_recurring_lines
from lyricguard.llm.near_duplicates import drop_near_duplicates
from lyricguard.llm.packing import pack_documents
from lyricguard.llm.quality import TRAINING_DOCUMENTS, drop_low_quality, fit, training_texts


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not reject; a fifth of the labels stays unseen for evaluation."""
    usable = ~in_bucket("doc_id", 5, 0)
    return drop_low_quality(docs, fit(*training_texts(docs, table(spark, folder, "labels"), usable, TRAINING_DOCUMENTS)))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = table(spark, folder, "benchmark")
    return drop_leaking(docs, items.select("item_id", F.col("text").alias("question")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", without_recurring_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
