"""Streaming decisions over pretrained classifier outputs.

Outputs are deduplicated on (model, song_id, scored_at), as a retried batch
repeats rows with the same scoring time.  Copies may arrive at any time, so the
state holds one key per output; large streams keep it in RocksDB.  Decisions use the same row-wise rules as the
batch jobs.  One job appends decisions keyed by micro-batch; the other keeps
running confusion counts per model in checkpointed aggregation state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lyricguard.operators import decisions as D
from lyricguard.streaming.common import parquet_stream, read_batches, run_available, write_batch


OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField(
            "annotations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("result", T.StringType()),
                        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
                    ]
                )
            ),
        ),
    ]
)


def decided_stream(spark: SparkSession, landing_dir: str, threshold: float = D.DEFAULT_THRESHOLD,
                   files_per_trigger: int = 1) -> DataFrame:
    outputs = parquet_stream(spark, landing_dir, OUTPUT_SCHEMA, files_per_trigger)
    # Without a watermark, so an output that arrives days late still counts.
    distinct = outputs.where(F.col("model").isin(*D.MODELS)).dropDuplicates(["model", "song_id", "scored_at"])
    return D.apply_rules(distinct, threshold)


def run_decisions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_trigger: int = 1) -> StreamingQuery:
    """Append each micro-batch's decisions under its batch id (replaced if replayed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*D.DECISION_COLUMNS), out_dir, batch_id)

    builder = decided_stream(spark, landing_dir, files_per_trigger=files_per_trigger).writeStream.foreachBatch(write)
    return run_available(builder, checkpoint_dir)


DECISION_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("prediction_str", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def streamed_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, DECISION_SCHEMA).select(*D.DECISION_COLUMNS)


def run_confusion_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1) -> StreamingQuery:
    """Running tp, fp, fn, tn per model; the small per-model table is replaced each micro-batch."""
    decided = decided_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    pos_label, neg_label = F.col("label") == 1, F.col("label") == 0
    pos_pred, neg_pred = F.col("prediction") == 1.0, F.col("prediction") == 0.0
    counts = decided.groupBy("model").agg(
        F.count_if(pos_label & pos_pred).alias("tp"),
        F.count_if(neg_label & pos_pred).alias("fp"),
        F.count_if(pos_label & neg_pred).alias("fn"),
        F.count_if(neg_label & neg_pred).alias("tn"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint_dir)


def running_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(out_dir)
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        "model", "tp", "fp", "fn", "tn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total).alias("accuracy"),
    )
