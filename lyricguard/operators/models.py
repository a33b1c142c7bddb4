"""Classifier factories and scoring.

Every model is an MLlib estimator, so fitting is distributed: trees bin and
split features on the executors, linear models and the perceptron aggregate
gradients with ``treeAggregate``.  Scoring adds ``prediction`` and a
class-1 ``score``: the probability, or the signed margin for the SVM, read
from ML vectors with ``vector_to_array`` on the JVM.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricguard.operators import features as FT

SEED = 42
LABEL = "label_value"
TFIDF_MODELS = ("naive_bayes", "logistic_regression", "linear_svm", "random_forest", "gbt")
MARGIN_MODELS = ("linear_svm",)

W2V_MLP_LAYERS = [FT.W2V_SIZE, 64, 32, 2]
EMBEDDING_MLP_HIDDEN = [256, 128]
MLP_MAX_ITER = 100
MLP_BLOCK_SIZE = 128
MLP_STEP_SIZE = 0.03

# The sampled classifier's hidden layer and its classes.
SAMPLED_HIDDEN = (64,)
CLASSES = ("0", "1")


# Rows per partition for iterative fits: linear models do little work per
# row (sparse dot products); the perceptron does a dense forward and backward
# pass per row, so it keeps more, smaller partitions.
ROWS_PER_FIT_PARTITION = 50_000
ROWS_PER_MLP_PARTITION = 2_500
# Trees keep a number for each feature of each row while they are fitted: 80 KB a row for 20,000 hash buckets.
ROWS_PER_TREE_PARTITION = 3_000
GRADIENT_MODELS = ("naive_bayes", "logistic_regression", "linear_svm")
TREE_MODELS = ("random_forest", "gbt")


def for_iterative_fit(df: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> DataFrame:
    """Persist training rows in partitions of about ``rows_per_partition`` rows.

    Gradient-based fits run one Spark job per iteration; on small inputs
    the per-task and tree-reduction overhead of many thin partitions
    outweighs the work, so partitions are coalesced (never increased, so no
    shuffle) to match the row count.  Large inputs keep their partitioning.
    Returns a persisted frame; the caller unpersists it after fitting.
    """
    rows = df.count()
    current = df.rdd.getNumPartitions()
    wanted = max(1, -(-rows // rows_per_partition))
    fit_rows = df.coalesce(wanted) if wanted < current else df
    fit_rows = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows.count()
    return fit_rows


def for_tree_fit(df: DataFrame, rows_per_partition: int = ROWS_PER_TREE_PARTITION) -> DataFrame:
    """Persist training rows in partitions of at most about ``rows_per_partition`` rows.

    A stored corpus packs many short texts into one partition, whose binned
    features would be gigabytes for a single task.  Smaller partitions are kept.
    The caller unpersists the frame after fitting.
    """
    wanted = -(-df.count() // rows_per_partition)
    fit_rows = df.repartition(wanted) if wanted > df.rdd.getNumPartitions() else df
    return fit_rows.persist(StorageLevel.MEMORY_AND_DISK)


def with_label_value(df: DataFrame, label_col: str = "label") -> DataFrame:
    """The integer label as the double column MLlib expects."""
    return df.withColumn(LABEL, F.col(label_col).cast("double"))


INFORMATIVE = "informative_features"


def informative_buckets(tfidf_model: PipelineModel) -> list[int]:
    """Hash buckets with a non-zero train IDF; every other bucket weighs 0 in every document."""
    idf = tfidf_model.stages[-1].idf.toArray()
    return [int(i) for i in range(len(idf)) if idf[i] != 0.0]


def keep_informative(df: DataFrame, buckets: list[int]) -> DataFrame:
    """Add ``informative_features``: the TF-IDF vector restricted to ``buckets``.

    Boosted trees consider every feature and never split on one that is
    constant, so dropping the always-zero buckets leaves the fitted model's
    decisions unchanged while the trees bin and scan far fewer columns.
    """
    return VectorSlicer(inputCol="features", outputCol=INFORMATIVE, indices=buckets).transform(df)


def tfidf_classifier(name: str, features_col: str = "features"):
    """One of the five TF-IDF classifiers with its fixed parameters."""
    common = {"featuresCol": features_col, "labelCol": LABEL}
    if name == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    if name == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, **common)
    if name == "linear_svm":
        return LinearSVC(maxIter=100, regParam=0.01, **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=10, seed=SEED, **common)
    if name == "gbt":
        return GBTClassifier(maxIter=50, maxDepth=5, seed=SEED, **common)
    raise ValueError(f"unknown classifier {name!r}; expected one of {TFIDF_MODELS}")


def mlp(layers: list[int], features_col: str = "features", **params) -> MultilayerPerceptronClassifier:
    settings = {"maxIter": MLP_MAX_ITER, "blockSize": MLP_BLOCK_SIZE, "seed": SEED, "stepSize": MLP_STEP_SIZE}
    settings.update(params)
    return MultilayerPerceptronClassifier(layers=layers, featuresCol=features_col, labelCol=LABEL, **settings)


def word2vec_mlp_pipeline() -> Pipeline:
    """Tokens, stop words, 128-d document vectors and the [128, 64, 32, 2] perceptron."""
    return Pipeline(stages=FT.token_stages() + [FT.word2vec_estimator(), mlp(W2V_MLP_LAYERS)])


def embedding_mlp(input_dim: int) -> MultilayerPerceptronClassifier:
    """[input_dim, 256, 128, 2] perceptron on frozen encoder vectors."""
    return mlp([input_dim, *EMBEDDING_MLP_HIDDEN, 2])


def predict_with_score(model, df: DataFrame, margin: bool = False) -> DataFrame:
    """Add ``prediction`` and ``score`` (class-1 probability, or margin) to ``df``."""
    scored = model.transform(df)
    source = "rawPrediction" if margin else "probability"
    return scored.withColumn("score", F.get(vector_to_array(source), 1))
