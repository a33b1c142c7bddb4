"""Training jobs: fit on train, score test, store predictions, model and run record.

Each job reads the stored corpus, fits on the train split only, writes the
test predictions and reads them back, evaluates them in one aggregate and
writes a run record (the eight metrics, parameters, stage timings) to its own
metrics file and to the run log.  Pipelines that take text are saved per version
of the raw songs, so a model is never applied in place of one for newer input.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricguard.functions.text import clean_text, normalize_label, word_count
from lyricguard.operators import decisions as D
from lyricguard.operators import embeddings as E
from lyricguard.operators import features as FT
from lyricguard.operators import metrics as M
from lyricguard.operators import models as MD
from lyricguard.operators import sampling as S
from lyricguard.operators.corpus import MIN_WORDS
from lyricguard.operators.encoding import TextEncoder, described, with_vectors
from lyricguard.operators.minibatch import MiniBatchNetwork
from lyricguard.operators.perceptron import fit_perceptron
from lyricguard.plans.corpus_jobs import RAW_TABLE, corpus_signature, stored_corpus
from lyricguard.plans.inference_jobs import DEFAULT_SENTENCE_ENCODER, DEFAULT_TOKEN_ENCODER
from lyricguard.sources.files import exists, write_small_file
from lyricguard.sources.run_log import log_run, logged_runs
from lyricguard.sources.sinks import materialize, staged_table, write_records
from lyricguard.sources.tables import read_table, spread
from lyricguard.sources.workspace import job_dir

PREDICTION_COLUMNS = ("song_id", "label", "prediction", "score")
MAIN_MODELS = ("word2vec_mlp", "sentence_encoder_mlp", "token_encoder_mlp")


@dataclass
class Stopwatch:
    started: float = field(default_factory=time.time)
    marks: dict = field(default_factory=dict)

    def mark(self, name: str) -> None:
        self.marks[name] = round(time.time() - self.started - sum(self.marks.values()), 1)

    def record(self) -> dict:
        out = {f"{k}_time_s": v for k, v in self.marks.items()}
        out["total_time_s"] = round(time.time() - self.started, 1)
        return out


def _metrics_record(predictions: DataFrame, model: str, params: dict, watch: Stopwatch, score: bool = True) -> dict:
    row = M.evaluate(predictions, (), score_col="score" if score else None).first()
    watch.mark("eval")
    record = {"model": model, **{k: row[k] for k in M.METRIC_COLUMNS}, "n_test": row["n_rows"]}
    record.update(params)
    record.update(watch.record())
    return record


def _record_run(spark: SparkSession, source_dir: str, out: str, record: dict) -> None:
    """Replace the job's metrics file and its record in the run log."""
    write_records(spark, record, f"{out}/metrics")
    log_run(spark, source_dir, record["model"], record | {"test_rows": record["n_test"]})


def _model_path(spark: SparkSession, source_dir: str, out: str) -> str:
    return f"{out}/models/{corpus_signature(spark, source_dir)}"


def save_model(model: PipelineModel, path: str) -> None:
    """Save a pipeline, replacing an earlier one; a marker tells a whole model from a stopped save."""
    model.write().overwrite().save(path)
    write_small_file(SparkSession.active(), f"{path}/_COMPLETE", "")


def _saved_model(spark: SparkSession, source_dir: str, out: str, train) -> PipelineModel:
    """The model that ``train`` saved for the present songs; it runs first where there is none."""
    path = _model_path(spark, source_dir, out)
    if not exists(spark, f"{path}/_COMPLETE"):
        train()
    return PipelineModel.load(path)


def _store_predictions(predictions: DataFrame, out: str) -> DataFrame:
    return materialize(predictions.select(*PREDICTION_COLUMNS), f"{out}/predictions")


def _tfidf_split(spark: SparkSession, source_dir: str):
    corpus = stored_corpus(spark, source_dir)
    train = corpus.where(F.col("split") == "train")
    test = corpus.where(F.col("split") == "test")
    features = FT.fit_tfidf(train)
    train_f = MD.with_label_value(features.transform(train)).select("song_id", "label", MD.LABEL, "features")
    test_f = MD.with_label_value(features.transform(test)).select("song_id", "label", MD.LABEL, "features")
    buckets = MD.informative_buckets(features)
    if buckets:
        train_f, test_f = MD.keep_informative(train_f, buckets), MD.keep_informative(test_f, buckets)
    return train_f, test_f


def _classifier(name: str, data: DataFrame):
    """The named classifier; tree models read only the informative buckets when present.

    Boosted trees decide exactly as on all buckets, only faster.  The forest
    samples a square root of the columns at each node; restricted to
    informative buckets its samples no longer consist mostly of columns that
    are zero everywhere.
    """
    if name in MD.TREE_MODELS and MD.INFORMATIVE in data.columns:
        return MD.tfidf_classifier(name, MD.INFORMATIVE)
    return MD.tfidf_classifier(name)


def _fit_tfidf_model(name: str, train_f: DataFrame, test_f: DataFrame, out: str, watch: Stopwatch):
    model = _classifier(name, train_f).fit(train_f)
    watch.mark("train")
    scored = MD.predict_with_score(model, test_f, margin=name in MD.MARGIN_MODELS)
    stored = _store_predictions(scored, out)
    watch.mark("infer")
    return model, stored


def _tfidf_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    out = job_dir(spark, source_dir, f"tfidf_{name}")
    watch = Stopwatch()
    train_f, test_f = _tfidf_split(spark, source_dir)
    watch.mark("features")
    if name in MD.GRADIENT_MODELS:
        train_f = MD.for_iterative_fit(train_f)
    else:
        train_f = MD.for_tree_fit(train_f)
    try:
        model, stored = _fit_tfidf_model(name, train_f, test_f, out, watch)
    finally:
        train_f.unpersist()
    params = {k.name: v for k, v in model.extractParamMap().items() if isinstance(v, (int, float, str, bool))}
    _record_run(spark, source_dir, out, _metrics_record(stored, name, params, watch))
    return stored


def naive_bayes_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tfidf_job(spark, source_dir, "naive_bayes")


def logistic_regression_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tfidf_job(spark, source_dir, "logistic_regression")


def linear_svm_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tfidf_job(spark, source_dir, "linear_svm")


def random_forest_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tfidf_job(spark, source_dir, "random_forest")


def gbt_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tfidf_job(spark, source_dir, "gbt")


def tfidf_classifier_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the features once, then the five classifiers; evaluate all in one grouped pass.

    The list of records is written as one metrics file, replacing the last.
    """
    out = job_dir(spark, source_dir, "tfidf_comparison")
    train_f, test_f = _tfidf_split(spark, source_dir)
    train_f = MD.for_tree_fit(train_f)
    narrow = MD.for_iterative_fit(train_f)
    test_f = test_f.persist(StorageLevel.MEMORY_AND_DISK)
    train_times, scored = {}, []
    try:
        for name in MD.TFIDF_MODELS:
            started = time.time()
            model = _classifier(name, train_f).fit(narrow if name in MD.GRADIENT_MODELS else train_f)
            train_times[name] = round(time.time() - started, 1)
            preds = MD.predict_with_score(model, test_f, margin=name in MD.MARGIN_MODELS)
            scored.append(preds.select(F.lit(name).alias("model"), *PREDICTION_COLUMNS))
        union = scored[0]
        for df in scored[1:]:
            union = union.unionByName(df)
        stored = materialize(union, f"{out}/predictions", partition_by=["model"])
    finally:
        narrow.unpersist()
        train_f.unpersist()
        test_f.unpersist()
    metrics = M.evaluate(stored, ["model"]).collect()
    records = [{**{k: r[k] for k in ("model", *M.METRIC_COLUMNS)}, "train_time_s": train_times[r["model"]]} for r in metrics]
    write_records(spark, records, f"{out}/metrics")
    rows = [tuple(rec[k] for k in ("model", *M.METRIC_COLUMNS, "train_time_s")) for rec in records]
    schema = "model string, " + ", ".join(f"{c} double" for c in M.METRIC_COLUMNS) + ", train_time_s double"
    return spark.createDataFrame(rows, schema)


def _w2v_paths(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, source_dir, "word2vec_mlp")


def word2vec_mlp_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main model: tokens, stop words, Word2Vec document means, [128, 64, 32, 2] perceptron."""
    out = _w2v_paths(spark, source_dir)
    corpus = stored_corpus(spark, source_dir)
    watch = Stopwatch()
    tokens = PipelineModel(FT.token_stages())
    words = FT.word2vec_estimator().fit(tokens.transform(corpus.where(F.col("split") == "train")))
    vector = vector_to_array("features", "float32").alias("features")
    documents = words.transform(tokens.transform(corpus)).select("song_id", "split", "label", vector)
    with staged_table(MD.with_label_value(documents), out) as stored:
        stored = stored.withColumn("features", array_to_vector("features"))
        watch.mark("features")
        train = MD.for_iterative_fit(stored.where(F.col("split") == "train"), MD.ROWS_PER_MLP_PARTITION)
        try:
            train_rows = train.count()
            network = MD.mlp(MD.W2V_MLP_LAYERS).fit(train)
        finally:
            train.unpersist()
        watch.mark("train")
        save_model(PipelineModel([tokens, words, network]), _model_path(spark, source_dir, out))
        preds = _store_predictions(MD.predict_with_score(network, stored.where(F.col("split") == "test")), out)
    watch.mark("infer")
    params = {"train_rows": train_rows, "layers": MD.W2V_MLP_LAYERS, "vector_size": FT.W2V_SIZE, "min_count": FT.W2V_MIN_COUNT,
              "window": FT.W2V_WINDOW, "max_iter": MD.MLP_MAX_ITER, "block_size": MD.MLP_BLOCK_SIZE, "seed": MD.SEED}
    _record_run(spark, source_dir, out, _metrics_record(preds, "word2vec_mlp", params, watch))
    return preds


def reload_model_and_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the saved main model (training it first if absent) and rescore the test split from text."""
    out = _w2v_paths(spark, source_dir)
    model = _saved_model(spark, source_dir, out, lambda: word2vec_mlp_training(spark, source_dir))
    test = stored_corpus(spark, source_dir, "test")
    return MD.predict_with_score(model, test).select(*PREDICTION_COLUMNS)


def _encoder_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "encoder_outputs", ["song_id", "encoder", "annotations", "encoded_at"])


def sentence_vectors_for_training(spark: SparkSession, source_dir: str, encoder: str) -> DataFrame:
    """(song_id, split, label, embedding) for corpus songs with a valid vector of ``encoder``.

    Vectors of a wrong length or with a non-finite element are dropped first; each song then keeps its latest
    valid vector.
    """
    valid = E.sentence_embeddings(_encoder_outputs(spark, source_dir), (encoder,))
    latest = E.latest_vectors(valid.where(E.is_finite()), "embedding")
    corpus = stored_corpus(spark, source_dir).select("song_id", "split", "label")
    return corpus.join(latest, on="song_id", how="inner")


def pooled_vectors_for_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """(song_id, split, label, embedding): each song's latest token-encoder row, pooled, kept when 512 long.

    Pooling happens in the row that carries the token vectors, before the
    shuffle that picks the latest row, so token vectors never move.
    """
    pooled = (
        _encoder_outputs(spark, source_dir)
        .where(F.col("encoder") == E.TOKEN_BERT)
        .select("song_id", "encoded_at", E.mean_pool("annotations").alias("embedding"))
    )
    latest = E.latest_vectors(pooled, "embedding").where(E.has_dim("embedding") & E.is_finite())
    corpus = stored_corpus(spark, source_dir).select("song_id", "split", "label")
    return corpus.join(latest, on="song_id", how="inner")


def _mlp_on_vectors(spark: SparkSession, source_dir: str, vectors: DataFrame, out: str, model_name: str, loader=None,
                    watch: Stopwatch | None = None) -> DataFrame:
    """Stage the vectors, fit the perceptron on train, store test predictions, drop the stage.

    With the ``loader`` that made the vectors, the saved model starts with the
    encoder and takes text.
    """
    watch = watch or Stopwatch()
    with staged_table(vectors, out) as stored:
        watch.mark("embed")
        data = MD.with_label_value(E.filter_embedding_dim(stored).select("*", E.to_feature_vector("embedding")))
        train = data.where(F.col("split") == "train")
        test = data.where(F.col("split") == "test")
        train_rows = train.count()
        if not train_rows:
            raise ValueError(f"{model_name}: no train songs have a usable vector")
        dim = len(train.select("embedding").first()["embedding"])
        model = fit_perceptron(MD.embedding_mlp(dim), train)
        watch.mark("train")
        stages = ([TextEncoder(encoder=described(loader))] if loader else []) + [model]
        save_model(PipelineModel(stages), _model_path(spark, source_dir, out))
        preds = _store_predictions(MD.predict_with_score(model, test), out)
        watch.mark("infer")
    params = {"train_rows": train_rows, "layers": [dim, *MD.EMBEDDING_MLP_HIDDEN, 2], "max_iter": MD.MLP_MAX_ITER,
              "block_size": MD.MLP_BLOCK_SIZE}
    _record_run(spark, source_dir, out, _metrics_record(preds, model_name, params, watch))
    return preds


def _encoder_job_dir(spark: SparkSession, source_dir: str, name: str, loader) -> str:
    """A folder per encoder, so that no model is taken for another's."""
    return f"{job_dir(spark, source_dir, name)}/{hashlib.sha256(described(loader).encode()).hexdigest()[:12]}"


def encode_and_train_mlp(
    spark: SparkSession, source_dir: str, loader=DEFAULT_SENTENCE_ENCODER, name: str = "sentence_encoder_mlp"
) -> DataFrame:
    """Encode every corpus song, train the perceptron on the vectors and score the test split.

    Texts that any job has encoded before with the same encoder are not encoded
    again.
    """
    watch = Stopwatch()
    vectors = with_vectors(stored_corpus(spark, source_dir), loader).select("song_id", "split", "label", "embedding")
    return _mlp_on_vectors(spark, source_dir, vectors, _encoder_job_dir(spark, source_dir, name, loader), name, loader, watch)


def encoder_model(spark: SparkSession, source_dir: str, loader=DEFAULT_SENTENCE_ENCODER) -> PipelineModel:
    """The saved text-to-prediction pipeline of :func:`encode_and_train_mlp`, trained first if absent."""
    out = _encoder_job_dir(spark, source_dir, "sentence_encoder_mlp", loader)
    return _saved_model(spark, source_dir, out, lambda: encode_and_train_mlp(spark, source_dir, loader))


def reload_encoder_model_and_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the saved sentence-encoder model and rescore the test split, encoding its text anew."""
    test = spread(stored_corpus(spark, source_dir, "test"))
    return MD.predict_with_score(encoder_model(spark, source_dir), test).select(*PREDICTION_COLUMNS)


def label_unlabelled_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """A predicted label for every song whose own label is missing or unknown.

    Each distinct cleaned text is scored once by the saved sentence-encoder model;
    all songs with that text get the result.
    """
    raw = read_table(spark, source_dir, RAW_TABLE, ["song_id", "text", "Explicit"], spread_out=True)
    songs = (
        raw.where(F.col("text").isNotNull() & normalize_label("Explicit").isNull())
        .select("song_id", clean_text("text").alias("text"))
        .distinct()
        .withColumn("text_digest", F.sha2("text", 256))
    )
    with staged_table(songs, job_dir(spark, source_dir, "unlabelled_songs")) as stored:
        texts = stored.where(word_count("text") >= MIN_WORDS).dropDuplicates(["text_digest"]).select("text_digest", "text")
        tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        scored = MD.predict_with_score(encoder_model(spark, source_dir), texts.repartition(tasks))
        labelled = stored.select("song_id", "text_digest").join(scored, "text_digest")
        return materialize(
            labelled.select("song_id", "prediction", "score"), job_dir(spark, source_dir, "predicted_labels")
        )


def main_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the word-vector, sentence-encoder and token-encoder models and compare their logged records."""
    word2vec_mlp_training(spark, source_dir)
    encode_and_train_mlp(spark, source_dir)
    encode_and_train_mlp(spark, source_dir, DEFAULT_TOKEN_ENCODER, "token_encoder_mlp")
    return logged_runs(spark, source_dir).where(F.col("run").isin(*MAIN_MODELS)).select(
        "model", "train_rows", "test_rows", "f1_weighted", "f1_macro", "f1_explicit", "accuracy", "auc_roc", "total_time_s"
    )


def embedding_mlp_training(spark: SparkSession, source_dir: str, encoder: str = E.SENTENCE_USE) -> DataFrame:
    """Perceptron on stored sentence-encoder vectors (``sentence_use`` or ``sentence_bert``)."""
    out = job_dir(spark, source_dir, f"embedding_mlp_{encoder}")
    return _mlp_on_vectors(
        spark, source_dir, sentence_vectors_for_training(spark, source_dir, encoder), out, f"{encoder}_mlp"
    )


def sentence_bert_mlp_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """The embedding perceptron on ``sentence_bert`` vectors, to compare the two sentence encoders."""
    return embedding_mlp_training(spark, source_dir, E.SENTENCE_BERT)


def pooled_token_mlp_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perceptron on mean-pooled token-encoder vectors."""
    out = job_dir(spark, source_dir, "pooled_token_mlp")
    return _mlp_on_vectors(spark, source_dir, pooled_vectors_for_training(spark, source_dir), out, "token_bert_mlp")


def sampled_classifier_outputs(spark: SparkSession, source_dir: str, loader=DEFAULT_SENTENCE_ENCODER) -> DataFrame:
    """String class outputs ('0'/'1') of a network trained on a 2.52% sample of the train split.

    The sample draws the same rows as the stratified train sample.  The sampled
    songs and the whole test split are encoded from their text.  The classes are
    fixed, so a sample with one class only can be fitted as well; with an empty
    sample every song gets class '0'.
    """
    out = job_dir(spark, source_dir, "sampled_classifier")
    watch = Stopwatch()
    corpus = stored_corpus(spark, source_dir)
    sample = S.stratified_sample(corpus.where("split = 'train'"), S.SAMPLED_CLASSIFIER_FRACTION)
    wanted = sample.unionByName(corpus.where("split = 'test'"))
    with staged_table(with_vectors(wanted, loader).select("song_id", "split", "label", "embedding"), out) as vectors:
        watch.mark("embed")
        network = MiniBatchNetwork((E.EMBEDDING_DIM, *MD.SAMPLED_HIDDEN, len(MD.CLASSES)))
        weights = network.fit(vectors.where("split = 'train'"))
        watch.mark("train")
        test = vectors.where("split = 'test'")
        place = F.lit(0) if weights is None else network.predicted(weights, F.col("embedding"))
        outputs = test.withColumn("category", F.element_at(F.array(*map(F.lit, MD.CLASSES)), place + 1))
        decided = D.decode_class_label(outputs, "category").select(
            "song_id", "label", "prediction_str", "prediction", "score"
        )
        stored = materialize(decided, f"{out}/predictions")
    watch.mark("infer")
    params = {"sample_fraction": S.SAMPLED_CLASSIFIER_FRACTION, "classes": MD.CLASSES, "fitted": weights is not None,
              "encoder": described(loader)}
    _record_run(spark, source_dir, out, _metrics_record(stored, "sampled_embedding_classifier", params, watch))
    return stored


def sampled_embedding_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampled_classifier_outputs(spark, source_dir)


def decode_class_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sampled classifier's string classes decoded to numeric predictions and hard scores."""
    return sampled_classifier_outputs(spark, source_dir)
