"""The offline training job and the jobs that use its artefacts.

Training validates the corpus, cleans and stems it, fits the capped
vocabulary on the cleaned texts, encodes and pads every text, splits the
rows per label, trains the classifier and evaluates it on the hold-out.
Artefacts (quarantine, vocabulary, sequences, history, evaluation, model)
are written under one run folder on the shared file system; later jobs
load the vocabulary and the model from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.operators import metrics as M
from humeur.operators.embeddings import word_vectors
from humeur.operators import training as TR
from humeur.operators.network import SequenceNetwork, train_network
from humeur.operators import vocabulary as V
from humeur.operators.artefacts import load_vocabulary, save_vocabulary
from humeur.operators.tuning import SETTINGS, Setting, cross_validate, unseen_scores
from humeur.plans.corpus import corpus, stop_words
from humeur.session import run_folder, written

ROUNDS = 30


def validate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus row with the reason it is unfit for training (null when fit).

    Fit rows are written to ``accepted`` and the others to ``quarantine``
    under one run folder; the result is both, read back.
    """
    folder = run_folder(spark, "validation")
    rows = TR.validated(corpus(spark, root))
    fit = written(rows.where(F.col("reason").isNull()), f"{folder}/accepted")
    return fit.unionByName(written(rows.where(F.col("reason").isNotNull()), f"{folder}/quarantine"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 70/30 per-label split of the rows fit for training."""
    return TR.stratified_split(TR.accepted(corpus(spark, root)).select("tweet_id", "label")) \
        .select("tweet_id", "label", "split")


def cleaned_corpus(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rows fit for training with their cleaned, stemmed text, stored under ``folder`` (by default a new one).

    Later passes read the stored texts instead of cleaning them again.  Entity
    decoding and stemming run in Python workers; with the visible texts stored
    between them, a task needs one worker at a time, not one for each.
    """
    folder = folder or run_folder(spark, "corpus")
    stops = stop_words(spark, root)
    rows = TR.accepted(corpus(spark, root))
    visible = written(rows.select("tweet_id", "label", T.strip_html(F.col("text")).alias("text")), f"{folder}/visible")
    return written(visible.select("tweet_id", "label", T.clean_visible_text(F.col("text"), stops).alias("text")),
                   f"{folder}/cleaned")


def encode_padded(texts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``ids``: the text's known token ids under ``vocab``, padded to the fixed length."""
    lookup = V.vocabulary_map(vocab)
    raw = V.texts_to_sequences(F.coalesce(F.col("text"), F.lit("")), lookup)
    return texts.withColumn("ids", V.pad_sequence(raw, V.MAXLEN))


def training_sequences(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(capped vocabulary fitted on the cleaned corpus, padded sequences of every row)."""
    cleaned = cleaned_corpus(spark, root)
    vocab = V.capped_vocabulary(cleaned).checkpoint(eager=True)
    return vocab, encode_padded(cleaned, vocab).select("tweet_id", "label", "ids")


def prepare_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training matrix: one padded id sequence per row fit for training.

    The vocabulary and the sequences are written under one run folder.
    """
    folder = run_folder(spark, "sequences")
    vocab, seqs = training_sequences(spark, root)
    save_vocabulary(vocab, f"{folder}/vocabulary")
    return written(seqs, f"{folder}/sequences")


def sequence_matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, width and class counts of the training matrix."""
    seqs = prepare_training_sequences(spark, root)
    return seqs.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                    F.coalesce(F.max(F.size("ids")), F.lit(V.MAXLEN)).cast("int").alias("width"),
                    F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_positive"),
                    F.count(F.when(F.col("label") == 0, 1)).cast("bigint").alias("n_negative"))


@dataclass
class TrainedRun:
    """Where one training run left its artefacts, and its hold-out predictions."""

    folder: str
    vocabulary: str
    model: str
    predictions: DataFrame
    fitted: TR.BagModel


def _split_sequences(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    vocab, seqs = training_sequences(spark, root)
    split = TR.stratified_split(seqs.select("tweet_id", "label")).select("tweet_id", "split")
    return vocab, seqs.join(split, "tweet_id")


def _predictions(model: TR.BagModel, rows: DataFrame) -> DataFrame:
    p = model.score_ids(F.col("ids"))
    return rows.select("tweet_id", F.col("label").cast("int").alias("label"), p.alias("prediction"),
                       T.predicted_class(p).alias("predicted"))


def train_sentiment_model(spark: SparkSession, root: str, rounds: int = ROUNDS) -> TrainedRun:
    """Run the whole training job and write its artefacts under a new run folder."""
    folder = run_folder(spark, "training")
    TR.validated(corpus(spark, root)).where(F.col("reason").isNotNull()) \
        .write.parquet(f"{folder}/quarantine")
    vocab, seqs = _split_sequences(spark, root)
    save_vocabulary(vocab, f"{folder}/vocabulary")
    seqs.write.parquet(f"{folder}/sequences")
    seqs = spark.read.parquet(f"{folder}/sequences")
    model = TR.train(seqs, rounds)
    model.save(spark, f"{folder}/model")
    spark.createDataFrame(model.history, "epoch int, loss double, accuracy double, val_loss double, "
                                         "val_accuracy double").write.parquet(f"{folder}/history")
    valid = _predictions(model, seqs.where(F.col("split") == "valid"))
    valid.write.parquet(f"{folder}/predictions")
    valid = spark.read.parquet(f"{folder}/predictions")
    M.confusion_matrix(valid).write.parquet(f"{folder}/confusion_matrix")
    M.classification_report(valid).write.parquet(f"{folder}/classification_report")
    return TrainedRun(folder, f"{folder}/vocabulary", f"{folder}/model", valid, model)


def train_sentiment_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out predictions of a full training run."""
    return train_sentiment_model(spark, root).predictions


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the 'train' rows and score every 'valid' row."""
    _, seqs = _split_sequences(spark, root)
    seqs = seqs.checkpoint(eager=True)
    model = TR.train(seqs, ROUNDS)
    return _predictions(model, seqs.where(F.col("split") == "valid"))


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss and accuracy of both splits after each training round."""
    return spark.read.parquet(f"{train_sentiment_model(spark, root).folder}/history")


def evaluate_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the trained classifier on its hold-out rows."""
    return spark.read.parquet(f"{train_sentiment_model(spark, root).folder}/confusion_matrix")


def tune_classifier(spark: SparkSession, root: str, settings: Sequence[Setting] = SETTINGS) -> DataFrame:
    """Choose the training settings by cross-validation on the 'train' rows and check them on the 'valid' rows.

    The chosen setting is fitted again on all 'train' rows; that model and its
    vocabulary are saved under the run folder, ready for scoring.
    """
    folder = run_folder(spark, "tuning")
    vocab, seqs = _split_sequences(spark, root)
    save_vocabulary(vocab, f"{folder}/vocabulary")
    seqs = written(seqs, f"{folder}/sequences")
    tuned = cross_validate(seqs.where(F.col("split") == "train"), settings)
    tuned.model.save(spark, f"{folder}/model")
    valid = _predictions(tuned.model, seqs.where(F.col("split") == "valid"))
    accuracy = valid.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    rows = [(*score, score[0] == tuned.chosen.name, accuracy if score[0] == tuned.chosen.name else None)
            for score in tuned.scores]
    return written(spark.createDataFrame(rows, "setting string, n_scored bigint, cv_loss double, cv_accuracy double, "
                                               "chosen boolean, valid_accuracy double"), f"{folder}/settings")


def find_wrong_labels(spark: SparkSession, root: str) -> DataFrame:
    """Score every accepted row by a model that saw neither it nor a copy, and mark labels that are probably wrong.

    A label is suspect when the other one is more likely, and at least as likely
    as it usually is on rows that carry it.  Suspect rows are also written, with
    their texts, to a ``review`` table under the run folder.
    """
    folder = run_folder(spark, "labels")
    cleaned = cleaned_corpus(spark, root, folder)
    rows = encode_padded(cleaned, V.capped_vocabulary(cleaned).checkpoint(eager=True))
    scored = written(unseen_scores(rows, "text", Setting("light_penalty", l2=1e-3)), f"{folder}/scored")
    other = F.when(F.col("label") == 1, 1 - F.col("prediction")).otherwise(F.col("prediction"))
    usual = {r["label"]: r["p"] for r in scored.groupBy("label").agg(F.avg(1 - other).alias("p")).collect()}
    least = F.when(F.col("label") == 1, F.lit(usual.get(0))).otherwise(F.lit(usual.get(1)))
    found = scored.withColumn("suspect", F.coalesce((other > 0.5) & (other >= least), F.lit(False)))
    found.where("suspect").join(corpus(spark, root).select("tweet_id", "text"), "tweet_id").write.parquet(f"{folder}/review")
    return found


def train_sequence_network(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Train a neural classifier on the id sequences, save it, and score the 'valid' rows with the saved network.

    The network, its vocabulary and the loss and accuracy of each round are
    left under one run folder.
    """
    folder = run_folder(spark, "network")
    vocab, seqs = _split_sequences(spark, root)
    save_vocabulary(vocab, f"{folder}/vocabulary")
    seqs = written(seqs, f"{folder}/sequences")
    network, history = train_network(seqs, rounds)
    network.save(spark, f"{folder}/model")
    spark.createDataFrame(history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double") \
        .write.parquet(f"{folder}/history")
    return score_with_network(spark, seqs.where(F.col("split") == "valid"), f"{folder}/model")


def score_with_network(spark: SparkSession, rows: DataFrame, model: str) -> DataFrame:
    """Score labelled, padded sequences with the network saved at ``model``."""
    score = SequenceNetwork.load(spark, model).scorer()
    scored = rows.select("tweet_id", F.col("label").cast("int").alias("label"), score(F.col("ids")).alias("prediction"))
    return scored.withColumn("predicted", T.predicted_class(F.col("prediction")))


class TrainedScorer:
    """The saved vocabulary and model, loaded once and applied as Columns."""

    def __init__(self, spark: SparkSession, vocabulary_path: str, model_path: str,
                 stops: list[str]):
        self.spark = spark
        self.vocab = V.vocabulary_map(load_vocabulary(spark, vocabulary_path))
        self.model = TR.BagModel.load(spark, model_path)
        self.stops = stops
        self._encode = V.encoder(self.vocab)

    def ids(self, text):
        """Padded ids of the cleaned text under the saved vocabulary."""
        cleaned = T.clean_for_training(F.coalesce(text, F.lit("")), self.stops)
        return V.pad_sequence(self._encode(T.model_tokens(cleaned)), V.MAXLEN)

    def prediction(self, text):
        return self.model.score_ids(self.ids(text))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Probability and sentiment of every non-null corpus text under the trained model."""
    run = train_sentiment_model(spark, root)
    scorer = TrainedScorer(spark, run.vocabulary, run.model, stop_words(spark, root))
    rows = corpus(spark, root).where(F.col("text").isNotNull())
    p = scorer.prediction(F.col("text"))
    return rows.select("tweet_id", p.alias("prediction")).select(
        "tweet_id", "prediction", T.sentiment_name(F.col("prediction")).alias("sentiment"))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the trained model before saving and after loading it back."""
    run = train_sentiment_model(spark, root)
    saved = TrainedScorer(spark, run.vocabulary, run.model, stop_words(spark, root))
    rows = corpus(spark, root).where(F.col("label").isin(0, 1) & F.col("text").isNotNull())
    rows = rows.select("tweet_id", saved.ids(F.col("text")).alias("ids"))
    return rows.select("tweet_id", run.fitted.score_ids(F.col("ids")).alias("prediction_before"),
                       saved.model.score_ids(F.col("ids")).alias("prediction_after"))


def train_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A 32-wide vector for each capped-vocabulary word, learned from the cleaned corpus."""
    cleaned = cleaned_corpus(spark, root)
    vocab = V.capped_vocabulary(cleaned).checkpoint(eager=True)
    return word_vectors(cleaned, vocab)
