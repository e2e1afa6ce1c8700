"""Scoring jobs with the deployed tokenizer and fixed model, and their evaluation.

The deployed artefacts (a vocabulary capped at 5,000 ids and one weight
per id) are bounded, so scoring is a narrow projection with no shuffle.
Topic records are decoded with Column expressions; exact repeats of a
(partition, offset) are removed with one hash shuffle on those keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions import envelope as E
from humeur.functions import text as T
from humeur.functions.status import ISO_FORM
from humeur.operators import metrics as M
from humeur.operators.fixed_model import FixedModel, score_frame
from humeur.operators.network import Predict, sequence_scorer
from humeur.plans.corpus import corpus, stop_words
from humeur.session import run_folder, table, written



def deployed_model(spark: SparkSession, root: str) -> FixedModel:
    """The deployed vocabulary and weights stored beside the tables."""
    return FixedModel.load(spark, table(spark, root, "word_index"), table(spark, root, "model_weights"))


def score_sequences(spark: SparkSession, root: str, load: Callable[[], Predict] | None = None) -> DataFrame:
    """Padded ids, probability of positive and sentiment of every corpus text.

    Without ``load`` the deployed model scores.  Otherwise ``load`` is called
    once in each Python worker and returns the model: a function from a matrix
    of padded id sequences to one probability per row.
    """
    model = deployed_model(spark, root)
    texts = corpus(spark, root).select("tweet_id", "text")
    if load:
        scored = texts.select("tweet_id", model.ids(F.col("text")).alias("ids"))
        scored = scored.withColumn("prediction", sequence_scorer(load)(F.col("ids")))
        scored = scored.withColumn("sentiment", T.sentiment_name(F.col("prediction")))
    else:
        scored = score_frame(model, texts, keep_ids=True)
    return scored.select("tweet_id", "ids", "prediction", "sentiment")


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows labelled 0 or 1 with the fixed model's score and class."""
    model = deployed_model(spark, root)
    rows = corpus(spark, root).where(F.col("label").isin(0, 1)).select("tweet_id", "label", "text")
    return score_frame(model, rows)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """2x2 counts of the fixed model against the corpus labels."""
    return M.confusion_matrix(labelled_scores(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the fixed model, with averages."""
    return M.classification_report(labelled_scores(spark, root))


def loss_and_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy and accuracy of the fixed model on the corpus."""
    return M.loss_and_accuracy(labelled_scores(spark, root))


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "topic_records")


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (partition, offset); exact re-deliveries are copies."""
    return records.dropDuplicates(["partition", "offset"])


def decode_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Envelope fields of every distinct topic record, flagged when it cannot be scored."""
    d = E.decoded_records(distinct_records(topic_records(spark, root)))
    return d.select("partition", "offset", "accepted", "created_at", "text", "payload")


def rejected_records(records: DataFrame) -> DataFrame:
    """Records scoring must skip, with the first reason and the value unchanged."""
    d = E.decoded_records(records)
    return d.where(~F.col("accepted")).select("partition", "offset", "reason", "value")


def quarantine_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct topic records scoring must reject, each with its reason, to a quarantine table."""
    return written(rejected_records(distinct_records(topic_records(spark, root))), run_folder(spark, "rejected-records"))


def score_envelopes(records: DataFrame, model: FixedModel, stops: list[str]) -> DataFrame:
    """Accepted records scored: decoded fields, serving-cleaned text, score and sentiment.

    Works on batch and streaming DataFrames alike; the caller removes
    repeated (partition, offset) pairs.
    """
    d = E.decoded_records(records).where(F.col("accepted"))
    d = d.select("partition", "offset", "created_at", "text", "payload")
    scored = score_frame(model, d.withColumn("cleaned_text", T.clean_for_serving(F.col("text"), stops)))
    return scored.select("partition", "offset", "created_at", "text", "payload", "cleaned_text",
                         "prediction", "sentiment")


def score_topic_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch scoring of the whole topic: one scored row per accepted distinct record."""
    model = deployed_model(spark, root)
    stops = stop_words(spark, root)
    return score_envelopes(distinct_records(topic_records(spark, root)), model, stops)


def oov_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per posting day: records, model tokens, known tokens and the unknown share.

    Known tokens are the ones the deployed encoder keeps, so each record
    contributes two sizes and the only shuffle is the small per-day sum.
    """
    model = deployed_model(spark, root)
    d = E.decoded_records(distinct_records(topic_records(spark, root))).where(F.col("accepted"))
    day = F.try_to_date(F.substring("created_at", 1, 10), "yyyy-MM-dd")
    d = d.where(F.col("created_at").rlike(ISO_FORM) & day.isNotNull())
    tokens = T.model_tokens(F.col("text"))
    per_record = d.select(day.alias("day"),
                          F.size(tokens).alias("t"), F.size(model.encode(tokens)).alias("k"))
    out = per_record.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"),
                                        F.sum("t").cast("bigint").alias("n_tokens"),
                                        F.sum("k").cast("bigint").alias("n_known"))
    return out.select("day", "n_records", "n_tokens", "n_known",
                      F.when(F.col("n_tokens") > 0,
                             F.lit(1.0) - F.col("n_known") / F.col("n_tokens")).alias("oov_share"))
