"""Stream jobs run to completion over the tables present now.

Each job starts its stream with an available-now trigger over the given
table, writes to fresh sink and checkpoint folders under the shared root,
waits for the stream to finish, and returns what the sinks hold, read
back.  The same writers serve a continuously triggered deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from humeur.functions import text as T
from humeur.plans.corpus import stop_words
from humeur.plans.ingest import kept_posts, status_lines
from humeur.plans.scoring import deployed_model
from humeur.plans.training import TrainedScorer, train_sentiment_model
from humeur.session import run_folder, ship_package
from humeur.sources import stores
from humeur.sources.topics import TopicSink, TopicSource
from humeur.streaming import dashboard as DB
from humeur.streaming import ingest as SI
from humeur.streaming import scoring as SS
from humeur.streaming import shadow as SH
from humeur.streaming.throughput import Stopwatch


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def run_ingest(spark: SparkSession, source: str | TopicSource, folder: str, topic: TopicSink | None = None,
               files_per_batch: int | None = None) -> TopicSink:
    """Ingest every landed line of ``source`` into ``topic``, by default a new Parquet topic under ``folder``."""
    ship_package(spark)
    sinks = SI.IngestSinks(topic or TopicSink(f"{folder}/topic"), f"{folder}/quarantine")
    q = SI.start_ingest(SI.stream_records(spark, source, files_per_batch), sinks, f"{folder}/checkpoint")
    q.awaitTermination()
    return sinks.topic


def ingest_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed lines into envelopes on the topic and read them back."""
    topic = run_ingest(spark, _source(root, "status_lines"), run_folder(spark, "ingest"))
    return SI.read_published(spark, topic.path)


def score_status_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines taken straight through ingest and scoring, without the topic.

    The scored rows go to a scored table, and their documents to a document
    store, under one run folder; the table's rows are returned, read back.
    """
    model = deployed_model(spark, root)
    stops = stop_words(spark, root)
    kept = kept_posts(status_lines(spark, root))
    scored = kept.select("line_no", "created_at", "text", "payload",
                         T.clean_for_serving(F.col("text"), stops).alias("cleaned_text"),
                         model.score(F.col("text")).alias("prediction")).withColumn(
        "sentiment", T.sentiment_name(F.col("prediction")))
    folder = run_folder(spark, "backlog")
    stores.append(scored, f"{folder}/table")
    rows = stores.read_table(spark, f"{folder}/table")
    stores.append(rows.select(stores.document_id(F.col("line_no")).alias("_id"), F.col("created_at").alias("date"),
                              "text", "cleaned_text", "prediction", "sentiment", "payload"), f"{folder}/documents")
    return rows


def start_scoring(spark: SparkSession, root: str, source: str | TopicSource, folder: str, prediction=None,
                  files_per_batch: int | None = None, every: str | None = None) -> tuple[SS.ScoringSinks, StreamingQuery]:
    """Start scoring the records of ``source`` into sinks under ``folder``."""
    ship_package(spark)
    if prediction is None:
        prediction = SS.fixed_model_prediction(deployed_model(spark, root))
    sinks = SS.ScoringSinks(f"{folder}/table", f"{folder}/documents", f"{folder}/quarantine")
    write = SS.scoring_batch_writer(sinks, prediction, stop_words(spark, root))
    records = SI.stream_records(spark, source, files_per_batch)
    return sinks, SS.start_scoring(records, write, f"{folder}/checkpoint", every)


def run_scoring(spark: SparkSession, root: str, source: str | TopicSource, folder: str, prediction=None) -> SS.ScoringSinks:
    """Score every record of ``source`` into sinks under ``folder``."""
    sinks, query = start_scoring(spark, root, source, folder, prediction)
    query.awaitTermination()
    return sinks


def score_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic as a stream; the scored table's rows, read back."""
    sinks = run_scoring(spark, root, _source(root, "topic_records"), run_folder(spark, "scoring"))
    return SS.read_scored_table(spark, sinks.table)


def export_scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic as a stream; the document store's documents, read back."""
    sinks = run_scoring(spark, root, _source(root, "topic_records"), run_folder(spark, "scoring"))
    return SS.read_documents(spark, sinks.documents)


def hourly_sentiment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts and mean score per posting hour and sentiment over the topic stream."""
    ship_package(spark)
    folder = run_folder(spark, "hourly")
    prediction = SS.fixed_model_prediction(deployed_model(spark, root))
    records = SS.read_records(spark, _source(root, "topic_records"))
    scored = SS.scored_records(records, prediction, stop_words(spark, root))
    q = SS.start_hourly(scored, f"{folder}/hourly", f"{folder}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/hourly")


def score_topic_with_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic stream with a freshly trained classifier instead of the fixed model."""
    run = train_sentiment_model(spark, root)
    return score_topic_with_saved_model(spark, root, run.vocabulary, run.model)


def score_topic_with_saved_model(spark: SparkSession, root: str, vocabulary: str, model: str) -> DataFrame:
    """Score the topic stream with the artefacts of an earlier training run.

    Nothing is trained; a missing vocabulary or model stops the job before
    it reads the topic.
    """
    scorer = TrainedScorer(spark, vocabulary, model, stop_words(spark, root))
    sinks = run_scoring(spark, root, _source(root, "topic_records"), run_folder(spark, "scoring"),
                        prediction=scorer.prediction)
    return SS.read_scored_table(spark, sinks.table).select(
        "partition", "offset", "text", "cleaned_text", "prediction", "sentiment")


def hashtag_sentiment_dashboard(spark: SparkSession, root: str, source: str | TopicSource | None = None) -> DataFrame:
    """Stream scored posts into a catalog table and ask it for the sentiment of each hashtag and day."""
    ship_package(spark)
    folder = run_folder(spark, "dashboard")
    name = f"scored_posts_{folder.rsplit('-', 1)[-1]}"
    records = SI.stream_records(spark, source or _source(root, "topic_records"))
    prediction = SS.fixed_model_prediction(deployed_model(spark, root))
    DB.start_table(records, name, prediction, stop_words(spark, root), f"{folder}/checkpoint",
                   f"{folder}/table").awaitTermination()
    return DB.hashtag_sentiment(spark, name)


def shadow_score_topic(spark: SparkSession, root: str, vocabulary: str, model: str) -> DataFrame:
    """Score the topic with a saved candidate beside the deployed model and count the sentiments that would change.

    Nothing is trained; a missing or empty vocabulary or model stops the job before it reads the topic.
    """
    ship_package(spark)
    candidate = TrainedScorer(spark, vocabulary, model, stop_words(spark, root))
    deployed = SS.fixed_model_prediction(deployed_model(spark, root))
    folder = run_folder(spark, "shadow")
    SH.start_comparison(SI.stream_records(spark, _source(root, "topic_records")), deployed, candidate.prediction,
                        f"{folder}/compared", f"{folder}/checkpoint").awaitTermination()
    return SH.changed_sentiments(stores.read_table(spark, f"{folder}/compared", SH.COMPARISON_SCHEMA))


def stream_throughput(spark: SparkSession, root: str, every: str | None = None) -> DataFrame:
    """Records per second of the whole scoring stream, both sink writes included.

    ``every`` is the trigger interval, such as ``"5 seconds"``; without it the
    stream takes what there is at once.
    """
    with Stopwatch(spark) as watch:
        sinks, query = start_scoring(spark, root, _source(root, "topic_records"), run_folder(spark, "throughput"),
                                     every=every)
        progress = watch.finish(query)
    scored = SS.read_scored_table(spark, sinks.table).count()
    rate = progress.n_records / progress.seconds if progress.n_records else None
    return spark.createDataFrame([(progress.n_records, scored, progress.seconds, rate)],
                                 "n_records bigint, n_scored bigint, seconds double, rows_per_second double")
