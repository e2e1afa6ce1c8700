"""Streaming scoring: topic envelopes to the scored table and the document store.

Records are read as a stream with the topic's declared schema.  Each
micro-batch is scored once, cached, and written to both sinks, documents
first.  The sinks are keyed by record (topic, partition, offset) and take
each record once, so the stream itself keeps no state: a copy delivered
later, a batch repeated after a stop between the two writes, and a replay
of the topic from a new checkpoint all leave every record there once.
Empty micro-batches write nothing.

The hourly counts have no keyed sink, so their stream drops copies with
streaming deduplication (use the RocksDB state store provider at scale; its
state is one small key per record, bounded when a dedup delay is set).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from humeur.functions import envelope as E
from humeur.functions import text as T
from humeur.functions.status import ISO_FORM
from humeur.operators.fixed_model import FixedModel, score_frame
from humeur.sources import stores
from humeur.sources.topics import TopicSource
from humeur.streaming.ingest import stream_records



def read_records(spark: SparkSession, source: str | TopicSource, files_per_batch: int | None = None,
                 dedup_delay: str | None = None) -> DataFrame:
    """Topic records under ``source`` as a stream, one row per (partition, offset).

    Without ``dedup_delay`` every key seen is kept in state, so a copy is
    dropped however late it comes.  With a delay such as ``"1 hour"``, copies
    are dropped when their broker timestamps lie within that delay of the
    first one, and keys older than the watermark leave the state store, so
    state stays bounded on an endless topic.
    """
    records = stream_records(spark, source, files_per_batch)
    keys = ["topic", "partition", "offset"]
    if dedup_delay is None:
        return records.dropDuplicates(keys)
    # The broker time is a UTC wall time without zone; a watermark needs an instant.
    event_time = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("timestamp")).cast("timestamp")
    timed = records.withColumn("_event_time", event_time).withWatermark("_event_time", dedup_delay)
    return timed.dropDuplicatesWithinWatermark(keys).drop("_event_time")


def scored_records(records: DataFrame, prediction: Callable[[Column], Column],
                   stops: list[str]) -> DataFrame:
    """Accepted records with decoded fields, serving-cleaned text, score and sentiment."""
    d = E.decoded_records(records).where(F.col("accepted"))
    return d.select(
        "topic", "partition", "offset", "created_at", "text", "payload",
        T.clean_for_serving(F.col("text"), stops).alias("cleaned_text"),
        prediction(F.col("text")).alias("prediction")).withColumn(
        "sentiment", T.sentiment_name(F.col("prediction")))


def fixed_model_prediction(model: FixedModel) -> Callable[[Column], Column]:
    return lambda text: model.score(text)


TABLE_COLUMNS = ["partition", "offset", "created_at", "text", "payload", "cleaned_text",
                 "prediction", "sentiment"]
DOCUMENT_COLUMNS = ["partition", "offset", "date", "text", "cleaned_text", "prediction", "sentiment", "payload"]
TABLE_SCHEMA = ("topic string, partition int, offset bigint, created_at string, text string, payload string, "
                "cleaned_text string, prediction double, sentiment string")
DOCUMENT_SCHEMA = ("_id string, topic string, partition int, offset bigint, date string, text string, "
                   "cleaned_text string, prediction double, sentiment string, payload string")


@dataclass
class ScoringSinks:
    """The scored table, the document store and the quarantine of one scoring stream."""

    table: str
    documents: str
    quarantine: str

    def write_documents(self, scored: DataFrame) -> None:
        key = [F.col(k) for k in stores.RECORD_KEY]
        docs = scored.select(stores.document_id(*key).alias("_id"), "topic", "partition", "offset",
                             F.col("created_at").alias("date"), "text", "cleaned_text", "prediction",
                             "sentiment", "payload")
        stores.append_records(docs, self.documents)

    def write_table(self, scored: DataFrame) -> None:
        stores.append_records(scored.select("topic", *TABLE_COLUMNS), self.table)

    def write_quarantine(self, records: DataFrame) -> None:
        d = E.decoded_records(records).where(~F.col("accepted"))
        stores.append_records(d.select(*stores.RECORD_KEY, "reason", "value"), self.quarantine)


def scoring_batch_writer(sinks: ScoringSinks, prediction: Callable[[Column], Column],
                         stops: list[str]) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch function: quarantine, then documents, then the table."""

    def write(records: DataFrame, batch_id: int) -> None:
        records = records.dropDuplicates(stores.RECORD_KEY).persist()
        try:
            if records.isEmpty():
                return
            sinks.write_quarantine(records)
            scored = scored_records(records, prediction, stops).persist()
            try:
                sinks.write_documents(scored)
                sinks.write_table(scored)
            finally:
                scored.unpersist()
        finally:
            records.unpersist()

    return write


def start_scoring(records: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  every: str | None = None) -> StreamingQuery:
    """Start scoring what there is now and end, or go on with a micro-batch ``every`` interval."""
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def read_scored_table(spark: SparkSession, path: str) -> DataFrame:
    return stores.read_table(spark, path, TABLE_SCHEMA).select(*TABLE_COLUMNS)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return stores.read_table(spark, path, DOCUMENT_SCHEMA).select(*DOCUMENT_COLUMNS)


def hourly_counts(scored: DataFrame) -> DataFrame:
    """Scored rows and mean score per UTC posting hour and sentiment."""
    ts = F.try_to_timestamp(F.concat(F.col("created_at"), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    rows = scored.where(F.col("created_at").rlike(ISO_FORM) & ts.isNotNull()).select(
        F.date_trunc("hour", ts).alias("hour"), "sentiment", "prediction")
    return rows.groupBy("hour", "sentiment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("prediction").alias("mean_prediction"))


def start_hourly(scored: DataFrame, output: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the hourly counts up to date; each batch replaces the output with the full result.

    The state holds one row per hour and sentiment, so it stays small
    however long the stream runs, and late rows still count.
    """

    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(output)

    writer = (hourly_counts(scored).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
