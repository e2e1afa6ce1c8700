"""Streaming ingest: landed post lines to envelopes on the message topic.

Lines are read as a file stream with the landing table's declared schema.
Each micro-batch is parsed once; rejected lines go to the quarantine with
their reason, and kept lines are published as UTF-8 JSON envelopes.  Both
outputs are written into a folder named after the batch id with overwrite,
so a batch replayed after a failure replaces its own earlier output and
nothing is published twice or lost.  Progress lives in the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from humeur.functions import envelope as E
from humeur.functions import status as S
from humeur.plans.ingest import envelopes
from humeur.sources.topics import TopicSink, TopicSource, batch_folder


def stream_records(spark: SparkSession, source: str | TopicSource, files_per_batch: int | None = None) -> DataFrame:
    """The rows of ``source``, a topic or the path of a Parquet table, as a stream."""
    if isinstance(source, str):
        source = TopicSource(source, options={"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {})
    return source.stream(spark)


@dataclass
class IngestSinks:
    """Where ingest publishes envelopes and quarantines rejected lines."""

    topic: TopicSink
    quarantine: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = S.with_post(batch.select("line_no", "line")).persist()
        try:
            parsed.where(F.col("reason").isNotNull()).select("line_no", "reason", "line") \
                .write.mode("overwrite").parquet(batch_folder(self.quarantine, batch_id))
            post = F.col("post")
            text = S.resolved_text(post)
            kept = parsed.where(F.col("reason").isNull() & post["lang"].isin(list(S.LANGUAGES))
                                & S.track_match(text, S.TRACKED_PHRASES))
            kept = kept.select("line_no", S.iso_time(post["created_at"]).alias("created_at"),
                               text.alias("text"), F.col("line").alias("payload"))
            self.topic.publish(envelopes(kept), batch_id)
        finally:
            parsed.unpersist()


def start_ingest(lines: DataFrame, sinks, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; ``sinks`` is called once per micro-batch."""
    writer = lines.writeStream.foreachBatch(sinks).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """Envelopes on the topic folder, decoded: line_no, created_at, text, payload."""
    d = spark.read.parquet(topic).withColumn("_env", E.decode(F.col("value")))
    return d.select("line_no", F.col("_env.created_at").alias("created_at"),
                    F.col("_env.text").alias("text"), F.col("_env.payload").alias("payload"))
