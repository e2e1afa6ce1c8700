"""Message topics as stream sources and sinks, in any format Spark can read and write.

A topic is named by its format, its options and, for formats that are files,
its path.  Options go to Spark's reader and writer unchanged, so where to start
and how much to take per trigger are set there: ``startingOffsets`` and
``maxOffsetsPerTrigger`` for a message broker, ``maxFilesPerTrigger`` for files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TopicSource:
    """Records with at least ``topic``, ``partition``, ``offset``, ``timestamp`` and ``value``, read as a stream."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "parquet":
            return stream_parquet(spark, self.path, self.options)
        reader = spark.readStream.format(self.format).options(**self.options)
        return reader.load(self.path) if self.path else reader.load()


@dataclass(frozen=True)
class TopicSink:
    """Where messages, rows with a binary ``value``, are published.

    In a Parquet topic each micro-batch has its own folder, so a batch that is
    repeated after a failure replaces its earlier output.  Other formats get the
    messages appended; whether repeats can occur depends on the format.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        if self.format == "parquet":
            messages.write.mode("overwrite").options(**self.options).parquet(batch_folder(self.path, batch_id))
            return
        writer = messages.select("value").write.format(self.format).options(**self.options).mode("append")
        writer.save(self.path) if self.path else writer.save()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def stream_parquet(spark: SparkSession, source: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """A Parquet table as a file stream, its schema declared from the table's footer.

    ``source`` may be a folder of files or one file; a single file is read
    by streaming its folder with a file-name filter.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema).options(**(options or {}))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)
