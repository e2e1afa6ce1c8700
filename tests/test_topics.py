"""Topics of any format, and the streams behind dashboards and comparisons; the records are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, SimpleDataSourceStreamReader

from humeur.plans import streams
from humeur.sources.topics import TopicSink, TopicSource
from humeur.streaming import dashboard, shadow
from humeur.streaming.ingest import stream_records
from humeur.streaming.throughput import Stopwatch

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def broker():
    """A small stand-in for a message broker that serves and takes numbered records."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.first, self.most = int(options["startingOffsets"]), int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"offset": self.first}

        def read(self, start):
            end = min(start["offset"] + self.most, 10)
            return iter(self.readBetweenOffsets(start, {"offset": end})), {"offset": end}

        def readBetweenOffsets(self, start, end):
            return [("posts", 0, o, None, f"{o}".encode()) for o in range(start["offset"], end["offset"])]

    class Writer(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, rows):
            import uuid
            from pathlib import Path

            from pyspark.sql.datasource import WriterCommitMessage

            for row in rows:
                Path(self.folder, uuid.uuid4().hex).write_bytes(bytes(row["value"]))
            return WriterCommitMessage()

    class Broker(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_broker"

        def schema(self):
            return "topic string, partition int, offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options["folder"])

    return Broker


def test_format_and_options_reach_reader_and_writer(spark, tmp_path):
    spark.dataSource.register(broker())
    source = TopicSource(format="stand_in_broker", options={"startingOffsets": "4", "maxOffsetsPerTrigger": "4"})
    sink = TopicSink(format="stand_in_broker", options={"folder": str(tmp_path)})
    sizes = []

    def copy(batch, batch_id):
        sizes.append(batch.count())
        sink.publish(batch.withColumn("line_no", F.col("offset")), batch_id)

    query = (stream_records(spark, source).writeStream.foreachBatch(copy)
             .option("checkpointLocation", str(tmp_path / "checkpoint")).start())
    query.processAllAvailable()
    query.stop()
    assert sorted(int(f.read_bytes()) for f in tmp_path.iterdir() if f.is_file()) == list(range(4, 10))
    assert max(sizes) == 4


def envelope(text, created_at="2021-09-02T12:00:00", tags=()):
    payload = {"id": 1, "entities": {"hashtags": [{"text": t} for t in tags]}}
    return json.dumps({"created_at": created_at, "text": text, "payload": payload}).encode()


@pytest.fixture
def topic(spark, tmp_path):
    values = [envelope("ab", tags=["Vaccin", "VACCIN", "Été", "", None]), envelope("a" * 90, tags=["vaccin"]),
              envelope("a" * 60, created_at="2021-02-30T12:00:00", tags=["lost"]), envelope("abc", created_at=None),
              b"not json", envelope("b" * 80, created_at="2021-09-03T00:00:00", tags=["été"])]
    rows = [("posts", 0, i, None, v) for i, v in enumerate(values)]
    path = str(tmp_path / "topic")
    # The second file repeats a record of the first.
    spark.createDataFrame(rows[:3], RECORDS).coalesce(1).write.mode("append").parquet(path)
    spark.createDataFrame(rows[2:], RECORDS).coalesce(1).write.mode("append").parquet(path)
    return path


def length_score(text):
    return F.length(text) / F.lit(100.0)


def test_dashboard_answers_from_the_named_table(spark, topic, tmp_path):
    def run(checkpoint):
        records = stream_records(spark, topic, 1)
        dashboard.start_table(records, "scored_for_test", length_score, [], str(tmp_path / checkpoint),
                              str(tmp_path / "table")).awaitTermination()
        return sorted((str(r.day), r.hashtag, r.n, r.n_positive, round(r.mean_prediction, 6))
                      for r in dashboard.hashtag_sentiment(spark, "scored_for_test").collect())

    want = [("2021-09-02", "vaccin", 2, 1, 0.46), ("2021-09-02", "été", 1, 0, 0.02), ("2021-09-03", "été", 1, 1, 0.8)]
    assert run("first") == want
    # Replaying the whole topic adds nothing.
    assert run("second") == want
    assert spark.sql("SELECT count(*) FROM scored_for_test").first()[0] == 5


def test_comparison_counts_changed_sentiments(spark, topic, tmp_path):
    candidate = lambda text: F.lit(1.0) - length_score(text)
    shadow.start_comparison(stream_records(spark, topic, 1), length_score, candidate, str(tmp_path / "both"),
                            str(tmp_path / "checkpoint")).awaitTermination()
    both = streams.stores.read_table(spark, str(tmp_path / "both"))
    got = {(r.day and str(r.day), r.deployed_sentiment): (r.n, r.n_changed) for r in shadow.changed_sentiments(both).collect()}
    assert got == {("2021-09-02", "Négatif"): (1, 1), ("2021-09-02", "Positif"): (1, 1), (None, "Positif"): (1, 1),
                   (None, "Négatif"): (1, 1), ("2021-09-03", "Positif"): (1, 1)}


def test_comparison_needs_saved_artefacts(spark, sf_small, tmp_path):
    with pytest.raises(Exception, match="nothing-here"):
        streams.shadow_score_topic(spark, sf_small, str(tmp_path / "nothing-here"), str(tmp_path / "no-model"))


@pytest.mark.parametrize("every", [None, "1 second"])
def test_progress_covers_every_batch(spark, topic, tmp_path, every):
    with Stopwatch(spark) as watch:
        query = streams.SS.start_scoring(stream_records(spark, topic, 1), lambda batch, _: batch.collect(),
                                         str(tmp_path / "checkpoint"), every)
        progress = watch.finish(query)
    assert (progress.n_records, len(progress.rows)) == (7, 2) and progress.seconds > 0


def test_throughput_of_the_whole_path(spark, sf_small):
    row = streams.stream_throughput(spark, sf_small).first()
    assert row.n_records == spark.read.parquet(f"{sf_small}/topic_records.parquet").count() > row.n_scored > 0
    assert row.rows_per_second * row.seconds == pytest.approx(row.n_records, rel=1e-6)
