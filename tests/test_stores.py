import json

import pytest
from pyspark.sql import functions as F

from humeur.plans import store, streams
from humeur.sources import stores
from humeur.streaming import ingest as SI
from humeur.streaming import scoring as SS

RECORDS = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, timestamp_type int, "
           "key binary, value binary")


def publish(spark, source, offsets):
    """Made-up topic records; two offsets in a row carry the same post."""
    rows = [("posts", o % 2, o, None, 0, None, json.dumps(
        {"created_at": "2021-09-02T12:00:00", "text": f"vaccin covid {o // 2}", "payload": "{}"}).encode())
        for o in offsets]
    spark.createDataFrame(rows, RECORDS).repartition(3).write.mode("append").parquet(source)


def score(spark, source, folder, checkpoint, files_per_batch):
    sinks = SS.ScoringSinks(f"{folder}/table", f"{folder}/documents", f"{folder}/quarantine")
    write = SS.scoring_batch_writer(sinks, lambda text: F.length(text) / F.lit(100.0), [])
    SS.start_scoring(SI.stream_records(spark, source, files_per_batch), write, checkpoint).awaitTermination()
    return sinks


def keys(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


def test_streams_and_upkeep_share_both_stores(spark, tmp_path):
    source, folder = str(tmp_path / "topic"), str(tmp_path / "sinks")
    publish(spark, source, range(10))
    sinks = score(spark, source, folder, f"{folder}/first", 1)
    every = sorted((o % 2, o) for o in range(10))
    assert keys(SS.read_scored_table(spark, sinks.table)) == every
    assert keys(SS.read_documents(spark, sinks.documents)) == every

    assert store.dedupe_table(spark, sinks.table).count() == 5
    publish(spark, source, range(10, 14))
    score(spark, source, folder, f"{folder}/first", 1)
    assert SS.read_scored_table(spark, sinks.table).count() == 9
    assert SS.read_documents(spark, sinks.documents).count() == 14

    extra = spark.createDataFrame([("2021-09-03T08:00:00", "new", "{}", "new", 0.7, "Positif")],
                                  "created_at string, text string, payload string, cleaned_text string, "
                                  "prediction double, sentiment string")
    assert store.upsert_documents(spark, extra, sinks.documents).count() == 1
    assert store.upsert_documents(spark, extra, sinks.documents).count() == 0
    assert SS.read_documents(spark, sinks.documents).count() == 15

    score(spark, source, folder, f"{folder}/second", 3)
    every = sorted((o % 2, o) for o in range(14))
    assert keys(SS.read_scored_table(spark, sinks.table)) == every
    assert keys(SS.read_documents(spark, sinks.documents).where("offset IS NOT NULL")) == every


def test_empty_topic_gives_empty_stores(spark, tmp_path):
    source, folder = str(tmp_path / "topic"), str(tmp_path / "sinks")
    spark.createDataFrame([], RECORDS).write.parquet(source)
    sinks = score(spark, source, folder, f"{folder}/checkpoint", None)
    assert SS.read_scored_table(spark, sinks.table).collect() == []
    assert SS.read_documents(spark, sinks.documents).columns == SS.DOCUMENT_COLUMNS


def test_leftovers_of_a_failed_first_write_are_not_read(spark, tmp_path):
    path = tmp_path / "table"
    spark.range(3).write.parquet(str(path / "version=0"))
    (path / "version=0" / "_SUCCESS").unlink()
    assert not stores.is_written(spark, str(path))
    stores.append(spark.range(5), str(path))
    assert stores.read_table(spark, str(path)).count() == 5


def test_scoring_refuses_missing_artefacts(spark, sf_small, tmp_path):
    with pytest.raises(Exception, match="nothing-here"):
        streams.score_topic_with_saved_model(spark, sf_small, str(tmp_path / "nothing-here"), str(tmp_path / "no-model"))
