import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from humeur.streaming.scoring import read_records

SCHEMA = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us")),
                    ("timestamp_type", pa.int32()), ("topic", pa.string()), ("key", pa.binary()),
                    ("value", pa.binary())])
T0 = dt.datetime(2021, 9, 2, 12, 0, 0)


def _file(path, rows):
    cols = list(zip(*rows))
    pq.write_table(pa.table({
        "partition": cols[0], "offset": cols[1], "timestamp": cols[2],
        "timestamp_type": [0] * len(rows), "topic": ["posts"] * len(rows),
        "key": [None] * len(rows), "value": [f"v{p}-{o}".encode() for p, o, _ in rows]}, schema=SCHEMA), path)


def _run(spark, tmp_path, delay):
    src = tmp_path / "src"
    src.mkdir()
    minutes = lambda m: T0 + dt.timedelta(minutes=m)
    # Batch one: two records, a copy of the first a few minutes later, and the
    # same offset on another partition, which is a different record.
    _file(src / "a.parquet", [(0, 0, minutes(0)), (0, 1, minutes(1)), (0, 0, minutes(5)), (1, 0, minutes(2))])
    # Batch two: a copy of a record from batch one and a new record.
    _file(src / "b.parquet", [(0, 1, minutes(20)), (0, 2, minutes(30))])
    records = read_records(spark, str(src), files_per_batch=1, dedup_delay=delay)
    out, ck = tmp_path / "out", tmp_path / "ck"
    q = (records.select("partition", "offset").writeStream.format("parquet")
         .option("path", str(out)).option("checkpointLocation", str(ck)).trigger(availableNow=True).start())
    q.awaitTermination(120)
    return sorted((r.partition, r.offset) for r in spark.read.parquet(str(out)).collect())


def test_bounded_dedup_drops_copies_within_the_delay(spark, tmp_path):
    assert _run(spark, tmp_path, "1 hour") == [(0, 0), (0, 1), (0, 2), (1, 0)]


def test_unbounded_dedup_keeps_one_row_per_record(spark, tmp_path):
    assert _run(spark, tmp_path, None) == [(0, 0), (0, 1), (0, 2), (1, 0)]
