"""Withdrawal of posts from both stores; posts and notices are made up for the tests."""

import json

from pyspark.sql import functions as F

from humeur.plans import store
from humeur.sources import stores

BIG = 2**62 + 1
ROWS = "date string, text string, payload string, prediction double"


def notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id, "user_id": 3}, "timestamp_ms": "1"}})


def test_only_files_with_withdrawn_posts_are_rewritten(spark, tmp_path):
    payloads = [json.dumps({"id": BIG}), json.dumps({"id": BIG - 1}), json.dumps({"id": 5, "retweeted_status": {"id": BIG}}),
                None, f'[{{"id": {BIG}}}]', "{'id': 7}", json.dumps({"id": "7"}), json.dumps({"id": 8, "retweeted_status": None})]
    rows = [(str(i), "é\n", p, float("nan")) for i, p in enumerate(payloads)]
    documents, table = str(tmp_path / "with space"), str(tmp_path / "table")
    # One file per row, in a plain table; the other store gets its first version by an append.
    spark.createDataFrame(rows, ROWS).repartitionByRange(8, "date").write.parquet(documents)
    stores.append(spark.createDataFrame(rows, ROWS), table)
    before = set(stores.read_table(spark, documents).inputFiles())
    lines = [notice(BIG), notice(BIG), notice(7), notice("8"), notice(None), notice(8.5), "not json", None,
             json.dumps({"id": BIG - 1}), f"[{notice(BIG - 1)}]"]
    lines = spark.createDataFrame([(x,) for x in lines], "line string")

    left = store.apply_delete_notices(spark, lines, table, documents)
    want = [repr(r) for i, r in enumerate(rows) if i not in (0, 2)]
    assert sorted(repr(tuple(r)) for r in left.collect()) == want
    assert sorted(repr(tuple(r)) for r in stores.read_table(spark, table).collect()) == want
    after = set(stores.read_table(spark, documents).inputFiles())
    assert len(before) == 8 and len(before & after) == 6

    store.apply_delete_notices(spark, lines, table, documents)
    assert set(stores.read_table(spark, documents).inputFiles()) == after

    # Rows added later and a second withdrawal work on top of the kept files.
    stores.append(spark.createDataFrame([("9", "new", json.dumps({"id": 9}), 0.5)], ROWS), documents)
    more = spark.createDataFrame([(notice(8),)], "line string")
    left = store.apply_delete_notices(spark, more, table, documents)
    assert sorted(r.date for r in left.collect()) == ["1", "3", "4", "5", "6", "9"]
    assert stores.replace(left.where(F.col("date") > "5"), documents) and stores.read_table(spark, documents).count() == 2
