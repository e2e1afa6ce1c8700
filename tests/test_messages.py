"""Odd JSON lines and values, made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from humeur.functions import envelope, status
from humeur.operators.fixed_model import weights_by_id


@pytest.mark.parametrize("line, complete", [
    ('{"a": 1}', True), ('{"a": 1}\r\n', True), ('\t{"a": 1} ', True), ('{"a": 1, "a": 2}', True), ("{}", True),
    ('{"a": 1} {"x": 1}', False), ('{"a": 1} oops}', False), ('{"a": 1},{"b": 2}', False), ('{"a": ', False),
    ("[]", False), ("null", False), ("3", False), ("", False), (None, False),
    ("{'a': 1}", False), ('{"a": {\'b\': 1}}', False), ('{"a": "x\ty"}', False), ('{"a": NaN}', False), ('{"a": 1,}', False),
    ('{"id": "text"}', True), ('{"id": 1}]', False), ('{"id": 1},{"_mark": ""}],[1', False), ("{a: 1}", False)])
def test_one_complete_object(spark, line, complete):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(status.parse_object(F.col("line"), status.POST_SCHEMA).isNotNull()).first()[0] is complete
    assert (status.with_post(df).first().reason != "not_json") is complete


def test_lines_and_values_are_parsed_once(spark):
    lines = status.with_post(spark.createDataFrame([("{}",)], "line string")).where("reason IS NULL AND post.lang = 'fr'")
    values = envelope.decoded_records(spark.createDataFrame([(b"{}",)], "value binary")).where("accepted AND text > ''")
    for df in (lines, values):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1


def test_envelope_keeps_any_accepted_line(spark):
    line = '{"id": 1, "id": 2, "n": {"x": "é}"}}\r\n'
    df = spark.createDataFrame([("t", 'ends in "}', line), (None, None, line)], "c string, t string, line string")
    rows = df.select(envelope.encode(F.col("c"), F.col("t"), F.col("line")).alias("value"))
    assert [json.loads(r.value) for r in rows.collect()] == [
        {"created_at": "t", "text": 'ends in "}', "payload": {"id": 2, "n": {"x": "é}"}}},
        {"created_at": None, "text": None, "payload": {"id": 2, "n": {"x": "é}"}}}]
    back = envelope.decoded_records(rows).collect()
    assert [(r.reason, r.created_at, r.text) for r in back] == [(None, "t", 'ends in "}'), ("no_text", None, None)]


def test_time_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("Sun Mar 28 02:30:00 +0000 2021",), ("Sun Mar 28 02:30:00 +0200 2021",), ("soon",)], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        found = [r[0] for r in df.select(status.iso_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2021-03-28T02:30:00", "2021-03-28T00:30:00", None]


def test_excess_or_repeated_weights_are_refused(spark):
    rows = spark.createDataFrame([(0, 1.0), (1, 2.0), (1, 3.0)], "word_id int, weight double")
    with pytest.raises(ValueError):
        weights_by_id(rows, 10)
    with pytest.raises(ValueError):
        weights_by_id(rows.where("weight < 3"), 0)
    assert weights_by_id(rows.where("weight < 3"), 2) == {0: 1.0, 1: 2.0}
