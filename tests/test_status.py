"""Parsing and filtering of landed post lines; the posts are made up for the tests."""

import json

from pyspark.sql import functions as F

from humeur.functions import envelope as E
from humeur.functions import status as S


def post(**kw):
    base = {"id": 1, "created_at": "Wed Sep 01 10:07:57 +0000 2021", "lang": "fr", "text": "le vaccin covid"}
    base.update(kw)
    return json.dumps(base, ensure_ascii=False)


def test_reasons_and_resolution(spark):
    lines = [
        post(),
        "not json", "", "[]", "null", '{"id": 1', '{"limit": {"track": 3}}',
        post(created_at="unknown"),
        post(retweeted_status={"id": 9, "created_at": "x"}),
        post(extended_tweet={"full_text": "texte complet"}),
        post(retweeted_status={"id": 9, "text": "original", "extended_tweet": {"full_text": "original long"}}),
        post(extended_tweet={}),
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no long, line string")
    out = S.with_post(df).select("line_no", "reason", S.resolved_text(F.col("post")).alias("t")).orderBy("line_no")
    rows = [(r.reason, r.t) for r in out.collect()]
    assert [r[0] for r in rows] == [None, "not_json", "not_json", "not_json", "not_json", "not_json", "no_post",
                                    "bad_time", "no_text", None, None, "no_text"]
    assert rows[9][1] == "texte complet" and rows[10][1] == "original long"


def test_iso_time(spark):
    df = spark.createDataFrame([("Wed Sep 01 10:00:00 +0000 2021",), ("Wed Sep 01 10:00:00 +0200 2021",),
                                ("unknown",), (None,)], "s string")
    got = [r[0] for r in df.select(S.iso_time(F.col("s"))).collect()]
    assert got == ["2021-09-01T10:00:00", "2021-09-01T08:00:00", None, None]


def test_track_match(spark):
    df = spark.createDataFrame([("COVID : le #vaccin",), ("vaccination covid19",), ("un vaccin",)], "t string")
    assert [r[0] for r in df.select(S.track_match(F.col("t"))).collect()] == [True, False, False]


def test_envelope_roundtrip(spark):
    line = post(text="é \"q\"\n")
    df = spark.createDataFrame([("2021-09-01T10:07:57", "é \"q\"\n", line)], "c string, t string, p string")
    enc = df.select(E.encode(F.col("c"), F.col("t"), F.col("p")).alias("value"))
    dec = E.decoded_records(enc).collect()[0]
    assert dec.reason is None and dec.created_at == "2021-09-01T10:07:57" and dec.text == "é \"q\"\n"
    assert json.loads(dec.payload) == json.loads(line)


def test_decode_rejections(spark):
    values = [None, b"", b"\xff\xfe", b"[1]", b"12", b'{"text": 12}', b'{"created_at": "x"}', b'{"text": "a"']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in E.decoded_records(df).select("reason").collect()]
    assert got == ["empty", "empty", "not_json", "not_json", "not_json", None, "no_text", "not_json"]
