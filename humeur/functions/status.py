"""Column logic for raw post objects as landed from the live service.

A landed line is JSON text.  It is parsed once against a declared schema
holding only the fields the jobs use; the raw line is kept beside it, so
the published payload is the post exactly as received.  Every rule here is
a Column expression, so batch backfills and streams share it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField,
                               StructType)

from humeur.functions.text import word_runs
from humeur.session import computed_once

# The extended form of a post, present when its text exceeds the short limit.
_EXTENDED = StructType([StructField("full_text", StringType())])

_USER = StructType([
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
])

# Fields of a post used by ingest and scoring.  A repost nests the original
# post, whose fields used here are the same minus its own repost.
_POST_FIELDS = [
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
    StructField("truncated", BooleanType()),
    StructField("extended_tweet", _EXTENDED),
    StructField("user", _USER),
]
ORIGINAL_SCHEMA = StructType(_POST_FIELDS)
POST_SCHEMA = StructType(_POST_FIELDS + [StructField("retweeted_status", ORIGINAL_SCHEMA)])

# Service time, e.g. 'Wed Sep 01 10:07:57 +0000 2021'.
SERVICE_TIME = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"
# The form of times in envelopes and stores, e.g. '2021-09-01T10:07:57'.
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

TRACKED_PHRASES = ("vaccin covid",)
LANGUAGES = ("fr",)

# Rejection reasons, in the order they are tested.
NOT_JSON, NO_POST, BAD_TIME, NO_TEXT = "not_json", "no_post", "bad_time", "no_text"


def parse_object(text: Column, fields: StructType) -> Column:
    """The declared fields of ``text``; null unless it is exactly one complete JSON object.

    White space around the object and repeated keys are allowed; cut text,
    further values, single quotes and raw control characters are not.  The
    text is parsed once, as the first of two elements of an array.  The second
    one holds a checksum of the text, so nothing inside the text can end the
    array early and pass for it.
    """
    mark = F.xxhash64(text).cast("string")
    element = StructType([*fields, StructField("_mark", StringType())])
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_mark":"'), mark, F.lit('"}]')), ArrayType(element),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.filter(F.array(pair), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))["_mark"] == mark))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def resolved_text(post: Column) -> Column:
    """The text ingest publishes: the reposted original first, extended text first.

    An extended form without ``full_text`` gives null rather than falling
    back, since such a post cannot be published whole.
    """
    rt = post["retweeted_status"]

    def of(obj: Column) -> Column:
        return F.when(obj["extended_tweet"].isNotNull(), obj["extended_tweet"]["full_text"]) \
            .otherwise(obj["text"])

    return F.when(rt.isNotNull(), of(rt)).otherwise(of(post))


def is_repost(post: Column) -> Column:
    return post["retweeted_status"].isNotNull()


def iso_time(service_time: Column) -> Column:
    """'EEE MMM dd HH:mm:ss +hhmm yyyy' as UTC 'yyyy-MM-ddTHH:mm:ss'; null otherwise.

    The weekday is checked by pattern and skipped when parsing; the offset
    is applied.  The seconds since the epoch are added to a time without a
    zone, so a session zone with daylight saving cannot shift the result.
    """
    ok = service_time.rlike(SERVICE_TIME)
    ts = F.try_to_timestamp(F.substring(service_time, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(ts))
    return F.when(ok, F.replace(utc.cast("string"), F.lit(" "), F.lit("T")))


def posted_at(created_at: Column) -> Column:
    """The UTC wall time that an ISO text names; null when it has another form or is no real time."""
    return F.when(created_at.rlike(ISO_FORM), created_at.try_cast("timestamp_ntz"))


def track_match(text: Column, phrases: Iterable[str] = TRACKED_PHRASES) -> Column:
    """True when every word of any phrase is a whole token of the lower-cased text."""
    tokens = word_runs(text)
    tests = []
    for phrase in phrases:
        words = [w for w in phrase.lower().split() if w]
        if not words:
            continue
        test = F.lit(True)
        for w in words:
            test = test & F.array_contains(tokens, F.lit(w))
        tests.append(test)
    out = F.lit(False)
    for t in tests:
        out = out | t
    return F.coalesce(out, F.lit(False))


def reject_reason(post: Column) -> Column:
    """First reason ingest rejects a parsed line, or null when it is accepted."""
    return (F.when(post.isNull(), F.lit(NOT_JSON))
            .when(post["id"].isNull(), F.lit(NO_POST))
            .when(iso_time(post["created_at"]).isNull(), F.lit(BAD_TIME))
            .when(resolved_text(post).isNull(), F.lit(NO_TEXT)))


def with_post(df, line_col: str = "line"):
    """Add the parsed ``post`` struct (null when not one JSON object) and the rejection ``reason``."""
    out = df.withColumn("post", computed_once(parse_object(F.col(line_col), POST_SCHEMA)))
    return out.withColumn("reason", reject_reason(F.col("post")))
