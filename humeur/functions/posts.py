"""Fields of stored posts: the payload kept beside each scored row, and notices about posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from humeur.functions.status import parse_object

_TAG = StructType([StructField("text", StringType())])
_TAGGED = StructType([StructField("entities", StructType([StructField("hashtags", ArrayType(_TAG))]))])
_ID = StructType([StructField("id", LongType())])
_IDS = StructType([*_ID, StructField("retweeted_status", _ID)])
_NOTICE = StructType([StructField("delete", StructType([StructField("status", _ID)]))])


def hashtags(payload: Column) -> Column:
    """A post's own hashtags in lower case, each once; none when the payload is not a JSON object."""
    tags = F.transform(parse_object(payload, _TAGGED)["entities"]["hashtags"], lambda t: F.lower(t["text"]))
    return F.coalesce(F.array_distinct(F.filter(tags, lambda t: t != "")), F.array().cast("array<string>"))


def post_ids(payload: Column) -> Column:
    """Struct of a post's ``id`` and that of the post it shares (``retweeted_status.id``); null without a post."""
    return parse_object(payload, _IDS)


def withdrawn_id(line: Column) -> Column:
    """The id of the post that a delete notice withdraws; null for any other line."""
    return parse_object(line, _NOTICE)["delete"]["status"]["id"]
