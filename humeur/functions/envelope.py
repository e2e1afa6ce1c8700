"""The message envelope {created_at, text, payload}: encoding and decoding.

Ingest publishes one UTF-8 JSON envelope per kept post; scoring decodes
it.  Both directions are Column expressions that run inside whole-stage
code generation, so they serve the streaming and the batch jobs alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from humeur.functions.status import parse_object
from humeur.session import computed_once

FIELDS = StructType([StructField(name, StringType()) for name in ("created_at", "text", "payload")])

# Rejection reasons of a topic record, in the order they are tested.
EMPTY, NOT_JSON, NO_TEXT = "empty", "not_json", "no_text"


def encode(created_at: Column, text: Column, line: Column) -> Column:
    """UTF-8 JSON bytes of the envelope, the post nested as an object.

    ``line`` is a line that ingest accepted, so it goes in as it is, repeated
    keys included.  Null fields are written as JSON null rather than omitted.
    """
    fields = F.to_json(F.struct(created_at.alias("created_at"), text.alias("text")), {"ignoreNullFields": "false"})
    return F.encode(F.concat(F.left(fields, F.length(fields) - 1), F.lit(',"payload":'), line, F.lit("}")), "UTF-8")


def decode(value: Column) -> Column:
    """Struct of (created_at, text, payload) for a message value; null when it is not one JSON object in UTF-8.

    Fields that are not strings come as their JSON text.
    """
    return parse_object(F.when(F.is_valid_utf8(value.cast("string")), value.cast("string")), FIELDS)


def decoded_records(records):
    """Topic records with ``accepted``, ``reason`` and the three envelope fields."""
    d = records.withColumn("_env", computed_once(decode(F.col("value"))))
    reason = (F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, F.lit(EMPTY))
              .when(F.col("_env").isNull(), F.lit(NOT_JSON))
              .when(F.col("_env.text").isNull(), F.lit(NO_TEXT)))
    return d.select("*", reason.alias("reason"), reason.isNull().alias("accepted"), "_env.created_at", "_env.text",
                    "_env.payload").drop("_env")
