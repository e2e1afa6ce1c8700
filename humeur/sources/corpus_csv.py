"""The labelled corpus as a headed CSV file, read and written losslessly.

Texts hold commas, quotes, line breaks and tabs, so fields are quoted with
inner quotes doubled, white space is never trimmed, and a quoted empty
field stays an empty string while an unquoted empty field is null.  The
schema is declared, never inferred.  Because quoted fields may span
lines, each file is read whole by one task: keep the corpus in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark reads a quoted empty field and an unquoted one alike as null unless
# the quoted one is given its own marker, which is then mapped back to "".
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

CORPUS_SCHEMA = "tweet_id BIGINT, label INT, text STRING"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the corpus CSV at ``path`` with the declared schema; malformed rows fail the read."""
    reader = spark.read.schema(CORPUS_SCHEMA).option("mode", "FAILFAST").option("emptyValue", _EMPTY_MARK)
    for k, v in _OPTIONS.items():
        reader = reader.option(k, v)
    rows = reader.csv(path)
    text = F.when(F.col("text") == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col("text"))
    return rows.select("tweet_id", "label", text.alias("text"))


def write_corpus_csv(corpus: DataFrame, path: str) -> None:
    """Write the corpus as headed CSV that ``read_corpus_csv`` reads back unchanged."""
    writer = corpus.select("tweet_id", "label", "text").write.mode("errorifexists")
    for k, v in _OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
