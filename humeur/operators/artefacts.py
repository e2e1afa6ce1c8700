"""Saved artefacts of the sequence model: the capped vocabulary.

The vocabulary is written as a Parquet table on the shared file system;
loading refuses a missing or empty artefact, so scoring never starts
with an encoder that would turn every text into padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.operators.vocabulary import NUM_WORDS, cap_index
from humeur.sources.stores import exists


class MissingArtefact(RuntimeError):
    """Raised when a required artefact is absent or holds no rows."""


def save_vocabulary(vocab: DataFrame, path: str, num_words: int = NUM_WORDS) -> None:
    """Write the entries usable for encoding (ids 1 to ``num_words - 1``)."""
    cap_index(vocab, num_words).write.mode("errorifexists").parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved vocabulary, failing when it is missing or empty."""
    if not exists(spark, path):
        raise MissingArtefact(f"no vocabulary artefact at {path}")
    vocab = spark.read.parquet(path)
    if vocab.limit(1).count() == 0:
        raise MissingArtefact(f"the vocabulary artefact at {path} is empty")
    return vocab.select("word", F.col("word_id").cast("int"), F.col("word_count").cast("bigint"))
