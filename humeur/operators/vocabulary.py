"""Tokenizer vocabulary: fitting, capping, encoding and padding.

Ids follow the classic sequence-model tokenizer: 1 for the most frequent
token, then by falling count, ties going to the token seen first.  Id 0 is
padding, and only ids below ``num_words`` are ever emitted.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from humeur.functions.text import model_tokens
from humeur.operators.ranking import consecutive_ids, first_seen, unpack_first

NUM_WORDS = 5000
MAXLEN = 280
SLOTS = 1024


def token_counts(df: DataFrame, text_col: str = "text", key_col: str = "tweet_id") -> DataFrame:
    """One row per token: its count and first occurrence (key, then position)."""
    exploded = df.where(F.col(text_col).isNotNull()).select(
        F.col(key_col).alias("key"), F.posexplode(model_tokens(F.col(text_col))).alias("pos", "word"))
    counts = exploded.groupBy("word").agg(
        F.count(F.lit(1)).alias("word_count"), first_seen("key", "pos").alias("first"))
    return counts.withColumn("first", unpack_first(F.col("first"), "key", "pos"))


def _vocab_order() -> list[Column]:
    return [F.col("word_count").desc(), F.col("first.key").asc(), F.col("first.pos").asc()]


def fit_vocabulary(df: DataFrame, text_col: str = "text", key_col: str = "tweet_id") -> DataFrame:
    """Every token numbered from 1 by falling count, ties by first appearance."""
    counts = token_counts(df, text_col, key_col)
    ranked = (consecutive_ids(counts, _vocab_order(), "word_id")
              .withColumn("word_id", F.col("word_id").cast("int")))
    return ranked.select("word", "word_id", F.col("word_count").cast("bigint"))


def capped_vocabulary(df: DataFrame, num_words: int = NUM_WORDS, text_col: str = "text",
                      key_col: str = "tweet_id") -> DataFrame:
    """The entries the encoder may emit: ids 1 to ``num_words - 1``.

    A distributed top-k keeps at most ``num_words - 1`` rows before they are
    numbered, so the single ranking task sees a bounded input.
    """
    counts = token_counts(df, text_col, key_col)
    top = counts.orderBy(*_vocab_order()).limit(num_words - 1)
    w = Window.orderBy(*_vocab_order())
    return top.select("word", F.row_number().over(w).cast("int").alias("word_id"),
                      F.col("word_count").cast("bigint"))


def cap_index(word_index: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    """Entries of a stored vocabulary with ids 1 to ``num_words - 1``."""
    return word_index.where((F.col("word_id") >= 1) & (F.col("word_id") < num_words)).select(
        "word", F.col("word_id").cast("int"), F.col("word_count").cast("bigint"))


def vocabulary_map(vocab: DataFrame, num_words: int = NUM_WORDS) -> dict[str, int]:
    """Collect a capped vocabulary as a dictionary, refusing one over the cap."""
    rows = cap_index(vocab, num_words).select("word", "word_id").limit(num_words).collect()
    if len(rows) >= num_words:
        raise ValueError("vocabulary holds more entries than the word cap allows")
    return {r["word"]: int(r["word_id"]) for r in rows}


def encoder(vocab: dict[str, int]) -> Callable[[Column], Column]:
    """A Column function mapping token arrays to id arrays, unknown tokens dropped.

    The vocabulary is a constant table whose words are dealt to ``SLOTS`` by
    their checksum, so a lookup compares a token with a handful of words and
    needs no Python worker.  Its size is bounded by the word cap.
    """
    slots = [{"words": [], "ids": []} for _ in range(SLOTS)]
    for word, i in vocab.items():
        slot = slots[zlib.crc32(word.encode()) % SLOTS]
        slot["words"].append(word)
        slot["ids"].append(i)
    table = F.from_json(F.lit(json.dumps(slots)), "array<struct<words:array<string>,ids:array<int>>>")

    def word_id(token: Column) -> Column:
        slot = F.get(table, (F.crc32(token) % SLOTS).cast("int"))
        return F.get(slot["ids"], F.array_position(slot["words"], token).cast("int") - 1)

    return lambda tokens: F.filter(F.transform(tokens, word_id), lambda i: i.isNotNull())


def texts_to_sequences(text: Column, vocab: dict[str, int]) -> Column:
    """Ids of the known tokens of each text, in order, with no padding."""
    return encoder(vocab)(model_tokens(text))


def constant_doubles(values: list[float]) -> Column:
    """A constant array of doubles, folded once by the optimizer.

    A Python list literal becomes one expression per element, which makes
    analysing and compiling plans with thousands of weights slow; JSON text
    parsed by ``from_json`` is a single literal that constant folding
    turns into the array.
    """
    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")


def pad_sequence(ids: Column, maxlen: int = MAXLEN) -> Column:
    """Keep the last ``maxlen`` ids and append zeros up to ``maxlen``."""
    def padded(known: Column) -> Column:
        n = F.size(known)
        kept = F.slice(known, F.greatest(n - F.lit(maxlen) + F.lit(1), F.lit(1)), F.lit(maxlen))
        return F.concat(kept, F.array_repeat(F.lit(0), F.greatest(F.lit(maxlen) - n, F.lit(0))))

    # As a lambda's argument the ids are computed once, however often they are used.
    return F.get(F.transform(F.array(ids), padded), F.lit(0))
