"""Scoring with the deployed tokenizer and fixed linear sequence model.

The deployed model gives each id of a padded 280-id sequence a weight; the
score is the logistic function of the summed weights, padding included.
Both artefacts are bounded (the vocabulary by the word cap, the weights by
one value per id), so they travel to the executors once and scoring is a
narrow, shuffle-free projection usable on batches and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions.text import model_tokens, predicted_class, sentiment_name
from humeur.operators.vocabulary import (MAXLEN, NUM_WORDS, constant_doubles, encoder, pad_sequence,
                                         vocabulary_map)


def weights_by_id(table: DataFrame, num_words: int) -> dict[int, float]:
    """Weights by word id from a table of at most ``num_words`` + 1 rows; more rows or a repeated id are refused."""
    rows = table.select("word_id", "weight").limit(num_words + 2).collect()
    found = {int(r["word_id"]): float(r["weight"]) for r in rows}
    if len(rows) > num_words + 1 or len(found) < len(rows):
        raise ValueError(f"the weights hold repeated ids or more than {num_words + 1} rows")
    return found


@dataclass
class FixedModel:
    """Deployed vocabulary and per-id weights, ready to score Columns."""

    vocab: dict[str, int]
    weights: list[float]
    num_words: int = NUM_WORDS
    maxlen: int = MAXLEN
    _encode: object = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, word_index: DataFrame, model_weights: DataFrame,
             num_words: int = NUM_WORDS, maxlen: int = MAXLEN) -> "FixedModel":
        vocab = vocabulary_map(word_index, num_words)
        if not vocab:
            raise ValueError("the vocabulary is empty; scoring cannot start")
        found = weights_by_id(model_weights.where((F.col("word_id") >= 0) & (F.col("word_id") < num_words)), num_words)
        weights = [found.get(i, 0.0) for i in range(num_words)]
        return cls(vocab, weights, num_words, maxlen)

    def encode(self, tokens: Column) -> Column:
        """Ids of the known tokens, in order, unknown ones dropped."""
        if self._encode is None:
            self._encode = encoder(self.vocab)
        return self._encode(tokens)

    def ids(self, text: Column) -> Column:
        """Padded id sequence of the raw text (null text scores as empty)."""
        raw = self.encode(model_tokens(F.coalesce(text, F.lit(""))))
        return pad_sequence(raw, self.maxlen)

    def score_ids(self, ids: Column) -> Column:
        """Probability of positive for a padded id sequence."""
        w = constant_doubles(self.weights)
        total = F.aggregate(ids, F.lit(0.0), lambda acc, i: acc + F.element_at(w, i + 1))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def score(self, text: Column) -> Column:
        return self.score_ids(self.ids(text))


def score_frame(model: FixedModel, df: DataFrame, text_col: str = "text",
                keep_ids: bool = False, prediction: str = "prediction",
                sentiment: str = "sentiment") -> DataFrame:
    """Add ``ids`` (optional), the score, ``predicted`` and the sentiment name."""
    out = df.withColumn("ids", model.ids(F.col(text_col)))
    out = out.withColumn(prediction, model.score_ids(F.col("ids")))
    out = out.withColumn("predicted", predicted_class(F.col(prediction)))
    out = out.withColumn(sentiment, sentiment_name(F.col(prediction)))
    return out if keep_ids else out.drop("ids")
