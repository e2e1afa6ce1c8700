"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of words over the training texts.  The counts are
sorted hash arrays in the shared folder, which every worker memory-maps, so a
model may be larger than a worker's memory.

Kneser-Ney needs to know how many different words precede and follow each
word.  These numbers come from a second pass over the texts: every occurrence
of a pair seen ``c`` times adds ``1/c``, which sums to one per distinct pair.
No table of pairs has to be regrouped by word, so common words are no hot keys.

Tokens are the words of a text (see ``words``) and one closing token, which also
stands before the first word.  Defined cases: null text counts as empty and is
the closing token alone; repeated rows count as often as they occur; rows
without an id belong to the training texts; without any training text all words
are equally unlikely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.hash_counts import count_hashes, open_counts
from humeur.llm.words import mix, small_batches, text_of, word_hashes
from humeur.session import table

_END = np.uint64(0xA24BAED4963EE407)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in order, closing ones included, and their number per text."""
    words, counts = word_hashes(texts)
    out = np.full(len(words) + len(counts), _END)
    out[np.arange(len(words)) + text_of(counts)] = words
    return out, counts + 1


def _before(values: np.ndarray, first: object) -> np.ndarray:
    """The value of the token before each token; every text is preceded by a closing token."""
    return np.concatenate([[first], values[:-1]]).astype(values.dtype)


def pairs(found: np.ndarray) -> np.ndarray:
    return mix(_before(found, _END) * np.uint64(0x9E3779B97F4A7C15) + found)


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float]:
    """What is taken off counts of 1, 2 and more, from how many entries have each count."""
    if not (ones and twos and threes and fours):
        return 0.5, 0.75, 1.0  # too few texts to estimate them
    share = ones / (ones + 2 * twos)
    raw = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes)
    return tuple(min(max(d, 0.1), k + 0.9) for k, d in enumerate(raw))


def _discounted(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.select([counts < 0.5, counts < 1.5, counts < 2.5], [0, off[0], off[1]], off[2]), 0)


@dataclass(frozen=True)
class BigramModel:
    words: str
    pairs: str
    neighbours: str
    n_words: int
    n_tokens: int
    n_pairs: int
    pair_off: tuple[float, float, float]
    word_off: tuple[float, float, float]
    spare: float  # what the discounts free in the word distribution

    def log_probabilities(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in the training texts and log10 probability of each token."""
        with_start = np.concatenate([[_END], found])
        count = open_counts(self.words).get(with_start)[0]
        preceding, one, two, more = open_counts(self.neighbours).get(with_start, (0, 1, 2, 3))
        alone = self.spare / (self.n_words + 1)
        if self.n_pairs:
            alone = alone + _discounted(preceding[1:], self.word_off) / self.n_pairs
        context = np.maximum(count[:-1], 1)
        freed = (self.pair_off[0] * one + self.pair_off[1] * two + self.pair_off[2] * more)[:-1] / context
        together = _discounted(open_counts(self.pairs).get(pairs(found))[0], self.pair_off) / context
        return count[1:], np.log10(np.where(count[:-1] > 0, together + freed * alone, alone))


def train(texts: DataFrame) -> BigramModel:
    """Count the model over column ``text``."""
    texts = texts.select("text")
    words, (n_words, n_tokens, *_) = count_hashes(texts, lambda b: [tokens(b["text"])[0]], "word-counts")
    pair_counts, (n_pairs, _, *pair_kinds) = count_hashes(texts, lambda b: [pairs(tokens(b["text"])[0])], "pair-counts",
                                                          bits=52)

    def neighbours_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        found, _ = tokens(batch["text"])
        count = open_counts(pair_counts).get(pairs(found))[0]
        part, none = 1 / count, np.zeros(len(found))
        kinds = [np.where(which, part, 0) for which in (count == 1, count == 2, count > 2)]
        return [np.concatenate([found, _before(found, _END)]), np.concatenate([part, none]),
                *(np.concatenate([none, k]) for k in kinds)]

    neighbours, (_, total, *kinds) = count_hashes(texts, neighbours_of, "neighbour-counts", columns=4)
    off = discounts(*kinds)
    ones, twos = kinds[:2]
    spare = (off[0] * ones + off[1] * twos + off[2] * (n_words - ones - twos)) / total if total else 1.0
    return BigramModel(words, pair_counts, neighbours, n_words, n_tokens, total, discounts(*pair_kinds), off, spare)


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its tokens, how many are known, and log10 probabilities."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.log10(model.n_tokens + 0.1 * (model.n_words + 1))
        for batch in small_batches(batches):
            found, counts = tokens(batch["text"])
            starts = np.cumsum(counts) - counts
            seen, logs = model.log_probabilities(found)
            sums = [np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), np.log10(seen + 0.1) - floor, logs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), *map(pa.array, sums)],
                                             names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(measure, "doc_id long, n_tokens long, n_known long, base_score double, score double"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of the nine tenths that are not held out."""
    docs = table(spark, sf_dir, "documents")
    model = train(docs.where(~_held_out()))
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return score(docs, model).select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
                                     perplexity.alias("perplexity"))
