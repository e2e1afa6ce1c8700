"""Cross-validation of the sentiment classifier, with all folds and settings trained together.

Every setting is fitted once per fold on the rows outside it.  All these models
learn in the same passes: a task scores its rows with every model and adds up
the gradients per model and vocabulary id, so a round reads the rows once however
many settings are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.operators.passes import Adam, add_rows, summed, words_of
from humeur.operators.training import BagModel
from humeur.operators.vocabulary import NUM_WORDS
from humeur.session import shared_root

_EPS = 1e-7


@dataclass(frozen=True)
class Setting:
    """How one candidate is trained: step size, weight penalty and number of rounds."""

    name: str
    learning_rate: float = 0.05
    l2: float = 1e-4
    rounds: int = 30


SETTINGS = (Setting("plain"), Setting("light_penalty", l2=1e-3), Setting("strong_penalty", l2=5e-3),
            Setting("few_rounds", rounds=10), Setting("small_steps", learning_rate=0.01, rounds=20))


def folded(rows: DataFrame, folds: int, key: str = "tweet_id", seed: int = 7, num_words: int = NUM_WORDS) -> DataFrame:
    """Rows as (tweet_id, label, fold, ids): the fold follows from a seeded hash of ``key``, each known word counts once."""
    return rows.select(
        "tweet_id", F.col("label").cast("int").alias("label"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int").alias("fold"),
        F.array_distinct(F.filter("ids", lambda i: (i > 0) & (i < num_words))).alias("ids"))


def _totals(rows: DataFrame, weights: np.ndarray, folds: np.ndarray, learn: bool) -> np.ndarray:
    """One pass over the rows with every model: a column per model, summed over all tasks.

    Learning sums the residuals of the rows a model sees, per word and, in the
    last two lines, over all words (for the bias) and the number of rows.
    Otherwise the lines are loss, hits and number of the rows it does not see.
    """
    def add(batch: pa.RecordBatch, out: np.ndarray) -> None:
        words, row = words_of(batch["ids"])
        score = np.tile(weights[-1], (len(batch), 1))
        add_rows(score, row, weights[words])
        p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        label = batch["label"].to_numpy()[:, None]
        unseen = batch["fold"].to_numpy()[:, None] == folds
        if learn:
            residual = np.where(unseen, 0.0, p - label)
            add_rows(out, words, residual[row])
            out[-2] += residual.sum(axis=0)
            out[-1] += (~unseen).sum(axis=0)
        else:
            right = np.clip(np.where(label == 1, p, 1 - p), _EPS, 1 - _EPS)
            out += np.stack([np.where(unseen, -np.log(right), 0).sum(axis=0),
                             (unseen & ((p > 0.5) == label)).sum(axis=0), unseen.sum(axis=0)])

    return summed(rows, (len(weights) + 1 if learn else 3, weights.shape[1]), add)


def fit_together(rows: DataFrame, models: list[tuple[Setting, int]], num_words: int = NUM_WORDS) -> np.ndarray:
    """Train a model per (setting, fold it does not see; -1 for none); each column holds one model's weights and bias."""
    folds = np.array([fold for _, fold in models])
    rate, l2, last = (np.array([getattr(s, name) for s, _ in models]) for name in ("learning_rate", "l2", "rounds"))
    weights = np.zeros((num_words + 1, len(models)))
    adam = Adam(weights.shape)
    penalised = np.arange(num_words + 1)[:, None] < num_words
    for r in range(1, int(last.max()) + 1):
        sums = _totals(rows, weights, folds, learn=True)
        gradient = sums[:-1] / np.maximum(sums[-1], 1) + np.where(penalised, l2 * weights, 0.0)
        weights = weights - np.where(r <= last, rate, 0.0) * adam.step(gradient)
    return weights


@dataclass(frozen=True)
class Tuned:
    """The score of each setting over all rows, the setting chosen and its model fitted on all rows."""

    scores: list[tuple[str, int, float, float]]
    chosen: Setting
    model: BagModel


def cross_validate(rows: DataFrame, settings: Sequence[Setting] = SETTINGS, folds: int = 3,
                   num_words: int = NUM_WORDS) -> Tuned:
    """Score every row once per setting with a model that did not see it; the lowest mean loss is chosen.

    ``rows`` hold ``tweet_id``, ``label`` and ``ids``.  Ties go to the name that sorts first.
    """
    if len({s.name for s in settings}) < len(settings) or folds < 2:
        raise ValueError("settings need distinct names, and there must be at least two folds")
    shared_root(rows.sparkSession)
    bags = folded(rows, folds, num_words=num_words).checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [(s, fold) for s in settings for fold in range(folds)]
        weights = fit_together(bags, models, num_words)
        held_out = _totals(bags, weights, np.array([fold for _, fold in models]), learn=False)
        loss, hits, n = held_out.reshape(3, len(settings), folds).sum(axis=2)
        if not n.all():
            raise ValueError("no rows to train on")
        scores = [(s.name, int(n[i]), float(loss[i] / n[i]), float(hits[i] / n[i])) for i, s in enumerate(settings)]
        best = min(scores, key=lambda s: (s[2], s[0]))[0]
        chosen = next(s for s in settings if s.name == best)
        final = fit_together(bags, [(chosen, -1)], num_words)[:, 0]
    finally:
        bags.unpersist()
    return Tuned(scores, chosen, BagModel(final[:-1].tolist(), float(final[-1]), num_words))


def unseen_scores(rows: DataFrame, key: str, setting: Setting, folds: int = 5, num_words: int = NUM_WORDS) -> DataFrame:
    """(tweet_id, label, prediction): each row scored by a model that saw no row with the same ``key``."""
    shared_root(rows.sparkSession)
    bags = folded(rows, folds, key, num_words=num_words).checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = fit_together(bags, [(setting, fold) for fold in range(folds)], num_words)
    finally:
        bags.unpersist()
    models = [BagModel(w[:-1].tolist(), float(w[-1]), num_words) for w in weights.T]
    scores = [F.when(F.col("fold") == fold, model.score_ids(F.col("ids"))) for fold, model in enumerate(models)]
    return bags.select("tweet_id", "label", F.coalesce(*scores).alias("prediction"))
