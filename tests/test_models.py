"""Training across folds, the neural classifier and scoring with a supplied model, on made-up rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from humeur.operators import training, tuning
from humeur.plans import scoring
from humeur.plans import training as plans

WORDS = 40


@pytest.fixture(scope="module")
def sequences(spark):
    """Low ids lean to label 1; one row in ten has the other label."""
    rng = random.Random(4)
    rows = []
    for i in range(300):
        label = rng.randrange(2)
        ids = [rng.randrange(1, 20) if (rng.random() < 0.8) == bool(label) else rng.randrange(20, WORDS)
               for _ in range(rng.randrange(9))]
        label = 1 - label if rng.random() < 0.1 else label
        rows.append((i, label, ids + [0] * (12 - len(ids)), "valid" if i % 4 == 0 else "train"))
    return spark.createDataFrame(rows, "tweet_id long, label int, ids array<int>, split string").repartition(3).cache()


def test_cross_validation_equals_training_each_fold_alone(sequences):
    train = sequences.where("split = 'train'")
    settings = [tuning.Setting("a", rounds=4), tuning.Setting("b", learning_rate=0.2, l2=0.01, rounds=6)]
    tuned = tuning.cross_validate(train, settings, folds=2, num_words=WORDS)
    fold = F.pmod(F.xxhash64(F.lit(7), "tweet_id"), F.lit(2))
    for setting, (name, n, loss, accuracy) in zip(settings, tuned.scores):
        losses, hits = [], []
        for k in (0, 1):
            rows = train.withColumn("split", F.when(fold == k, "valid").otherwise("train"))
            model = training.train(rows, setting.rounds, WORDS, setting.learning_rate, setting.l2)
            for r in rows.where("split = 'valid'").select("label", model.score_ids(F.col("ids")).alias("p")).collect():
                losses.append(-math.log(r.p if r.label else 1 - r.p))
                hits.append((r.p > 0.5) == (r.label == 1))
        assert (name, n) == (setting.name, len(losses)) and n == train.count()
        assert loss == pytest.approx(np.mean(losses), rel=1e-6) and accuracy == pytest.approx(np.mean(hits))
    assert tuned.chosen.name == min(tuned.scores, key=lambda s: s[2])[0]
    whole = training.train(train, tuned.chosen.rounds, WORDS, tuned.chosen.learning_rate, tuned.chosen.l2)
    assert tuned.model.weights == pytest.approx(whole.weights, abs=1e-6)


def test_supplied_model_scores_like_the_deployed_one(spark, sf_small):
    weights = np.array(scoring.deployed_model(spark, sf_small).weights)
    predict = lambda ids: 1 / (1 + np.exp(-weights[ids.astype(int)].sum(axis=1)))
    got = {r.tweet_id: r for r in scoring.score_sequences(spark, sf_small, lambda: predict).collect()}
    for r in scoring.score_sequences(spark, sf_small).collect():
        assert got[r.tweet_id].prediction == pytest.approx(r.prediction, abs=1e-9)
        assert (got[r.tweet_id].ids, got[r.tweet_id].sentiment) == (r.ids, r.sentiment)


@pytest.mark.parametrize("job", [plans.train_classifier, plans.train_sequence_network])
def test_hold_out_accuracy(spark, sf_mid, job):
    found = job(spark, sf_mid)
    assert found.agg(F.avg((F.col("label") == F.col("predicted")).cast("int"))).first()[0] >= 0.62


def test_tuned_accuracy(spark, sf_mid):
    rows = plans.tune_classifier(spark, sf_mid).collect()
    assert [r.valid_accuracy >= 0.62 for r in rows if r.chosen] == [True]
    assert all(r.valid_accuracy is None for r in rows if not r.chosen)


def test_wrong_labels_are_found_without_looking_at_them(spark, sf_mid):
    found = plans.find_wrong_labels(spark, sf_mid)
    rows = found.collect()
    means = {y: np.mean([r.prediction if y else 1 - r.prediction for r in rows if r.label == y]) for y in (0, 1)}
    for r in rows:
        other = 1 - r.prediction if r.label else r.prediction
        assert r.suspect == (other > 0.5 and other >= means[1 - r.label] - 1e-12)
    assert np.mean([(r.prediction > 0.5) == (r.label == 1) for r in rows]) >= 0.62
    cleaned = {r.tweet_id: r.text for r in plans.cleaned_corpus(spark, sf_mid).collect()}
    by_text = {}
    assert all(by_text.setdefault(cleaned[r.tweet_id], r.prediction) == r.prediction for r in rows)


def test_scores_do_not_depend_on_a_rows_own_label(sequences):
    setting = tuning.Setting("a", rounds=3)
    keyed = sequences.withColumn("text", F.col("ids").cast("string"))
    turned = keyed.withColumn("label", F.when(F.col("text") == keyed.first().text, 1 - F.col("label")).otherwise(F.col("label")))
    one, other = ({r.tweet_id: r.prediction for r in tuning.unseen_scores(rows, "text", setting, 3, WORDS).collect()}
                  for rows in (keyed, turned))
    changed = [r.tweet_id for r in turned.where(F.col("text") == keyed.first().text).collect()]
    assert [one[i] for i in changed] == pytest.approx([other[i] for i in changed], abs=1e-12) and one != other
