"""Profiling, cleaning, encoding and training results against plain Python and numpy."""

import html
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.plans import corpus, training
from humeur.sources.corpus_csv import read_corpus_csv, write_corpus_csv


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tweets(spark, root):
    return spark.read.parquet(f"{root}/labelled_tweets.parquet").collect()


@pytest.fixture(scope="module")
def stops(spark, root):
    return {r.word for r in spark.read.parquet(f"{root}/stop_words.parquet").collect()}


def lengths(tweets):
    """Mean word length of the texts of each class."""
    found = {0: [], 1: []}
    for r in tweets:
        words = (r.text or "").split()
        if r.label in (0, 1) and words:
            found[r.label].append(sum(map(len, words)) / len(words))
    return {label: np.array(x) for label, x in found.items()}


def test_histogram_of_word_lengths(spark, root, tweets):
    rows = corpus.word_length_histogram(spark, root).collect()
    for label, x in lengths(tweets).items():
        width = 2 * np.subtract(*np.percentile(x, [75, 25])) / len(x) ** (1 / 3)
        bins = min(50, math.ceil((x.max() - x.min()) / width) if width > 0 else math.floor(math.sqrt(len(x))))
        got = sorted((r.bin, r["count"], r.density, r.lower, r.upper) for r in rows if r.label == label)
        counts, edges = np.histogram(x, bins)
        density, _ = np.histogram(x, bins, density=True)
        assert [g[0] for g in got] == list(range(1, bins + 1))
        assert sum(g[1] for g in got) == len(x)
        # A value on an edge may fall on either side of it by rounding.
        assert sum(abs(g[1] - c) for g, c in zip(got, counts)) <= 2
        assert np.abs(np.array([g[2] for g in got]) - density).max() <= 2 / len(x) / (edges[1] - edges[0])
        assert [g[3] for g in got] + [got[-1][4]] == pytest.approx(edges.tolist())


def test_density_of_word_lengths(spark, root, tweets):
    rows = corpus.word_length_density(spark, root).collect()
    for label, x in lengths(tweets).items():
        width = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 3 * width, x.max() + 3 * width, 200)
        want = np.exp(-((grid[:, None] - x) / width) ** 2 / 2).sum(axis=1) / (len(x) * width * math.sqrt(2 * math.pi))
        got = sorted((r.point, r.x, r.density) for r in rows if r.label == label)
        assert [g[0] for g in got] == list(range(200))
        assert [g[1] for g in got] == pytest.approx(grid.tolist())
        assert [g[2] for g in got] == pytest.approx(want.tolist(), rel=1e-6, abs=1e-12)


def served(text, stops):
    text = re.sub(r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[a-z/!?][^>]*>", "", text)
    text = re.sub(r"http\S+", "", html.unescape(text))
    return " ".join(w for w in text.split() if w.lower() not in stops)


def test_both_cleaners(spark, root, tweets, stops):
    got = {r.tweet_id: r.cleaned_text for r in corpus.clean_for_serving(spark, root).collect()}
    trained = {r.tweet_id: r.cleaned_text for r in corpus.clean_for_training(spark, root).collect()}
    plain = {r.tweet_id: r.text and served(r.text, stops) for r in tweets}
    assert got == {i: t and re.sub(r"@[^\n]\w*", "", t) for i, t in plain.items()}
    unstemmed = {}
    for i, t in plain.items():
        if t is not None:
            t = re.sub(r"^RT\s+", "", t.replace("#", "")).replace("@", "")
            unstemmed[i] = re.sub("[0-9]", "", t)
    rows = spark.createDataFrame(list(unstemmed.items()), "tweet_id long, text string")
    want = {r.tweet_id: r.t for r in rows.select("tweet_id", T.stem_words(F.col("text")).alias("t")).collect()}
    assert {i: t for i, t in trained.items() if t is not None} == want
    assert {i for i, t in trained.items() if t is None} == {r.tweet_id for r in tweets if r.text is None}


def test_sequences_and_vocabulary_size(spark, root, tweets):
    known = {r.word: r.word_id for r in spark.read.parquet(f"{root}/word_index.parquet").where("word_id < 5000").collect()}
    spaces = str.maketrans({c: " " for c in '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'})
    tokens = {r.tweet_id: [w for w in r.text.lower().translate(spaces).split(" ") if w] for r in tweets if r.text is not None}
    got = {r.tweet_id: r.ids for r in corpus.texts_to_sequences(spark, root).collect()}
    assert {i: ids for i, ids in got.items() if i in tokens} == {i: [known[w] for w in t if w in known] for i, t in tokens.items()}
    size = corpus.vocabulary_size(spark, root).first()
    assert tuple(size) == (len({w for t in tokens.values() for w in t}), len(tokens), sum(map(len, tokens.values())))


def test_previewed_rows(spark, root, tweets):
    want = [(r.tweet_id, r.label, r.text, "Positif" if r.label == 1 else "Negatif")
            for r in sorted(tweets, key=lambda r: r.tweet_id)[:6]]
    assert list(map(tuple, corpus.preview_rows(spark, root).collect())) == want


def test_term_weights_are_shares_of_the_largest_count(spark, root, tweets):
    rows = corpus.term_weights(spark, root).collect()
    for label in {r.label for r in rows}:
        weights = [r.weight for r in rows if r.label == label]
        assert max(weights) == 1 and min(weights) > 0 and len(weights) <= 200


def test_csv_round_trip(spark, root, tweets, tmp_path):
    write_corpus_csv(spark.createDataFrame(tweets, "tweet_id long, label int, text string"), str(tmp_path / "csv"))
    back = read_corpus_csv(spark, str(tmp_path / "csv"))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, tweets))


def test_training_artefacts(spark, sf_small):
    shape = training.sequence_matrix_shape(spark, sf_small).first()
    rows = training.prepare_training_sequences(spark, sf_small).collect()
    assert tuple(shape) == (len(rows), 280, sum(r.label == 1 for r in rows), sum(r.label == 0 for r in rows))
    history = training.training_history(spark, sf_small).orderBy("epoch").collect()
    assert [r.epoch for r in history] == list(range(1, 31)) and history[-1].loss < history[0].loss
    for r in training.model_roundtrip(spark, sf_small).collect():
        assert r.prediction_before == r.prediction_after
    texts = spark.read.parquet(f"{sf_small}/labelled_tweets.parquet").where("text IS NOT NULL").count()
    scored = training.score_texts(spark, sf_small)
    assert scored.where("(prediction > 0.5) = (sentiment = 'Positif')").count() == texts == scored.count()
    vectors = training.train_embeddings(spark, sf_small).collect()
    assert {len(r.vector) for r in vectors} == {32} and len({r.word_id for r in vectors}) == len(vectors) > 100
