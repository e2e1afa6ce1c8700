"""Queries over the small tables, checked against DuckDB SQL or a brute-force version."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from humeur.operators import vocabulary as V
from humeur.plans import corpus, scoring, store, training

TABLES = ["labelled_tweets", "scored_history", "sentiment_docs", "word_index", "status_lines", "topic_records"]


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def same_rows(spark_df, duck_rows, key=None):
    got = sorted((tuple(r) for r in spark_df.collect()), key=repr)
    want = sorted((tuple(r) for r in duck_rows), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, nan_ok=True)
            else:
                assert x == y


@pytest.mark.parametrize("root_name", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", [
    (store.dashboard_daily_sentiment, store.DAILY_SENTIMENT_SQL),
    (store.reconcile_sinks, store.RECONCILE_SINKS_SQL),
    (store.threshold_sentiment, store.THRESHOLD_SENTIMENT_SQL),
    (corpus.class_distribution, corpus.CLASS_DISTRIBUTION_SQL),
    (corpus.remove_digits, corpus.REMOVE_DIGITS_SQL),
])
def test_against_sql(spark, request, root_name, query, sql):
    root = request.getfixturevalue(root_name)
    same_rows(query(spark, root), duck(root).sql(sql).fetchall())


def test_vocabulary_roundtrip(spark, sf_small):
    same_rows(store.vocabulary_roundtrip(spark, sf_small), duck(sf_small).sql(store.VOCABULARY_ROUNDTRIP_SQL).fetchall())


def test_fit_vocabulary_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/labelled_tweets.parquet").select("tweet_id", "text").collect()
    token_rows = {r.tweet_id: r.t for r in corpus.tokenize(spark, odd_dir).withColumnRenamed("tokens", "t").collect()}
    counts, first = Counter(), {}
    for r in sorted(rows, key=lambda r: r.tweet_id):
        for pos, w in enumerate(token_rows[r.tweet_id] or []):
            counts[w] += 1
            first.setdefault(w, (r.tweet_id, pos))
    order = sorted(counts, key=lambda w: (-counts[w], first[w]))
    want = {w: (i + 1, counts[w]) for i, w in enumerate(order)}
    got = {r.word: (r.word_id, r.word_count) for r in corpus.fit_vocabulary(spark, odd_dir).collect()}
    assert got == want
    capped = {r.word: r.word_id for r in corpus.capped_vocabulary(spark, odd_dir, num_words=50).collect()}
    assert capped == {w: i for w, (i, _) in want.items() if i < 50}


def test_pad_sequence(spark):
    df = spark.createDataFrame([([2, 1],), ([1, 2, 3, 4, 5, 6],), ([],)], "ids array<int>")
    got = [r[0] for r in df.select(V.pad_sequence(F.col("ids"), 4)).collect()]
    assert got == [[2, 1, 0, 0], [3, 4, 5, 6], [0, 0, 0, 0]]


def test_word_frequency_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/labelled_tweets.parquet").collect()
    want = Counter()
    for r in rows:
        if r.label in (0, 1) and r.text is not None:
            for w in r.text.split():
                want[(r.label, w)] += 1
    got = {(r.label, r.word): r.frequency for r in corpus.word_frequency(spark, odd_dir).collect()}
    assert got == dict(want)


def test_topic_decoding_partitions_records(spark, odd_dir):
    decoded = scoring.decode_topic_records(spark, odd_dir)
    rejected = scoring.quarantine_topic_records(spark, odd_dir)
    distinct = spark.read.parquet(f"{odd_dir}/topic_records.parquet").select("partition", "offset").distinct()
    assert decoded.count() == distinct.count()
    assert decoded.where(~F.col("accepted")).count() == rejected.count()


def test_fixed_model_scores(spark, sf_small):
    scored = scoring.score_sequences(spark, sf_small)
    assert scored.where(F.size("ids") != 280).count() == 0
    bad = scored.where((F.col("prediction") < 0) | (F.col("prediction") > 1)).count()
    assert bad == 0


def test_stratified_split_laws(spark, sf_small):
    split = training.stratified_split(spark, sf_small)
    again = training.stratified_split(spark, sf_small).repartition(3)
    assert sorted(split.collect()) == sorted(again.collect())
    for r in split.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum((F.col("split") == "valid").cast("int")).alias("v")).collect():
        assert abs(r.v - 0.3 * r.n) <= 1
