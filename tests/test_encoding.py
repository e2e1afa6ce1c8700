"""Encoding and the stored training corpus."""

from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.operators import vocabulary as V
from humeur.plans import training


def python_steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")


def test_encoder_looks_tokens_up_without_python(spark):
    vocab = {f"mot{i}": i for i in range(1, 4_990)} | {"l'été": 4_990, "😷": 4_991, 'a"b\\': 4_992, "": 4_993, "x" * 60_000: 4_994}
    lists = [["mot7", "inconnu", "l'été", "mot7", "😷"], [], None, ['a"b\\', "", "x" * 60_000, "MOT7"], list(vocab)]
    rows = spark.createDataFrame(list(enumerate(lists)), "k int, tokens array<string>")
    got = rows.select("k", V.encoder(vocab)(F.col("tokens")).alias("ids"))
    assert python_steps(got) == 0
    assert {r.k: r.ids for r in got.collect()} == {
        k: None if ts is None else [vocab[t] for t in ts if t in vocab] for k, ts in enumerate(lists)}


def test_padding_keeps_the_last_ids(spark):
    lists = [[1, 2, 3, 4, 5], [1, 2], [], None]
    rows = spark.createDataFrame(list(enumerate(lists)), "k int, ids array<int>")
    got = {r.k: r.p for r in rows.select("k", V.pad_sequence(F.col("ids"), 3).alias("p")).collect()}
    assert got == {0: [3, 4, 5], 1: [1, 2, 0], 2: [0, 0, 0], 3: None}


def test_training_reads_texts_that_are_cleaned_once(spark, tmp_path):
    # Posts made up for this test.
    posts = [(1, 1, "RT @ana Les <b>vaccins</b> &amp; les #doses 2021 http://t.co/x"), (2, 0, "Encore des files d&#39;attente"),
             (3, 1, None), (4, 7, "sans classe"), (5, 0, "&lt;b&gt; merci")]
    spark.createDataFrame(posts, "tweet_id long, label int, text string").write.parquet(f"{tmp_path}/labelled_tweets.parquet")
    spark.createDataFrame([("les",), ("des",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    cleaned = training.cleaned_corpus(spark, str(tmp_path))
    given = spark.createDataFrame([p for p in posts if p[0] in (1, 2, 5)], "tweet_id long, label int, text string")
    want = given.select("tweet_id", "label", T.clean_for_training(F.col("text"), ["les", "des"]).alias("text"))
    assert sorted(cleaned.collect()) == sorted(want.collect())
    vocab, sequences = training.training_sequences(spark, str(tmp_path))
    assert [python_steps(df) for df in (cleaned, vocab, sequences)] == [0, 0, 0]
