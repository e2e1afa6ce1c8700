"""Column transforms on small hand-made rows, odd ones included.

All texts here are made up for the tests.
"""

import math

from pyspark.sql import functions as F

from humeur.functions import text as T


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("t"))).collect()]


def test_strip_html(spark):
    got = apply(spark, T.strip_html, [
        "<b>Très</b> bien &amp; vite", "<p>a</p><!-- x --><script>y</script><p>b</p>",
        "je t'aime <3", "&amp;lt;", None, "a b\tc"])
    assert got == ["Très bien & vite", "ab", "je t'aime <3", "&lt;", None, "a b\tc"]


def test_remove_brackets_urls_digits(spark):
    assert apply(spark, T.remove_brackets, ["a [photo] b", "x [ouvert", None]) == ["a  b", "x [ouvert", None]
    assert apply(spark, T.remove_urls, ["vu http://a.example/x?y=1 ici", "https://b.example"]) == ["vu  ici", ""]
    assert apply(spark, T.remove_digits, ["covid19 en 2021", "٣ reste"]) == ["covid en ", "٣ reste"]


def test_remove_tags_and_mentions(spark):
    assert apply(spark, T.remove_tags, ["RT @lea: #vaccin ok", "pas RT ici #a"]) == ["lea: vaccin ok", "pas RT ici a"]
    assert apply(spark, T.remove_mentions, ["merci @lea_2 !", "@ fin", "a@"]) == ["merci  !", "", "a@"]


def test_remove_stopwords(spark):
    def fn(c):
        return T.remove_stopwords(c, ["le", "de"])

    assert apply(spark, fn, ["Le vaccin  de la covid", "", None]) == ["vaccin la covid", "", None]


def test_model_tokens(spark):
    got = apply(spark, T.model_tokens, ["B a!", "L'été chaud,froid\tx\ny\rz", None])
    assert got[0] == ["b", "a"]
    assert got[1] == ["l'été chaud", "froid", "x", "y\rz"]
    assert got[2] is None


def test_sentiment_threshold(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (float("nan"),), (None,), (0.0,)], "p double")
    rows = df.select(T.sentiment_name(F.col("p")), T.predicted_class(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("Négatif", 0), ("Positif", 1), ("Négatif", 0), ("Négatif", 0),
                                        ("Négatif", 0)]


def test_mean_word_length(spark):
    got = apply(spark, T.mean_word_length, ["ab cde", "", None, "  é  "])
    assert got[0] == 2.5 and got[1] is None and got[2] is None and math.isclose(got[3], 1.0)


def test_stem_words(spark):
    got = apply(spark, T.stem_words, ["Continuellement les vaccinations", None])
    assert got == ["continuel le vaccin", None]
