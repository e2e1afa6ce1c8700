"""Corpus jobs over the labelled training table: cleaning, profiling and encoding.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions import text as T
from humeur.operators import profile as P
from humeur.operators import vocabulary as V
from humeur.session import small_list, table

STOP_WORD_LIMIT = 10_000


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "labelled_tweets")


def stop_words(spark: SparkSession, root: str) -> list[str]:
    """The stop list, a small fixed table, as a Python list."""
    return small_list(table(spark, root, "stop_words"), "word", STOP_WORD_LIMIT)


def _cleaned(spark: SparkSession, root: str, fn) -> DataFrame:
    return corpus(spark, root).select("tweet_id", fn(F.col("text")).alias("cleaned_text"))


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    """Markup removed and entities decoded in every corpus text."""
    return _cleaned(spark, root, T.strip_html)


def remove_brackets(spark: SparkSession, root: str) -> DataFrame:
    """Bracketed spans deleted from every corpus text."""
    return _cleaned(spark, root, T.remove_brackets)


def remove_urls(spark: SparkSession, root: str) -> DataFrame:
    """Links deleted from every corpus text."""
    return _cleaned(spark, root, T.remove_urls)


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """French stop words dropped from every corpus text."""
    stops = stop_words(spark, root)
    return _cleaned(spark, root, lambda c: T.remove_stopwords(c, stops))


def remove_tags(spark: SparkSession, root: str) -> DataFrame:
    """'#', a leading 'RT' and '@' markers removed from every corpus text."""
    return _cleaned(spark, root, T.remove_tags)


def remove_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions deleted from every corpus text."""
    return _cleaned(spark, root, T.remove_mentions)


def remove_digits(spark: SparkSession, root: str) -> DataFrame:
    """ASCII digits deleted from every corpus text."""
    return _cleaned(spark, root, T.remove_digits)


def stem_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every word replaced by its lower-cased French Snowball stem."""
    return _cleaned(spark, root, T.stem_words)


def clean_for_serving(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned text the scorer stores beside each score."""
    stops = stop_words(spark, root)
    return _cleaned(spark, root, lambda c: T.clean_for_serving(c, stops))


def clean_for_training(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, stemmed text the classifier learns from."""
    stops = stop_words(spark, root)
    return _cleaned(spark, root, lambda c: T.clean_for_training(c, stops))


def split_words(spark: SparkSession, root: str) -> DataFrame:
    """White-space separated words of every corpus text."""
    return corpus(spark, root).select("tweet_id", T.split_words(F.col("text")).alias("words"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Model tokens of every corpus text."""
    return corpus(spark, root).select("tweet_id", T.model_tokens(F.col("text")).alias("tokens"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per profiling sentiment name."""
    return P.class_distribution(corpus(spark, root))


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Raw word counts per class with the first tweet containing each word."""
    freq = P.word_frequency(corpus(spark, root))
    return freq.select("label", "word", "frequency", F.col("first.tweet_id").alias("first_seen_id"))


def top_words_per_label(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k leading raw words of each class."""
    return P.top_words_per_label(corpus(spark, root), k)


def approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Approximate k leading raw words of each class in one sketch pass."""
    return P.approx_top_words(corpus(spark, root), k)


def approx_distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct model tokens per class and overall."""
    return P.approx_distinct_tokens(corpus(spark, root))


def mean_word_length(spark: SparkSession, root: str) -> DataFrame:
    """Mean raw word length of every text."""
    return P.mean_word_lengths(corpus(spark, root))


def approx_word_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of mean word length per class."""
    return P.approx_word_length_quantiles(corpus(spark, root))


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Density histogram of mean word length per class."""
    return P.word_length_histogram(corpus(spark, root))


def word_length_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density curve of mean word length per class."""
    return P.word_length_density(corpus(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The first ``n`` corpus rows by tweet id, as the notebook previews the table.

    A top-n: each task keeps its n smallest ids and one task merges them.
    """
    rows = corpus(spark, root).select(
        "tweet_id", "label", "text", T.label_name(F.col("label")).alias("sentiment"))
    return rows.orderBy("tweet_id").limit(n)


def most_common_words(spark: SparkSession, root: str) -> DataFrame:
    """Every raw word of each class, by falling count, ties by first appearance.

    The ordering is a range-partitioned sort, so no class is gathered in
    one task.
    """
    freq = P.word_frequency(corpus(spark, root))
    return freq.orderBy("label", F.col("frequency").desc(), F.col("first.tweet_id"), F.col("first.pos")) \
        .select("label", "word", "frequency")


def term_weights(spark: SparkSession, root: str) -> DataFrame:
    """Word-cloud term weights per class, collocated pairs included."""
    return P.term_weights(corpus(spark, root))


def profile_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The notebook's corpus profile as one long table."""
    return P.profile(corpus(spark, root))


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Tokenizer vocabulary fitted on every non-null corpus text."""
    return V.fit_vocabulary(corpus(spark, root))


def capped_vocabulary(spark: SparkSession, root: str, num_words: int = V.NUM_WORDS) -> DataFrame:
    """The fitted vocabulary restricted to ids below the word cap."""
    return V.capped_vocabulary(corpus(spark, root), num_words)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tokens, texts and token occurrences of the corpus."""
    rows = corpus(spark, root).where(F.col("text").isNotNull())
    toks = rows.select(T.model_tokens(F.col("text")).alias("t"))
    per_text = toks.agg(F.lit(None).cast("bigint").alias("n_words"), F.count(F.lit(1)).alias("n_texts"),
                        F.sum(F.size("t")).alias("n_tokens"))
    distinct = toks.select(F.explode("t").alias("w")).agg(
        F.count_distinct("w").alias("n_words"), F.lit(None).cast("bigint").alias("n_texts"),
        F.lit(None).cast("bigint").alias("n_tokens"))
    both = distinct.unionByName(per_text)
    return both.agg(F.max("n_words").cast("bigint").alias("n_words"),
                    F.max("n_texts").cast("bigint").alias("n_texts"),
                    F.coalesce(F.max("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"))


def texts_to_sequences(spark: SparkSession, root: str, num_words: int = V.NUM_WORDS) -> DataFrame:
    """Ids of each text's known tokens under the deployed vocabulary."""
    vocab = V.vocabulary_map(table(spark, root, "word_index"), num_words)
    return corpus(spark, root).select(
        "tweet_id", V.texts_to_sequences(F.col("text"), vocab).alias("ids"))


def pad_sequences(spark: SparkSession, root: str, maxlen: int = V.MAXLEN) -> DataFrame:
    """Id sequences brought to a fixed length: zeros appended, long ones keep their end."""
    vocab = V.vocabulary_map(table(spark, root, "word_index"))
    raw = corpus(spark, root).select(
        "tweet_id", V.texts_to_sequences(F.coalesce(F.col("text"), F.lit("")), vocab).alias("raw"))
    return raw.select("tweet_id", V.pad_sequence(F.col("raw"), maxlen).alias("ids"),
                      F.size("raw").cast("int").alias("n_ids"))


# DuckDB SQL stating what the corpus queries return, where SQL can state it exactly;
# the tests compare the queries with it.
CLASS_DISTRIBUTION_SQL = """
SELECT CASE WHEN label = 1 THEN 'Positif' ELSE 'Negatif' END AS sentiment, count(*) AS n
FROM labelled_tweets
GROUP BY 1
"""

REMOVE_DIGITS_SQL = """
SELECT tweet_id, regexp_replace(text, '[0-9]', '', 'g') AS cleaned_text FROM labelled_tweets
"""
