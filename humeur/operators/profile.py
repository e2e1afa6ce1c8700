"""Profiling of the labelled corpus: class counts, word statistics and charts as tables.

Word-length statistics are computed from the distinct values of the
per-text mean word length with their counts, so exact quantiles, bins and
kernel densities never hold a whole class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from humeur.functions.text import label_name, mean_word_length, model_tokens, split_words
from humeur.operators.ranking import first_seen, running_sum, unpack_first

LABELS = (0, 1)


def class_distribution(corpus: DataFrame) -> DataFrame:
    """Rows per profiling sentiment name ('Positif' for label 1, else 'Negatif')."""
    return (corpus.groupBy(label_name(F.col("label")).alias("sentiment"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def words_with_position(corpus: DataFrame) -> DataFrame:
    """(label, tweet_id, pos, word) for every raw word of labelled rows."""
    rows = corpus.where(F.col("label").isin(*LABELS) & F.col("text").isNotNull())
    return rows.select(F.col("label").cast("int").alias("label"), "tweet_id",
                       F.posexplode(split_words(F.col("text"))).alias("pos", "word"))


def word_frequency(corpus: DataFrame) -> DataFrame:
    """Occurrences of each raw word per class, with its first appearance."""
    counts = (words_with_position(corpus).groupBy("label", "word")
              .agg(F.count(F.lit(1)).cast("bigint").alias("frequency"),
                   first_seen("tweet_id", "pos").alias("first")))
    return counts.withColumn("first", unpack_first(F.col("first"), "tweet_id", "pos"))


def top_words_per_label(corpus: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent raw words per class, ties by first appearance.

    The rank filter lets Spark keep only k rows per class in each task
    before the final ranking shuffle.
    """
    freq = word_frequency(corpus)
    w = Window.partitionBy("label").orderBy(F.col("frequency").desc(), F.col("first.tweet_id"),
                                            F.col("first.pos"))
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(label_name(F.col("label")).alias("sentiment"), F.col("rank").cast("int"),
                         "word", "frequency")


def approx_top_words(corpus: DataFrame, k: int = 20, max_items: int = 8192) -> DataFrame:
    """Approximate k most frequent raw words per class from mergeable frequency sketches.

    Each task summarises its words in a frequent-items sketch of at most
    ``max_items`` entries; sketches merge up the aggregation tree.  Counts
    are lower bounds within N / ``max_items`` of the truth.
    """
    words = words_with_position(corpus).select("label", "word")
    sketch = words.groupBy("label").agg(
        F.expr(f"approx_top_k(word, {k}, {max_items})").alias("top"))
    ranked = sketch.select("label", F.posexplode("top").alias("pos", "item"))
    return ranked.select(label_name(F.col("label")).alias("sentiment"),
                         (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("item.item").alias("word"),
                         F.col("item.count").cast("bigint").alias("est_frequency"))


def approx_distinct_tokens(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct model tokens for label 0, label 1 and all rows."""
    tokens = corpus.where(F.col("text").isNotNull()).select(
        "label", F.explode(model_tokens(F.col("text"))).alias("tok"))
    agg = tokens.agg(
        F.approx_count_distinct(F.when(F.col("label") == 0, F.col("tok")), rsd).alias("d0"),
        F.approx_count_distinct(F.when(F.col("label") == 1, F.col("tok")), rsd).alias("d1"),
        F.approx_count_distinct("tok", rsd).alias("dall"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit(0).cast("int").alias("label"), F.col("d0").cast("double").alias("approx_distinct")),
        F.struct(F.lit(1).cast("int").alias("label"), F.col("d1").cast("double").alias("approx_distinct")),
        F.struct(F.lit(None).cast("int").alias("label"),
                 F.col("dall").cast("double").alias("approx_distinct")))))


def mean_word_lengths(corpus: DataFrame) -> DataFrame:
    """Per tweet: word count and mean word length of the raw text."""
    words = split_words(F.col("text"))
    return corpus.select(
        "tweet_id", F.col("label").cast("int").alias("label"),
        F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size(words)).cast("int").alias("n_words"),
        mean_word_length(F.col("text")).alias("mean_word_length"))


def length_values(corpus: DataFrame) -> DataFrame:
    """Distinct (label, mean word length) values of labelled rows, with their counts."""
    m = mean_word_lengths(corpus).where(
        F.col("label").isin(*LABELS) & F.col("mean_word_length").isNotNull())
    return m.groupBy("label", F.col("mean_word_length").alias("x")).agg(
        F.count(F.lit(1)).alias("cnt"))


def approx_word_length_quantiles(corpus: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the mean word length per class (rank error 1/accuracy)."""
    m = mean_word_lengths(corpus).where(
        F.col("label").isin(*LABELS) & F.col("mean_word_length").isNotNull())
    qs = [0.25, 0.5, 0.75]
    agg = m.groupBy("label").agg(
        F.percentile_approx("mean_word_length", qs, accuracy).alias("vals"))
    return agg.select("label", F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))))


def _exact_quantiles(values: DataFrame, qs: list[float]) -> DataFrame:
    """Linear-interpolated quantiles per label from (label, x, cnt) rows.

    Cumulative counts come from a distributed running sum over the sorted
    distinct values; the few (label, quantile) targets are broadcast to
    find the values at the two ranks around each quantile.
    """
    cum = running_sum(values, "label", [F.col("x")], "cnt", "upto") \
        .withColumn("before", F.col("upto") - F.col("cnt"))
    totals = values.groupBy("label").agg(F.sum("cnt").alias("n"))
    targets = totals.select("label", "n", F.explode(F.array(*[F.lit(q) for q in qs])).alias("q"))
    targets = targets.select("label", "n", "q", ((F.col("n") - 1) * F.col("q")).alias("h"))
    targets = targets.select("*", F.floor("h").alias("k0"),
                             F.least(F.floor("h") + 1, F.col("n") - 1).alias("k1"))

    def value_at(k: str, name: str) -> DataFrame:
        t = F.broadcast(targets.select("label", "q", F.col(k).alias("k")))
        return (cum.join(t, "label")
                .where((F.col("before") <= F.col("k")) & (F.col("k") < F.col("upto")))
                .select("label", "q", F.col("x").alias(name)))

    lo = value_at("k0", "x0")
    hi = value_at("k1", "x1")
    return (targets.join(lo, ["label", "q"]).join(hi, ["label", "q"])
            .select("label", "q", "n",
                    (F.col("x0") + (F.col("h") - F.col("k0")) * (F.col("x1") - F.col("x0"))).alias("value")))


def word_length_histogram(corpus: DataFrame, max_bins: int = 50) -> DataFrame:
    """Density histogram of mean word length per class with automatic bin count.

    The bin width follows the Freedman-Diaconis rule, capped at ``max_bins``
    bins; when the interquartile range is zero the square-root rule is used.
    """
    values = length_values(corpus)
    q = _exact_quantiles(values, [0.25, 0.75]).groupBy("label").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"))
    stats = values.groupBy("label").agg(F.sum("cnt").alias("n"), F.min("x").alias("lo"),
                                        F.max("x").alias("hi"))
    stats = stats.join(q, "label")
    h = 2 * (F.col("q3") - F.col("q1")) / F.pow(F.col("n"), 1.0 / 3.0)
    bins = F.when(h > 0, F.least(F.lit(max_bins), F.ceil((F.col("hi") - F.col("lo")) / h)))
    bins = bins.otherwise(F.least(F.lit(max_bins), F.floor(F.sqrt(F.col("n")))))
    stats = stats.select("label", "n", "lo", "hi", F.greatest(bins, F.lit(1)).cast("int").alias("b"))
    stats = stats.select(
        "label", "n", "b",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.col("b")

    def edge(i):
        return F.col("lo") + (i - 1) * width

    guess = F.floor((F.col("x") - F.col("lo")) / width) + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.col("b"))
    fixed = (F.when(F.col("x") < edge(guess), guess - 1)
             .when((guess < F.col("b")) & (F.col("x") >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    assigned = (values.join(F.broadcast(stats), "label")
                .select("label", fixed.cast("int").alias("bin"), "cnt")
                .groupBy("label", "bin").agg(F.sum("cnt").alias("count")))
    grid = stats.select("label", "n", "b", "lo", "hi",
                        F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"))
    grid = grid.select("label", "bin", "n", edge(F.col("bin")).alias("lower"),
                       F.when(F.col("bin") == F.col("b"), F.col("hi"))
                       .otherwise(edge(F.col("bin") + 1)).alias("upper"))
    out = grid.join(assigned, ["label", "bin"], "left").fillna(0, ["count"])
    return out.select("label", "bin", "lower", "upper", F.col("count").cast("bigint"),
                      (F.col("count") / (F.col("n") * (F.col("upper") - F.col("lower")))).alias("density"))


def word_length_density(corpus: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of mean word length per class on an even grid.

    The bandwidth is Scott's rule, s * n^(-1/5); the grid reaches three
    bandwidths beyond the data.  Each distinct value contributes once,
    weighted by its count.
    """
    values = length_values(corpus)
    first = values.groupBy("label").agg(
        F.sum("cnt").alias("n"), (F.sum(F.col("x") * F.col("cnt")) / F.sum("cnt")).alias("mu"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    spread = (values.join(F.broadcast(first), "label")
              .groupBy("label", "n", "lo", "hi")
              .agg(F.sum(F.col("cnt") * F.pow(F.col("x") - F.col("mu"), 2)).alias("ss")))
    stats = spread.where(F.col("n") >= 2).select(
        "label", "n", "lo", "hi", F.sqrt(F.col("ss") / (F.col("n") - 1)).alias("s"))
    stats = stats.where(F.col("s") > 0).select(
        "label", "n", (F.col("s") * F.pow(F.col("n"), -0.2)).alias("bw"), "lo", "hi")
    grid = stats.select("label", "n", "bw", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        (F.col("lo") - 3 * F.col("bw")).alias("g0"), (F.col("hi") + 3 * F.col("bw")).alias("g1"))
    grid = grid.select("label", "n", "bw", "point",
                       (F.col("g0") + F.col("point") * (F.col("g1") - F.col("g0")) / (points - 1)).alias("gx"))
    z = (F.col("gx") - F.col("x")) / F.col("bw")
    # The grid is at most two classes by ``points`` rows, so it is broadcast
    # and every task sums its own values' kernels before one small shuffle.
    dens = (values.join(F.broadcast(grid), "label")
            .groupBy("label", "point", "gx", "n", "bw")
            .agg(F.sum(F.col("cnt") * F.exp(-0.5 * z * z)).alias("k")))
    return dens.select("label", F.col("point").cast("int"), F.col("gx").alias("x"),
                       (F.col("k") / (F.col("n") * F.col("bw") * math.sqrt(2 * math.pi))).alias("density"))


# A word-cloud term: a word character, then word characters or apostrophes.
CLOUD_TERM = r"(?U)\w[\w']*"


def _llr(k: Column, n: Column, x: Column) -> Column:
    """Log-likelihood of k successes in n trials at rate x, rates clamped away from 0 and 1."""
    return F.log(F.greatest(x, F.lit(1e-10))) * k + F.log(F.greatest(1 - x, F.lit(1e-10))) * (n - k)


def term_weights(corpus: DataFrame, k: int = 200, threshold: float = 30.0) -> DataFrame:
    """Word-cloud weights per class: the k leading terms and collocated pairs.

    Terms are runs of word characters and apostrophes; digit-only terms are
    dropped and a trailing "'s" is removed.  Case variants count as one
    term shown in its most frequent form.  Adjacent pairs within a text are
    kept as collocations when Dunning's log-likelihood ratio exceeds
    ``threshold``; their counts are taken from their words.  Each weight is
    the count divided by the class's largest count.
    """
    rows = corpus.where(F.col("label").isin(*LABELS) & F.col("text").isNotNull())
    terms = F.filter(F.transform(F.regexp_extract_all(F.col("text"), F.lit(CLOUD_TERM), 0),
                                 lambda t: F.regexp_replace(t, "'[sS]$", "")),
                     lambda t: ~t.rlike(r"^\d+$") & (F.length(t) > 0))
    seq = rows.select(F.col("label").cast("int").alias("label"), terms.alias("t"))
    forms = seq.select("label", F.explode("t").alias("form")).groupBy("label", "form").count()
    unigrams = forms.groupBy("label", F.lower("form").alias("key")).agg(
        F.sum("count").alias("c"), F.max_by("form", F.struct("count", F.col("form"))).alias("term"))
    totals = unigrams.groupBy("label").agg(F.sum("c").alias("n"))
    pairs = seq.select("label", F.explode(F.arrays_zip(
        F.transform(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))), lambda w: F.lower(w)).alias("a"),
        F.transform(F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))), lambda w: F.lower(w)).alias("b")))
        .alias("p")).where(F.col("p.a").isNotNull() & F.col("p.b").isNotNull())
    pairs = pairs.groupBy("label", F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count(F.lit(1)).alias("c12"))
    u = unigrams.select("label", "key", "c", "term")
    scored = (pairs.join(F.broadcast(totals), "label")
              .join(u.select("label", F.col("key").alias("a"), F.col("c").alias("c1"), F.col("term").alias("ta")),
                    ["label", "a"])
              .join(u.select("label", F.col("key").alias("b"), F.col("c").alias("c2"), F.col("term").alias("tb")),
                    ["label", "b"]))
    c12, c1, c2, n = (F.col(x).cast("double") for x in ("c12", "c1", "c2", "n"))
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / F.greatest(n - c1, F.lit(1.0))
    llr = -2 * (_llr(c12, c1, p) + _llr(c2 - c12, n - c1, p) - _llr(c12, c1, p1) - _llr(c2 - c12, n - c1, p2))
    kept = scored.where((F.col("a") != F.col("b")) & (llr > threshold))
    used = (kept.select("label", F.explode(F.array("a", "b")).alias("key"), "c12")
            .groupBy("label", "key").agg(F.sum("c12").alias("used")))
    singles = (u.join(used, ["label", "key"], "left")
               .select("label", "term", (F.col("c") - F.coalesce(F.col("used"), F.lit(0))).alias("count"),
                       F.lit(False).alias("is_pair")).where(F.col("count") > 0))
    doubles = kept.select("label", F.concat_ws(" ", "ta", "tb").alias("term"), F.col("c12").alias("count"),
                          F.lit(True).alias("is_pair"))
    all_terms = singles.unionByName(doubles)
    w = Window.partitionBy("label").orderBy(F.col("count").desc(), F.col("term"))
    top = all_terms.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy("label")))
    return top.select("label", F.col("rank").cast("int"), "term", F.col("count").cast("bigint"), "weight",
                      "is_pair")


def profile(corpus: DataFrame, k: int = 20) -> DataFrame:
    """The whole corpus profile as one long table (section, label, position, item, value).

    Sections: class counts, leading words, word-cloud weights, histogram
    bins (item is the bin's lower edge) and density points (item is x).
    """
    def part(df, section, label, position, item, value):
        return df.select(F.lit(section).alias("section"), label.cast("int").alias("label"),
                         position.cast("int").alias("position"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"))

    classes = class_distribution(corpus)
    top = top_words_per_label(corpus, k)
    cloud = term_weights(corpus)
    hist = word_length_histogram(corpus)
    dens = word_length_density(corpus)
    name_to_label = F.when(F.col("sentiment") == "Positif", 1).otherwise(0)
    return (part(classes, "class_count", name_to_label, F.lit(None), F.col("sentiment"), F.col("n"))
            .unionByName(part(top, "top_word", name_to_label, F.col("rank"), F.col("word"), F.col("frequency")))
            .unionByName(part(cloud, "term_weight", F.col("label"), F.col("rank"), F.col("term"), F.col("weight")))
            .unionByName(part(hist, "length_histogram", F.col("label"), F.col("bin"), F.col("lower"),
                              F.col("density")))
            .unionByName(part(dens, "length_density", F.col("label"), F.col("point"), F.col("x"),
                              F.col("density"))))
