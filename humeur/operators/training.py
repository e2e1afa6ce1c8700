"""Training of the sentiment classifier on encoded sequences.

The classifier is logistic over the bag of vocabulary ids of a text:
score = sigmoid(bias + sum of the weights of its non-padding ids).  Its
parameters (one weight per capped id plus a bias) are bounded by the word
cap, so each training round is one distributed pass: the executors score
every row with the current parameters and sum the gradient per id with a
partial (map-side) aggregation, and only those at most ``num_words``
sums reach the driver, which takes one Adam step.  Round ``r`` resumes
from the parameters of round ``r - 1``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from humeur.functions.text import SPACE, predicted_class
from humeur.operators.fixed_model import weights_by_id
from humeur.operators.metrics import log_loss
from humeur.operators.ranking import consecutive_ids
from humeur.operators.vocabulary import NUM_WORDS, constant_doubles
from humeur.session import shared_root

BAD_LABEL, NO_TEXT = "bad_label", "no_text"
BLANK = f"^{SPACE}*$"


def reject_reason(label: Column, text: Column) -> Column:
    """First reason a corpus row is unfit for training, or null."""
    return (F.when(label.isNull() | ~label.isin(0, 1), F.lit(BAD_LABEL))
            .when(text.isNull() | text.rlike(BLANK), F.lit(NO_TEXT)))


def validated(corpus: DataFrame) -> DataFrame:
    """Corpus rows with the rejection ``reason`` (null when fit for training)."""
    return corpus.select("tweet_id", "label", "text",
                         reject_reason(F.col("label"), F.col("text")).alias("reason"))


def accepted(corpus: DataFrame) -> DataFrame:
    return validated(corpus).where(F.col("reason").isNull()).drop("reason")


def stratified_split(rows: DataFrame, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'valid'), keeping each label's share.

    Rows are ordered within their label by a seeded hash of ``tweet_id``;
    the first round(test_share * n) of each label are 'valid'.  The rank is
    computed by a range-partitioned sort and per-partition offsets, so no
    label is ever gathered into one task, and membership depends only on
    the seed and the id.
    """
    h = F.xxhash64(F.lit(seed), F.col("tweet_id"))
    keyed = rows.withColumn("_h", h)
    numbered = consecutive_ids(keyed, [F.col("label"), F.col("_h"), F.col("tweet_id")], "_pos")
    sizes = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    # At most two label rows, so this unpartitioned window is trivially small.
    w_before = F.sum("_n").over(Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("label", "_n", F.coalesce(w_before, F.lit(0)).alias("_before"))
    out = numbered.join(F.broadcast(sizes), "label")
    rank = F.col("_pos") - F.col("_before")
    n_valid = F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5))
    return out.withColumn("split", F.when(rank <= n_valid, F.lit("valid")).otherwise(F.lit("train"))) \
        .drop("_h", "_pos", "_n", "_before")


@dataclass
class BagModel:
    """Logistic model over vocabulary ids: a weight per id below ``num_words`` and a bias."""

    weights: list[float]
    bias: float = 0.0
    num_words: int = NUM_WORDS
    history: list[dict] = field(default_factory=list)

    def score_ids(self, ids: Column) -> Column:
        """Probability of positive; each id counts once, as in training."""
        w = constant_doubles(self.weights)
        total = F.aggregate(F.array_distinct(ids), F.lit(self.bias),
                            lambda acc, i: acc + F.when(i > 0, F.element_at(w, i + 1)).otherwise(F.lit(0.0)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a table: id -1 is the bias, 0 to num_words - 1 the weights."""
        rows = [(-1, float(self.bias))] + [(i, float(v)) for i, v in enumerate(self.weights)]
        schema = StructType([StructField("word_id", IntegerType(), False),
                             StructField("weight", DoubleType(), False)])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, num_words: int = NUM_WORDS) -> "BagModel":
        found = weights_by_id(spark.read.parquet(path).where(F.col("word_id") < num_words), num_words)
        if not found:
            raise RuntimeError(f"no model parameters at {path}")
        return cls([found.get(i, 0.0) for i in range(num_words)], found.get(-1, 0.0), num_words)


def _pair(k: Column, v: Column) -> Column:
    return F.struct(k.cast("int").alias("k"), v.cast("double").alias("v"))


def _round_sums(bags: DataFrame, model: BagModel, num_words: int) -> dict[int, float]:
    """One pass: gradient sums per id, the bias gradient and both splits' loss and hits.

    Every row emits (key, value) pairs: its residual for each of its ids
    and for the bias key ``num_words`` (training rows only), then its loss
    and hit under keys ``num_words + 1`` to ``num_words + 4``.  A single
    partially aggregated sum over at most ``num_words + 5`` keys gives
    everything the round needs.
    """
    p = model.score_ids(F.col("ids"))
    scored = bags.withColumn("p", p)
    train = F.col("split") == "train"
    r = F.col("p") - F.col("label")
    loss = log_loss(F.col("label"), F.col("p"))
    hit = (predicted_class(F.col("p")) == F.col("label").cast("int")).cast("double")
    base = F.when(train, F.lit(num_words + 1)).otherwise(F.lit(num_words + 3))
    grads = F.when(train, F.transform(F.concat(F.col("ids"), F.array(F.lit(num_words))),
                                      lambda i: _pair(i, r))).otherwise(F.array().cast(
        "array<struct<k:int,v:double>>"))
    stats = F.array(_pair(base, loss), _pair(base + 1, hit))
    rows = scored.select(F.inline(F.concat(grads, stats)))
    return {int(row["k"]): float(row["v"]) for row in rows.groupBy("k").agg(F.sum("v").alias("v")).collect()}


def train(sequences: DataFrame, rounds: int = 30, num_words: int = NUM_WORDS,
          learning_rate: float = 0.05, l2: float = 1e-4) -> BagModel:
    """Fit the model on rows with ``split`` 'train'; record per-round metrics of both splits.

    ``sequences`` holds ``label``, ``split`` and ``ids`` (padded id arrays).
    Each row's ids are counted once, and the table is checkpointed so every
    round reads the same rows.  The metrics of round ``r`` are computed in
    the pass of round ``r + 1``; one last pass measures the final model.
    """
    spark = sequences.sparkSession
    shared_root(spark)
    bags = sequences.select(
        F.col("label").cast("double").alias("label"), "split",
        F.array_distinct(F.filter("ids", lambda i: (i > 0) & (i < num_words))).alias("ids"))
    # Checkpointed so a lost executor re-reads the same rows, and cached so
    # the rounds read them from memory.
    bags = bags.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["split"]: r["count"] for r in bags.groupBy("split").count().collect()}
    n_train, n_valid = sizes.get("train", 0), sizes.get("valid", 0)
    if n_train == 0:
        raise ValueError("no training rows")
    model = BagModel([0.0] * num_words, 0.0, num_words)
    m = [0.0] * (num_words + 1)
    v = [0.0] * (num_words + 1)
    b1, b2, eps = 0.9, 0.999, 1e-8

    def ratio(a: float, n: int) -> float:
        return a / n if n else float("nan")

    for r in range(1, rounds + 2):
        sums = _round_sums(bags, model, num_words)
        if r > 1:
            model.history.append({
                "epoch": r - 1,
                "loss": ratio(sums.get(num_words + 1, 0.0), n_train),
                "accuracy": ratio(sums.get(num_words + 2, 0.0), n_train),
                "val_loss": ratio(sums.get(num_words + 3, 0.0), n_valid),
                "val_accuracy": ratio(sums.get(num_words + 4, 0.0), n_valid)})
        if r > rounds:
            break
        params = model.weights + [model.bias]
        for j in range(num_words + 1):
            gj = sums.get(j, 0.0) / n_train + (l2 * params[j] if j < num_words else 0.0)
            m[j] = b1 * m[j] + (1 - b1) * gj
            v[j] = b2 * v[j] + (1 - b2) * gj * gj
            params[j] -= learning_rate * (m[j] / (1 - b1 ** r)) / (math.sqrt(v[j] / (1 - b2 ** r)) + eps)
        model = BagModel(params[:num_words], params[num_words], num_words, model.history)
    bags.unpersist()
    return model
