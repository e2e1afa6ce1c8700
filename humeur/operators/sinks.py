"""Maintenance of the scored table and the document store.

A post is identified by (created_at, text, payload) in the table and by
(date, text, payload) in the store, compared exactly, null equal to null.
Every operation is one aggregation or one anti-join keyed by the post, so
its shuffle is spread over the post key; a post repeated by many replays
costs one row per task after the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.functions.status import ISO_FORM
from humeur.functions.text import predicted_class, sentiment_name
from humeur.sources.stores import RECORD_KEY, document_id

POST_KEY = ["created_at", "text", "payload"]


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Rows and mean non-NaN score per posting day and stored sentiment."""
    day = F.when(F.col("created_at").rlike(ISO_FORM),
                 F.try_to_date(F.substring("created_at", 1, 10), "yyyy-MM-dd"))
    valid = ~F.isnan(F.col("prediction")) & F.col("prediction").isNotNull()
    return scored.groupBy(day.alias("day"), "sentiment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(valid, F.lit(1))).cast("bigint").alias("n_scored"),
        F.avg(F.when(valid, F.col("prediction"))).alias("mean_prediction"))


def reconcile(table: DataFrame, docs: DataFrame) -> DataFrame:
    """Posts held a different number of times by the table and the store.

    Both sides are tagged and unioned, so one aggregation on the post key
    compares them; null keys group together.
    """
    t = table.select(*POST_KEY, F.lit(1).alias("t"), F.lit(0).alias("d"))
    d = docs.select(F.col("date").alias("created_at"), "text", "payload",
                    F.lit(0).alias("t"), F.lit(1).alias("d"))
    counts = t.unionByName(d).groupBy(*POST_KEY).agg(
        F.sum("t").cast("bigint").alias("n_table"), F.sum("d").cast("bigint").alias("n_docs"))
    return counts.where(F.col("n_table") != F.col("n_docs"))


def one_row_per_post(scored: DataFrame) -> DataFrame:
    """One row per post, its values taken together from one of its rows.

    The row with the smallest (cleaned_text, prediction, sentiment) is kept,
    ties broken by its record key where the table has one, so the choice is
    deterministic and equal rows give exactly their values.
    """
    values = ["cleaned_text", "prediction", "sentiment", *(k for k in RECORD_KEY if k in scored.columns)]
    picked = scored.groupBy(*POST_KEY).agg(F.min(F.struct(*values)).alias("v"))
    return picked.select(*POST_KEY, "v.*")


def missing_documents(scored: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents for the table's posts that the store lacks, with fresh ids.

    The anti-join uses null-safe equality on the post key.  The result has the
    store's record key columns, null where the table does not know them.
    """
    posts = one_row_per_post(scored)
    have = docs.select(F.col("date").alias("k_date"), F.col("text").alias("k_text"),
                       F.col("payload").alias("k_payload")).dropDuplicates()
    cond = (posts["created_at"].eqNullSafe(have["k_date"]) & posts["text"].eqNullSafe(have["k_text"])
            & posts["payload"].eqNullSafe(have["k_payload"]))
    new = posts.join(have, cond, "left_anti")
    return new.select(document_id(F.col("created_at"), F.col("text"), F.col("payload")).alias("_id"),
                      *(F.col(k) if k in new.columns else F.lit(None).cast(docs.schema[k].dataType).alias(k)
                        for k in RECORD_KEY if k in docs.columns),
                      F.col("created_at").alias("date"), "text", "cleaned_text", "prediction",
                      "sentiment", "payload")


def threshold(docs: DataFrame) -> DataFrame:
    """Sentiment named from each stored score, and whether it agrees with the stored name."""
    name = sentiment_name(F.col("prediction"))
    return docs.select("_id", "prediction", predicted_class(F.col("prediction")).alias("predicted"),
                       name.alias("name"), (name == F.col("sentiment")).alias("agrees"))
