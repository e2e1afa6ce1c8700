"""Jobs over the scored table and the document store written by scoring.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame.  Jobs that change a store take its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions.posts import post_ids, withdrawn_id
from humeur.operators import sinks
from humeur.operators.artefacts import load_vocabulary, save_vocabulary
from humeur.operators.fixed_model import FixedModel, score_frame
from humeur.operators.vocabulary import NUM_WORDS
from humeur.session import computed_once, run_folder, table, written
from humeur.sources import stores


def dashboard_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Rows and mean score per posting day and sentiment, as the table holds it now."""
    return sinks.daily_sentiment(stores.read_table(spark, f"{root.rstrip('/')}/scored_history.parquet"))


def reconcile_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Posts the table and the document store hold a different number of times."""
    return sinks.reconcile(table(spark, root, "scored_history"), table(spark, root, "sentiment_docs"))


def rescore_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row rescored with the deployed model, flagged when its sentiment changes."""
    model = FixedModel.load(spark, table(spark, root, "word_index"), table(spark, root, "model_weights"))
    rows = table(spark, root, "scored_history").select(
        "created_at", "text", "payload", "prediction", "sentiment")
    new = score_frame(model, rows, prediction="new_prediction", sentiment="new_sentiment")
    return new.select("created_at", "text", "payload", "prediction", "sentiment",
                      "new_prediction", "new_sentiment",
                      (F.col("new_sentiment") != F.col("sentiment")).alias("changed"))


def threshold_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment named by each stored score, and whether the store agrees."""
    return sinks.threshold(table(spark, root, "sentiment_docs"))


def dedupe_table(spark: SparkSession, path: str) -> DataFrame:
    """Replace the scored table at ``path`` by one row per post; return the new contents."""
    current = stores.read_table(spark, path)
    target = stores.replace(sinks.one_row_per_post(current), path)
    return spark.read.parquet(target)


def upsert_documents(spark: SparkSession, scored: DataFrame, store_path: str) -> DataFrame:
    """Insert a document for every scored post the store lacks; return the inserted ones.

    The inserted rows are materialised in their own folder before being
    appended, so the anti-join is evaluated once, before the store grows.
    """
    docs = stores.read_table(spark, store_path)
    new = sinks.missing_documents(scored, docs)
    staged = run_folder(spark, "upsert")
    new.write.parquet(staged)
    inserted = spark.read.parquet(staged)
    stores.append(inserted, store_path)
    return inserted.select("date", "text", "payload", "cleaned_text", "prediction", "sentiment")


def apply_delete_notices(spark: SparkSession, lines: DataFrame, table_path: str, store_path: str) -> DataFrame:
    """Remove withdrawn posts, and reposts of them, from both stores; return the documents that stay.

    ``lines`` are landed lines, delete notices among them.  Rows whose payload
    is no post stay.  Running it again changes nothing.
    """
    withdrawn = written(lines.select(computed_once(withdrawn_id(F.col("line"))).alias("withdrawn"))
                        .where("withdrawn IS NOT NULL").distinct(), run_folder(spark, "withdrawn"))

    def mark(rows: DataFrame) -> DataFrame:
        ids = rows.withColumn("_ids", computed_once(post_ids(F.col("payload"))))
        own, shared = withdrawn.withColumnRenamed("withdrawn", "_own"), withdrawn.withColumnRenamed("withdrawn", "_shared")
        found = (ids.join(own, F.col("_ids.id") == F.col("_own"), "left")
                 .join(shared, F.col("_ids.retweeted_status.id") == F.col("_shared"), "left"))
        return found.withColumn("_gone", F.col("_own").isNotNull() | F.col("_shared").isNotNull())

    stores.remove(spark, table_path, mark)
    stores.remove(spark, store_path, mark)
    return stores.read_table(spark, store_path)


def vocabulary_roundtrip(spark: SparkSession, root: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Save the capped deployed vocabulary as an artefact and load it back."""
    path = run_folder(spark, "vocabulary")
    save_vocabulary(table(spark, root, "word_index"), path, num_words)
    return load_vocabulary(spark, path)


# DuckDB SQL stating what the read-only store queries return; the tests compare the
# queries with it.
DAILY_SENTIMENT_SQL = r"""
SELECT CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
            THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS day,
       sentiment,
       count(*) AS n,
       count(*) FILTER (WHERE NOT isnan(prediction)) AS n_scored,
       avg(prediction) FILTER (WHERE NOT isnan(prediction)) AS mean_prediction
FROM scored_history
GROUP BY ALL
"""

RECONCILE_SINKS_SQL = """
WITH t AS (SELECT created_at, text, payload, count(*) AS n FROM scored_history GROUP BY ALL),
     d AS (SELECT date AS created_at, text, payload, count(*) AS n FROM sentiment_docs GROUP BY ALL)
SELECT coalesce(t.created_at, d.created_at) AS created_at, coalesce(t.text, d.text) AS text,
       coalesce(t.payload, d.payload) AS payload,
       coalesce(t.n, 0) AS n_table, coalesce(d.n, 0) AS n_docs
FROM t FULL JOIN d
  ON t.created_at IS NOT DISTINCT FROM d.created_at AND t.text IS NOT DISTINCT FROM d.text
 AND t.payload IS NOT DISTINCT FROM d.payload
WHERE coalesce(t.n, 0) <> coalesce(d.n, 0)
"""

THRESHOLD_SENTIMENT_SQL = """
SELECT _id, prediction,
       CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted,
       CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 'Positif' ELSE 'Négatif' END AS name,
       (CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 'Positif' ELSE 'Négatif' END) = sentiment
         AS agrees
FROM sentiment_docs
"""

VOCABULARY_ROUNDTRIP_SQL = """
SELECT word, word_id, word_count FROM word_index WHERE word_id BETWEEN 1 AND 4999
"""
