"""A scored stream kept in a catalog table, and the questions dashboards ask of it.

Each micro-batch is scored and appended to the table with its posting day and
hashtags, so a dashboard reads three narrow columns and never parses a post.
Records are keyed by (topic, partition, offset): a repeated batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from humeur.functions.posts import hashtags
from humeur.functions.status import posted_at
from humeur.session import computed_once
from humeur.sources import catalog
from humeur.sources.stores import RECORD_KEY
from humeur.streaming.scoring import scored_records, start_scoring

HASHTAG_SENTIMENT_SQL = """
SELECT day, hashtag, count(*) AS n, count_if(sentiment = 'Positif') AS n_positive,
       avg(prediction) AS mean_prediction
FROM (SELECT day, explode(hashtags) AS hashtag, sentiment, prediction FROM IDENTIFIER(:scored) WHERE day IS NOT NULL)
GROUP BY day, hashtag
"""


def start_table(records: DataFrame, table: str, prediction: Callable[[Column], Column], stops: list[str],
                checkpoint: str, location: str | None = None, every: str | None = None) -> StreamingQuery:
    """Score ``records`` into the catalog table named ``table``; rejected records are left out."""

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = scored_records(batch.dropDuplicates(RECORD_KEY), prediction, stops)
        scored = scored.withColumn("day", posted_at(F.col("created_at")).cast("date")) \
            .withColumn("hashtags", computed_once(hashtags(F.col("payload")))).persist()
        try:
            catalog.append_records(scored, table, location)
        finally:
            scored.unpersist()

    return start_scoring(records, write, checkpoint, every)


def hashtag_sentiment(spark: SparkSession, table: str) -> DataFrame:
    """Posts, positive posts and mean score per posting day and hashtag, as the table holds them now."""
    spark.catalog.refreshTable(table)
    return spark.sql(HASHTAG_SENTIMENT_SQL, args={"scored": table})
