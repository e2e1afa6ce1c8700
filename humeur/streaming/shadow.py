"""A candidate model scored beside the deployed one on the live topic, before a release.

Both predictions of each accepted record go to a store of their own, keyed by
record; the live scored table and document store are never opened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from humeur.functions import envelope as E
from humeur.functions.status import posted_at
from humeur.functions.text import sentiment_name
from humeur.sources import stores
from humeur.streaming.scoring import start_scoring

COMPARISON_SCHEMA = ("topic string, partition int, offset bigint, day date, deployed double, candidate double")


def start_comparison(records: DataFrame, deployed: Callable[[Column], Column], candidate: Callable[[Column], Column],
                     path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Write the day and both predictions of every accepted record to the store at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = E.decoded_records(batch.dropDuplicates(stores.RECORD_KEY)).where(F.col("accepted"))
        both = rows.select(*stores.RECORD_KEY, posted_at(F.col("created_at")).cast("date").alias("day"),
                           deployed(F.col("text")).alias("deployed"), candidate(F.col("text")).alias("candidate")).persist()
        try:
            stores.append_records(both, path)
        finally:
            both.unpersist()

    return start_scoring(records, write, checkpoint, every)


def changed_sentiments(both: DataFrame) -> DataFrame:
    """Per posting day and deployed sentiment: records, those the candidate names differently, and both mean scores."""
    deployed, candidate = sentiment_name(F.col("deployed")), sentiment_name(F.col("candidate"))
    return both.groupBy("day", deployed.alias("deployed_sentiment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(deployed != candidate).cast("bigint").alias("n_changed"),
        F.avg("deployed").alias("deployed_mean"), F.avg("candidate").alias("candidate_mean"))
