"""Jobs that watch the live flow: which posts and accounts spread, why the mood shifts, and how late posts arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.functions import envelope as E
from humeur.functions.status import posted_at
from humeur.operators.ranking import consecutive_ids
from humeur.plans.ingest import kept_posts, status_lines
from humeur.plans.scoring import deployed_model, distinct_records, topic_records
from humeur.session import run_folder, table, written


def utc_instant(wall: Column) -> Column:
    """The instant of a UTC wall time, whatever the session's zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def cascades(reposts: DataFrame) -> DataFrame:
    """Per original post its reposts, their accounts, first and last time and mean score.

    ``reposts`` hold ``line_no``, ``id``, ``original_id``, ``user_id``, ``posted``
    and ``prediction``.  Of lines that deliver one post, the first counts.  Both
    steps add up within tasks first, so one post that everybody shares reaches
    the shuffle as few rows.
    """
    facts = ["original_id", "user_id", "posted", "prediction"]
    once = reposts.groupBy("id").agg(F.min_by(F.struct(*facts), "line_no").alias("first")).select("first.*")
    per_user = once.groupBy("original_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("posted").alias("first"), F.max("posted").alias("last"),
        F.sum("prediction").alias("total"))
    return per_user.groupBy("original_id").agg(
        F.sum("n").cast("bigint").alias("n_reposts"), F.count("user_id").cast("bigint").alias("n_users"),
        utc_instant(F.min("first")).alias("first_repost"), utc_instant(F.max("last")).alias("last_repost"),
        (F.sum("total") / F.sum("n")).alias("mean_prediction"))


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    """How far each original post spread among the posts that ingest keeps."""
    kept = kept_posts(status_lines(spark, root), extra=["id", "user.id AS user_id", "retweeted_status.id AS original_id"])
    reposts = kept.where("original_id IS NOT NULL").select(
        "line_no", "id", "original_id", "user_id", posted_at(F.col("created_at")).alias("posted"),
        deployed_model(spark, root).score(F.col("text")).alias("prediction"))
    return cascades(reposts)


def delays_by_hour(rows: DataFrame, share: int = 95) -> DataFrame:
    """Count, mean, nearest-rank percentile and maximum of ``seconds`` per ``hour``, exactly.

    All rows are sorted by hour and delay across the cluster and numbered.  An
    hour's percentile is then the row at a known number, so no task holds an
    hour, however many records arrive in it.
    """
    spark = rows.sparkSession
    numbered = consecutive_ids(rows.select("hour", "seconds").withColumn("tie", F.monotonically_increasing_id()),
                               [F.col("hour"), F.col("seconds"), F.col("tie")], "number")
    numbered = written(numbered.select("hour", "seconds", "number"), run_folder(spark, "delays"))
    hours = numbered.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("seconds").cast("double").alias("mean_seconds"),
        F.max("seconds").cast("double").alias("max_seconds"), F.min("number").alias("first"))
    # The smallest rank that covers the share: n * share / 100, rounded up.
    hours = hours.withColumn("number", F.expr(f"first - 1 + (n * {share} + 99) div 100"))
    return hours.join(numbered.select("number", F.col("seconds").cast("double").alias(f"p{share}_seconds")), "number").select(
        "hour", "n", "mean_seconds", f"p{share}_seconds", "max_seconds")


def score_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Delay between a post's creation and its arrival on the topic, per hour of arrival."""
    records = E.decoded_records(distinct_records(topic_records(spark, root))).where("accepted")
    posted, arrived = posted_at(F.col("created_at")), F.col("timestamp").cast("timestamp_ntz")
    delay = (arrived - posted).cast("interval second").cast("decimal(20,6)")
    return delays_by_hour(records.where(posted.isNotNull()).select(
        utc_instant(F.date_trunc("hour", arrived).cast("timestamp_ntz")).alias("hour"), delay.alias("seconds")))


def weekly_word_effects(records: DataFrame, weights: DataFrame) -> DataFrame:
    """Per week and word id, how much the id added to the mean raw score, then and in the week before.

    ``records`` hold ``week`` and the padded ``ids``.  The padding of a text is
    counted as one entry, and each record adds one entry under id -1, so a
    single sum per week and id gives both the occurrences and the records.
    """
    pair = lambda word, n: F.struct(word.cast("int").alias("word_id"), n.cast("bigint").alias("n"))
    words = F.filter("ids", lambda i: i > 0)
    entries = F.concat(F.transform(words, lambda i: pair(i, F.lit(1))),
                       F.array(pair(F.lit(0), F.size("ids") - F.size(words)), pair(F.lit(-1), F.lit(1))))
    sums = written(records.select("week", F.inline(entries)).where("n > 0").groupBy("week", "word_id").agg(F.sum("n").alias("n")),
                   run_folder(records.sparkSession, "weekly-words"))
    sizes = sums.where("word_id = -1").select("week", F.col("n").alias("records"))
    effect = F.coalesce("weight", F.lit(0.0)) * F.col("n") / F.col("records")
    found = (sums.where("word_id >= 0").join(sizes, "week").join(weights.select("word_id", "weight"), "word_id", "left")
             .select("week", "word_id", effect.alias("effect")))
    nothing = F.lit(0.0)
    both = found.withColumn("effect_before", nothing).unionByName(found.select(
        F.date_add("week", 7).alias("week"), "word_id", nothing.alias("effect"), F.col("effect").alias("effect_before")))
    follows = sizes.select("week").join(sizes.select(F.date_add("week", 7).alias("week")), "week")
    return (both.join(follows, "week").groupBy("week", "word_id")
            .agg(F.sum("effect").alias("effect"), F.sum("effect_before").alias("effect_before"))
            .withColumn("change", F.col("effect") - F.col("effect_before")))


def explain_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Which words moved the mean raw score of the arriving posts from one week to the next."""
    records = E.decoded_records(distinct_records(topic_records(spark, root))).where("accepted")
    week = F.date_trunc("week", posted_at(F.col("created_at"))).cast("date")
    ids = deployed_model(spark, root).ids(F.col("text"))
    found = weekly_word_effects(records.select(week.alias("week"), ids.alias("ids")).where("week IS NOT NULL"),
                                table(spark, root, "model_weights"))
    words = table(spark, root, "word_index").select("word_id", "word")
    return found.join(words, "word_id", "left").select("week", "word_id", "word", "effect", "effect_before", "change")


def influence(reposts: DataFrame, damping: float = 0.85, precision: float = 1e-9, most_steps: int = 200) -> DataFrame:
    """Rank accounts by who shares them: those shared by much-shared accounts rank highest.

    ``reposts`` hold a row per repost with ``user_id`` and ``author_id``.  Each
    account passes on ``damping`` of its rank to those it reposts, in proportion;
    accounts that repost nobody pass theirs on to all.  As everybody gets the
    same share of that, the ranks are in proportion to a sum over chains of
    reposts, which ends after as many steps as the longest chain unless accounts
    repost each other in circles.  The ranks sum to one.
    """
    spark = reposts.sparkSession
    folder = run_folder(spark, "influence")
    links = written(reposts.where("user_id != author_id").groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("n")),
                    f"{folder}/links")
    given = links.groupBy("user_id").agg(F.sum("n").alias("given"))
    shares = written(links.join(given, "user_id").select("user_id", "author_id", (damping * F.col("n") / F.col("given")).alias("share")),
                     f"{folder}/shares")
    accounts = links.select("user_id").union(links.select("author_id")).distinct()
    step = written(accounts.withColumn("part", F.lit(1.0)), f"{folder}/step-0")
    parts, size = [step], step.count()
    for k in range(1, most_steps):
        step = written(shares.join(step, "user_id").groupBy(F.col("author_id").alias("user_id"))
                       .agg(F.sum(F.col("share") * F.col("part")).alias("part")), f"{folder}/step-{k}")
        left = step.agg(F.sum("part")).first()[0] or 0.0
        if left <= precision * size:
            break
        parts.append(step)
        if len(parts) == 20:  # keep the plan short on long chains
            parts = [written(_added(parts), f"{folder}/sum-{k}")]
    total = written(_added(parts), f"{folder}/sum")
    whole = total.agg(F.sum("part")).first()[0]
    received = links.groupBy(F.col("author_id").alias("user_id")).agg(F.sum("n").alias("n"))
    return total.join(received, "user_id", "left").select(
        "user_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reposted"), (F.col("part") / F.lit(whole)).alias("influence"))


def _added(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(F.sum("part").alias("part"))


def rank_influential_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts drive the conversation among the posts that ingest keeps."""
    fields = ["id", "user.id AS user_id", "retweeted_status.id AS original_id", "retweeted_status.user.id AS author_id"]
    reposts = kept_posts(status_lines(spark, root), extra=fields).where("original_id IS NOT NULL")
    once = reposts.groupBy("id").agg(F.min_by(F.struct("user_id", "author_id"), "line_no").alias("first")).select("first.*")
    return influence(once.where("user_id IS NOT NULL AND author_id IS NOT NULL"))
