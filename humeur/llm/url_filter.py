"""URL verdicts from host rules and patterns, found by their rarest literal token.

Every rule is a regular expression over ``host + path`` with some literal
tokens.  The index keeps each rule under the token that is rarest among the
URLs at hand.  A URL's own tokens fetch the few rules that could match, and only
those run.  Of matching host rules the longest wins; patterns decide where no
host rule fits; everything else is allowed.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and is allowed; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.session import table

RULES = "name string, pattern string, tokens array<string>, verdict string, is_host_rule boolean"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``tokens`` stand in every match as whole runs of letters and digits."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    is_host_rule: bool


def host_rule(verdict: str, address: str) -> Rule:
    """A rule for a host, all its subdomains and the paths that start with the rule's."""
    tokens = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", address)
    return Rule(address, r"^(?:[^/]*\.)?" + re.escape(address), tuple(tokens), verdict, True)


def word_rule(word: str) -> Rule:
    """Blocks hosts with ``word`` as a part of its own."""
    return Rule(word, rf"^(?:[^/]*[^a-z0-9/])?{word}(?:[^a-z0-9]|$)", (word,), "block", False)


#: Hosts and paths with a fixed verdict.
HOST_RULES = (host_rule("block", "net/"), host_rule("allow", "example.net/en/"),
              host_rule("block", "example.com/de/"), host_rule("allow", "org/fr/"))
#: Parts of host names that mark gambling, pharmacy spam, adult and tracking hosts.
WORD_RULES = tuple(map(word_rule, ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "track", "xxx")))


def host_of(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))


def rule_table(spark: SparkSession, rules: tuple[Rule, ...] = HOST_RULES + WORD_RULES) -> DataFrame:
    """Rules as a table; larger sets can be read from storage in the same form."""
    return spark.createDataFrame([(r.name, r.pattern, list(r.tokens), r.verdict, r.is_host_rule) for r in rules], RULES)


def rule_index(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule under the one of its tokens that the fewest addresses hold (``tokens``: a row per address and token)."""
    literals = rules.select("name", "pattern", "verdict", "is_host_rule", F.explode(F.array_distinct("tokens")).alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest")
    return (literals.join(seen, "token", "left").groupBy("name", "pattern", "verdict", "is_host_rule").agg(rarest)
            .select(F.col("rarest.token").alias("token"), "pattern", F.struct(
                F.col("is_host_rule").cast("int").alias("first"), F.length("name").alias("size"), "name", "verdict").alias("rule")))


def judge(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``, by a table of any number of rules.

    Each different address is judged once.  Its tokens are joined with the
    rules, which Spark broadcasts while they are few.
    """
    rules = rules if rules is not None else rule_table(pages.sparkSession)
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    asked = pages.select(address.alias("address")).where("address != ''").distinct()
    tokens = asked.select("address", F.explode(_tokens(F.col("address"))).alias("token"))
    best = (tokens.join(rule_index(tokens, rules), "token").where(F.regexp_like("address", F.col("pattern")))
            .groupBy(F.col("address").alias("__address")).agg(F.max("rule").alias("__best")))
    return (pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .join(best, address == F.col("__address"), "left")
            .withColumn("rule", F.when(F.col("__best.first") == 1, F.col("__best.name")))
            .withColumn("pattern", F.when(F.col("__best.first") == 0, F.col("__best.name")))
            .withColumn("verdict", F.coalesce("__best.verdict", F.lit("allow"))).drop("__best", "__address"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "pattern")
