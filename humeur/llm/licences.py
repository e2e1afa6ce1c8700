"""Licence notices in whole texts, found by a positional index of rare words.

Each known notice is a sequence of words.  The index keeps, per notice, its words
with the highest inverse document frequency in the corpus and their places.  A
notice's key phrase must be in the text word by word, so the text is looked up by
the phrase's rarest word.  Any of the notice's rare words may be missing: the share
of their rarity that stands in place around the phrase is the score.

Defined cases: null text counts as empty: no words, no labels, score 0.
Repeated rows are scanned alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.session import table

#: Phrases that count wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Rare words looked up per notice, and the share of their rarity that must be in place.
RARE_WORDS = 5
LEAST_SHARE = 0.6


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]


def notice(label: str, text: str, key: str) -> Notice:
    return Notice(label, tuple(text.split()), tuple(key.split()))


#: Wordings of common notices, lower-cased, and the phrase each of them must contain.
NOTICES = (
    notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    notice("mit", "released under the mit license", "mit license"),
    notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
    notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license"),
    notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    notice("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` in the corpus."""
    seen = docs.select(F.explode(F.array_append(F.array_intersect(words_of(F.col("text")), F.lit(words)), "")).alias("w"))
    counts = dict(seen.groupBy("w").count().collect())
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 1e-3 for w in words}


def _stands(words: Column, at: Column, phrase: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.get(words, at + k).eqNullSafe(F.lit(w)) for k, w in enumerate(phrase)))


def _places(words: Column, hits: Column, phrase: tuple[str, ...]) -> Column:
    """Where the phrase starts."""
    found = F.filter(hits, lambda h: (h["word"] == phrase[0]) & _stands(words, h["at"], phrase))
    return F.transform(found, lambda h: h["at"])


def _anchor(n: Notice, idf: dict[str, float]) -> int:
    """Place in the key phrase of its rarest word."""
    return max(range(len(n.key)), key=lambda k: (idf[n.key[k]], -k))


def _share(words: Column, hits: Column, n: Notice, idf: dict[str, float]) -> Column:
    """Largest share of the notice's rarity that stands in place around one of its key phrase's places."""
    places = sorted(range(len(n.words)), key=lambda k: (-idf[n.words[k]], k))[:RARE_WORDS]
    total = sum(idf[n.words[k]] for k in places)
    key_at = next(k for k in range(len(n.words)) if n.words[k:k + len(n.key)] == n.key)
    anchor = key_at + _anchor(n, idf)

    def found(hit: Column) -> Column:
        start = hit["at"] - anchor
        rare = sum((F.when(F.get(words, start + k).eqNullSafe(F.lit(n.words[k])), idf[n.words[k]] / total).otherwise(0.0)
                    for k in places), F.lit(0.0))
        return F.when(_stands(words, start + key_at, n.key), F.least(rare, F.lit(1.0))).otherwise(0.0)

    mine = F.filter(hits, lambda h: h["word"] == n.words[anchor])
    return F.coalesce(F.array_max(F.transform(mine, found)), F.lit(0.0))


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` with word count, places of the fixed phrases, labels and score."""
    idf = rarity(docs, sorted({w for n in notices for w in n.words}))
    anchors = {n.key[_anchor(n, idf)] for n in notices}
    looked_up = sorted(anchors | {p.split()[0] for p in PHRASES})
    words, hits = F.col("__words"), F.col("__hits")
    numbered = F.transform(words, lambda w, i: F.when(w.isin(looked_up), F.struct(w.alias("word"), i.alias("at"))))
    out = (docs.withColumn("__words", words_of(F.col("text")))
           .withColumn("__hits", F.filter(numbered, lambda h: h.isNotNull())))
    places = {label: _places(words, hits, tuple(phrase.split())) for phrase, label in PHRASES.items()}
    out = out.withColumn("__places", F.struct(*(c.alias(label) for label, c in places.items())))
    out = out.withColumn("__shares", F.array(*(_share(words, hits, n, idf) for n in notices)))
    base = F.array_compact(F.array(*(F.when(F.size(F.col(f"__places.`{label}`")) > 0, label)
                                     for label in sorted(PHRASES.values()))))
    more = F.array_compact(F.array(*(F.when(F.col("__shares")[i] >= LEAST_SHARE, n.label)
                                     for i, n in enumerate(notices))))
    every = F.flatten(F.array(*(F.col(f"__places.`{label}`") for label in PHRASES.values())))
    return (out.withColumn("n_words", F.size(words).cast("long")).withColumn("n_base", F.size(every).cast("long"))
            .withColumn("first_word", F.array_min(every).cast("long"))
            .withColumn("last_word", F.array_max(every).cast("long"))
            .withColumn("base_labels", F.array_join(base, ","))
            .withColumn("labels", F.array_join(F.array_sort(F.array_union(base, more)), ","))
            .withColumn("score", F.when(F.size(every) > 0, 1.0).otherwise(F.array_max("__shares")))
            .drop("__words", "__hits", "__places", "__shares"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
