"""Near-duplicate documents by an n-gram Jaccard self-join with adaptive prefixes.

A document is the set of its distinct word shingles.  Shingles are ordered
from rare to common.  Two sets that overlap enough must share at least ``k``
shingles among the first few of each, if both prefixes are ``k - 1`` longer
than the shortest safe one.  A document whose prefix would meet many
candidates gets a longer prefix and so a higher ``k``; a pair is compared in
full only when it shares the smaller ``k`` of the two.  Exact bounds from the
places of a shared shingle and from small parity sketches of the sets drop most
pairs that merely have a passage in common before they leave the join.

Linked documents form groups.  Within a crowd of near copies the join does not
compare all pairs: each document is first compared with one member of the
crowd, and after that only pairs that are still in different groups are.
Shingles are 64-bit hashes, so two different ones count as equal with a chance
of about one in 10**19.

Defined cases: null text counts as empty; a document with fewer words than a
shingle has one shingle, its whole word sequence; a document without words has
none and is linked with nothing.  Rows without a ``doc_id`` are not linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.components import components
from humeur.llm.hash_counts import count_hashes, open_counts
from humeur.llm.shared import write_table
from humeur.llm.words import distinct, mix, shingles, small_batches, word_hashes
from humeur.session import table

#: Candidates that a prefix may meet before it is lengthened by one match, and the most matches asked for.
CHEAP_CANDIDATES = 16
MOST_MATCHES = 6
#: Bits of a set's parity sketch, a multiple of 64.
PARITY_BITS = 256


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*shingles(*word_hashes(texts), width))


def set_keys(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash per set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))


def parities(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per set, which of ``PARITY_BITS`` buckets hold an odd number of its shingles, as 64-bit integers.

    Two sketches differ in at most as many bits as there are shingles in only one of the two sets.
    """
    bucket = (mix(values ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(PARITY_BITS)).astype(np.int64)
    found = np.bincount(np.repeat(np.arange(len(counts)), counts) * PARITY_BITS + bucket,
                        minlength=len(counts) * PARITY_BITS)
    return np.packbits((found & 1).astype(np.uint8)).view(np.int64)


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shared shingles that a set of this size needs with any partner."""
    return -(-size * percent // 100)


def _prefixes(values: np.ndarray, counts: np.ndarray, known: np.ndarray, copies: np.ndarray,
              percent: int) -> tuple[list, list, np.ndarray]:
    """Prefix shingles that other sets hold too, matches required, and shingles of its own, per set."""
    prefix, matches, own = [], [], np.zeros(len(counts), np.int64)
    start = 0
    for i, n in enumerate(counts):
        have, often = values[start:start + n], known[start:start + n]
        start += n
        own[i] = int((often <= copies[i]).sum())
        shortest = int(n - _needed(n, percent) + 1)
        spare = shortest + MOST_MATCHES - 1 - own[i]
        if n == 0 or shortest <= own[i]:
            # Its own shingles fill the shortest prefix: no partner can overlap enough.
            prefix.append(None)
            matches.append(1)
            continue
        shared = np.flatnonzero(often > copies[i])
        order = shared[np.lexsort((have[shared], often[shared]))][:spare]
        met = np.cumsum(often[order] - copies[i])
        k = 1
        while k < min(MOST_MATCHES, _needed(n, percent)) and met[min(shortest + k - 1 - own[i], len(met)) - 1] / k > CHEAP_CANDIDATES:
            k += 1
        prefix.append(have[order[:shortest + k - 1 - own[i]]].view(np.int64))
        matches.append(k)
    return prefix, matches, own


def _sketch(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set size and key of each document, the first document of each key, and the sets that may have partners."""
    def all_shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [shingle_sets(batch["text"], width)[0]]

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, counts = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(set_keys(values, counts).view(np.int64)),
                                              pa.array(counts)], names=["doc_id", "set_key", "n"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    often, _ = count_hashes(texts.select("text"), all_shingles, "shingle-counts", bits=44, least=2)
    keys = write_table(texts.mapInArrow(keys_of, "doc_id long, set_key long, n long"), "set-keys")
    same, _ = count_hashes(keys.where("n > 0").select("set_key"),
                           lambda b: [b["set_key"].to_numpy().view(np.uint64)], "set-counts", least=2)
    first = keys.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values, counts = shingle_sets(batch["text"], width)
            keys = set_keys(values, counts)
            copies = np.maximum(open_counts(same).get(keys)[0], 1)
            known = np.maximum(open_counts(often).get(values)[0], 1)
            prefix, matches, own = _prefixes(values, counts, known, copies, percent)
            ends = np.cumsum(counts)
            sets = [None if p is None else values[e - n:e].view(np.int64) for p, e, n in zip(prefix, ends, counts)]
            longs = pa.list_(pa.int64())
            sketch = pa.FixedSizeListArray.from_arrays(pa.array(parities(values, counts)), PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys.view(np.int64)), pa.array(matches, pa.int32()), pa.array(own),
                 pa.array(prefix, longs), pa.array(sets, longs), sketch.cast(longs)],
                names=["doc_id", "set_key", "matches", "own", "prefix", "shingles", "parity"])

    joinable = (texts.where("doc_id IS NOT NULL").mapInArrow(
        describe, "doc_id long, set_key long, matches int, own long, prefix array<bigint>, shingles array<bigint>, "
                  "parity array<bigint>")
        .where("prefix IS NOT NULL"))
    return keys, first, write_table(joinable, "joinable")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b"))


def link_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Size of each document's shingle set and the smallest id it is linked to, directly or not."""
    keys, first, described = _sketch(docs, width, percent)
    sets = write_table(described.join(first, (described.set_key == first.set_key) & (F.col("doc_id") == F.col("first_id")),
                                      "left_semi").dropDuplicates(["doc_id"]), "sets")
    postings = sets.select("doc_id", "own", "matches", "parity", F.size("shingles").alias("n"),
                           F.posexplode("prefix").alias("place", "shingle"))
    # The member of a crowd with the fewest shingles of its own is nearest to what the crowd shares.
    centres = (postings.groupBy("shingle").agg(F.min_by("doc_id", "own").alias("centre"), F.count("*").alias("c"))
               .where("c > 1").select("shingle", "centre"))
    postings = write_table(postings.join(centres, "shingle"), "postings")
    near = (postings.where("doc_id != centre").groupBy("doc_id", "centre").agg(F.count("*").alias("shared"))
            .groupBy("doc_id").agg(F.max_by("centre", "shared").alias("b")).withColumnRenamed("doc_id", "a"))
    found = write_table(_linked(near, sets, percent), "links")
    groups = components(found)

    # What is left: pairs in different groups.  At least one of the two is outside the group of the shingle's centre.
    grouped = (postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    main = groups.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    grouped = write_table(grouped.join(main, "centre", "left").withColumn("main", F.coalesce("main", "centre")),
                          "grouped")
    x, y = grouped.where("component != main").alias("x"), grouped.alias("y")
    # Similar sets share at least percent / (100 + percent) of their summed sizes.  At a shared shingle the two
    # places in the common order bound what they can share, and the parity sketches what they cannot.
    sizes = F.col("x.n") + F.col("y.n")
    after = F.least(*(F.col(f"{s}.n") - F.col(f"{s}.own") - F.col(f"{s}.place") for s in "xy"))
    shared_most = F.least("x.place", "y.place") + after
    apart_least = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i]))
                      for i in range(PARITY_BITS // 64))
    crossing = (x.join(y, (F.col("x.shingle") == F.col("y.shingle"))
                       & (F.col("x.component") != F.col("y.component"))
                       & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
                       & ((100 + percent) * shared_most >= percent * sizes)
                       & ((100 + percent) * apart_least <= (100 - percent) * sizes))
                .groupBy(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
                .agg(F.count("*").alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("needed"))
                .where("shared >= needed").select("a", "b"))
    links = found.unionByName(_linked(crossing, sets, percent))
    groups = components(links)
    return (keys.join(first, "set_key", "left").withColumn("node", F.coalesce("first_id", "doc_id"))
            .join(groups, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays."""
    leaves = link_groups(docs, width, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(leaves, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return link_groups(table(spark, sf_dir, "documents"), width=3, percent=90)
