"""SimHash fingerprints of whole texts and a search for all near ones.

Every pair of neighbouring words is hashed to 128 bits, and each occurrence votes for
or against every bit, so a term weighs as much as it is frequent.  Two texts'
fingerprints agree in a share of bits that falls with the angle between them.

The search finds every fingerprint within ``RADIUS`` differing bits.  The bits are
cut into ``BLOCKS`` blocks, so any such pair differs in at most ``SLACK`` bits of at
least one block.  For each block there is a table sorted by it; a query looks up all
values that close to its own in each table and compares all bits.  Rows of one value
are held in pieces of bounded size, however many share it.

Defined cases: null text counts as empty, and a text without words has the
fingerprint 0; a one-word text counts as one term; rows without an id come
after all others; repeated rows are fingerprinted alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from humeur.llm.shared import shuffle_partitions, write_table
from humeur.llm.words import mix, shingles, small_parts, word_hashes
from humeur.session import table

BITS = 128
BLOCKS = 6
SLACK = 2
#: Copies whose five-word shingles are 0.8 alike differ in 12 bits on average, and 19 in 20 of them in 17 at most.
RADIUS = BLOCKS * (SLACK + 1) - 1
BLOCK_ROWS = 4096
_CHUNK = 1 << 16
_EDGES = np.linspace(0, BITS, BLOCKS + 1).astype(int)
_PRINT = StructType([StructField("hi", LongType()), StructField("lo", LongType())])


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Two 64-bit numbers per text."""
    parts = [_fingerprints(texts.slice(at, rows)) for at, rows in small_parts(texts)]
    return np.concatenate([np.empty((0, 2), np.int64), *parts])


def _fingerprints(texts: pa.Array) -> np.ndarray:
    terms, counts = shingles(*word_hashes(texts), 2)
    ends = np.cumsum(counts)
    votes = np.zeros((len(counts), BITS), np.int64)
    for at in range(0, len(terms), _CHUNK):
        part = terms[at:at + _CHUNK]
        lanes = np.stack([mix(part), mix(part ^ np.uint64(0x6A09E667F3BCC908))], axis=1)
        bits = np.unpackbits(lanes.view(np.uint8), axis=1)
        first = int(np.searchsorted(ends, at, side="right"))
        last = int(np.searchsorted(ends, at + len(part), side="left"))
        owners = np.arange(first, min(last, len(counts) - 1) + 1)
        owners = owners[counts[owners] > 0]
        starts = np.maximum(ends[owners] - counts[owners] - at, 0)
        owners, starts = owners[starts < len(part)], starts[starts < len(part)]
        votes[owners] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > counts[:, None], axis=1).view(np.int64)


@F.arrow_udf(_PRINT)
def fingerprint(texts: pa.Array) -> pa.Array:
    found = fingerprints(texts)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(found[:, i])) for i in (0, 1)], names=["hi", "lo"])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    differ = F.bit_count(a["hi"].bitwiseXOR(b["hi"])) + F.bit_count(a["lo"].bitwiseXOR(b["lo"]))
    return 1 - differ / BITS


def as_text(value: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(value[n]), 16, "0") for n in ("hi", "lo"))))


def beside_next(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, print) with the text and print of the next lower id.

    After the lowest id comes the highest.  Rows are dealt out by ranges of ids;
    the highest row of each range also goes to the range above, whose lowest
    row needs it.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    parts = 2 * shuffle_partitions(spark)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy()).astype(np.int32))

    highest = sorted(docs.select(key.alias("id")).groupBy(range_of("id").alias("r")).agg(F.max("id")).collect())
    above = {highest[i][1]: highest[(i + 1) % len(highest)][0] for i in range(len(highest))}

    @F.arrow_udf("array<int>")
    def ranges_of(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(cuts, ids.to_numpy())
        return pa.array([[r, above[i]] if i in above else [r] for r, i in zip(own.tolist(), ids.to_pylist())],
                        pa.list_(pa.int32()))

    dealt = docs.withColumn("id", key).select("*", F.posexplode(ranges_of("id")).alias("guest", "range"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("id"))
    return (dealt.withColumn("next_text", F.lead("text").over(order)).withColumn("next_print", F.lead("print").over(order))
            .where("guest = 0").drop("id", "guest", "range"))


def _block(prints: np.ndarray, number: int) -> np.ndarray:
    """The bits of one block of each fingerprint."""
    bits = np.unpackbits(prints.view(np.uint8), axis=1)[:, _EDGES[number]:_EDGES[number + 1]]
    return bits @ (1 << np.arange(bits.shape[1]))


def _changes(number: int) -> np.ndarray:
    """All ways to change at most ``SLACK`` bits of a block, as masks."""
    width = _EDGES[number + 1] - _EDGES[number]
    return np.array([sum(1 << int(b) for b in bits) for n in range(SLACK + 1) for bits in combinations(range(width), n)])


def _with_keys(prints: DataFrame, close: bool = False) -> DataFrame:
    """One row per fingerprint and block, or per value ``close`` to the block's own."""
    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                both = np.stack([part["hi"].to_numpy(), part["lo"].to_numpy()], axis=1)
                for block in range(BLOCKS):
                    changes = _changes(block) if close else np.zeros(1, np.int64)
                    keys = (_block(both, block)[:, None] ^ changes).ravel()
                    rows = part.take(pa.array(np.repeat(np.arange(len(both)), len(changes))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), block, np.int32)), pa.array(keys), rows["hi"], rows["lo"], rows["n"]],
                        names=["block", "key", "hi", "lo", "n"])

    return prints.select("hi", "lo", "n").mapInArrow(permute, "block int, key long, hi long, lo long, n long")


def count_near(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """For each of ``queries`` (hi, lo) the rows of ``prints`` (hi, lo) within the radius, as ``n_near``."""
    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, key = batch["block"].to_numpy(), batch["key"].to_numpy()
            rows = np.stack([batch[n].to_numpy() for n in ("hi", "lo", "n")], axis=1)
            new = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(key, prepend=-1) != 0))
            starts = [s for a, b in zip(new, [*new[1:], len(rows)]) for s in range(a, b, BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays(
                [batch["block"].take(pa.array(starts)), batch["key"].take(pa.array(starts)),
                 pa.array([rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows)])], pa.binary())],
                names=["block", "key", "rows"])

    @F.arrow_udf("long")
    def near(hi: pa.Array, lo: pa.Array, block: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for h, l, b, held in zip(hi.to_pylist(), lo.to_pylist(), block.to_pylist(), rows.to_pylist()):
            held = np.frombuffer(held, np.int64).reshape(-1, 3)
            # Unsigned, because the bits of a negative number are counted in its absolute value.
            differ = (held[:, :2] ^ np.array([h, l])).view(np.uint64)
            close = np.bitwise_count(differ).sum(axis=1) <= RADIUS
            if close.any():
                # A pair is counted in the first block on which it nearly agrees.
                bits = np.unpackbits(differ[close].view(np.uint8), axis=1)
                first = (np.add.reduceat(bits, _EDGES[:-1], axis=1) <= SLACK).argmax(axis=1)
                out.append(int(held[close, 2][first == b].sum()))
            else:
                out.append(0)
        return pa.array(out, pa.int64())

    tables = (_with_keys(prints.groupBy("hi", "lo").agg(F.count("*").alias("n")))
              .repartitionByRange("block", "key", "hi", "lo").sortWithinPartitions("block", "key")
              .mapInArrow(hold, "block int, key long, rows binary"))
    asked = _with_keys(queries.distinct().withColumn("n", F.lit(1).cast("long")), close=True).drop("n")
    # The queries are expanded to many keys each, which Spark's size estimate does not see: never broadcast them.
    return (asked.hint("merge").join(tables, ["block", "key"]).select("hi", "lo", near("hi", "lo", "block", "rows").alias("n"))
            .groupBy("hi", "lo").agg(F.sum("n").alias("n_near")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced by the start of the next document's.

    Every hundredth document (``doc_id`` divisible by 100) is also searched for:
    ``n_near`` counts the documents within the radius, itself included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = beside_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                                   fingerprint(text).alias("print")))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = write_table(
        rows.withColumn("edited", edited).select(
            "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            "print", "next_print", fingerprint("edited").alias("edited_print")), "fingerprints")
    prints = rows.select("print.hi", "print.lo")
    near = count_near(prints, rows.where("doc_id % 100 = 0").select("print.hi", "print.lo"))
    found = rows.join(near, (F.col("doc_id") % 100 == 0) & (F.col("print.hi") == near.hi) & (F.col("print.lo") == near.lo),
                      "left")
    return found.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
                        as_text(F.col("edited_print")).alias("edited_fingerprint"),
                        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                        likeness(F.col("print"), F.col("next_print")).alias("near_next"), "n_near")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(table(spark, sf_dir, "documents"))
