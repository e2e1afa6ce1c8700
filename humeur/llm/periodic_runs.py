"""Stretches of text that repeat a passage over and over, found exactly and collapsed.

A run is a stretch of words with smallest period q (words q apart are identical)
that is at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods long and that
no neighbouring word extends.  Of each run only the first q words stay in the
collapsed text.

For each period p, places on a grid are compared with the place p words on; the
grid is as wide as the shortest run allows, so every run meets it, and all grids
together hold n log n places.  A grammar over the words (see ``grammar``) then
gives how far each hit extends to both sides.

Words are ``[^\\x20\\x09-\\x0D]+``.  Null and empty texts have no runs and an empty
collapsed text; repeated rows are each reported; a missing id stays missing.
Memory grows with the longest text, not with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.llm.grammar import build, extensions
from humeur.llm.words import small_batches

LEAST_WORDS = 6
LEAST_REPEATS = 4


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one sequence of word numbers, and where each text starts.

    Equal words have equal numbers.  A number of its own stands before each
    text and at the end, so nothing agrees across two texts.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
    sequence = np.full(int(sizes.sum()) + len(texts) + 1, -1, np.int64)
    marks = np.append(starts - 1, len(sequence) - 1)
    sequence[marks] = len(words.dictionary) + np.arange(len(marks))
    sequence[sequence < 0] = words.indices.to_numpy()
    return sequence, starts


def runs_of(sequence: np.ndarray, longest: int, texts: int, least_words: int,
            least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, ordered by start, then period."""
    hits, periods = [], []
    for p in range(1, longest // least_repeats + 1):
        width = max(least_words, least_repeats * p) - p
        found = np.flatnonzero(sequence[:-p:width] == sequence[p::width]) * width
        if len(found):
            hits.append(found)
            periods.append(np.full(len(found), p))
    if not hits:
        return (np.empty(0, np.int64),) * 3
    at, period = np.concatenate(hits), np.concatenate(periods)
    levels = build(sequence, enough=texts + 1)
    ends = at + period + extensions(levels, at, at + period)
    last = len(sequence) - 1
    starts = at + 1 - extensions([level.mirrored() for level in levels], last - at - period, last - at)
    long = ends - starts >= np.maximum(least_words, least_repeats * period)
    # A stretch also repeats with every multiple of its period: the smallest one counts.
    found = np.unique(np.stack([starts[long], ends[long], period[long]]), axis=1)
    smallest = np.ones(found.shape[1], bool)
    smallest[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    starts, ends, period = found[:, smallest]
    order = np.lexsort((period, starts))
    return starts[order], (ends - starts)[order], period[order]


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Per row of ``docs``: doc_id, its runs (ordered by start, then period) and the collapsed text."""
    if least_repeats < 2 or least_words < 2:
        raise ValueError("a run repeats its period at least twice")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
            sequence, begins = number_words(texts)
            start, length, period = runs_of(sequence, max(map(len, texts)), len(texts), least_words, least_repeats)
            cuts = np.searchsorted(start, np.append(begins, len(sequence)))
            cover = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            dropped = np.cumsum(cover) > 0
            collapsed = []
            for text, at, a, b in zip(texts, begins, cuts[:-1], cuts[1:]):
                if b > a:
                    text = [w for w, gone in zip(text, dropped[at:at + len(text)]) if not gone]
                collapsed.append(b" ".join(text).decode())
            start = start - np.repeat(begins, np.diff(cuts))
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                              names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(collapsed, pa.string())],
                names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                   "collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document its number of runs, the one that repeats most often, and digests of the runs and the kept text."""
    # The quotient of two numbers below 2**26 is a different double for every different fraction.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
