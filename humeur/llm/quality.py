"""Quality rules whose limits follow from the corpus, per language and source.

Two rules are fixed: a document needs ten words, and passages found again in the
same text may not make up more than a fifth of it.  All other limits adapt.  Each
measure is summarised per language and source in a quantile sketch (KLL); sketches
of several batches merge, so a corpus that grows is summarised once per part.  A
document is refused when one of its measures lies far outside what is usual where
it comes from: further from the median than ``REACH`` times the distance to the
quartile on that side.  Every measure has a smallest such distance, so that a group
whose documents are all alike still allows some variety.

Words are ``[^\\x20\\x09-\\x0D]+``.  Null and empty texts have no words and are
refused by the first rule.  A missing language or source is a group of its own;
repeated rows each count and are each judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.shared import write_table
from humeur.llm.words import mix, shingles, small_batches, text_of
from humeur.session import table

LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
WINDOW = 5
REACH = 10.0
#: The quartiles say how far a measure usually goes below and above its median.
QUANTILES = (0.25, 0.5, 0.75)
#: Size of a sketch: groups up to about this many documents are summarised exactly.
SKETCH = 1024
GROUP = ["lang", "source"]
_SYMBOLS = b"#*$%&|<>"


def measures() -> dict[str, tuple[Column, float]]:
    """Each measure with the smallest distance between median and quartile that limits are set by."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": (F.col("word_chars") / words, 0.1),
        "symbols": (F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), 0.002),
        "repeated_lines": (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.06),
        "repeated_words": (F.col("n_repeat_words") / words, 0.03),
    }


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """Per text, the words within windows of ``WINDOW`` words that the text holds more than once."""
    counts = np.array([len(t) for t in texts], np.int64)
    words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy()
    windows, per_text = shingles(mix(words.astype(np.uint64) + np.uint64(1)), counts, WINDOW)
    owner = text_of(per_text)
    order = np.lexsort((windows, owner))
    same = (np.diff(windows[order]) == 0) & (np.diff(owner[order]) == 0)
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = np.arange(len(windows)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = (first + np.repeat(np.cumsum(counts) - counts, per_text))[again]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    ends = np.cumsum(counts)
    return covered[ends] - covered[ends - counts]


def measured(docs: DataFrame) -> DataFrame:
    """Counts per document: words, code points in words, symbols, lines, repeated lines and repeated words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            plain = [(t or "").encode() for t in batch["text"].to_pylist()]
            texts = [t.split() for t in plain]
            lines = [[line for line in t.split(b"\n") if line.strip()] for t in plain]
            counts = {
                "n_words": [len(t) for t in texts],
                "word_chars": [len(b"".join(t).decode()) for t in texts],
                "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in plain],
                "n_lines": [len(x) for x in lines],
                "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                "n_repeat_words": repeated_words(texts)}
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["source"],
                                              *(pa.array(c, pa.int64()) for c in counts.values())],
                                             names=["doc_id", *GROUP, *counts])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *GROUP, "text")
    return rows.mapInArrow(count, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                  "n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")


def base_failed() -> Column:
    """Whether one of the two fixed rules refuses the document."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def sketches(documents: DataFrame) -> DataFrame:
    """One quantile sketch per measure and group, over the documents that pass the fixed rules.

    Tasks send one sketch per group, whatever the number of its documents.
    """
    return documents.where(~base_failed()).groupBy(*GROUP).agg(
        *(F.kll_sketch_agg_double(value.cast("double"), SKETCH).alias(name) for name, (value, _) in measures().items()))


def limits(parts: DataFrame) -> DataFrame:
    """The lowest and highest usual value of each measure and group, from the sketches of one or more batches."""
    merged = parts.groupBy(*GROUP).agg(*(F.kll_merge_agg_double(name, SKETCH).alias(name) for name in measures()))

    def reach(name: str, least: float) -> Column:
        low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in QUANTILES)
        return F.struct((middle - REACH * F.greatest(middle - low, F.lit(least))).alias("low"),
                        (middle + REACH * F.greatest(high - middle, F.lit(least))).alias("high")).alias(name)

    return merged.select(*GROUP, *(reach(name, least) for name, (_, least) in measures().items()))


def judge(documents: DataFrame, usual: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents, joined with the limits of where they come from.

    Spark broadcasts the limits while they are small.  Beyond that it joins by
    group and splits groups that hold much of the table.
    """
    usual = usual.select(F.struct(*GROUP).alias("__group"), F.struct(*measures()).alias("__usual"))
    found = documents.join(usual, F.struct(*GROUP).eqNullSafe(F.col("__group")), "left")
    within = [value.between(F.col(f"__usual.{name}.low"), F.col(f"__usual.{name}.high"))
              for name, (value, _) in measures().items()]
    kept = ~base_failed()
    for test in within:
        kept = kept & test
    return found.select(documents["*"], base_failed().alias("base_failed"), kept.alias("kept"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure ``docs``, derive the limits from all of them and judge each one.

    Measures and limits are written first, so a repeated task judges by the same limits.
    """
    documents = write_table(measured(docs), "quality-measures")
    return judge(documents, write_table(limits(sketches(documents)), "quality-limits"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts and whether the fixed and the adaptive rules keep it."""
    return judge_documents(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
