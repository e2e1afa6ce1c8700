"""Quality counts against a plain version, and limits that follow from the texts, on made-up rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from humeur.llm import quality

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n \t", "a\na\n a\nA", "a b c d e a b c d e", "a b c d e f a b c d e", "#é|  <\U0001f642>",
             "w " * 4000, "a b c d", "a b c d e"]
    texts += [" ".join(rng.choices("ab\n#", k=rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", None, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in quality.measured(docs.repartition(4)).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def sources(spark):
    """Two sources: prose without symbols, and code full of them; each holds one text of the other kind."""
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(60))
    code = lambda: " ".join("".join(rng.choices("xyz", k=rng.randrange(1, 5))) + rng.choice("<>&|") for _ in range(60))
    rows = [(i, prose(), "en", "books") for i in range(80)] + [(100 + i, code(), "en", None) for i in range(80)]
    rows += [(98, code(), "en", "books"), (198, prose(), "en", None), (99, "too short", "en", "books")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_limits_adapt_to_the_source(sources):
    kept = {r.doc_id: r.kept for r in quality.judge_documents(sources).collect()}
    assert [i for i, k in kept.items() if not k] and not (kept[98] or kept[198] or kept[99])
    assert sum(kept.values()) >= 155


def test_sketches_of_parts_merge(sources):
    documents = quality.measured(sources)
    whole = quality.limits(quality.sketches(documents))
    parts = [quality.sketches(documents.where(F.col("doc_id") % 3 == i)) for i in range(3)]
    merged = quality.limits(parts[0].union(parts[1]).union(parts[2]))
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, merged.collect()))


def test_empty_table(sources):
    assert quality.judge_documents(sources.where("false")).count() == 0
