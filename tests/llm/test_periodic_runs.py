"""Runs and collapsed texts against a plain search, on texts made up for the tests."""

import random
import re

import pytest

from humeur.llm.periodic_runs import find_runs, summarise_runs


def plain_runs(words, least_words, least_repeats):
    """Every maximal stretch per period, smallest period first."""
    found = {}
    for p in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i - start + p
            if i > start and length >= max(least_words, least_repeats * p):
                found.setdefault((start, length), p)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(7)
    texts = [None, "", " \t\n", "one", "a b a b a b a b", "a a a a a a", "a a a a a", "x " * 3000, "no repeats in here at all",
             "é é é é é é é é é é é é", "A a A a A a A a A", "a b\tc  a\nb c a b c a b c z"]
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choices("abc"[:rng.randrange(1, 4)], k=rng.randrange(1, 8))
            words += passage * rng.randrange(1, 8)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (2, 2)])
def test_runs_equal_a_plain_search(spark, repetitive, least_words, least_repeats):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(repetitive)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in find_runs(docs.repartition(3), least_words, least_repeats).collect()}
    assert len(got) == len(repetitive)
    for i, text in enumerate(repetitive):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words, least_words, least_repeats)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == plain_collapse(words, want)


def test_most_repeated_run_and_ties(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x c c c c c c c c y d d d d d d d d"), (2, None)], "doc_id long, text string")
    first, second = summarise_runs(find_runs(docs)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 8, 1, 8000)
    assert (second.n_runs, second.start, second.period, second.exponent_milli) == (0, None, None, None)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a a a a a a"), (1, "a a a a a a"), (None, "b")], "doc_id long, text string")
    assert find_runs(docs.where("false")).count() == 0
    assert sorted((r.doc_id or 0, r.collapsed) for r in find_runs(docs).collect()) == [(0, "b"), (1, "a"), (1, "a")]


def test_too_few_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame([], "doc_id long, text string"), least_repeats=1)
