import numpy as np
from pyspark.sql import functions as F

from humeur.llm import near_join


def test_parity_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 7, 60, 300, 300)] + [pool[:200], pool[1:200]]
    found = near_join.parities(np.concatenate(sets), np.array([len(s) for s in sets]))
    bits = np.unpackbits(found.view(np.uint8).reshape(len(sets), -1), axis=1)
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert (x != y).sum() <= len(np.setxor1d(a, b))
    assert (bits[-1] != bits[-2]).sum() == 1


def test_groups_equal_a_comparison_of_all_pairs(spark):
    """Chains of edited texts that also share a long passage with unrelated ones."""
    rng = np.random.default_rng(11)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for family in range(12):
        words = passage + [f"w{family}_{i}" for i in range(int(rng.integers(2, 60)))]
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            words[int(rng.integers(len(words)))] = f"x{rng.integers(10**9)}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80)):
        sets = [{tuple(w[i:i + width]) for i in range(len(w) - width + 1)} for w in map(str.split, texts)]
        label = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
        got = near_join.link_groups(docs, width, percent).orderBy(F.col("doc_id")).collect()
        assert [r.component_id for r in got] == label


def test_short_common_texts_are_not_asked_for_more_than_similar_ones_share():
    """Six shingles that many texts hold, with a partner that shares five of them."""
    one = np.arange(6, dtype=np.uint64)
    many = np.full(6, 1000)
    for percent in (70, 80, 90):
        _, matches, _ = near_join._prefixes(one, np.array([6]), many, np.array([1]), percent)
        assert matches[0] <= -(-6 * percent // 100)


def test_short_common_texts_at_70_percent_equal_a_comparison_of_all_pairs(spark):
    texts = [" ".join(f"c{i}" for i in range(7) if i != left) for left in range(7)]
    texts += [f"c{i} c{i + 1} c{i + 2} u{k}" for k in range(40) for i in (0, 2, 4)]
    sets = [set(t.split()) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 70 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_join.link_groups(docs, 1, 70).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == label
