"""Each operator against a plain version, on small odd rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from humeur.llm import (exact_dedup, html_text, language_model, licences, near_join, packing, perfect_hash, pieces, simhash,
                        toxicity, url_filter)
from humeur.llm.components import components
from humeur.llm.words import word_hashes

ODD = [(1, "a b  c"), (2, "a b c"), (3, None), (4, ""), (5, " \t"), (6, "A"), (7, "é ß x \U0001f642"), (8, "w " * 5000),
       (9, "x" * 30000), (None, "a b c"), (None, None), (10, "a b c d e f g"), (10, "a b c d e f g")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ODD], "doc_id long, text string, n string")


@pytest.fixture(scope="module")
def near(spark):
    """Crowds of near copies with one to twelve changed words, and unrelated texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 60, 150]))]
        for _ in range(rng.choice([1, 5, 25])):
            text = base.copy()
            for _ in range(rng.randrange(13)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_words_are_split_on_ascii_space_only():
    hashes, counts = word_hashes(pa.array([t for _, t in ODD]))
    assert counts.tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in ODD]
    assert hashes[0] == hashes[3] == hashes[6]


def test_perfect_hash_numbers_without_gaps():
    digests = np.random.default_rng(1).integers(0, 2**63, (3000, 4)).astype(np.uint64)
    sizes, bits, slots = perfect_hash.build_levels(digests[:2000])
    ones = np.bitwise_count(bits).astype(np.int64)
    assert sorted(slots) == list(range(2000))
    assert (perfect_hash.find_slots(digests[:2000], sizes, bits, np.cumsum(ones) - ones) == slots).all()


def test_equal_texts_keep_the_smallest_id(odd):
    kept = [(r.doc_id, r.text) for r in exact_dedup.remove_repeats(odd).collect()]
    assert sorted(i for i, _ in kept) == [1, 3, 5, 6, 7, 8, 9, 10]
    found = {r.doc_id: r for r in exact_dedup.find_repeats(odd).where("doc_id < 100").collect()}
    assert (found[2].keep_id, found[2].group_size, found[4].keep_id, found[4].group_size) == (1, 3, 3, 3)
    assert exact_dedup.remove_repeats(odd.limit(0)).count() == 0


def test_an_index_of_other_texts_leaves_new_ones_to_group_among_themselves(spark):
    old = exact_dedup.digests(spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string"))
    new = exact_dedup.digests(spark.createDataFrame([(7, "a"), (8, "b"), (9, "b")], "doc_id long, text string"))
    index = perfect_hash.build_index(exact_dedup.history_of(old))
    assert {r.doc_id: r.keep_id for r in exact_dedup.assign_groups(new, index).collect()} == {7: 1, 8: 8, 9: 8}


def groups(docs, width, percent):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] > group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_groups_equal_brute_force(near, width, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_join.link_groups(near, width, percent).collect()}
    assert found == groups([tuple(r) for r in near.collect()], width, percent)


def test_near_join_on_odd_rows(odd):
    found = near_join.link_groups(odd, 3, 90)
    assert found.count() == len(ODD)
    assert {r.doc_id: r.component_id for r in found.where("doc_id < 100").collect()} == {
        1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert near_join.keep_one_of_each(odd.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.component for r in components(edges).collect()} == {0, 100}


def test_packing_keeps_every_token_in_place(spark):
    rng = random.Random(2)
    rows = [(i, 0, rng.randrange(1, 2049)) for i in range(3000)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long").repartition(5)).collect()
    bins = {}
    for r in placed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted((r.doc_id, r.piece, r.length) for r in placed) == rows
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(bins) <= 1.02 * sum(n for _, _, n in rows) / 2048
    assert packing.cut(5000) == [(0, 904), (904, 2048), (2952, 2048)] and packing.cut(2048) == [(0, 2048)]


def test_chunked_tokens_equal_whole_texts(odd):
    import os

    from humeur.llm.tokens import ChunkEncoder
    encoder = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t for _, t in ODD] + ["a  b", "a \n b", " a", "a ", "b\n  c", "  ", "x  y", "don't <|endoftext|> 12 3"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert packing.pack_documents(odd).where("piece = 0").count() == len(ODD)


def test_n_best_equal_enumeration():
    def every(scores, worst, text):
        if not text:
            yield 0.0
            return
        for k in range(1, min(4, len(text) + 1)):
            score = scores.get(text[:k], worst if k == 1 else None)
            if score is not None:
                yield from (score + rest for rest in every(scores, worst, text[k:]))

    rng = random.Random(3)
    for turn in range(200):
        vocabulary = {"".join(rng.choice("ab▁") for _ in range(rng.randint(1, 3))) for _ in range(9)}
        if turn % 2:
            vocabulary = {"".join(sorted(p, reverse=True)) for p in vocabulary}  # marks only at the start
        scores = {p: -5 * rng.random() for p in sorted(vocabulary)}
        lattice = pieces.PieceLattice({p: (i, s) for i, (p, s) in enumerate(scores.items())})
        text = "".join(rng.choice("ab ") for _ in range(rng.randint(1, 7)))
        wanted = sorted(every(scores, lattice.worst, "▁" + text.replace(" ", "▁")), reverse=True)[:5]
        assert [s for s, _ in lattice.encode(text, 5)] == pytest.approx(wanted)


def test_words_of_all_lengths_are_segmented_together():
    scores = {"▁": -3.0, "a": -2.5, "b": -2.0, "ab": -3.5, "▁a": -4.0, "bab": -5.0, "▁ab": -6.5}
    lattice = pieces.PieceLattice({p: (i, s) for i, (p, s) in enumerate(scores.items())}, unknown=9)
    words = ["▁", "▁abab", "▁b", "▁a?b", "▁babbab", "▁ab"]
    for word, (ids, score, loss) in zip(words, lattice.best_two_of_each(words)):
        (best, wanted), less = lattice.best_two(word)
        assert (np.frombuffer(ids, "<i4").tolist(), score, loss) == (list(wanted), pytest.approx(best), pytest.approx(less))


def test_fingerprints_see_edits_and_find_all_near_ones(near):
    rows = simhash.compare_with_edits(near).collect()
    prints = np.array([[int(r.fingerprint[:16], 16), int(r.fingerprint[16:], 16)] for r in rows], np.uint64)
    for r, own in zip(rows, prints):
        if r.doc_id % 100 == 0:
            assert r.n_near == (np.bitwise_count(prints ^ own).sum(axis=1) <= simhash.RADIUS).sum()
    texts = dict(map(tuple, near.collect()))
    assert len({(texts[r.doc_id], r.fingerprint) for r in rows}) == len(set(texts.values()))


def test_near_search_finds_copies_of_similarity_0_8(spark):
    rng = random.Random(8)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(3000)}" for _ in range(250)]
        copy = words.copy()
        for at in rng.sample(range(250), 5):
            copy[at] = "changed"
        one, two = ({tuple(w[k:k + 5]) for k in range(246)} for w in (words, copy))
        assert len(one & two) / len(one | two) >= 0.8
        rows += [(100 * i, " ".join(words)), (100 * i + 1, " ".join(copy))]
    found = simhash.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_near = 2").count() >= 0.9 * 150


def test_fingerprints_on_odd_rows(odd):
    assert simhash.compare_with_edits(odd).count() == len(ODD)
    assert simhash.compare_with_edits(odd.limit(0)).count() == 0


def test_language_model_sums_to_one_and_knows_its_texts(spark, odd):
    texts = ["the cat sat", "the dog sat", "the cat ran", None, "a the"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = sorted({w for t in texts for w in (t or "").split()})
    asked = spark.createDataFrame([(i, f"the {w}") for i, w in enumerate([*words, "unseen"])], "doc_id long, text string")
    end = language_model.score(spark.createDataFrame([(0, "the")], "doc_id long, text string"), model).first()
    first, _ = language_model.tokens(pa.array(["the"]))
    start = model.log_probabilities(first)[1]
    total = 10 ** (end.score - start[0])
    for _, text in asked.collect():
        found, _ = language_model.tokens(pa.array([text]))
        total += 10 ** model.log_probabilities(found)[1][1]
    assert total == pytest.approx(1)
    counts = Counter(w for t in texts for w in [*(t or "").split(), None])
    row = language_model.score(asked, model).where("doc_id = 0").first()
    n, v = sum(counts.values()), len(counts)
    assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ["the", words[0], None]))
    assert language_model.score(odd, model).count() == len(ODD)


def test_toxicity_reaches_unseen_spellings(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["river", "stone", "window", "letter", "garden", "winter"]) for _ in range(30))
    rows = [(i, plain() + (" blorptar" if i % 2 else ""), i % 2) for i in range(200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.train(data.drop("toxic"), data.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(plain() + " blorptarz",), (plain(),), (None,)], "text string")
    scores = [r[0] for r in asked.select(toxicity.score(F.col("text"), weights)).collect()]
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1
    assert toxicity.train(data.drop("toxic"), data.select("doc_id", "toxic").limit(0)) is None


def test_main_text_without_the_frame():
    page = ("<html><body class='has-sidebar'><header><h1>Site</h1></header><div class='cookie-notice'>We</div><article>"
            "<header><h1>T &amp; x</h1><span>by me</span></header><p>One <b>bold<br>two<p>Three&nbsp;x<script>'</p>'</script>"
            "<div class='comments'><p>bad</p></div><form>f</form></article><div class='ad'>s</div><footer>f</footer>")
    assert html_text.main_text(page) == "T & x\n\nOne bold two\n\nThree x"
    assert html_text.main_text(None) == "" and html_text.main_text("a <b>b</b>") == "a b"


def test_style_tree_removes_what_all_pages_share(spark):
    rows = [(i, "http://a.b/c", f"<div class='x'>same on all</div><div class='y'>text {i}</div>") for i in range(12)]
    rows += [(50, None, None), (51, "http://one.page/", "<div class='x'>only here</div>")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"text {i}" for i in range(12)}, 50: "", 51: "only here"}


def test_url_rules(spark):
    urls = {"http://a.example.net/en/1": ("example.net/en/", "allow"), "http://a.example.net/fr/1": ("net/", "block"),
            "http://x.net": (None, "allow"), "HTTP://X.NET/?q": ("net/", "block"), "http://planet/": (None, "allow"),
            "http://example.com/de/#a": ("example.com/de/", "block"), "http://www.casino-win.example.com/": (None, "block"),
            "no url": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, path int")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge(pages).collect()} == urls


def test_licence_phrases_and_notices(spark, odd):
    texts = ["x All rights, reserved. CC-BY all rights reserved", "Released under the MIT License.", "mit license", None]
    rows = licences.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")).collect()
    first, second, third, none = sorted(rows, key=lambda r: r.doc_id)
    assert (first.n_words, first.n_base, first.first_word, first.last_word, first.base_labels) == (9, 3, 1, 6, "cc-by,reserved")
    assert (second.labels, second.base_labels, second.n_base, second.first_word) == ("mit", "", 0, None)
    assert (none.n_words, none.labels, none.score) == (0, "", 0.0)
    assert licences.scan(odd).count() == len(ODD)
