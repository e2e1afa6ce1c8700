"""Jobs over whole tables against plain Python versions, and the corpus pipeline on odd and empty documents."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from humeur.llm import exact_dedup, language_model, licences, packing, pieces, simhash, toxicity, url_filter


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_copies(spark, odd_dir, documents):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t)) for i, t in documents]
    size, keep = Counter(t for _, t in plain), {}
    for i, t in plain:
        keep[t] = min(i, keep.get(t, i))
    want = [(i, keep[t], size[t], i == keep[t], sha(t)) for i, t in plain]
    assert sorted(want) == sorted(map(tuple, exact_dedup.label_copies(spark, odd_dir).collect()))


def test_edited_texts(spark, odd_dir, documents):
    got = {r.doc_id: r for r in simhash.document_fingerprints(spark, odd_dir).collect()}
    texts = dict(documents)
    ordered = sorted(texts, reverse=True)
    for at, i in enumerate(ordered):
        text, other = texts[i], ordered[(at + 1) % len(ordered)]
        half = len(text) // 2
        prints = [int(p, 16) for p in (got[i].fingerprint, got[i].edited_fingerprint, got[other].fingerprint)]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(text[:len(text) - half] + texts[other][:half]))
        assert got[i].near_edited == pytest.approx(1 - (prints[0] ^ prints[1]).bit_count() / 128)
        assert got[i].near_next == pytest.approx(1 - (prints[0] ^ prints[2]).bit_count() / 128)


def test_base_scores(spark, odd_dir, documents):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None] for i, t in documents}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    n, kinds = sum(counts.values()), len(counts)
    better = 0
    for r in language_model.language_model_scores(spark, odd_dir).collect():
        ws = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in ws))
        better += r.score > r.base_score
    assert better > len(documents) / 2


def test_packed_ids(spark, odd_dir, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = []
    for i, text in documents:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows = packing.packed_corpus(spark, odd_dir).collect()
    assert sorted(want) == sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048


def test_licence_phrases(spark, odd_dir, documents):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    got = {r.doc_id: r for r in licences.licence_scan(spark, odd_dir).collect()}
    for i, text in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(lower))
        found = [(k, label) for p, label in phrases.items() for k in range(len(words)) if tuple(words[k:k + len(p)]) == p]
        starts, labels = [k for k, _ in found], {label for _, label in found}
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_url_verdicts(spark, odd_dir):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    for r in url_filter.url_verdicts(spark, odd_dir).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[r.page_id] or "").partition("://")[2]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [rule for rule in rules for h, _, p in [rule.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, best)
        assert r.verdict == rules[best] if best else r.verdict in ("allow", "block")


def test_pieces_of_odd_texts(spark, odd_dir, documents):
    rows = pieces.document_pieces(spark, odd_dir).collect()
    assert len(rows) == len(documents) and all(r.decodes for r in rows)
    assert all(a.score >= b.score for r in rows for a, b in zip(r.segmentations, r.segmentations[1:]))


@pytest.mark.parametrize("keep", ["true", "false"])
def test_pipeline_on_odd_and_empty_documents(spark, odd_dir, tmp_path, keep):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").where(keep).withColumn("toxicity", F.lit("clash"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{odd_dir}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    rest = stages["toxicity"](spark, documents, str(tmp_path))
    assert rest.columns == documents.columns and rest.where("toxicity != 'clash'").count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.text for r in documents.collect()}
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept <= texts.keys() and bool(kept) == (keep == "true")
    assert len({re.sub(r"[\x20\x09-\x0D]+", " ", texts[i] or "") for i in kept}) == len(kept)


def test_toxicity_without_documents(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    assert toxicity.drop_toxic(documents, spark.read.parquet(f"{odd_dir}/labels.parquet")).count() == 0
