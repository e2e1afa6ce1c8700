"""Toxicity scores from character n-grams, for words the training rows never held.

A text is the bag of the n-grams of its words.  Each n-gram hashes to a bucket
with an embedding; the text's vector is their mean, and a softmax over it gives
the probability of the toxic class.  Embeddings and softmax weights are trained
together.  A misspelt or inflected word shares most n-grams with the word it
comes from, so it scores like it.

The classifier is fitted on at most ``SAMPLE`` labelled rows of each class, in
one task.  Scoring reads every text whole.  For two classes the trained layers
fold into one number per bucket, so a score is a sum of look-ups.

Defined cases: null text counts as empty, and a text without words gets
the score of the bias alone; rows without a label are scored but
never learnt from.  Without any labelled rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.hash_counts import sum_by_key
from humeur.llm.words import mix
from humeur.session import table

#: Labelled rows of each class that the classifier is fitted on, at most.
SAMPLE = 3000
BUCKETS = 1 << 18
GRAMS = (4, 5)
WIDTH = 4
STEPS = 60
LEAST_TEXTS = 5
_WINDOW = 1 << 20
_BLOCK = 200  # texts whose n-grams a training step works on at once

#: Buckets and shares of the n-grams of some texts, how many belong to each text, and the texts' labels.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_LETTER = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_FOLD = np.where(_LETTER, _LOWER, 32).astype(np.uint8)


def grams(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the words of one text, edges of words included, in bounded blocks."""
    widest = max(GRAMS)
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    for at in range(0, len(data), _WINDOW):
        block = _FOLD[data[at:at + _WINDOW + widest - 1]]
        gaps = np.concatenate([[0], np.cumsum(block == 32)])
        code = np.zeros(len(block), np.uint64)
        for n in range(1, widest + 1):
            code = code[:len(block) - n + 1] * np.uint64(257) + block[n - 1:]
            if n in GRAMS and len(code):
                starts = min(len(code), _WINDOW)
                inner = gaps[n - 1:n - 1 + starts] - gaps[1:1 + starts]
                yield (mix(code[:starts][inner == 0] + np.uint64(n << 56)) % np.uint64(BUCKETS)).astype(np.int32)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def learn(blocks: list[Block], scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train embeddings, one softmax vector per class and the biases on (ids, shares, sizes, toxic) of some texts each.

    Every step uses all texts, a block at a time.  The logits of two classes
    differ by the text's vector times the difference of their softmax vectors,
    and both classes err by the same amount, so a step needs one gather and one
    sum over the n-grams: the gradient of the embeddings is the outer product of
    each bucket's summed error and that difference.
    """
    numbers = np.random.default_rng(17)
    softmax = numbers.normal(0, 1 / np.sqrt(2 * WIDTH), (WIDTH, 2))
    layers = [numbers.normal(0, 0.01, (BUCKETS, WIDTH)), softmax, np.zeros(2)]
    pace = [np.zeros_like(x) for x in layers]
    counts = np.array([sum((t == c).sum() for *_, t in blocks) for c in (0, 1)])
    for _ in range(STEPS):
        apart, bias = layers[1][:, 1] - layers[1][:, 0], layers[2][1] - layers[2][0]
        value = layers[0] @ apart * scale
        blame, total = np.zeros(BUCKETS), 0.0
        for ids, shares, sizes, toxic in blocks:
            sums = np.concatenate([[0.0], np.cumsum(value[ids] * shares)])
            ends = np.cumsum(sizes)
            logit = sums[ends] - sums[ends - sizes] + bias
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) * 0.5 / np.maximum(counts, 1)[toxic]
            blame += np.bincount(ids, np.repeat(error, sizes) * shares, BUCKETS)
            total += error.sum()
        blame *= scale
        slope = blame @ layers[0]
        for move, step in zip(pace, (np.outer(blame, apart), np.stack([-slope, slope], axis=1), np.array([-total, total]))):
            move *= 0.9
            move += step
        for layer, move in zip(layers, pace):
            layer -= 0.5 * move
    return layers[0], layers[1], layers[2]


def fit(blocks: list[Block]) -> np.ndarray:
    """One weight per bucket and the bias, folded from the trained layers.

    Shares are scaled by the root of the bucket's mean share, or the n-grams of
    common words would drown the rest; buckets of fewer than ``LEAST_TEXTS``
    texts would only be learnt by heart and keep the weight 0.
    """
    texts = max(1, sum(len(sizes) for _, _, sizes, _ in blocks))
    often, mean = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS)
    for ids, shares, *_ in blocks:
        often += np.bincount(ids, minlength=BUCKETS)
        mean += np.bincount(ids, shares, BUCKETS) / texts
    scale = np.where(often >= LEAST_TEXTS, 1 / np.sqrt(np.maximum(mean, 1e-12)), 0)
    power = sum(float(np.square(shares * scale[ids]).sum()) for ids, shares, *_ in blocks) / texts
    scale *= 3 / np.sqrt(max(1e-12, power))
    embeddings, softmax, bias = learn(blocks, scale)
    return np.append(embeddings @ (softmax[:, 1] - softmax[:, 0]) * scale, bias[1] - bias[0])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), _texts(batch["text"])):
            ids, counts = np.empty(0, np.int32), np.empty(0, np.int64)
            for found in grams(text):
                ids, counts = sum_by_key(np.concatenate([ids, found]), np.concatenate([counts, np.ones(len(found), np.int64)]))
            shares = counts / max(1, counts.sum())
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array([toxic], pa.int32()), "ids": pa.array([ids], pa.list_(pa.int32())),
                "shares": pa.array([shares.astype(np.float32)], pa.list_(pa.float32()))})


def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = [(b["ids"].flatten().to_numpy(), b["shares"].flatten().to_numpy(), b["ids"].value_lengths().to_numpy(),
               b["toxic"].to_numpy())
              for whole in batches for b in (whole.slice(at, _BLOCK) for at in range(0, len(whole), _BLOCK))]
    if blocks:
        weights = fit(blocks).astype("<f4").tobytes()
        blocks.clear()
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights], pa.binary())})


def train(docs: DataFrame, labels: DataFrame) -> bytes | None:
    """Fit the classifier on ``labels`` (doc_id, toxic); None without labelled rows."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    bags = (docs.select("doc_id", "text").join(some[0].unionByName(some[1]), "doc_id").select("toxic", "text")
            .mapInArrow(_bags, "toxic int, ids array<int>, shares array<float>"))
    found = bags.repartition(1).mapInArrow(_fit_all, "weights binary").collect()
    return bytes(found[0][0]) if found else None


def score(text: Column, weights: bytes | None) -> Column:
    """Probability between 0 and 1 that ``text`` is toxic."""
    if weights is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def toxic(texts: pa.Array) -> pa.Array:
        table_ = np.frombuffer(weights, "<f4").astype(np.float64)
        out = np.empty(len(texts))
        for i, text in enumerate(_texts(texts)):
            total = n = 0
            for found in grams(text):
                total += table_[found].sum()
                n += len(found)
            out[i] = total / max(1, n) + table_[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))))

    return toxic(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``toxicity``; learns from the labels outside the held-out fifth."""
    weights = train(docs, labels.where(~_held_out()))
    return docs.withColumn("toxicity", score(F.col("text"), weights))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on the rows that the classifier never learnt from."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    return (score_documents(docs.select("doc_id", "text"), labels)
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose toxicity stays below one half."""
    weights = train(docs, labels.where(~_held_out()))
    return docs.where(score(F.col("text"), weights) < 0.5)
