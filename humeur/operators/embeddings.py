"""Word vectors for the capped vocabulary, learned with MLlib's Word2Vec.

Tokens outside the capped vocabulary are dropped before fitting, so the
model's vocabulary, which Word2Vec keeps on the driver and broadcasts, is
bounded by the word cap however large the corpus grows.
"""

from __future__ import annotations

import json

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.functions.text import model_tokens
from humeur.session import small_list

WIDTH = 32


def word_vectors(texts: DataFrame, vocab: DataFrame, width: int = WIDTH, seed: int = 42,
                 window: int = 5, iterations: int = 1, max_words: int = 100_000) -> DataFrame:
    """(word, word_id, vector) for every vocabulary word seen in ``texts``.

    ``vocab`` holds the capped vocabulary (word, word_id); it is bounded by
    the word cap and broadcast to filter the tokens. A vocabulary of more
    than ``max_words`` words is refused rather than shipped to every task.
    """
    known = F.broadcast(vocab.select("word", "word_id"))
    words = {w: 1 for w in small_list(vocab, "word", max_words)}
    # One folded map literal; a list of thousands of literals is slow to plan.
    lookup = F.from_json(F.lit(json.dumps(words)), "map<string,int>")
    tokens = texts.select(F.filter(model_tokens(F.col("text")),
                                   lambda t: F.element_at(lookup, t).isNotNull()).alias("tokens"))
    tokens = tokens.where(F.size("tokens") > 0)
    w2v = Word2Vec(numPartitions=tokens.rdd.getNumPartitions(), vectorSize=width, minCount=1, windowSize=window, maxIter=iterations, seed=seed,
                   inputCol="tokens", outputCol="vector")
    model = w2v.fit(tokens)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return vectors.join(known, "word").select("word", F.col("word_id").cast("int"), "vector")
