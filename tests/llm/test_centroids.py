"""Clusters against plain integer arithmetic, on made-up vectors."""

import hashlib
import math
import random

import pytest

from humeur.llm.centroids import cluster_vectors, to_integers

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    rows.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in rows[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in rows]
        for k in range(len(centroids)):
            members = [v for (_, v), near in zip(rows, found) if near == k]
            if members:
                centroids[k] = [sum(c) // len(members) for c in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("size, clusters", [(300, 5), (3, 8), (1, 1)])
def test_clusters_equal_plain_arithmetic(spark, size, clusters):
    rng = random.Random(size)
    # Few different values, so distances tie and vectors repeat.
    rows = [(i, [rng.choice([-0.5, -0.001, 0.0, 0.25, 3.0]) for _ in range(6)]) for i in range(size)]
    odd = [(900, None), (901, [0.0] * 5), (902, [0.0] * 7), (903, [0.0] * 5 + [None]), (904, [float("nan")] + [0.0] * 5),
           (905, [float("-inf")] + [0.0] * 5), (906, [])]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], SCHEMA).repartition(4)
    found, centroids = cluster_vectors(vectors, clusters, rounds=4, width=6)
    want, moved = plain_clusters(rows, clusters, 4)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert centroids.tolist() == moved


def test_empty_table(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(centroids) == 0


def test_distances_beyond_64_bits_are_refused():
    import numpy as np

    with pytest.raises(ValueError):
        to_integers(np.full((1, 64), 1e6))
