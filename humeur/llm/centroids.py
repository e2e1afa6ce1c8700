"""Centroid clustering of integer vectors with exact arithmetic and look-up tables.

Components are turned into integers once and stored in blocks.  A block keeps,
for every dimension, the values that occur in it and each vector's position
among them.  In a round, a task tabulates the squared difference between each
occurring value and each centroid; the distance of a vector is then the sum of
one table entry per dimension.  Sums are exact, so the result depends neither
on the order of the rows nor on how they are partitioned.

Only vectors with exactly ``WIDTH`` components, none of them null, NaN or
infinite, take part; others are left out.  Repeated rows each count.  A table
with fewer vectors than centroids gives fewer clusters, and an empty table an
empty result.  Components whose distances would not fit 64 bits are refused
with an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.shared import write_table
from humeur.session import table

WIDTH = 64
SCALE = 1024
#: Vectors of one block; positions among its values then fit 16 bits.
_BLOCK = 16_384


def usable(vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    """The vectors that take part, as (vec_id, embedding)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == width) & finite).select("vec_id", "embedding")


def to_integers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of every component."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    limit = isqrt((2**63 - 1) // max(vectors.shape[1], 1)) // 2
    if len(scaled) and np.abs(scaled).max() > limit:
        raise ValueError(f"components beyond {limit / scale:.0f} have distances above 64 bits")
    return scaled.astype(np.int64)


def block_table(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE) -> DataFrame:
    """Vectors in blocks: ids, the values of each dimension and the positions among them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _BLOCK):
                batch = whole.slice(at, _BLOCK)
                flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                found = [np.unique(column, return_inverse=True) for column in to_integers(flat, scale).T]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([batch["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "values": pa.array([[v for v, _ in found]], pa.list_(pa.list_(pa.int64()))),
                    "places": pa.array([np.stack([p for _, p in found]).astype("<u2").tobytes()], pa.binary())})

    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return write_table(ids.mapInArrow(pack, "ids array<bigint>, values array<array<bigint>>, places binary"),
                       "vector-blocks")


def nearest(values: list[np.ndarray], places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one on ties) and the squared distance to it."""
    distances = np.zeros((places.shape[1], len(centroids)), np.int64)
    for d, (occurring, place) in enumerate(zip(values, places)):
        squares = (occurring[:, None] - centroids[:, d]) ** 2
        distances += squares[place]
    cluster = distances.argmin(axis=1)
    return cluster, np.take_along_axis(distances, cluster[:, None], axis=1)[:, 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    for batch in batches:
        for ids, values, places in zip(batch["ids"], batch["values"], batch["places"]):
            values = [v.values.to_numpy() for v in values]
            yield ids.values, values, np.frombuffer(places.as_py(), "<u2").reshape(len(values), -1)


def move(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: every centroid that has vectors becomes the floor of their exact mean.

    Each task adds up its vectors first, so a round shuffles a few numbers per
    task and centroid, however many vectors share one.
    """
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for _, values, places in _blocks(batches):
            cluster, _ = nearest(values, places, centroids)
            sums[:, width] += np.bincount(cluster, minlength=len(centroids))
            vectors = np.stack([v[p] for v, p in zip(values, places)], axis=1)
            for k in np.unique(cluster):
                sums[k, :width] += vectors[cluster == k].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(sums)), pa.int32()),
                                          "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = blocks.mapInArrow(add_up, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums"))
    total = {(r["cluster"], r["pos"]): int(r["total"]) for r in
             parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()}
    moved = centroids.copy()
    for k in range(len(centroids)):
        if count := total.get((k, width), 0):
            moved[k] = [total[k, d] // count for d in range(width)]
    return moved


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int = SCALE) -> np.ndarray:
    """The vectors whose seeded id has the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").limit(clusters).collect()
    return to_integers(np.array([r["embedding"] for r in rows]), scale) if rows else np.zeros((0, 0), np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, *, width: int = WIDTH,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Assign each usable vector to one of ``clusters`` centroids after ``rounds`` rounds.

    Returns the rows (vec_id, cluster, distance), with squared distances, and
    the final centroids.
    """
    vectors = usable(vectors, width)
    centroids = first_centroids(vectors, clusters, seed, scale)
    blocks = block_table(vectors, width, scale)
    if len(centroids):
        for _ in range(rounds):
            centroids = move(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, places in _blocks(batches):
            cluster, distance = nearest(values, places, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its distance and the clusters' inertia."""
    found, centroids = cluster_vectors(table(spark, sf_dir, "embeddings"))
    found = write_table(found, "vector-clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in
               found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), [int(x) for x in centroids[k]]) for k in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.join(F.broadcast(about.withColumn("centroid_sha256", digest).drop("centroid")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
