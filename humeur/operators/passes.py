"""One training pass over distributed rows: tasks add up a matrix each, Spark adds up the tasks'.

What leaves a task is bounded by the size of the matrix, not by its rows, and
only the total reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, shape: tuple[int, int], add: Callable[[pa.RecordBatch, np.ndarray], None],
           most_rows: int = 2_000) -> np.ndarray:
    """The sum of what ``add(batch, matrix)`` adds for all batches of at most ``most_rows`` rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(shape)
        for whole in batches:
            for at in range(0, len(whole), most_rows):
                add(whole.slice(at, most_rows), out)
        used = np.flatnonzero(out.any(axis=1))
        yield pa.RecordBatch.from_pydict({"line": pa.array(used, pa.int32()),
                                          "sums": pa.array(list(out[used]), pa.list_(pa.float64()))})

    parts = rows.mapInArrow(add_up, "line int, sums array<double>").select("line", F.posexplode("sums"))
    found = parts.groupBy("line", "pos").agg(F.sum("col").alias("total")).toArrow()
    out = np.zeros(shape)
    out[found["line"].to_numpy(), found["pos"].to_numpy()] = found["total"].to_numpy()
    return out


def add_rows(matrix: np.ndarray, keys: np.ndarray, values: np.ndarray) -> None:
    """matrix[keys[i]] += values[i], repeated keys included."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        matrix[keys[starts]] += np.add.reduceat(values[order], starts)


def words_of(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of id lists, and the row that each belongs to."""
    sizes = ids.value_lengths().to_numpy(zero_copy_only=False)
    return ids.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(ids)), sizes)


class Adam:
    """The usual moment estimates of the gradient, kept between passes."""

    def __init__(self, shape: tuple[int, int]) -> None:
        self.mean, self.spread, self.steps = np.zeros(shape), np.zeros(shape), 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """The direction to move against, for a learning rate of one."""
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.spread = 0.999 * self.spread + 0.001 * gradient**2
        return (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.spread / (1 - 0.999**self.steps)) + 1e-8)
