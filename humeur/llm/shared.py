"""Arrays that Spark tasks write once to the shared folder and later tasks memory-map.

The folder is the one named by ``spark.checkpoint.dir``.  It must be mounted on
the driver and on every executor, because memory-mapping needs real files.
Files are written under a temporary name and renamed, so a repeated task
replaces a file by the same content.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from humeur.session import run_folder


class Forgetful(Protocol):
    def forget(self) -> None: ...


def array_folder(spark: SparkSession, job: str) -> str:
    """A new folder for arrays, as a plain path that every task can open."""
    uri = urlparse(run_folder(spark, job))
    if uri.scheme not in ("", "file"):
        raise ValueError("memory-mapped tables need spark.checkpoint.dir on a mounted file system, "
                         f"not {uri.scheme}://")
    return uri.path


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, f"{folder}/{name}.npy")


def open_array(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


@contextmanager
def for_task(helper: Forgetful) -> Iterator[Forgetful]:
    """Use ``helper`` for one task and free what it remembers, as Spark keeps its Python workers waiting for more."""
    try:
        yield helper
    finally:
        helper.forget()
        pa.default_memory_pool().release_unused()


def write_table(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then start from the files, whatever happens to the executors.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
