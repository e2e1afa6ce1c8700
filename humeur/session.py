"""Session helpers shared by the jobs: table access and working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers.

    Clusters receive the package with ``--py-files`` or an installed
    wheel.  A local session started from a source checkout may not have it
    on the workers' path, so it is zipped once into the session's working
    folder and added to the context.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    _SHIPPED.add(key)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if any(os.path.abspath(p) == parent for p in paths if p):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="humeur-pkg-"), "humeur.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)


def computed_once(column: Column) -> Column:
    """The same values, never computed again by a later filter or projection.

    The optimizer copies the expressions behind a column into the filters and
    projections that use it, so a costly parse would run once per use.  It
    does not copy what might change between evaluations, and takes the
    always-true condition on the partition id for that.
    """
    return F.when(F.spark_partition_id() >= 0, column)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting names a shared file system and is required.
    Only a local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="humeur-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_list(df: DataFrame, column: str, limit: int) -> list:
    """Collect one column of a table known to be small, checking its size."""
    rows = df.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column}: more than {limit} values; refusing to broadcast")
    return [r[0] for r in rows]
