"""The two sinks of scoring: the scored table and the document store.

Both are Parquet folders on the shared file system with one layout, used by
the streams and by the upkeep jobs.  A store is versioned: each replacement
writes a new ``version=N`` folder, and readers take the newest version whose
job committed (its ``_SUCCESS`` marker), so a replacement becomes visible in
one step and a failed one is never seen.  Appends add files to the current
version.  A removal rewrites only the files that hold a removed row; its version
lists the other files, which stay where they are, under ``_kept``.
A plain Parquet table with no version folders is read as it is.
A store has one writer at a time: run upkeep while its stream is stopped.

Documents carry a 24-hex ``_id`` derived from their key, so writing the
same document twice is detected by the key rather than by luck.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]
_VERSION = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(version, committed) for every version folder under ``path``."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.search(status.getPath().getName())
        if status.isDirectory() and m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def current_path(spark: SparkSession, path: str) -> str:
    """Folder holding the table's current contents."""
    committed = [v for v, ok in _versions(spark, path) if ok]
    return f"{path.rstrip('/')}/version={committed[-1]}" if committed else path


def current_paths(spark: SparkSession, path: str) -> list[str]:
    """The folder of the current version and the files of earlier versions that still belong to it."""
    where = current_path(spark, path)
    kept = f"{where}/_kept"
    return [where, *(r[0] for r in spark.read.text(kept).collect())] if exists(spark, kept) else [where]


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the store has contents to read: a committed version or a plain table."""
    versions = _versions(spark, path)
    return any(ok for _, ok in versions) if versions else exists(spark, path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The store's current contents, with file listings refreshed first.

    Refreshing makes rows appended since the previous read visible to a
    long-lived session such as a dashboard's.  With a declared ``schema``,
    a store that nothing was written to yet reads as an empty table.
    """
    if schema and not is_written(spark, path):
        return spark.createDataFrame([], schema)
    paths = current_paths(spark, path)
    spark.catalog.refreshByPath(paths[0])
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def append(df: DataFrame, path: str) -> None:
    """Add rows to the store's current version.

    The first write creates version 0; after a first write that failed, the
    next one starts a fresh version, so its leftovers are never read.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    if is_written(spark, path):
        target = current_path(spark, path)
    else:
        target = f"{path.rstrip('/')}/version={versions[-1][0] + 1 if versions else 0}"
    df.write.mode("append").parquet(target)


def append_records(df: DataFrame, path: str) -> None:
    """Append the rows whose (topic, partition, offset) the store does not hold yet.

    Writing a record again, from a repeated batch or a whole replay with other
    batch sizes, changes nothing.  Only stored keys within the offsets of
    ``df`` can match; that range filter reaches the Parquet statistics, so
    files of other offsets are skipped.  ``df`` is read twice: pass it cached.
    """
    if is_written(df.sparkSession, path):
        df = new_records(df, read_table(df.sparkSession, path))
    if df is not None:
        append(df, path)


def new_records(df: DataFrame, held: DataFrame) -> DataFrame | None:
    """The rows of ``df`` whose record ``held`` lacks; nothing when ``df`` is empty."""
    low, high = df.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return None
    held = held.where(F.col("offset").between(low, high)).select(*RECORD_KEY)
    return df.join(held, RECORD_KEY, "left_anti").select(*df.columns)


def _next_version(spark: SparkSession, path: str) -> str:
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/version={versions[-1][0] + 1 if versions else 1}"


def replace(df: DataFrame, path: str) -> str:
    """Make ``df`` the table's contents in one commit and return the new version folder.

    ``df`` may read the table itself: it is written to a fresh version
    folder, and the committed marker of that write is the switch.
    """
    target = _next_version(df.sparkSession, path)
    df.write.mode("errorifexists").parquet(target)
    return target


def _plain(uri: str) -> str:
    """A file's address without the escapes that Spark adds when it reports one."""
    parts = urlparse(uri)
    place = f"{parts.scheme}://{parts.netloc}" if parts.netloc else f"{parts.scheme}:" if parts.scheme else ""
    return place + unquote(parts.path)


def remove(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame]) -> int:
    """Remove rows from the store and return how many files held one.

    ``mark`` adds the boolean column ``_gone`` to the rows it is given.  Only
    files with such rows are written again; the new version takes over all
    others by name.  When no row is to go, the store stays as it is.
    """
    rows = read_table(spark, path)
    files = {_plain(f) for f in rows.inputFiles()}
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"))
    touched = {_plain(r[0]) for r in mark(placed).where("_gone").select("_file").distinct().collect()}
    if not touched:
        return 0
    target = _next_version(spark, path)
    kept = spark.createDataFrame([(f,) for f in sorted(files - touched)], "value string")
    kept.coalesce(1).write.text(f"{target}/_kept")
    left = mark(spark.read.schema(rows.schema).parquet(*sorted(touched))).where("NOT _gone")
    left.select(*rows.columns).write.mode("append").parquet(target)
    return len(touched)


def document_id(*key: Column) -> Column:
    """A 24-hex document id derived from the key; nulls and empty strings differ."""
    parts = [F.coalesce(F.concat(F.lit("s"), k.cast("string")), F.lit("n")) for k in key]
    return F.substring(F.sha2(F.to_json(F.array(*parts)), 256), 1, 24)
