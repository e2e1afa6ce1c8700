"""Order-dependent numbering and sums computed without a single-task window.

A window with no partition, or one partitioned by a handful of classes,
sends all rows of a class to one task.  Instead the rows are
range-partitioned and sorted by Spark, each sorted partition computes its
local numbers or sums, and per-partition offsets (one row per partition
and class, so bounded by the partition count) turn them into global ones.
The sorted rows are checkpointed so that a lost executor cannot reorder
them between the two passes.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from humeur.session import shared_root

_LOCAL_BITS = 33


# A (key, position) pair packed into one exact decimal, key * 10^10 + position,
# keeps its (key, position) order.  A minimum over it runs as a hash aggregate,
# where a minimum over a struct needs a sort of every row in each task.  A
# null key packs below every real key, as a null struct field sorts first.
_POS_SCALE = Decimal(10 ** 10)
_NULL_KEY = Decimal(-(10 ** 30))
_BIG = "decimal(38,0)"


def first_seen(key: str, pos: str) -> Column:
    """Aggregate: the smallest (key, pos) pair of a group, packed."""
    packed = F.when(F.col(key).isNull(), F.lit(_NULL_KEY).cast(_BIG) + F.col(pos).cast(_BIG)) \
        .otherwise(F.col(key).cast(_BIG) * F.lit(_POS_SCALE).cast(_BIG) + F.col(pos).cast(_BIG))
    return F.min(packed)


def unpack_first(packed: Column, key: str, pos: str) -> Column:
    """The struct (key, pos) of a pair packed by ``first_seen``."""
    at = F.pmod(packed, F.lit(_POS_SCALE).cast(_BIG))
    k = F.when(packed < F.lit(_NULL_KEY / 10).cast(_BIG), F.lit(None)) \
        .otherwise(((packed - at) / F.lit(_POS_SCALE)).cast("bigint"))
    return F.struct(k.alias(key), at.cast("int").alias(pos))


def _sorted(df: DataFrame, order: list[Column], mid: str) -> DataFrame:
    shared_root(df.sparkSession)
    rows = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id())
    return rows.checkpoint(eager=True)


def consecutive_ids(df: DataFrame, order: list[Column], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (no ties), so that the numbering is
    deterministic.
    """
    mid = "__row_mid"
    sorted_rows = _sorted(df, order, mid)
    part = F.shiftright(F.col(mid), _LOCAL_BITS)
    counts = (sorted_rows.groupBy(part.alias("p")).count().orderBy("p").collect())
    offsets = [0] + list(accumulate(r["count"] for r in counts))[:-1]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(
        [(int(r["p"]), int(o)) for r, o in zip(counts, offsets)], "p bigint, offset bigint")
    local = F.col(mid).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (sorted_rows.join(F.broadcast(offset_df), part == offset_df["p"], "left")
            .withColumn(id_col, (F.col("offset") + local + F.lit(start)).cast("bigint"))
            .drop(mid, "p", "offset"))


def running_sum(df: DataFrame, group: str, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of integer ``value`` over the rows of the same ``group`` up to this one.

    ``order`` must totally order the rows within a group.  Each sorted
    partition sums its rows per group; the sums of earlier partitions
    become the offset, and a window over one sorted partition and group
    adds the local cumulative sum.
    """
    mid = "__run_mid"
    sorted_rows = _sorted(df, [F.col(group), *order], mid)
    sorted_rows = sorted_rows.withColumn("__p", F.shiftright(F.col(mid), _LOCAL_BITS))
    sums = (sorted_rows.groupBy("__p", F.col(group).alias("__g")).agg(F.sum(value).alias("__s"))
            .orderBy("__g", "__p").collect())
    offsets, seen = [], {}
    for r in sums:
        before = seen.get(r["__g"], 0)
        offsets.append((int(r["__p"]), r["__g"], int(before)))
        seen[r["__g"]] = before + r["__s"]
    group_type = dict(df.dtypes)[group]
    offset_df = df.sparkSession.createDataFrame(offsets, f"__op bigint, __g {group_type}, __off bigint")
    joined = sorted_rows.join(F.broadcast(offset_df),
                              (F.col("__p") == F.col("__op")) & F.col(group).eqNullSafe(F.col("__g")))
    local = Window.partitionBy("__p", group).orderBy(mid).rowsBetween(Window.unboundedPreceding, 0)
    return (joined.withColumn(out, F.col("__off") + F.sum(value).over(local))
            .drop(mid, "__p", "__op", "__g", "__off"))
