"""Counts per 64-bit hash over a whole corpus, kept as sorted arrays on disk.

Each task sorts and sums the hashes it meets and sends one block per range of
the hash space.  Because hashes are uniform, ranges are even whatever the data
looks like: a very common value is one entry of a block.  Blocks hold the
differences between sorted hashes with equal bytes side by side, which the
shuffle's own compression shrinks to about three bytes an entry.  Each range
is then merged into one sorted array, which later tasks memory-map.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.llm.shared import array_folder, open_array, save_array, shuffle_partitions
from humeur.llm.words import small_batches

#: Numbers held by a task before it sends its blocks.
_FLUSH = 1_000_000


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def _pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(ranges)) >> np.uint64(24)


def count_hashes(texts: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], job: str, *,
                 bits: int = 64, columns: int = 1, least: int = 1) -> tuple[str, list[int]]:
    """Sum over all rows the columns that ``hashes`` gives per key.

    ``hashes(batch)`` returns the keys and, for more than the plain count,
    float64 columns to be summed.  Keys keep their upper ``bits`` bits.
    Entries whose first sum is below ``least`` are left out of the arrays.
    Returns the folder and totals: entries, sum of the first column, and how
    many entries have the first sum 1, 2, 3 and 4 (before ``least``).
    """
    spark, by_text = texts.sparkSession, "text" in texts.columns
    ranges = shuffle_partitions(spark)
    folder = array_folder(spark, job)
    drop = np.uint64(64 - bits)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = small_batches(batches) if by_text else batches
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            keys, *sums = sum_by_key(*(np.concatenate(x) for x in zip(*held)))
            cuts = np.searchsorted(_range_of(keys << drop, ranges), np.arange(ranges + 1))
            rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            return pa.RecordBatch.from_pydict({
                "range": pa.array([i for i, _, _ in rows], pa.int32()),
                "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                "sums": pa.array([b"".join(_pack(s[a:b]) for s in sums) for _, a, b in rows], pa.binary()),
            })

        for batch in batches:
            keys, *sums = hashes(batch)
            if not len(keys):
                continue
            sums = sums or [np.ones(len(keys), np.uint32)]
            held.append(sum_by_key(keys >> drop, *sums))
            size += len(held[-1][0]) * (1 + columns)
            if size >= _FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    kind = np.uint32 if columns == 1 else np.float64

    def merge(key, blocks):
        all_keys, all_sums = [], []
        for k, s in zip(blocks["keys"], blocks["sums"]):
            all_keys.append(np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64))
            flat, n = s.as_py(), len(all_keys[-1])
            step = n * np.dtype(kind).itemsize
            all_sums.append([_unpack(flat[i * step:(i + 1) * step], kind) for i in range(columns)])
        keys, *sums = sum_by_key(np.concatenate(all_keys), *(np.concatenate(x) for x in zip(*all_sums)))
        first = np.rint(sums[0]).astype(np.int64)
        keep = first >= least
        number = key[0].as_py()
        save_array(folder, f"keys-{number}", keys[keep])
        for i, s in enumerate(sums):
            small = np.float32 if columns > 1 else np.min_scalar_type(int(s.max()))
            save_array(folder, f"sums{i}-{number}", s[keep].astype(small))
        totals = [len(keys), int(first.sum()), *(int((first == k).sum()) for k in (1, 2, 3, 4))]
        return pa.table({"range": pa.array([number], pa.int32()),
                         "totals": pa.array([totals], pa.list_(pa.int64()))})

    sent = texts.mapInArrow(blocks, "range int, keys binary, sums binary")
    done = sent.groupBy("range").applyInArrow(merge, "range int, totals array<bigint>")
    sums = done.select(*(F.sum(F.col("totals")[i]) for i in range(6)), F.collect_list("range")).first()
    save_array(folder, "shape", np.array([ranges, bits, columns]))
    save_array(folder, "filled", np.array(sorted(sums[6]), np.int64))
    return folder, [x or 0 for x in sums[:6]]


class HashCounts:
    """Look-ups in the arrays that ``count_hashes`` wrote."""

    def __init__(self, folder: str) -> None:
        self.ranges, self.bits, self.columns = map(int, open_array(folder, "shape"))
        self.parts = {int(i): (open_array(folder, f"keys-{i}"),
                               [open_array(folder, f"sums{c}-{i}") for c in range(self.columns)])
                      for i in open_array(folder, "filled")}

    def get(self, keys: np.ndarray, columns: tuple[int, ...] = (0,)) -> list[np.ndarray]:
        """The sums of each key, 0 where it is unknown."""
        drop = np.uint64(64 - self.bits)
        order = np.argsort(keys)
        wanted = keys[order] >> drop
        out = [np.zeros(len(keys), np.float64) for _ in columns]
        cuts = np.searchsorted(_range_of(wanted << drop, self.ranges), np.arange(self.ranges + 1))
        for i, (known, sums) in self.parts.items():
            a, b = cuts[i], cuts[i + 1]
            if a == b or not len(known):
                continue
            at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
            hit = known[at] == wanted[a:b]
            for o, c in zip(out, columns):
                o[order[a:b][hit]] = sums[c][at[hit]]
        return out


@lru_cache(maxsize=4)
def open_counts(folder: str) -> HashCounts:
    """The look-up table of ``folder``, opened once per worker process."""
    return HashCounts(folder)
