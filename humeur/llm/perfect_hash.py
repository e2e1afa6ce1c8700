"""A minimal perfect hash over the digests of texts seen before.

Every digest gets a slot of its own, numbered without gaps.  A slot holds the
whole digest and says which document keeps the text, so a look-up compares all
32 bytes and never mistakes an unseen digest for a member.  The index is built
by Spark tasks, one file per range of digests, and memory-mapped for look-ups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humeur.llm.shared import array_folder, open_array, save_array, shuffle_partitions
from humeur.llm.words import mix

SLOT = np.dtype([("digest", "<u8", 4), ("keep_id", "<i8"), ("group_size", "<i8"), ("repeats", "<i8")])
_WORD = 64
_SPREAD = 2  # bits per digest on each level


def as_words(digests: pa.Array) -> np.ndarray:
    """32-byte digests as rows of four 64-bit numbers."""
    data = b"".join(digests.to_pylist())
    return np.frombuffer(data, dtype="<u8").reshape(-1, 4)


def _bit(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = np.full(len(digests), level * 0x9E3779B97F4A7C15 % 2**64, np.uint64)
    for word in digests.T:
        mixed = mix(mixed + word)
    return mixed % np.uint64(size)


def build_levels(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Level sizes, bits and slot numbers of a perfect hash over distinct digests.

    On each level a digest that meets no other sets its bit; the others try
    again on the next.  The slot number is the count of set bits before it.
    """
    rest, sizes, bits = np.arange(len(digests)), [], []
    slots = np.empty(len(digests), np.int64)
    taken = 0
    while len(rest):
        size = -(-len(rest) * _SPREAD // _WORD) * _WORD
        at = _bit(digests[rest], len(sizes), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        placed = alone[at]
        slots[rest[placed]] = taken + (np.cumsum(alone) - 1)[at[placed]]
        taken += int(alone.sum())
        bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        rest = rest[~placed]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.empty(0, np.uint64), slots


def find_slots(digests: np.ndarray, sizes: np.ndarray, bits: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The slot each digest would have, -1 where no level has its bit."""
    out = np.full(len(digests), -1, np.int64)
    rest, base = np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = _bit(digests[rest], level, int(size))
        word, bit = base + (at // np.uint64(_WORD)).astype(np.int64), at % np.uint64(_WORD)
        held = bits[word]
        found = (held >> bit) & np.uint64(1) == 1
        lower = held & ((np.uint64(1) << bit) - np.uint64(1))
        out[rest[found]] = (before[word] + np.bitwise_count(lower))[found]
        rest, base = rest[~found], base + int(size) // _WORD
        if not len(rest):
            break
    return out


def _shard(digest: str, shards: int) -> F.Column:
    return F.pmod(F.conv(F.hex(F.substring(F.col(digest), 1, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def build_index(history: DataFrame) -> str:
    """Index ``history`` (digest, keep_id, group_size, repeats; digests distinct); returns its folder."""
    spark = history.sparkSession
    folder, shards = array_folder(spark, "digest-index"), shuffle_partitions(spark)

    def build(key, rows):
        digests = as_words(rows["digest"].combine_chunks())
        sizes, bits, slots = build_levels(digests)
        table = np.empty(len(digests), SLOT)
        table["digest"][slots] = digests
        for name in ("keep_id", "group_size", "repeats"):
            table[name][slots] = rows[name].to_numpy()
        number = key[0].as_py()
        ones = np.bitwise_count(bits).astype(np.int64)
        for name, values in (("sizes", sizes), ("bits", bits), ("before", np.cumsum(ones) - ones), ("slots", table)):
            save_array(folder, f"{name}-{number}", values)
        return pa.table({"shard": pa.array([number], pa.int32())})

    built = (history.withColumn("shard", _shard("digest", shards))
             .groupBy("shard").applyInArrow(build, "shard int").collect())
    save_array(folder, "shards", np.array([shards, *sorted(r[0] for r in built)], np.int64))
    return folder


class DigestIndex:
    """Byte-checked look-ups in an index that ``build_index`` wrote."""

    def __init__(self, folder: str) -> None:
        self.shards, *filled = map(int, open_array(folder, "shards"))
        self.parts = {i: [open_array(folder, f"{n}-{i}") for n in ("sizes", "bits", "before", "slots")] for i in filled}

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each digest is a member, and its slot's contents."""
        lead = np.ascontiguousarray(digests[:, 0]).view(">u4")[::2].astype(np.int64) % self.shards
        member, out = np.zeros(len(digests), bool), np.zeros(len(digests), SLOT)
        for i in np.unique(lead):
            if int(i) not in self.parts:
                continue
            sizes, bits, before, slots = self.parts[int(i)]
            rows = np.flatnonzero(lead == i)
            at = find_slots(digests[rows], sizes, bits, before)
            rows, at = rows[at >= 0], at[at >= 0]
            held = slots[at]
            same = (held["digest"] == digests[rows]).all(axis=1)
            member[rows[same]], out[rows[same]] = True, held[same]
        return member, out


@lru_cache(maxsize=1)
def open_index(folder: str) -> DigestIndex:
    return DigestIndex(folder)
