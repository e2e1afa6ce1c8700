"""64-bit hashes of the words of whole batches of texts, without a Python loop.

A word is a run of bytes other than white space (``[^\\x20\\x09-\\x0D]+``) in
the UTF-8 text with A-Z lower-cased.  Hashing reads the Arrow buffers
directly and works through them in windows, so memory stays bounded by the
batch whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 19
_PART = 1 << 21
_BYTES = np.arange(256, dtype=np.uint8)
_IS_WORD = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    width = max(_WINDOW * 2, 1 << (size - 1).bit_length())
    if width not in _POWERS:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(width, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        if width > _WINDOW * 2:  # a single huge word: not worth keeping
            return both[0], both[1]
        _POWERS[width] = (both[0], both[1])
    return _POWERS[width]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that hold about ``_PART`` bytes of text, one row at least."""
    _, offsets = _buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _PART, side="right")) - 1)
        yield at, end - at
        at = end


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` is small, so that working arrays stay small too.

    At the end Arrow gives back what it keeps for reuse, as Spark's Python workers outlive their tasks.
    """
    for batch in batches:
        for at, rows in small_parts(batch["text"]):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data, offsets = _buffers(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = _IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _WINDOW, side="right")))
        b = ends[j - 1]
        up, down = _powers(int(b - a))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((_LOWER[data[a:b]].astype(np.uint64) + np.uint64(1)) * up[:b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        hashes[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(hashes), counts


def text_of(counts: np.ndarray) -> np.ndarray:
    """Index of the text that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and their number per text.

    A text with fewer words counts as one shingle; a text without words has none.
    """
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))  # words from here to the end of the text
    whole = np.repeat(counts, counts)
    take = np.minimum(whole, width)
    starts = np.flatnonzero(left >= take)
    take = take[starts]
    out = mix(hashes[starts] + take.astype(np.uint64))
    for k in range(1, width):
        more = take > k
        if more.all():
            out = mix(out * np.uint64(_BASE) + hashes[starts + k])
        else:
            out[more] = mix(out[more] * np.uint64(_BASE) + hashes[starts[more] + k])
    return out, np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))


def distinct(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their number per text."""
    owner = text_of(counts)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(counts))
