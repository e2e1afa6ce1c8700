"""Run-length grammars of integer sequences by recompression, and longest common extensions on them.

The sequence is rewritten level by level.  A block level joins each stretch of
one repeated symbol.  A pair level splits the alphabet in two halves and joins
every neighbouring pair of a left and a right symbol.  Equal stretches are
rewritten alike except for a symbol at either end, so two positions are compared
by climbing to longer symbols while they agree and descending again where they
differ.  Symbols are numbered by exact comparison; no result rests on hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """Symbols of one level; ``parent`` and ``first`` tie them to the symbols of the next one.

    ``parent`` gives each symbol's place on the next level, ``first`` each next
    symbol's first member here, with the number of symbols at the end.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool = False

    def mirrored(self) -> Level:
        size, above = len(self.symbols), len(self.first) - 1
        return Level(self.symbols[::-1], above - 1 - self.parent[::-1], size - self.first[::-1], self.blocks)


def _rename(symbols: np.ndarray, starts: np.ndarray, joined: np.ndarray, detail: np.ndarray,
            unused: int) -> tuple[np.ndarray, int]:
    """Symbols of the next level: joined ones get a new number per (symbol, detail)."""
    after = symbols[starts]
    pairs, names = np.unique(after[joined].astype(np.int64) << 32 | detail, return_inverse=True)
    after[joined] = unused + names
    return after, unused + len(pairs)


def _level(symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> Level:
    starts = np.flatnonzero(begins)
    parent = np.cumsum(begins, dtype=np.int32) - np.int32(1)
    return Level(symbols, parent, np.append(starts, len(symbols)).astype(np.int32), blocks)


def build(sequence: np.ndarray, enough: int = 1) -> list[Level]:
    """Levels over ``sequence`` (numbers from 0 to below 2**31), until at most ``enough`` symbols are left."""
    symbols = sequence.astype(np.int32)
    unused = int(symbols.max(initial=0)) + 1
    levels: list[Level] = []
    while len(symbols) > enough:
        begins = np.ones(len(symbols), bool)
        begins[1:] = symbols[1:] != symbols[:-1]
        if not begins.all():
            level = _level(symbols, begins, True)
            sizes = np.diff(level.first)
            joined = sizes > 1
            levels.append(level)
            symbols, unused = _rename(symbols, level.first[:-1], joined, sizes[joined], unused)
            if len(symbols) <= enough:
                break
        spread = symbols.astype(np.uint64) * _SPREAD + np.uint64(len(levels)) * (_SPREAD >> np.uint64(7))
        left = ((spread ^ (spread >> np.uint64(29))) * _SPREAD >> np.uint64(63)).astype(bool)
        pair = left[:-1] & ~left[1:]
        turned = ~left[:-1] & left[1:]
        if turned.sum() > pair.sum():
            pair = turned
        begins = np.ones(len(symbols), bool)
        begins[1:] = ~pair
        level = _level(symbols, begins, False)
        joined = np.diff(level.first) > 1
        levels.append(level)
        symbols, unused = _rename(symbols, level.first[:-1], joined, symbols[level.first[:-1][joined] + 1], unused)
    top = np.arange(len(symbols), dtype=np.int32)
    return [*levels, Level(symbols, top, np.arange(len(symbols) + 1, dtype=np.int32))]


def extensions(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` of the sequence on, for all pairs at once.

    Every comparison must meet a difference before the end of the sequence,
    which a symbol that occurs only there ensures.
    """
    begin = a
    a, b = a.astype(np.int64), b.astype(np.int64)
    stopped = np.zeros(len(a), np.int64)
    going = np.arange(len(a))

    def step(level: Level, who: np.ndarray) -> None:
        """Pass equal symbols up to the end of the shorter of the two next ones."""
        if level.blocks:
            x, y = a[who], b[who]
            size = np.minimum(level.first[level.parent[x] + 1] - x, level.first[level.parent[y] + 1] - y)
        else:
            size = 1
        a[who] += size
        b[who] += size

    for k, level in enumerate(levels):
        stopped[going] = k
        going = going[level.symbols[a[going]] == level.symbols[b[going]]]
        if k == len(levels) - 1:
            while len(going):
                step(level, going)
                going = going[level.symbols[a[going]] == level.symbols[b[going]]]
            break
        x, y = a[going], b[going]
        inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
        step(level, going[inside])
        going = going[level.symbols[a[going]] == level.symbols[b[going]]]
        a[going], b[going] = level.parent[a[going]], level.parent[b[going]]
        if not len(going):
            break
    for k in range(int(stopped.max(initial=0)), 0, -1):
        level = levels[k - 1]
        who = np.flatnonzero(stopped >= k)
        a[who], b[who] = level.first[a[who]], level.first[b[who]]
        step(level, who[level.symbols[a[who]] == level.symbols[b[who]]])
    return a - begin
