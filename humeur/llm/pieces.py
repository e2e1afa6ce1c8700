"""SentencePiece encoding with the N best segmentations, and decoding.

All segmentations of a text form a lattice of vocabulary pieces.  A forward
Viterbi pass gives the best score from the start to every position.  These
scores are exact estimates for an A* search that runs backwards from the end,
so the search completes segmentations strictly from best to worst.

A run of spaces stays with the word after it.  Where no piece of the vocabulary goes on
from a word into the next, each such unit has a lattice of its own and a repeated one is
segmented once; otherwise the whole text is one unit.  The second best segmentation of a whole text
changes the word with the smallest loss; in general the N best change only the N - 1
words with the smallest losses, and only these are searched further.

Defined cases: null text counts as empty and has one segmentation, of no pieces.
A character outside the vocabulary is spelt in byte pieces, or the unknown piece
without them.  As in the format itself, a literal word mark decodes to a space.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from humeur.llm.shared import for_task
from humeur.session import table

MARK = "▁"
#: Words remembered within a task; as many again are kept from before.
REMEMBERED = 200_000
#: Words whose further segmentations are remembered within a task.
SEARCHED = 20_000
#: Longer words are segmented one by one, and the others in groups of at most this many.
LONGEST, GROUP = 40, 4_096
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What a character outside the vocabulary costs beyond the worst piece.
UNKNOWN = 10.0

Found = tuple[float, tuple[int, ...]]


def _codes(words: list[str], size: int) -> np.ndarray:
    """Characters of words of at most ``size`` as numbers, a row per position."""
    return np.array(words, f"<U{size}").view("<u4").reshape(-1, size).T.astype(np.uint64) + np.uint64(1)


def _hash_all(codes: np.ndarray) -> np.ndarray:
    """Hash of whole words, as ``_edges`` builds it up from their parts."""
    out = codes[0]
    for row in codes[1:]:
        out = out * _BASE + row
    return out


def _smallest(values: tuple[float, ...], n: int) -> list[int]:
    """Places of the ``n`` smallest values in rising order, the first ones among equals."""
    if n < 1:
        return []
    if len(values) > n:
        every = np.array(values)
        places = np.flatnonzero(every <= np.partition(every, n - 1)[n - 1]).tolist()
    else:
        places = range(len(values))
    return sorted(places, key=values.__getitem__)[:n]


class PieceLattice:
    """``pieces`` maps each piece to (id, score); ``spell`` holds the ids of the 256 bytes, if any."""

    def __init__(self, pieces: dict[str, tuple[int, float]], spell: list[int] | None = None, unknown: int = 0) -> None:
        self.pieces = pieces
        crossing = any(MARK in p.lstrip(MARK) for p in pieces)
        self.units = None if crossing else re.compile(f"{MARK}({MARK}*[^{MARK}]*)")
        self.starts = {p[:k]: None for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.spell, self.unknown = spell, unknown
        self.worst = min((s for _, s in self.pieces.values()), default=0.0) - UNKNOWN
        texts = {i: p.replace(MARK, " ").encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(spell or ())}
        self.texts = [texts.get(i, b" \xe2\x81\x87 ") for i in range(max([*texts, unknown]) + 1)]
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.older: dict[str, tuple[bytes, float, float]] = {}
        self.searched: dict[str, list[Found]] = {}
        by_width: dict[int, list[tuple[np.uint64, int, float]]] = {}
        for piece, (number, score) in pieces.items():
            code = _codes([piece], len(piece))
            by_width.setdefault(len(piece), []).append((_hash_all(code)[0], number, score))
        #: For each width, widest first: sorted hashes of the pieces, their ids and scores, and which low hash bits occur.
        self.tables = []
        for width, found in sorted(by_width.items(), reverse=True):
            keys, numbers, values = (np.array(c, k) for c, k in zip(zip(*sorted(found)), (np.uint64, np.int32, float)))
            occurs = np.zeros(1 << 16, bool)
            occurs[keys.astype(np.uint16)] = True
            self.tables.append((width, keys, numbers, values, occurs))

    def forget(self) -> None:
        """Drop all remembered words, so that a waiting worker process holds little memory."""
        self.known, self.older, self.searched = {}, {}, {}

    def _forward(self, word: str) -> tuple[list[float], list[list[tuple[int, float, int]]]]:
        """Best score from the start to every position, and the pieces (start, score, id) that end there."""
        size, starts = len(word), self.starts
        best = [0.0] + [-math.inf] * size
        into: list[list[tuple[int, float, int]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = best[start]
            if word[start] not in self.pieces:
                into[start + 1].append((start, self.worst, -1))
                best[start + 1] = max(best[start + 1], here + self.worst)
            for end in range(start + 1, size + 1):
                part = word[start:end]
                if part not in starts:
                    break
                piece = starts[part]
                if piece:
                    number, score = piece
                    into[end].append((start, score, number))
                    if here + score > best[end]:
                        best[end] = here + score
        return best, into

    def best_two(self, word: str) -> tuple[Found, float]:
        """The best segmentation of one word, and what the second best loses against it.

        The second best holds some piece that the best does not.  The best way
        through any piece joins the scores from the start and from the end.
        """
        best, into = self._forward(word)
        size = len(word)
        chosen = {}
        ids: list[int] = []
        at = size
        while at:
            start, _, piece = next(e for e in into[at] if best[e[0]] + e[1] == best[at])
            chosen[at] = start
            ids[:0] = [piece] if piece >= 0 else self._spelt(word[start])
            at = start
        behind = [-math.inf] * size + [0.0]
        second = -math.inf
        for end in range(size, 0, -1):
            rest, own = behind[end], chosen.get(end)
            for start, score, _ in into[end]:
                score += rest
                if score > behind[start]:
                    behind[start] = score
                if start != own and score + best[start] > second:
                    second = score + best[start]
        return (best[size], tuple(ids)), max(0.0, best[size] - second)

    def _edges(self, words: list[str], sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, widest first: places, words, ids and scores of the pieces found, in order of place and word.

        Every character is found at width 1; the id -1 stands for an unknown one.
        """
        codes = _codes(words, int(sizes.max()))
        hashes = {1: codes}
        for width in range(2, min(len(codes), max((t[0] for t in self.tables), default=1)) + 1):
            hashes[width] = hashes[width - 1][:-1] * _BASE + codes[width - 1:]
        for width, keys, numbers, values, occurs in self.tables:
            if 1 < width <= len(codes):
                place, word = np.nonzero(occurs[hashes[width].astype(np.uint16)])
                wanted = hashes[width][place, word]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                hit = np.flatnonzero((keys[at] == wanted) & (place + width <= sizes[word]))
                yield width, place[hit], word[hit], numbers[at[hit]], values[at[hit]]
        place, word = np.nonzero(np.arange(len(codes))[:, None] < sizes)
        number, value = np.full(len(place), -1, np.int32), np.full(len(place), self.worst)
        if self.tables and self.tables[-1][0] == 1:
            _, keys, numbers, values, _ = self.tables[-1]
            wanted = codes[place, word]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            number[hit], value[hit] = numbers[at[hit]], values[at[hit]]
        yield 1, place, word, number, value

    def best_two_of_each(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """``best_two`` for many words at once.

        Positions run along the first axis of all tables and words along the second.
        """
        count, sizes = len(words), np.fromiter(map(len, words), np.int64, len(words))
        size, every = int(sizes.max()), np.arange(count)
        edges = list(self._edges(words, sizes))
        widths = np.repeat([e[0] for e in edges], [len(e[1]) for e in edges])
        numbers = np.concatenate([e[3] for e in edges])
        #: The pieces that end at each position: start, words, scores and the number of the first edge.
        into: list[list[tuple[int, np.ndarray, np.ndarray, int]]] = [[] for _ in range(size + 1)]
        before = 0
        for width, place, word, _, score in edges:
            cuts = np.searchsorted(place, np.arange(size + 1)).tolist()
            for start, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    into[start + width].append((start, word[a:b], score[a:b], before + a))
            before += len(place)

        best, via = np.full((size + 1, count), -np.inf), np.zeros((size + 1, count), np.int64)
        best[0] = 0
        for end in range(1, size + 1):
            for start, who, score, first in into[end]:
                through = best[start][who] + score
                better = np.flatnonzero(through > best[end][who])
                best[end][who[better]], via[end][who[better]] = through[better], first + better
        chosen = np.zeros((size + 1, count), bool)
        chosen[sizes, every] = True
        path = np.full((size, count), -2, np.int32)  # -1 stands for an unknown character
        for end in range(size, 0, -1):
            who = np.flatnonzero(chosen[end])
            edge = via[end][who]
            start = end - widths[edge]
            chosen[start, who] = True
            path[start, who] = numbers[edge]
        via[~chosen] = -1
        behind, second = np.full((size + 1, count), -np.inf), np.full(count, -np.inf)
        behind[sizes, every] = 0
        for end in range(size, 0, -1):
            for start, who, score, first in into[end]:
                through = score + behind[end][who]
                behind[start][who] = np.maximum(behind[start][who], through)
                other = np.flatnonzero(via[end][who] != np.arange(first, first + len(who)))
                who = who[other]
                second[who] = np.maximum(second[who], through[other] + best[start][who])
        total = best[sizes, every]
        loss = np.maximum(0.0, total - second).tolist()
        path = path.T
        data, ends = path[path > -2].astype("<i4").tobytes(), (4 * np.cumsum((path > -2).sum(axis=1))).tolist()
        out = [(data[a:b], score, less) for a, b, score, less in zip([0, *ends], ends, total.tolist(), loss)]
        for i in np.flatnonzero((path == -1).any(axis=1)):
            spelt = [n for char, piece in zip(words[i], path[i].tolist()) if piece > -2
                     for n in ([piece] if piece >= 0 else self._spelt(char))]
            out[i] = (pack(f"<{len(spelt)}i", *spelt), *out[i][1:])
        return out

    def search(self, word: str, n: int) -> list[Found]:
        """The ``n`` best segmentations of one word, best first."""
        best, into = self._forward(word)
        size = len(word)
        out: list[Found] = []
        queue: list = [(-best[size], 0, size, 0.0, None)]
        pushed = 0
        while queue and len(out) < n:
            _, _, at, behind, path = heappop(queue)
            if at == 0:
                ids: list[int] = []
                while path:
                    (start, piece), path = path
                    ids += [piece] if piece >= 0 else self._spelt(word[start])
                out.append((behind, tuple(ids)))
                continue
            for start, score, piece in into[at]:
                pushed += 1
                heappush(queue, (-(behind + score + best[start]), pushed, start, behind + score, ((start, piece), path)))
        return out

    def _spelt(self, char: str) -> list[int]:
        return [self.spell[b] for b in char.encode("utf-8", "replace")] if self.spell else [self.unknown]

    def learn(self, words: set[str]) -> None:
        """Remember the best segmentation and the loss of the second best for each of ``words``."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        new = words.difference(self.known)
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        fresh = sorted(new - again, key=len)
        short = bisect_left(fresh, LONGEST, key=len)
        for at in range(0, short, GROUP):
            some = fresh[at:min(at + GROUP, short)]
            self.known.update(zip(some, self.best_two_of_each([MARK + w for w in some])))
        for word in fresh[short:]:
            (score, ids), loss = self.best_two(MARK + word)
            self.known[word] = (pack(f"<{len(ids)}i", *ids), score, loss)

    def units_of(self, text: str | None) -> list[str]:
        """The units of a text, each without the word mark that it begins with."""
        if not text:
            return []
        if self.units is None:
            return [text.replace(" ", MARK)]
        if text[0] == " " or "  " in text or MARK in text:
            return self.units.findall(MARK + text.replace(" ", MARK))
        return text.split(" ")

    def encode_all(self, texts: list[str | None], n: int = 1) -> list[list[tuple[float, bytes]]]:
        """The ``n`` best segmentations of each text."""
        units = [self.units_of(t) for t in texts]
        words = set().union(*units)
        self.learn(words)
        out = [self._best(u, n) for u in units]
        for word in [w for w in words if len(w) >= LONGEST]:
            del self.known[word]
        return out

    def encode(self, text: str | None, n: int = 1) -> list[tuple[float, bytes]]:
        """Score and little-endian 32-bit ids of the ``n`` best segmentations of a text."""
        return self.encode_all([text], n)[0]

    def _others(self, word: str, n: int) -> list[Found]:
        """The second to ``n``-th best segmentations of a word; those of short words are remembered."""
        found = self.searched.get(word)
        if found is None or len(found) != n:
            found = self.search(MARK + word, n)
            if len(word) < LONGEST:
                if len(self.searched) >= SEARCHED:
                    self.searched = {}
                self.searched[word] = found
        return found[1:]

    def _best(self, words: list[str], n: int) -> list[tuple[float, bytes]]:
        if not words:
            return [(0.0, b"")]
        ids, scores, losses = zip(*map(self.known.__getitem__, words))
        total, data = sum(scores), b"".join(ids)
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for at in _smallest(losses, n - 1):
            if losses[at] == math.inf:
                continue
            others = [(scores[at] - s, ((at, i),)) for s, i in self._others(words[at], n)]
            ways = nsmallest(n, [(a + b, x + y) for a, x in ways for b, y in [(0.0, ()), *others]])
        begins = {at: sum(map(len, ids[:at])) for at in {at for _, changes in ways for at, _ in changes}}
        out = []
        for loss, changes in ways:
            changed = data
            for at, other in sorted(changes, reverse=True):  # from the end, so that earlier places stay valid
                begin = begins[at]
                changed = b"".join((changed[:begin], pack(f"<{len(other)}i", *other), changed[begin + len(ids[at]):]))
            out.append((total - loss, changed))
        return out

    def decode(self, ids: bytes) -> str:
        joined = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return joined.decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def open_lattice(path: str) -> PieceLattice:
    """Read a model file.

    A merge model stores ranks in place of log-probabilities; word frequencies
    fall about as 1 / rank, so the logarithm of the rank takes their place.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    spell = [i for i in every if model.is_byte(i)]
    usual = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array(model.get_score(usual))
    if (scores == np.round(scores)).all():
        scores = -np.log(2 - scores)
    return PieceLattice({model.id_to_piece(i): (i, float(s)) for i, s in zip(usual, scores)},
                        spell if len(spell) == 256 else None, model.unk_id())


def segment(docs: DataFrame, model: str, n: int) -> DataFrame:
    """The ``n`` best segmentations of each row of ``docs`` (doc_id, text), best first."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.binary())]))
        with for_task(open_lattice(model)) as lattice:
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    part = batch.slice(at, 200)
                    texts = part["text"].to_pylist()
                    best = [[{"score": s, "ids": i} for s, i in ways] for ways in lattice.encode_all(texts, n)]
                    back = [lattice.decode(b[0]["ids"]) == (t or "").replace(MARK, " ") for b, t in zip(best, texts)]
                    yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(best, found), pa.array(back)],
                                                     names=["doc_id", "best", "decodes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, best array<struct<score: double, ids: binary>>, decodes boolean")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four best segmentations of every document: score, number of pieces and a checksum of the ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segment(table(spark, sf_dir, "documents"), model, 4)
    return found.select("doc_id", F.transform("best", lambda b: F.struct(
        b["score"].alias("score"), (F.octet_length(b["ids"]) / 4).cast("long").alias("n_pieces"),
        F.crc32(b["ids"]).alias("ids_crc32"))).alias("segmentations"), "decodes")
