"""Token ids of whole texts, with the tokenizer run once per distinct chunk.

A byte-level tokenizer never joins what a single space between two visible
characters separates, so a text is cut there and each chunk is encoded once
and remembered.  New chunks are encoded many at a time, joined again by their
spaces; the ids that begin with a space then show where each chunk starts.
Texts of natural language repeat their chunks, which makes this several times
faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Spark already runs a task on every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
from tokenizers import Tokenizer

#: Chunks remembered within a task; as many again are kept from before.
REMEMBERED = 100_000
#: Longer chunks (in characters) are rarely repeated and never remembered.
LONGEST = 60
_JOINED = 200
_SPACE_RUN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


class ChunkEncoder:
    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how a space is written
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop all remembered chunks, so that a waiting worker process holds little memory."""
        self.recent, self.older = {}, {}

    def _encode(self, chunks: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _encode_joined(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks that hold no space, each with a space before it."""
        joined = [" " + " ".join(chunks[at:at + _JOINED]) for at in range(0, len(chunks), _JOINED)]
        ids = np.frombuffer(b"".join(self._encode(joined)), "<u4")
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(chunks):
            raise ValueError("the tokenizer does not write each space as the start of a token")
        data, cuts = ids.tobytes(), (4 * np.append(starts, len(ids))).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, chunks: set[str]) -> None:
        """Make sure that ``recent`` holds the ids of all ``chunks``."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        new = chunks.difference(self.recent)
        again = new.intersection(self.older)
        self.recent.update((c, self.older[c]) for c in again)
        new -= again
        odd = [c for c in new if " " in c or not c or c[-1].isspace()]
        plain = list(new.difference(odd))
        self.recent.update(zip(plain, self._encode_joined(plain)))
        self.recent.update(zip(odd, self._encode([" " + c for c in odd])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        split, waiting = [], set()
        for text in texts:
            text = text or ""
            split.append(_CUT.split(text) if _SPACE_RUN.search(text) else text.split(" "))
        # The space belongs to the chunk that follows it, so only the first has none.
        first = self._encode([chunks.pop(0) for chunks in split])
        for chunks in split:
            waiting.update(chunks)
        self._learn(waiting)
        out = [ids + b"".join(map(self.recent.__getitem__, chunks)) for ids, chunks in zip(first, split)]
        for chunk in [c for c in waiting if len(c) > LONGEST]:
            del self.recent[chunk]
        return out


@lru_cache(maxsize=1)
def open_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)
