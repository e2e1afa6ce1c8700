"""French Snowball stemming (Porter's published French algorithm).

The stemmer is a per-word helper: Spark splits and joins the text and
calls it on Arrow batches.  Each Python worker keeps a bounded cache of
stems, since social posts repeat a small working vocabulary.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Vowels of the French algorithm.
VOWELS = frozenset("aeiouyâàëéêèïîôûù")

# Step 1 endings, grouped by the action taken.
_STEP1_R2_DELETE = ("ance", "iqUe", "isme", "able", "iste", "eux",
                    "ances", "iqUes", "ismes", "ables", "istes")
_STEP1_ATION = ("atrice", "ateur", "ation", "atrices", "ateurs", "ations")
_STEP1_LOGIE = ("logie", "logies")
_STEP1_USION = ("usion", "ution", "usions", "utions")
_STEP1_ENCE = ("ence", "ences")
_STEP1_EMENT = ("ement", "ements")
_STEP1_ITE = ("ité", "ités")
_STEP1_IF = ("if", "ive", "ifs", "ives")
_STEP1_EUSE = ("euse", "euses")
_STEP1_ISSEMENT = ("issement", "issements")
_STEP1_MENT = ("ment", "ments")
_STEP1_ALL = sorted(
    _STEP1_R2_DELETE + _STEP1_ATION + _STEP1_LOGIE + _STEP1_USION + _STEP1_ENCE
    + _STEP1_EMENT + _STEP1_ITE + _STEP1_IF + _STEP1_EUSE + _STEP1_ISSEMENT
    + _STEP1_MENT + ("eaux", "aux", "amment", "emment"),
    key=len, reverse=True)

# Step 2a: verb endings beginning with i, removed after a non-vowel.
_STEP2A = sorted((
    "îmes", "ît", "îtes", "i", "ie", "ies", "ir", "ira", "irai", "iraIent",
    "irais", "irait", "iras", "irent", "irez", "iriez", "irions", "irons",
    "iront", "is", "issaIent", "issais", "issait", "issant", "issante",
    "issantes", "issants", "isse", "issent", "isses", "issez", "issiez",
    "issions", "issons", "it"), key=len, reverse=True)

# Step 2b: other verb endings.
_STEP2B_DELETE = ("é", "ée", "ées", "és", "èrent", "er", "era", "erai",
                  "eraIent", "erais", "erait", "eras", "erez", "eriez",
                  "erions", "erons", "eront", "ez", "iez")
_STEP2B_DELETE_E = ("âmes", "ât", "âtes", "a", "ai", "aIent", "ais", "ait",
                    "ant", "ante", "antes", "ants", "as", "asse", "assent",
                    "asses", "assiez", "assions")
_STEP2B_ALL = sorted(("ions",) + _STEP2B_DELETE + _STEP2B_DELETE_E, key=len, reverse=True)

# Step 4: residual endings.
_STEP4 = sorted(("ion", "ier", "ière", "Ier", "Ière", "e", "ë"), key=len, reverse=True)

# Letters before a final 's' that keep it.
_KEEP_WITH_S = frozenset("aiouès")


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _prelude(word: str) -> str:
    """Mark u, i and y that act as consonants by upper-casing them."""
    w = list(word)
    n = len(w)
    for i in range(n):
        ch = w[i]
        prev_v = i > 0 and _is_vowel(w[i - 1])
        next_v = i + 1 < n and _is_vowel(w[i + 1])
        if ch in "ui" and prev_v and next_v:
            w[i] = ch.upper()
        elif ch == "y" and (prev_v or next_v):
            w[i] = "Y"
        elif ch == "u" and i > 0 and w[i - 1] == "q":
            w[i] = "U"
    return "".join(w)


def _regions(w: str) -> tuple[int, int, int]:
    """Start positions of RV, R1 and R2."""
    n = len(w)
    if n >= 2 and _is_vowel(w[0]) and _is_vowel(w[1]):
        rv = min(3, n)
    elif w[:3] in ("par", "col", "tap"):
        rv = 3
    else:
        rv = n
        for i in range(1, n):
            if _is_vowel(w[i]):
                rv = i + 1
                break

    def after_vowel_consonant(start: int) -> int:
        i = start
        while i < n and not _is_vowel(w[i]):
            i += 1
        while i < n and _is_vowel(w[i]):
            i += 1
        return min(i + 1, n) if i < n else n

    r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1)
    return rv, r1, r2


def _longest(w: str, suffixes, limit: int = 0) -> str | None:
    """Longest suffix of ``w`` among ``suffixes`` that starts at or after ``limit``."""
    for s in suffixes:
        if w.endswith(s) and len(w) - len(s) >= limit:
            return s
    return None


def _step1(w: str, rv: int, r1: int, r2: int) -> tuple[str, bool, bool]:
    """Standard suffixes.  Returns (word, succeeded, go_on_to_verb_steps)."""
    s = _longest(w, _STEP1_ALL)
    if s is None:
        return w, False, True
    start = len(w) - len(s)

    def in_r(pos: int, region: int) -> bool:
        return pos >= region

    if s in _STEP1_R2_DELETE:
        return (w[:start], True, False) if in_r(start, r2) else (w, False, True)
    if s in _STEP1_ATION:
        if not in_r(start, r2):
            return w, False, True
        w = w[:start]
        if w.endswith("ic"):
            w = w[:-2] if in_r(len(w) - 2, r2) else w[:-2] + "iqU"
        return w, True, False
    if s in _STEP1_LOGIE:
        return (w[:start] + "log", True, False) if in_r(start, r2) else (w, False, True)
    if s in _STEP1_USION:
        return (w[:start] + "u", True, False) if in_r(start, r2) else (w, False, True)
    if s in _STEP1_ENCE:
        return (w[:start] + "ent", True, False) if in_r(start, r2) else (w, False, True)
    if s in _STEP1_EMENT:
        if not in_r(start, rv):
            return w, False, True
        w = w[:start]
        if w.endswith("iv"):
            if in_r(len(w) - 2, r2):
                w = w[:-2]
                if w.endswith("at") and in_r(len(w) - 2, r2):
                    w = w[:-2]
        elif w.endswith("eus"):
            if in_r(len(w) - 3, r2):
                w = w[:-3]
            elif in_r(len(w) - 3, r1):
                w = w[:-3] + "eux"
        elif w.endswith("abl") or w.endswith("iqU"):
            if in_r(len(w) - 3, r2):
                w = w[:-3]
        elif w.endswith("ièr") or w.endswith("Ièr"):
            if in_r(len(w) - 3, rv):
                w = w[:-3] + "i"
        return w, True, False
    if s in _STEP1_ITE:
        if not in_r(start, r2):
            return w, False, True
        w = w[:start]
        if w.endswith("abil"):
            w = w[:-4] if in_r(len(w) - 4, r2) else w[:-4] + "abl"
        elif w.endswith("ic"):
            w = w[:-2] if in_r(len(w) - 2, r2) else w[:-2] + "iqU"
        elif w.endswith("iv"):
            if in_r(len(w) - 2, r2):
                w = w[:-2]
        return w, True, False
    if s in _STEP1_IF:
        if not in_r(start, r2):
            return w, False, True
        w = w[:start]
        if w.endswith("at") and in_r(len(w) - 2, r2):
            w = w[:-2]
            if w.endswith("ic"):
                w = w[:-2] if in_r(len(w) - 2, r2) else w[:-2] + "iqU"
        return w, True, False
    if s == "eaux":
        return w[:start] + "eau", True, False
    if s == "aux":
        return (w[:start] + "al", True, False) if in_r(start, r1) else (w, False, True)
    if s in _STEP1_EUSE:
        if in_r(start, r2):
            return w[:start], True, False
        if in_r(start, r1):
            return w[:start] + "eux", True, False
        return w, False, True
    if s in _STEP1_ISSEMENT:
        if in_r(start, r1) and start > 0 and not _is_vowel(w[start - 1]):
            return w[:start], True, False
        return w, False, True
    if s == "amment":
        return (w[:start] + "ant", False, True) if in_r(start, rv) else (w, False, True)
    if s == "emment":
        return (w[:start] + "ent", False, True) if in_r(start, rv) else (w, False, True)
    # 'ment' and 'ments': deleted after a vowel that lies in RV.
    if start > 0 and _is_vowel(w[start - 1]) and in_r(start - 1, rv):
        return w[:start], False, True
    return w, False, True


def _step2a(w: str, rv: int) -> tuple[str, bool]:
    s = _longest(w, _STEP2A, rv)
    if s is None:
        return w, False
    start = len(w) - len(s)
    if start - 1 >= rv and not _is_vowel(w[start - 1]):
        return w[:start], True
    return w, False


def _step2b(w: str, rv: int, r2: int) -> tuple[str, bool]:
    s = _longest(w, _STEP2B_ALL, rv)
    if s is None:
        return w, False
    start = len(w) - len(s)
    if s == "ions":
        return (w[:start], True) if start >= r2 else (w, False)
    if s in _STEP2B_DELETE:
        return w[:start], True
    w = w[:start]
    if w.endswith("e") and len(w) - 1 >= rv:
        w = w[:-1]
    return w, True


def _step4(w: str, rv: int, r2: int) -> str:
    if len(w) >= 2 and w[-1] == "s" and w[-2] not in _KEEP_WITH_S:
        w = w[:-1]
    s = _longest(w, _STEP4, rv)
    if s is None:
        return w
    start = len(w) - len(s)
    if s == "ion":
        if start >= r2 and start - 1 >= rv and w[start - 1] in "st":
            return w[:start]
        return w
    if s in ("ier", "ière", "Ier", "Ière"):
        return w[:start] + "i"
    if s == "e":
        return w[:start]
    # 'ë' is deleted after 'gu'.
    if start - 2 >= rv and w[start - 2:start] == "gu":
        return w[:start]
    return w


def _undouble(w: str) -> str:
    for s in ("enn", "onn", "ett", "ell", "eill"):
        if w.endswith(s):
            return w[:-1]
    return w


def _unaccent(w: str) -> str:
    i = len(w)
    while i > 0 and not _is_vowel(w[i - 1]):
        i -= 1
    if i < len(w) and i > 0 and w[i - 1] in "éè":
        return w[:i - 1] + "e" + w[i:]
    return w


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Snowball French stem of one lower-case word."""
    if not word:
        return word
    w = _prelude(word)
    rv, r1, r2 = _regions(w)
    w, ok, verbs = _step1(w, rv, r1, r2)
    changed = ok
    if verbs:
        w, ok2a = _step2a(w, rv)
        changed = changed or ok2a
        if not ok2a:
            w, ok2b = _step2b(w, rv, r2)
            changed = changed or ok2b
    if changed:
        if w.endswith("Y"):
            w = w[:-1] + "i"
        elif w.endswith("ç"):
            w = w[:-1] + "c"
    else:
        w = _step4(w, rv, r2)
    w = _undouble(w)
    w = _unaccent(w)
    return w.replace("I", "i").replace("U", "u").replace("Y", "y")


def stem_line(text):
    """Stem every white-space separated word of a text, joined with one space."""
    if text is None:
        return None
    return " ".join(stem(word.lower()) for word in text.split())


@pandas_udf(StringType())
def _stem_batch(texts: pd.Series) -> pd.Series:
    return texts.map(stem_line, na_action="ignore")


def stem_text(text: Column) -> Column:
    """Column of stemmed text, lower-cased word by word."""
    return _stem_batch(text)
