"""Document fingerprints by winnowing: the least k-gram hash of every window, with its position.

Any passage of ``window + k - 1`` characters that two texts share gives both at
least one equal hash. Ties within a window go to the rightmost position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventyard.llm.words import mix

GRAM_CHARS = 16
WINDOW = 32
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 22
_POSITION = np.uint64(_BLOCK * 2 - 1)


def winnow(text: str | None, k: int = GRAM_CHARS, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes (41 bits) and their code point positions, in order of position.

    A text shorter than ``k`` has one hash of all its characters; an empty or null text has none.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(chars):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    k = min(k, len(chars))
    window = min(window, len(chars) - k + 1)
    hashes, places = [], []
    for a in range(0, len(chars) - k - window + 2, _BLOCK):  # blocks bound the memory and the bits that a position takes
        block = chars[a : a + _BLOCK + window + k - 2].astype(np.uint64) + np.uint64(1)
        part = np.zeros(len(block) - k + 1, np.uint64)
        for j in range(k):
            part *= np.uint64(_FACTOR)
            part += block[j : j + len(part)]
        part = mix(part)
        low = (part & ~_POSITION) | (_POSITION - np.arange(len(part), dtype=np.uint64))
        width = 1
        while width < window:  # least of twice as many, up to the window
            step = min(width, window - width)
            low = np.minimum(low[: len(low) - step], low[step:])
            width += step
        low = low[np.append(True, low[1:] != low[:-1])]
        places.append(a + (_POSITION - (low & _POSITION)).astype(np.int64))
        hashes.append((low >> np.uint64(23)).astype(np.int64))
    place, chosen = np.concatenate(places), np.concatenate(hashes)
    new = np.append(True, place[1:] != place[:-1])
    return chosen[new], place[new]


def fingerprints(text: Column) -> Column:
    """Fingerprint of a text column: a struct of arrays ``hashes`` and ``positions``."""

    @F.pandas_udf("hashes array<long>, positions array<long>")
    def compute(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            size = np.cumsum([len(t or "") for t in texts]) // _BLOCK  # a few megabytes of text at once
            for _, some in texts.groupby(size, sort=False):
                rows = [winnow(t) for t in some]
                yield pd.DataFrame({"hashes": [r[0] for r in rows], "positions": [r[1] for r in rows]})

    return compute(text)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the hashes of two fingerprints; two empty ones are alike."""
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    return F.when((F.size(a["hashes"]) == 0) & (F.size(b["hashes"]) == 0), F.lit(1.0)).otherwise(
        both / F.size(F.array_union(a["hashes"], b["hashes"]))
    )


def digest(hashes: np.ndarray, places: np.ndarray) -> str:
    """A short name of one text's chosen hashes and positions; equal texts have equal ones."""
    return hashlib.sha256(hashes.astype("<i8").tobytes() + places.astype("<i8").tobytes()).hexdigest()


def shared_part(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the chosen hashes of two texts; two empty ones are alike."""
    one, other = set(a.tolist()), set(b.tolist())
    return len(one & other) / len(one | other) if one or other else 1.0
