"""Vectorised words, word hashes and shingles of Arrow batches of text.

Every function works on the bytes of a whole batch at once, so that the cost
per document stays small. Words are separated by ASCII white space and compared
with ASCII letters in lower case; all other bytes count as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x100000001B3)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each part holds about a megabyte of text, or one long row; its arrays take some fifty times as much."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and the offsets of its rows (one more than rows); null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return raw, at - at[0] if len(at) else np.zeros(1, np.int64)


@dataclass
class Words:
    """Words of a batch: byte positions in the batch, hashes, and for each row the range of its words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # rows + 1 values: row i has the words first[i] to first[i + 1]


def words_of(raw: np.ndarray, offsets: np.ndarray, inner: np.ndarray | None = None) -> Words:
    """The words of a batch; ``inner`` marks the bytes that belong to words, by default all but white space."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = ~_SPACE[raw] if inner is None else inner
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[(offsets < len(raw))]
    begins[rows] |= inside[rows]  # a row always begins a new word
    start = np.flatnonzero(begins[:-1])
    if not len(start):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    counts = np.add.reduceat(inside[:-1], start, dtype=np.int64)
    place = np.arange(len(raw)) - np.repeat(start, np.diff(np.append(start, len(raw)))) if start[0] == 0 else None
    if place is None:
        place = np.arange(len(raw))
        place[start[0] :] -= np.repeat(start, np.diff(np.append(start, len(raw))))
        place[: start[0]] = 0
    powers = np.full(int(place.max()) + 1, _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    value = _BYTE_VALUE[_LOWER[raw]]
    value *= powers[place]
    value[~inside[:-1]] = 0
    return Words(start, start + counts, mix(np.add.reduceat(value, start)), np.searchsorted(start, offsets))


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and the rows' ranges among them.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    n = np.diff(first)
    rolled = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        rolled[: len(words) - j] = rolled[: len(words) - j] * _FACTOR + words[j:]
    keep = np.ones(len(words), bool)
    ends = first[1:][n > 0]
    for j in range(1, size):
        at = ends - j
        keep[at[at >= first[:-1][n > 0]]] = False
    short = np.flatnonzero((n > 0) & (n < size))
    for row in short:  # few words each
        total = np.uint64(n[row])
        for w in words[first[row] : first[row + 1]]:
            total = np.uint64((int(total) * int(_FACTOR) + int(w)) & 0xFFFFFFFFFFFFFFFF)
        rolled[first[row]] = total
        keep[first[row]] = True
    counts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(keep, out=counts[1:])
    return mix(rolled[keep]), counts[first]


def minhashes(values: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` minimum hashes of each row's values as unsigned 32-bit integers; rows without values get 0."""
    out = np.zeros((len(first) - 1, count), np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        at = first[:-1][full]
        factors = mix(np.arange(1000, 1000 + count, dtype=np.uint64)) | np.uint64(1)
        for i, factor in enumerate(factors):
            out[full, i] = np.minimum.reduceat((values * factor) >> np.uint64(32), at)
    return out


def lowered(raw: np.ndarray) -> np.ndarray:
    """The bytes with ASCII letters in lower case."""
    return _LOWER[raw]


def piece_hashes(raw: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start, the first of which is 0, to the next one; upper and lower case differ."""
    place = np.arange(len(raw)) - np.repeat(start, np.diff(np.append(start, len(raw))))
    powers = np.full(int(place.max()) + 1, _STEP)
    powers[0] = 1
    return mix(np.add.reduceat(_BYTE_VALUE[raw] * np.multiply.accumulate(powers)[place], start))
