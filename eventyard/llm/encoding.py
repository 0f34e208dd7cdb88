"""Token ids of texts with a public tokenizer, remembering the ids of words seen before.

Encoding a word is slow and texts repeat their words, so each Python worker keeps
the ids of the words that it met, in arrays with a limit in bytes. Texts are cut where
white space begins, and between a letter and a closing full stop or comma. The tokenizers' split
rules never join characters across such a place, so the joined ids equal those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from eventyard.llm.words import piece_hashes, text_bytes

#: Memory for the ids of known words in each worker.
KNOWN_BYTES = 80 << 20
#: New words are encoded so many at once, with a mark between them that none of them has.
TOGETHER, MARK = 200, "\x01"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space beyond ASCII in UTF-8: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def piece_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of a batch of texts begin; each goes on to the beginning of the next."""
    space = np.append(_SPACE[raw], True)
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[[m.end() for m in _WIDE_SPACE.finditer(raw)]] = False
    stops = np.flatnonzero((raw[1:] == 46) | (raw[1:] == 44)) + 1
    begins[stops[space[stops + 1] & _LETTER[raw[stops - 1]]]] = True
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(f"a {MARK} a", add_special_tokens=False).ids[1:-1]
        self._forget()

    def _forget(self) -> None:
        """``known`` holds the words' hashes in order, ``number`` the words' places in ``first``, which tells where their ids begin."""
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds the ids of new words. Only those that begin with a space or letter keep apart from the mark before them."""
        plain = np.array([MARK not in w and (w[0] == " " or w[0].isalpha()) and not w[-1].isspace() for w in words], bool)
        alone, joined = np.flatnonzero(~plain), np.flatnonzero(plain)
        ids, sizes = self._encoded([words[i] for i in alone])
        parts, counts = [ids], [sizes]
        mark = f" {MARK}"
        groups = [mark.join(words[i] for i in joined[a : a + TOGETHER]) + mark for a in range(0, len(joined), TOGETHER)]
        if groups:
            ids, _ = self._encoded(groups)
            ends = np.flatnonzero(ids == self.mark[-1])
            keep = np.ones(len(ids), bool)
            for j in range(len(self.mark)):
                keep[ends - j] = False
            parts.append(ids[keep])
            counts.append(np.diff(np.append(-1, ends)) - len(self.mark))
        order = np.argsort(new := hashes[np.concatenate([alone, joined])])
        at = np.searchsorted(self.known, new[order])
        self.number = np.insert(self.number, at, (order + len(self.known)).astype(np.int32))
        self.known = np.insert(self.known, at, new[order])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.concatenate(counts))])
        self.ids = np.concatenate([self.ids, *parts])

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        raw, offsets = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        if not len(raw):
            return [b""] * (len(offsets) - 1)
        start = piece_starts(raw, offsets)
        which, hashes = pd.factorize(piece_hashes(raw, start))
        if self.known.nbytes * 5 // 2 + self.ids.nbytes > KNOWN_BYTES:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        new |= at == len(self.known)
        if new.any():
            example = np.zeros(len(hashes), np.int64)
            example[which[::-1]] = np.arange(len(which))[::-1]
            example, ends, data = example[new], np.append(start, len(raw)), raw.tobytes()
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(ends[example].tolist(), ends[example + 1].tolist())])
            at = np.searchsorted(self.known, hashes)
        number = self.number[at][which]
        first, size = self.first[number], self.first[number + 1] - self.first[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)].astype("<u4").tobytes()
        rows = (4 * ends[np.searchsorted(start, offsets)]).tolist()
        return [ids[a:b] for a, b in zip(rows, rows[1:])]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
