"""Finds benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: a number, name or unit is a placeholder of its type and
every other word stays as it is, in lower case and without punctuation. Every
capitalised word counts as a name, since at the start of a sentence a name looks like
any other word. Windows of a question's template are looked up in each document, and so
are its words as they stand, which finds questions made of little but values and copies
in other letter case. Each value of the question
must stand for one value in the document, as it does when somebody fills in other
values; two names or units cannot become one, but two numbers can. A value that
breaks this ends a match, and what is before or after it counts if it is long enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.words import mix, slices, text_bytes, words_of

WINDOW_WORDS = 8
#: Ordinary words that a template's window needs, so that lists of other names or numbers match nothing.
LITERAL_WORDS = 4
#: Words of the shortest questions. Those of fewer than WINDOW_WORDS must occur whole and unchanged.
SHORTEST_WORDS = 5
#: Matching words from which a document counts as contaminated, or this share of a shorter question.
MATCHED_WORDS = 13
MATCHED_SHARE = 0.8
#: Questions that are looked up in one pass over the documents.
BLOCK_ITEMS = 50_000

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degrees mph kmh"
).split()

NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


@dataclass
class Templates:
    """Words of a batch with placeholders for numbers, names and units, and hashes of its windows."""

    first: np.ndarray  # rows' ranges of words
    word: np.ndarray  # the words themselves
    slot: np.ndarray  # 0 or the type of placeholder
    window: np.ndarray  # hashes of the windows, as templates and as they stand
    start: np.ndarray  # the word at which each window begins
    size: np.ndarray  # the words of each window


def _rolled(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` values from each one on."""
    n = len(values)
    out = np.full(n, size, np.uint64)
    for j in range(min(size, n)):
        out[: n - j] = out[: n - j] * np.uint64(0x9E3779B97F4A7C15) + values[j:]
    return mix(out)


def _count(marked: np.ndarray) -> np.ndarray:
    """How many of the WINDOW_WORDS values from each one on are marked."""
    total = np.concatenate([[0], np.cumsum(marked), np.full(WINDOW_WORDS, marked.sum())])
    return total[WINDOW_WORDS : WINDOW_WORDS + len(marked)] - total[: len(marked)]


def templates(column: pa.Array, short: Iterable[int] = ()) -> Templates:
    """Templates of a text column; ``short`` has the sizes of questions that are shorter than a window."""
    raw, offsets = text_bytes(column)
    inner = _WORD[raw]
    between = np.flatnonzero((raw[1:-1] == 46) | (raw[1:-1] == 44)) + 1 if len(raw) > 2 else np.zeros(0, np.int64)
    inner[between] = _DIGIT[raw[between - 1]] & _DIGIT[raw[between + 1]]  # 3.5 is one word
    lower = pc.utf8_lower(column)
    small, _ = text_bytes(pc.if_else(pc.equal(pc.binary_length(lower), pc.binary_length(column)), lower, column))
    words = words_of(small, offsets, inner)
    n, start = len(words.hash), words.start
    slot = np.zeros(n, np.uint64)
    if n:
        units = words_of(*text_bytes(pa.array(UNITS))).hash
        digit = _DIGIT[raw[start]]
        second = np.minimum(start + 1, words.end - 1)  # letters beyond ASCII may differ there
        slot[(raw[start] != small[start]) | ((raw[start] > 127) & (raw[second] != small[second]))] = NAME
        after_number = np.append(False, digit[:-1])
        slot[after_number & np.isin(words.hash, units)] = UNIT
        slot[digit] = NUMBER
    template = np.where(slot == 0, words.hash, mix(slot))
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    whole = left >= WINDOW_WORDS
    found = [
        (template, WINDOW_WORDS, np.flatnonzero(whole & (_count(slot == 0) >= LITERAL_WORDS))),
        (words.hash, WINDOW_WORDS, np.flatnonzero(whole & (_count(slot != NUMBER) > 0))),
        *((words.hash, size, np.flatnonzero(left >= size)) for size in short),
    ]
    window = np.concatenate([_rolled(values, size)[at] for values, size, at in found])
    sizes = np.repeat(np.array([size for _, size, _ in found], np.int8), [len(at) for *_, at in found])
    return Templates(words.first, words.hash, slot, window, np.concatenate([at for *_, at in found]), sizes)


def short_sizes(item: Templates) -> list[int]:
    """The sizes of questions that are shorter than a window, but long enough to be told from ordinary phrases."""
    sizes = np.unique(np.diff(item.first))
    return sizes[(sizes >= SHORTEST_WORDS) & (sizes < WINDOW_WORDS)].tolist()


def _usual(a: list, b: list) -> np.ndarray:
    """Where ``b`` has the value that it has most often beside that of ``a``; of equally frequent ones the same value, then the first."""
    best: dict = {}
    for (x, y), n in Counter(zip(a, b)).items():
        if x not in best or (n, x == y) > best[x][0]:
            best[x] = ((n, x == y), y)
    return np.array([best[x][1] == y for x, y in zip(a, b)], bool)


def _consistent(a: np.ndarray, b: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Which values of ``b`` stand for those of ``a`` as elsewhere and, but for numbers, for no others."""
    old, new = (list(zip(kind.tolist(), x.tolist())) for x in (a, b))
    return _usual(old, new) & ((kind == NUMBER) | _usual(new, old))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text); ``benchmark`` has item_id and text.

    Returns a row per document and item: doc_id, item_id, matched_words,
    item_words, and changed (whether numbers, names or units differ). Items of five to
    seven words are found only whole and unchanged; shorter ones, null texts and empty
    texts match nothing. Repeated rows of either table give repeated rows.
    """
    session = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        questions = pa.array(part["text"], pa.string())
        short = short_sizes(templates(questions))
        known = templates(questions, short)
        words = np.diff(known.first)[np.searchsorted(known.first, known.start, "right") - 1]
        at = np.flatnonzero(known.size == np.minimum(words, WINDOW_WORDS))  # short questions only whole
        at = at[np.argsort(known.window[at], kind="stable")]
        known.window, known.start, known.size = known.window[at], known.start[at], known.size[at]
        shared = session.sparkContext.broadcast((part["item_id"].to_numpy(), known, short))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, item, short = shared.value
            hashes, places = item.window, item.start
            seen = np.zeros(1 << 20, bool)  # a first look by the low bits
            seen[hashes & np.uint64((1 << 20) - 1)] = True
            for batch in slices(batches):
                doc = templates(batch["text"], short)
                hit = np.flatnonzero(seen[doc.window & np.uint64((1 << 20) - 1)])
                low, high = np.searchsorted(hashes, doc.window[hit]), np.searchsorted(hashes, doc.window[hit], "right")
                count = high - low
                hit = np.repeat(doc.start[hit], count)
                which = places[np.repeat(low, count) + np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)]
                rows = _aligned(doc, item, hit, which)
                doc_ids = batch["doc_id"].to_pylist()
                rows = [(doc_ids[d], int(ids[i]), n, size, changed) for d, i, n, size, changed in rows]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "item_id", "matched_words", "item_words", "changed"])

        rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, matched_words int, item_words int, changed boolean"
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def _aligned(doc: Templates, item: Templates, hit: np.ndarray, which: np.ndarray) -> list[tuple[int, int, int, int, bool]]:
    """Joins matching windows of a document and an item at the same distance; keeps the best match of each pair."""
    if not len(hit):
        return []
    row = np.searchsorted(doc.first, hit, "right") - 1
    number = np.searchsorted(item.first, which, "right") - 1
    order = np.lexsort((which, hit - which, number, row))
    row, number, hit, which = row[order], number[order], hit[order], which[order]
    cuts = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(number) != 0) | (np.diff(hit - which) != 0)))
    best: dict[tuple[int, int], tuple[int, int, bool]] = {}
    for a, b in zip(cuts, np.append(cuts[1:], len(hit))):
        covered = np.unique(which[a:b, None] + np.arange(WINDOW_WORDS))
        covered = covered[covered < item.first[number[a] + 1]]
        there = covered + (hit[a] - which[a])
        size = int(item.first[number[a] + 1] - item.first[number[a]])
        if len(covered) < min(MATCHED_WORDS, MATCHED_SHARE * size):
            continue
        slots = np.flatnonzero(item.slot[covered])
        old, new = item.word[covered][slots], doc.word[there][slots]
        broken = slots[~_consistent(old, new, item.slot[covered][slots])]
        matched = int(np.diff(np.concatenate([[-1], broken, [len(covered)]])).max()) - 1
        if matched >= min(MATCHED_WORDS, MATCHED_SHARE * size):
            key, value = (int(row[a]), int(number[a])), (matched, size, bool((old != new).any()))
            best[key] = max(best.get(key, value), value)
    return [(*key, *value) for key, value in best.items()]
