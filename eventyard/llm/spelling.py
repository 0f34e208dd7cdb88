"""Groups spelling variants: words that differ in one character, led by a much more frequent one.

Words are compared through pivotal grams. Each word's pairs of characters are ranked
by how rare they are. Its three rarest are its prefix, and two of them that do not
overlap, chosen by dynamic programming, are its pivots. One edit spoils at most one pivot, so of two
near words one has a pivot that is in the other's prefix, at most one place away. One half
of the word is unchanged, too; it narrows the index down to few words. These are then verified.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.tables import saved
from eventyard.llm.words import Words, lowered, slices, text_bytes, words_of

LEAST_CHARS = 6
LEAST_COUNT = 5
#: How many times as frequent the form of a word is.
RATIO = 5
LONG_WORD = 100


def letter_runs(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF; these last are the two-byte characters that begin with 0xC3."""
    letter = ((raw | 32) >= 97) & ((raw | 32) <= 122)
    accented = raw == 0xC3
    letter |= accented
    letter[1:] |= accented[:-1]
    return words_of(raw, offsets, letter)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (ASCII letters in lower case) and n, for words of at least six characters that occur five times in ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_bytes(batch["text"])
            words = letter_runs(raw, offsets)
            _, at, n = np.unique(words.hash, return_index=True, return_counts=True)
            size = words.end[at] - words.start[at]
            wide = np.concatenate([[0], np.cumsum(raw == 0xC3)])
            long = size - (wide[words.end[at]] - wide[words.start[at]]) >= LEAST_CHARS
            at, n, size = at[long], n[long], size[long]
            ends = np.concatenate([[0], np.cumsum(size)])
            chars = lowered(raw)[np.arange(ends[-1]) + np.repeat(words.start[at] - ends[:-1], size)]
            text = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(chars))
            yield pa.RecordBatch.from_arrays([text.cast(pa.string()), pa.array(n)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


Places = dict[str, tuple[int, int]]


def pivots(word: str, rare: dict[str, int]) -> tuple[Places, Places]:
    """A word's two pivots, and its prefix: the pairs of characters up to the third rarest; each with its first and last place."""
    grams = [(rare[word[i : i + 2]], i) for i in range(len(word) - 1)]
    limit = sorted(grams)[2][0]
    prefix = [(rank, i) for rank, i in grams if rank <= limit]
    best, earlier, k = (math.inf, 0, 0), (math.inf, 0), 0
    for rank, i in prefix:  # the rarest gram that ends before this one, and it
        while prefix[k][1] <= i - 2:
            earlier, k = min(earlier, prefix[k]), k + 1
        best = min(best, (earlier[0] + rank, earlier[1], i))
    places: Places = {}
    for _, i in prefix:
        gram = word[i : i + 2]
        places[gram] = (places.get(gram, (i,))[0], i)
    chosen = [word[i : i + 2] for i in best[1:]]
    return {gram: (best[1 + chosen.index(gram)], i) for gram, i in zip(chosen, best[1:])}, places


def _halves(word: str, lengths: tuple[int, ...]) -> set[tuple[bool, str]]:
    """The first and last half of the word, if it had each of these lengths."""
    return {(False, word[: n // 2]) for n in lengths} | {(True, word[n // 2 - n :]) for n in lengths}


def one_apart(a: str, b: str) -> Column:
    """Whether two different words differ in one character; long ones by halving, as ``levenshtein`` takes the square of their length."""

    def halve(found: Column, _: Column) -> Column:
        middle = F.floor((found["same"] + found["most"] + 1) / 2).cast("int")
        alike = F.left(F.col(a), middle) == F.left(F.col(b), middle)
        return F.struct(F.when(alike, middle).otherwise(found["same"]).alias("same"), F.when(alike, found["most"]).otherwise(middle - 1).alias("most"))

    n, m = F.length(a), F.length(b)
    start = F.struct(F.lit(0).alias("same"), F.least(n, m).alias("most"))
    same = F.aggregate(F.sequence(F.lit(1), F.length(F.bin(F.least(n, m)))), start, halve, lambda found: found["same"])
    rest = [F.substring(F.col(x), same + F.when(size >= other, 2).otherwise(1), size) for x, size, other in ((a, n, m), (b, m, n))]
    return F.when(F.abs(n - m) > 1, False).when(n > LONG_WORD, rest[0] == rest[1]).otherwise(F.levenshtein(a, b, 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) one character apart, each way: word, near and near_n."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(w[i : i + 2] for w in batch["word"].to_pylist() for i in range(len(w) - 1))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    # At most a row per pair of letters: about 8,000.
    counted = words.select("word").mapInArrow(pairs, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    ranked = counted.orderBy("n", "gram").collect()
    rare = {r["gram"]: i for i, r in enumerate(ranked)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, word in enumerate(batch["word"].to_pylist()):
                chosen, prefix = pivots(word, rare)
                m = len(word)
                for pivot, places, lengths in ((True, chosen, (m,)), (False, prefix, (m - 1, m, m + 1))):
                    rows += [(i, pivot, *at, last, half, gram) for last, half in _halves(word, lengths) for gram, at in places.items()]
            if rows:
                at, *more = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(pa.array(at)) for c in ("word", "n")), *(pa.array(x, t) for x, t in zip(more, (pa.bool_(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.string())))],
                    ["word", "n", "pivot", "since", "until", "last", "half", "gram"],
                )

    rows = words.mapInArrow(index, "word string, n long, pivot boolean, since int, until int, last boolean, half string, gram string")
    rows = saved(rows.select("word", "n", "pivot", "since", "until", F.xxhash64("last", "half", "gram").alias("key")), "grams")
    a = rows.where("pivot").select("key", "word", "n", F.col("since").alias("first"), F.col("until").alias("last"))
    b = rows.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), "since", "until")
    close = (F.col("first") <= F.col("until") + 1) & (F.col("last") >= F.col("since") - 1) & (F.col("word") != F.col("near")) & one_apart("word", "near")
    found = a.join(b, (a["key"] == b["key"]) & close)
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (text) with the more frequent words that they may be misspellings of.

    Returns word and n (its occurrences) for all words with at least six letters and five
    occurrences; n_near (words that differ in one inserted, deleted or replaced letter);
    form and form_n (the most frequent of these, of equals the first in code point order, if
    it is at least five times as frequent, else null); and root (the last word that forms lead
    to, the word itself without a form). Null and empty texts have no words, repeated rows count as often
    as they occur, other columns are left out, and an empty table gives an empty one.
    """
    words = saved(word_counts(docs), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    led = -F.col("best.n") >= RATIO * F.col("n")
    forms = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.n")).alias("form_n")
        ),
        "forms",
    )
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = 1
    while LEAST_COUNT * RATIO ** (steps + 1) <= most:  # no chain is longer, as counts grow with each step
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots, steps = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots"), steps * 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
