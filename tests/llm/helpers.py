"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


#: Made up for the tests: null, empty, blank, one word, no letter, repeated rows, a very long word and text.
ODD_TEXTS = [None, "", "  \n\t ", "word", "123 !!", "same words in two rows here", "same words in two rows here", "x" * 70_000, "la " * 30_000]


def frame(spark, texts, **more):
    """doc_id and text, with further columns whose names operators might use themselves."""
    rows = [(i, t, -i, "extra", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key long, word string" + "".join(f", {k} string" for k in more))
