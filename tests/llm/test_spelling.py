"""Near words and forms against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from eventyard.llm.spelling import spelling_forms


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def expected(texts: list[str | None]) -> set[tuple]:
    found = Counter(r.encode().lower().decode() for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= 6 and k >= 5}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(close[w]), n.get(form[w])))
    return out


def edited(rng: random.Random, word: str) -> str:
    i, letter = rng.randrange(len(word)), rng.choice("aabé÷Z")
    return rng.choice((word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]))


def test_forms_equal_all_pairs(spark):
    rng = random.Random(8)
    known = ["".join(rng.choice("aabéc×") for _ in range(rng.randint(6, 9))) for _ in range(60)] + ["aaaaaaa", "abababab", "x" * 40_000]
    parts = []
    for word in known:
        parts += [word] * rng.choice((5, 30, 200))
        for _ in range(3):
            other = edited(rng, word)
            parts += [other] * rng.choice((4, 5, 6, 26)) + [edited(rng, other)] * 5
    rng.shuffle(parts)
    texts = [rng.choice((" ", "_", "1", "中", ". ")).join(parts[i : i + 50]) for i in range(0, len(parts), 50)] + [None, "", "123 µ"]
    rows = [(i, t, 3, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, word string")
    found = {tuple(r) for r in spelling_forms(docs).collect()}
    assert found == expected(texts)
    assert any(f is not None and r != f for _, f, r, *_ in found)  # chains occur


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "text string")).count() == 0
