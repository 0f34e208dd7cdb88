"""Quality classifier: gradient-boosted trees over statistics of each document's text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.sampling import per_class
from eventyard.llm.words import mix, shingles, slices, text_bytes, words_of

STATISTICS = [
    "log_bytes", "letters", "capitals", "digits", "spaces", "high_bytes", "full_stops", "commas", "exclamations", "bars",
    "other_marks", "word_bytes", "longest_word", "distinct_words", "top_word", "repeated_shingles", "line_words",
    "repeated_neighbours", "words_per_stop", "log_words",
]
#: Labelled documents of each class that the trees learn from, at most about this many.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, PENALTY = 120, 4, 64, 0.1, 4.0, 1.0

_KINDS = np.zeros(256, np.int64)  # which byte counts towards which share
for _k, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), (9, 10, 13, 32), range(128, 256), b".", b",", b"!", b"|"), 1
):
    _KINDS[list(_bytes)] = _k


def statistics(batch_text: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all zero for empty and null texts."""
    raw, offsets = text_bytes(batch_text)
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    kinds = np.bincount(row * 10 + _KINDS[raw], minlength=n * 10).reshape(n, 10) / np.maximum(1, size)[:, None]
    words = words_of(raw, offsets)
    count = np.diff(words.first)
    word_row = np.repeat(np.arange(n), count)
    length = words.end - words.start

    def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of distinct values, and of the most frequent one, in each row."""
        total = np.maximum(1, np.bincount(rows, minlength=n))
        _, at, times = np.unique(mix(values + mix(rows.astype(np.uint64))), return_index=True, return_counts=True)
        top = np.zeros(n)
        np.maximum.at(top, rows[at], times)
        return np.bincount(rows[at], minlength=n) / total, top / total

    different, top = distinct(words.hash, word_row)
    grams, first = shingles(words.hash, words.first)
    fresh, _ = distinct(grams, np.repeat(np.arange(n), np.diff(first)))
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (word_row[1:] == word_row[:-1])
    longest = np.zeros(n)
    np.maximum.at(longest, word_row, length)
    lines = np.bincount(row[raw == 10], minlength=n) + 1
    some = np.maximum(1, count)
    out = np.stack([
        np.log1p(size), kinds[:, 1], kinds[:, 2], kinds[:, 3], kinds[:, 4], kinds[:, 5], kinds[:, 6], kinds[:, 7], kinds[:, 8],
        kinds[:, 9], kinds[:, 0], np.bincount(word_row, length, n) / some, np.log1p(longest), different, top, 1 - fresh,
        np.log1p(count / lines), np.bincount(word_row, same, n) / some, np.log1p(count / (1 + kinds[:, 6] * size)), np.log1p(count),
    ], 1)
    out[size == 0] = 0
    return out.astype(np.float32)


@dataclass
class Trees:
    """Trees as arrays; all have the nodes of a full binary tree, so children of i are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fits trees to labels 0 and 1 by the gradient of the log loss, with histograms of ``BINS`` bins."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    features, inner = x.shape[1], 2**DEPTH - 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    trees = Trees(float(np.log(share / (1 - share))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf, np.float32), np.zeros((TREES, inner + 1)))
    total = np.full(len(y), trees.base)
    cell = binned + np.arange(features) * BINS
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * features * BINS + cell).ravel()
            g, h = (np.bincount(slot, np.repeat(v, features), width * features * BINS).reshape(width, features, BINS).cumsum(2) for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for k, b in enumerate(best):
                f, cut = divmod(int(b), BINS)
                if gain[k, f, cut] > 1e-6 and cut < len(cuts[f]):
                    trees.feature[t, first + k], trees.threshold[t, first + k] = f, cuts[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), trees.feature[t][node]] > trees.threshold[t][node])
        leaf = node - inner
        trees.value[t] = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + PENALTY)
        total += trees.value[t][leaf]
    return trees


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats`` (see ``STATISTICS``) of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat = statistics(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, stats array<float>")


def fit(stats: DataFrame, labels: DataFrame) -> Trees | None:
    """Learns from ``labels`` (doc_id, quality), at most about ``TRAINING_ROWS`` of each class; None without any."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = per_class(stats.join(known, "doc_id"), "quality", TRAINING_ROWS).toPandas().sort_values("doc_id", kind="stable")
    return boost(np.stack(sample["stats"]), sample["quality"].to_numpy(float)) if len(sample) else None


def score(stats: DataFrame, trees: Trees | None) -> DataFrame:
    """doc_id and score, the probability of good quality; 0.5 without trees."""
    shared = stats.sparkSession.sparkContext.broadcast(trees)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["stats"].flatten().to_numpy().reshape(batch.num_rows, -1)
            found = shared.value.scores(x) if shared.value else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(compute, "doc_id long, score double")
