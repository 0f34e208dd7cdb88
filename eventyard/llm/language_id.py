"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; the
best value of each filter in a window feeds a softmax over the languages. A
text's probabilities are the mean over all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.llm.sampling import per_class
from eventyard.llm.words import lowered, mix, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts of each language that the network learns from, at most about this many.
TRAINING_TEXTS = 1500
#: Windows taken from each of them, spread over the whole text.
TRAINING_WINDOWS = 4
#: Bytes from which a window is long enough to learn from.
SHORT = 16
EPOCHS = 12
UNKNOWN = "und"
_PLACES = np.uint64(257) ** np.arange(8, dtype=np.uint64)


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS), the value of each byte at each place
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Best value of each filter in each window, at least 0, and where it was."""
        best, places = [], []
        for values in self.filters:
            n = windows.shape[1] - len(values) + 1
            total = values[0][windows[:, :n]]
            for j in range(1, len(values)):
                total += values[j][windows[:, j : j + n]]
            places.append(total.argmax(1))
            best.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1), 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = []
        for values in self.filters:  # by pairs of bytes, which halves the look-ups
            n = windows.shape[1] - len(values) + 1
            pair = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
            total = np.take(self._pairs(values, 0), pair[:, :n], axis=0)
            if len(values) == 3:
                total += np.take(values[2], windows[:, 2 : 2 + n], axis=0)
            elif len(values) == 4:
                total += np.take(self._pairs(values, 2), pair[:, 2 : 2 + n], axis=0)
            best.append(total.max(1))
        return softmax(np.maximum(np.concatenate(best, 1), 0) @ self.weights + self.bias)

    def _pairs(self, values: np.ndarray, j: int) -> np.ndarray:
        cache = self.__dict__.setdefault("_tables", {})
        if (key := (len(values), j)) not in cache:
            cache[key] = (values[j][:, None] + values[j + 1][None]).reshape(-1, FILTERS)
        return cache[key]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def windows_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all rows, padded with zero bytes; the row and length of each."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.minimum(WINDOW, sizes[row] - number * WINDOW)
    padded = np.append(lowered(raw), np.zeros(WINDOW, np.uint8))
    out = padded[(offsets[row] + number * WINDOW)[:, None] + np.arange(WINDOW)]
    out[np.arange(WINDOW) >= length[:, None]] = 0
    return out, row, length


def sampled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of each text, chosen over the whole text, with its label; short ends only if there is nothing else."""
    for batch in slices(batches):
        windows, row, length = windows_of(*text_bytes(batch["text"]))
        if not len(row):
            continue
        chance = mix(np.arange(len(row), dtype=np.uint64) + mix(length.astype(np.uint64) + windows[:, :8].astype(np.uint64) @ _PLACES))
        order = np.lexsort((chance, length < SHORT, row))
        keep = order[np.arange(len(row)) - np.searchsorted(row, row) < TRAINING_WINDOWS]
        flat = pa.array([x.tobytes() for x in windows[keep]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(row[keep])), flat, pa.array(length[keep])], ["lang", "window", "length"])


def train(x: np.ndarray, labels: list[str], seed: int = 5) -> Network:
    """Fits the network to labelled windows by Adam on the cross-entropy."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    y = np.searchsorted(languages, np.array(labels))
    size = FILTERS * len(WIDTHS)
    net = Network(
        languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    weight = len(y) / np.maximum(1, np.bincount(y, minlength=len(languages))) / len(languages)  # languages count alike
    params = [*net.filters, net.weights, net.bias]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        for at in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            best, places = net.pooled(x[at])
            error = softmax(best @ net.weights + net.bias)
            error[np.arange(len(at)), y[at]] -= 1
            error *= (weight[y[at]] / len(at))[:, None].astype(np.float32)
            back = (error @ net.weights.T) * (best > 0)
            grads = []
            for k, values in enumerate(net.filters):
                grad, part = np.zeros_like(values), back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(values)):
                    byte = np.take_along_axis(x[at], places[k] + j, 1)
                    np.add.at(grad[j], (byte, np.arange(FILTERS)[None]), part)
                grads.append(grad)
            step += 1
            for p, g, m, s in zip(params, [*grads, best.T @ error, error.sum(0)], mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, learn_from) -> Network | None:
    """Learns from the rows of ``docs`` (doc_id, text, lang) for which ``learn_from`` holds and ``lang`` is known.

    Takes a few windows of at most about ``TRAINING_TEXTS`` texts of each language,
    which are cut out before they are collected; None if there are no labelled rows.
    """
    rows = docs.where(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    sample = per_class(rows, "lang", TRAINING_TEXTS).select("lang", "text").mapInArrow(sampled_windows, "lang string, window binary, length long")
    found = sample.toPandas().sort_values(["lang", "window"], kind="stable")
    long = found[found["length"] >= SHORT]
    found = long if len(long) else found
    if not len(found):
        return None
    return train(np.frombuffer(b"".join(found["window"]), np.uint8).reshape(-1, WINDOW), found["lang"].tolist())


def readable(text: str | None) -> bool:
    """Whether the text has a letter of any script; digits, fractions and numerals aren't letters."""
    return text is not None and next(filter(str.isalpha, text), None) is not None


def identify(docs: DataFrame, network: Network | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` (with text), lang_pred and score (its probability) for every row.

    Texts that are null, empty or without a letter are ``und`` with score 0, and
    so is everything without a network. Repeated rows are answered alike, each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in slices(batches):
            n = batch.num_rows
            known = np.array([net is not None and readable(t) for t in batch["text"].to_pylist()], bool)
            language, score = np.full(n, UNKNOWN, object), np.zeros(n)
            if known.any():
                windows, row, length = windows_of(*text_bytes(batch["text"]))
                found = np.concatenate([net.probabilities(x) for x in np.array_split(windows, len(windows) // 256 + 1)])
                total = np.stack([np.bincount(row, c * length, n) for c in found.T], 1) / np.maximum(1, np.bincount(row, length, n))[:, None]
                language[known] = np.array(net.languages, object)[total.argmax(1)[known]]
                score[known] = np.clip(total.max(1), 0, 1)[known]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(language, pa.string()), pa.array(score)], [*keep, "lang_pred", "score"])

    schema = T.StructType([docs.schema[c] for c in keep]).add("lang_pred", "string").add("score", "double")
    return docs.select(*{*keep, "text"}).mapInArrow(predict, schema)
