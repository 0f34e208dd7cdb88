"""Scores texts with a log-bilinear model of word classes and with word counts.

A token's probability is that of its class after the two classes before it, times
that of the word within its class. The class model predicts a vector from the
vectors of the two classes before, and compares it with that of every class. It is
trained by noise-contrastive estimation on the counts of all class triples of the
training documents, and then normalised for every context at once.

Words are counted over all training documents. Counts of frequent words travel to
the tasks; those of the others are joined in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.tables import saved
from eventyard.llm.words import mix, slices, text_bytes, words_of

CLASSES = 128
DIMENSIONS = 32
NOISE = 16
STEPS, BATCH = 1000, 2048
SMOOTHING = 0.1
#: Frequent words whose counts are sent to the tasks, at most; 16 bytes each.
SHARED_WORDS = 500_000
END = np.uint64(1)
HELD_WORDS = 4_000_000


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of all tokens of a batch, with an end token after each text; the rows' ranges.

    The class of a word depends on its last two bytes; the end has class 0.
    """
    raw, offsets = text_bytes(column)
    words = words_of(raw, offsets)
    last = raw[words.end - 1].astype(np.uint64)
    second = raw[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    letters = last % np.uint64(32) + second % np.uint64(32) * np.uint64(32) + (last >> np.uint64(7) << np.uint64(10))
    kind = (mix(letters) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    ends = words.first[1:]
    return np.insert(words.hash, ends, END), np.insert(kind, ends, 0), words.first + np.arange(len(words.first))


def _triples(kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each token's class and the two before it; a text starts after two ends."""
    one, two = np.append(0, kind[:-1]), np.append([0, 0], kind[:-2])[: len(kind)]
    two[first[:-1] + 1 - (np.diff(first) < 2)] = 0
    two[first[:-1]] = 0
    return (two * CLASSES + one) * CLASSES + kind


def count_words(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts (word, class, times) and counts of class triples (triple, times) of all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples, held = np.zeros(CLASSES**3, np.int64), []

        def merged() -> list[np.ndarray]:
            word, kind, times = (np.concatenate(c) for c in zip(*held))
            found, at, which = np.unique(word, return_index=True, return_inverse=True)
            return [found, kind[at], np.bincount(which, times).astype(np.int64)]

        for batch in slices(batches):
            word, kind, first = _tokens(batch["text"])
            triples += np.bincount(_triples(kind, first), minlength=CLASSES**3)
            found, at, times = np.unique(word, return_index=True, return_counts=True)
            held.append([found, kind[at], times])
            if len(held) > 1 and sum(len(h[0]) for h in held) > HELD_WORDS:
                held = [merged()]
                if len(held[0][0]) > HELD_WORDS // 2:
                    yield _rows(*held[0])
                    held = []
        if held:
            yield _rows(*merged())
        some = np.flatnonzero(triples)
        if len(some):
            yield _rows(some, np.full(len(some), -1), triples[some])

    def _rows(word: np.ndarray, kind: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind.astype(np.int32)), pa.array(times)], ["word", "class", "times"])

    counted = docs.select("text").mapInArrow(count, "word long, class int, times long")
    total = saved(counted.groupBy("word", "class").agg(F.sum("times").alias("times")), "counts")
    return total.where("class >= 0"), total.where("class < 0").select(F.col("word").alias("triple"), "times")


def train(triples: np.ndarray, times: np.ndarray, seed: int = 3) -> np.ndarray:
    """log10 probabilities of each class (last axis) after each pair of classes, from counts of triples."""
    rng = np.random.default_rng(seed)
    two, one, kind = triples // CLASSES**2, triples // CLASSES % CLASSES, triples % CLASSES
    share = np.bincount(kind, times, CLASSES) + 0.5
    noise = np.log(share / share.sum()).astype(np.float32)
    reach, noise_reach = np.cumsum(times) / times.sum(), np.cumsum(np.exp(noise, dtype=np.float64))
    inputs = [rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32) for _ in range(2)]  # position and class in one
    outputs, bias = rng.normal(0, 0.1, (CLASSES, DIMENSIONS)).astype(np.float32), noise.copy()
    params = [*inputs, outputs, bias]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    one_hot = np.eye(CLASSES, dtype=np.float32)
    for step in range(1, STEPS + 1):
        at = np.minimum(np.searchsorted(reach, rng.random(BATCH)), len(times) - 1)
        a, b = two[at], one[at]
        drawn = np.minimum(np.searchsorted(noise_reach, rng.random(NOISE)), CLASSES - 1)  # shared by the batch
        predicted = inputs[0][a] + inputs[1][b]
        true = (predicted * outputs[kind[at]]).sum(1) + bias[kind[at]] - noise[kind[at]] - np.log(NOISE)
        false = predicted @ outputs[drawn].T + bias[drawn] - noise[drawn] - np.log(NOISE)
        up, down = (x.astype(np.float32) / BATCH for x in (1 / (1 + np.exp(true)), -1 / (1 + np.exp(-false))))
        back = up[:, None] * outputs[kind[at]] + down @ outputs[drawn]
        first, second, target, other = (one_hot[x].T for x in (a, b, kind[at], drawn))
        grads = [first @ back, second @ back, target @ (up[:, None] * predicted) + other @ (down.T @ predicted), target @ up + other @ down.sum(0)]
        rate = 0.02 * (1 - step / (STEPS + 1))
        for p, g, m, s in zip(params, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    context = (inputs[0][:, None] + inputs[1][None]).reshape(-1, DIMENSIONS)
    logits = context @ outputs.T + bias
    logits -= logits.max(1, keepdims=True)
    return ((logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)).astype(np.float32).reshape(-1)


def score(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text), learning from those for which ``learn_from`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (from word counts alone) and score (of the model), both log10
    probabilities of the whole text. Null and empty texts have the end token only.
    """
    session = docs.sparkSession
    counts, triples = count_words(docs.where(learn_from))
    by_class = {r["class"]: (r["n"], r["v"]) for r in counts.groupBy("class").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    tokens, distinct = (sum(x[i] for x in by_class.values()) for i in (0, 1))
    rows = triples.toPandas()
    if len(rows):
        table = train(rows["triple"].to_numpy(), rows["times"].to_numpy())
    else:
        table = np.full(CLASSES**3, -np.log10(CLASSES), np.float32)
    sizes = np.array([by_class.get(c, (0, 0)) for c in range(CLASSES)], float)
    within = np.log10(sizes[:, 0] + SMOOTHING * (sizes[:, 1] + 1))
    levels = {r[0]: r[1] for r in counts.groupBy(F.floor(F.log2("times") * 4).alias("level")).count().collect()}  # a few dozen
    least, total = max(levels, default=0) + 1, 0
    while levels and least > min(levels) and total + levels.get(least - 1, 0) <= SHARED_WORDS:
        least -= 1
        total += levels.get(least, 0)
    frequent = F.floor(F.log2("times") * 4) >= least
    top = counts.where(frequent).select("word", "times").toPandas().sort_values("word")
    shared = session.sparkContext.broadcast((table, within, top["word"].to_numpy(), top["times"].to_numpy()))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, within, known, times = shared.value
        value, row_id = np.log10(times + SMOOTHING), TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            word, kind, first = _tokens(batch["text"])
            word, n = word.view(np.int64), batch.num_rows
            row = np.repeat(np.arange(n), np.diff(first))
            found, which = np.unique(word, return_inverse=True)
            at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
            hit = known[at] == found if len(known) else np.zeros(len(found), bool)
            counted = np.where(hit, value[at] if len(known) else 0, 0)[which]
            classes = np.bincount(row, table[_triples(kind, first)] - within[kind], n)
            sums, seen = np.bincount(row, counted, n), np.bincount(row, hit[which], n).astype(np.int64)
            ids = row_id + np.arange(n)
            yield _part(ids, batch["doc_id"], pa.nulls(n, pa.int64()), np.diff(first), seen, sums, classes)
            rare = np.flatnonzero(~hit[which])
            if len(rare):
                empty = pa.nulls(len(rare), pa.int64()), np.zeros(len(rare), np.int64), np.zeros(len(rare))
                yield _part(ids[row[rare]], empty[0], pa.array(word[rare]), empty[1], empty[1], empty[2], empty[2])
            row_id += n

    def _part(*columns) -> pa.RecordBatch:
        names = ["row", "doc_id", "word", "n_tokens", "n_known", "counted", "classes"]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    schema = "row long, doc_id long, word long, n_tokens long, n_known long, counted double, classes double"
    scored = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(parts, schema), "scores")
    rare = (
        scored.where("word is not null").select("row", "word").join(counts.where(~frequent).select("word", "times"), "word", "left")
        .groupBy("row").agg(F.count("times").alias("more_known"), F.sum(F.log10(F.coalesce("times", F.lit(0)) + SMOOTHING)).alias("more"))
    )
    whole = scored.where("word is null").drop("word").join(rare, "row", "left")
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(tokens + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (counted + F.col("classes")).alias("score"),
    )
