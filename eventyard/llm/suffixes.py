"""Finds text that repeats across documents with sparse suffix arrays.

Suffixes are kept only where the text itself chooses to: at the least hash of each
window of word runs, so that equal passages keep equal suffixes. Kept suffixes are
dealt out by their first words and sorted by the words that follow; the longest
match of a suffix is then next to it. Matches are extended to the left and right
and joined into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventyard.llm.groups import whole_groups
from eventyard.llm.tables import saved
from eventyard.llm.words import mix, slices, text_bytes, words_of

SPAN_WORDS = 50
RUN_WORDS = 8
#: Runs of which the least is kept; a span of 50 words keeps a suffix with 25 words in it at least.
WINDOW_RUNS = 19
START_WORDS = 24
#: Words compared on either side of a kept position. Later positions go on from there.
LEFT_WORDS, RIGHT_WORDS = 26, 56


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        out[: len(out) - j] = out[: len(out) - j] * np.uint64(0x9E3779B97F4A7C15) + words[j:]
    return mix(out)


def _around(words: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words before (nearest first) and from each place, as 32-bit codes; 0 is beyond the text."""
    shift = np.concatenate([-1 - np.arange(LEFT_WORDS), np.arange(RIGHT_WORDS)])
    place = at[:, None] + shift
    inside = (place >= first[row][:, None]) & (place < first[row + 1][:, None])
    return np.where(inside, (words[np.where(inside, place, 0)] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))


def _kept(docs: DataFrame) -> DataFrame:
    """doc_id, place (a word's number), start (hash of the next 24 words) and around (of all compared words)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(*text_bytes(batch["text"]))
            n = len(words.hash)
            if n < START_WORDS:
                continue
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            low = _rolled(words.hash, RUN_WORDS)
            windows = np.lib.stride_tricks.sliding_window_view(low, WINDOW_RUNS)
            at = np.unique(windows.argmin(1) + np.arange(len(windows)))
            at = at[at + START_WORDS <= words.first[row[at] + 1]]
            around = np.zeros(len(at), np.uint64)
            for part in np.array_split(np.arange(len(at)), len(at) // 50_000 + 1):
                codes = _around(words.hash, words.first, row[at[part]], at[part])
                for j in range(codes.shape[1]):
                    around[part] = mix(around[part] * np.uint64(31) + codes[:, j])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row[at])), pa.array(at - words.first[row[at]]), pa.array(_rolled(words.hash, START_WORDS)[at].view(np.int64)), pa.array(around.view(np.int64))],
                ["doc_id", "place", "start", "around"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(compute, "doc_id long, place long, start long, around long")


def _suffixes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """start, around, before and suffix (words as big-endian codes) of the places ``wanted``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(*text_bytes(batch["text"]))
            places = batch["places"]
            row = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            fields = places.flatten().flatten()
            at = words.first[row] + fields[0].to_numpy()
            codes = _around(words.hash, words.first, row, at).astype(">u4")
            before, suffix = (pa.array([x.tobytes() for x in part], pa.binary()) for part in (codes[:, :LEFT_WORDS], codes[:, LEFT_WORDS:]))
            yield pa.RecordBatch.from_arrays([fields[1], fields[2], before, suffix], ["start", "around", "before", "suffix"])

    places = wanted.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("place", "start", "around")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return texts.join(places.hint("merge"), "id").select("text", "places").mapInArrow(compute, "start long, around long, before binary, suffix binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far each suffix's matches of at least fifty words with its neighbours reach to the left and right.

    Neighbours are those in the order of the suffixes and those in the order of the
    words before them. Also tells how many words there are on either side.
    """
    for table in whole_groups(batches, "start"):
        start = table["start"].to_numpy()
        before = np.frombuffer(b"".join(table["before"].to_pylist()), ">u4").reshape(-1, LEFT_WORDS)
        suffix = np.frombuffer(b"".join(table["suffix"].to_pylist()), ">u4").reshape(-1, RIGHT_WORDS)
        left, right = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        backwards = np.concatenate([start.astype(">i8")[:, None].view(">u4"), before], 1)
        for order in (np.arange(len(start)), np.argsort(np.ascontiguousarray(backwards).view(f"S{4 * (2 + LEFT_WORDS)}")[:, 0], kind="stable")):
            a, b = order[:-1], order[1:]
            sides = [np.logical_and.accumulate((x[a] == x[b]) & (x[a] != 0), 1).sum(1) for x in (before, suffix)]
            long = (start[a] == start[b]) & (sides[0] + sides[1] >= SPAN_WORDS)
            for best, side in zip((left, right), sides):
                np.maximum.at(best, a, side * long)
                np.maximum.at(best, b, side * long)
        columns = (left, right, (before != 0).sum(1), (suffix != 0).sum(1))
        yield pa.RecordBatch.from_arrays([table["around"].combine_chunks(), *map(pa.array, columns)], ["around", "left", "right", "words_left", "words_right"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of at least fifty words in ``docs`` (doc_id, text) that occur in other documents, too.

    Returns doc_id, first_word and last_word (numbers from 0) and n_words. Words
    are compared in lower case. Null and short texts have no spans; rows without a
    doc_id are left out, and repeated rows of one doc_id count as one document.
    """
    kept = saved(_kept(docs), "places")
    several = kept.groupBy("start").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("start")
    # Written first, so that the join can split the places of a very common passage over tasks.
    shared = saved(kept.join(saved(several, "starts").hint("merge"), "start"), "places")
    # Places with all compared words equal need to be sorted only once.
    distinct = shared.groupBy("start", "around").agg(F.min(F.struct("doc_id", "place")).alias("at"), F.max("doc_id").alias("last"))
    distinct = saved(distinct.select("start", "around", "at.*", (F.col("last") != F.col("at.doc_id")).alias("copied")), "places")
    suffixes = _suffixes(docs, distinct).repartition("start").sortWithinPartitions("start", "suffix")
    sides = ["left", "right", "words_left", "words_right"]
    matches = suffixes.mapInArrow(_neighbours, "around long, left long, right long, words_left long, words_right long")
    matches = matches.groupBy("around").agg(*[F.max(c).alias(c) for c in sides])
    whole = F.col("copied") & (F.col("words_left") + F.col("words_right") >= SPAN_WORDS)
    found = distinct.join(matches, "around").select(
        "start", "around", *[F.when(whole, F.col(f"words_{side}")).otherwise(F.col(side)).alias(side) for side in ("left", "right")]
    ).where("right > 0")
    spans = shared.join(found, ["start", "around"]).select("doc_id", F.greatest(F.lit(0), F.col("place") - F.col("left")).alias("a"), (F.col("place") + F.col("right")).alias("b"))
    ordered = Window.partitionBy("doc_id").orderBy("a", "b")
    reach = F.max("b").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach >= F.col("a"), 0).otherwise(1)
    joined = spans.distinct().withColumn("opens", opens).withColumn("span", F.sum("opens").over(ordered))
    out = joined.groupBy("doc_id", "span").agg(F.min("a").alias("first_word"), (F.max("b") - 1).alias("last_word"))
    return out.drop("span").withColumn("n_words", F.col("last_word") - F.col("first_word") + 1).where(F.col("n_words") >= SPAN_WORDS)
