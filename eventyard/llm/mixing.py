"""Mixes the sources of a corpus to target weights, as spans of documents for each output shard.

A source's documents, in a fixed random order, form one stream of words, which is cut
into blocks of equal length. Output shards draw how many blocks they take of each
source from a multinomial distribution, given that all shards together meet every
source's target. A shard's slots are mapped through the source's own pseudorandom
permutation of its blocks, which repeats nothing before all has been taken, and are
then joined with the blocks by index. Every shard finds its own share and place from the seed
alone, so that no task sees the whole plan and a repeated run gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventyard.llm.tables import saved
from eventyard.llm.words import mix, slices, text_bytes, words_of

BLOCK_WORDS = 256
#: Blocks of an output shard.
SHARD_BLOCKS = 4096
#: Documents whose places in the stream are counted in one task.
TASK_DOCUMENTS = 1 << 20
SHARE, MOST = 1.5, 2.0
_DRAWN = 10**9  # numpy draws from fewer blocks only; shares of more are as good as exact


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST) -> np.ndarray:
    """Words to take of each source: ``share`` times all words by weight, but at most ``most`` times a source's own.

    What a source can't give is shared among the others by weight.
    """
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    out, full = np.zeros(len(size)), size == 0
    left = share * size.sum()
    while (~full).any():
        out[~full] = left * weight[~full] / weight[~full].sum()
        over = ~full & (out > most * size)
        if not over.any():
            break
        out[over], full = most * size[over], full | over
        left = share * size.sum() - out[full].sum()
    return out


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of ``n`` places, chosen by ``key``, takes each index: a Feistel cipher that walks on while outside."""
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for i in range(4):
            left, right = right, left ^ (mix(right + k + np.uint64(i * 0x9E3779B9)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def shard_counts(quota: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each source in one shard, and those in all shards before it.

    Halves the shards and draws the first half's part until one shard is left; the
    draws depend on the seed and the halves alone.
    """
    low, high, here, before = 0, shards, quota.astype(np.int64), np.zeros(len(quota), np.int64)
    while high - low > 1:
        middle, total = (low + high) // 2, int(here.sum())
        part = total * (middle - low) // (high - low)
        if total < _DRAWN:
            first = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(here, part, method="marginals")
        else:
            ends = np.concatenate([[0], np.cumsum(here)])
            first = np.diff([int(x) * part // total for x in ends])
        if shard < middle:
            high, here = middle, first
        else:
            low, here, before = middle, here - first, before + first
    return here, before


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words between ASCII white space) and content (a hash that orders the documents)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(*text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(np.diff(words.first)), batch["content"]], ["doc_id", "source", "size", "content"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text", F.xxhash64("doc_id", "text").alias("content"))
    return saved(rows.mapInArrow(count, "doc_id long, source string, size long, content long"), "sizes")


def _streamed(sized: DataFrame) -> DataFrame:
    """Adds ``start``: the words of the same source before each document, in the order of ``content``."""
    parts = max(1, -(-sized.count() // TASK_DOCUMENTS))
    rows = sized.withColumn("part", F.pmod(F.col("content"), F.lit(parts)))
    totals = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "part").orderBy("content", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    return placed.join(base, same).select("doc_id", "source", "size", (F.col("base") + F.col("start")).alias("start"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Mixes ``docs`` (doc_id, source, text); returns the documents and the spans that the mix takes of them.

    ``weights`` go to the sources in code point order, null last, and start again
    after the last weight. The mix has one and a half times all words; no source gives more
    than twice its own. There is one row per document: doc_id, source, size, start
    (its place in the source's stream), source_size and target; and one per span: shard and
    slot (its place in the mix), source, start (of its document), first_word and n_words.

    Null texts and those without words have size 0 and no spans. Rows are told apart by their
    place in the stream, so null or repeated doc_ids count as further documents. An
    empty table gives two empty ones. Other columns are left out.
    """
    spark = docs.sparkSession
    placed = saved(_streamed(sizes(docs)), "streams")
    # A row per source: as many as there can be weights.
    known = placed.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.col("source").asc_nulls_last()).collect()
    size = np.array([r.words for r in known], np.int64)
    target = targets(size, [weights[i % len(weights)] for i in range(len(known))])
    rows = [(i, r.source, r.words, float(t)) for i, (r, t) in enumerate(zip(known, target))]
    about = F.broadcast(spark.createDataFrame(rows, "number int, _source string, source_size long, target double"))
    documents = placed.join(about, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    wanted = np.round(target).astype(np.int64)
    whole, rest = size // BLOCK_WORDS, size % BLOCK_WORDS
    blocks = whole + (rest > 0)
    passes = wanted // np.maximum(size, 1)
    quota = passes * blocks + -(-(wanted - passes * size) // BLOCK_WORDS)
    shards = max(1, -(-int(quota.sum()) // SHARD_BLOCKS))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                count, before = shard_counts(quota, shards, shard, seed)
                number = np.repeat(np.arange(len(count)), count)
                index = np.arange(len(number)) - np.repeat(np.cumsum(count) - count, count) + before[number]
                turn, place = index // np.maximum(blocks, 1)[number], index % np.maximum(blocks, 1)[number]
                block, inner = place.copy(), place < whole[number]  # a shorter last block ends every pass
                key = mix((number[inner] + (turn[inner] << 32) + (seed << 48)).astype(np.uint64))
                block[inner] = permuted(place[inner], whole[number][inner], key)
                length = np.where(inner, BLOCK_WORDS, rest[number])
                length = np.minimum(length, wanted[number] - turn * size[number] - place * BLOCK_WORDS)  # the last slot may be cut
                slot = np.random.default_rng([seed, shard]).permutation(len(number))
                yield pd.DataFrame({"shard": shard, "slot": slot, "number": number, "block": block, "length": length})

    drawn = spark.range(0, shards if quota.sum() else 0, 1, min(shards, 10_000)).mapInPandas(slots, "shard long, slot long, number int, block long, length long")
    parts = documents.where("size > 0").select(
        "number", "source", "start", "size",
        F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}"))).alias("block"),
    )
    begin = F.col("block") * BLOCK_WORDS
    first, end = F.greatest("start", begin), F.least(F.col("start") + F.col("size"), begin + F.col("length"))
    spans = drawn.join(parts.hint("merge"), ["number", "block"]).where(first < end).select(
        "shard", "slot", "source", "start", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words")
    )
    return documents.drop("number"), spans


def taken_words(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with ``taken``: the words that the mix takes of each, repeats counted."""
    taken = spans.groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(F.sum("n_words").alias("taken"))
    same = (F.col("size") > 0) & (F.col("start") == F.col("_start")) & F.col("source").eqNullSafe(F.col("_source"))
    return documents.join(taken.hint("merge"), same, "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")).drop("_source", "_start")
