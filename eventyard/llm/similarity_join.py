"""Joins documents whose sets of word shingles are similar, by chosen paths.

Documents with the same words are first joined into one representative. Each run
then splits all representatives on sampled minimum hashes of their shingles, that
is, on tokens which similar sets are likely to share: a path of chosen tokens
names a bucket. Small buckets are compared by brute force; larger ones are split
again on further tokens, unless a split no longer makes them smaller. Such a
bucket holds near copies of one text and is compared in blocks. Runs are repeated
until a pair at the threshold is found with the target recall.

Buckets only propose groups. Within each group all pairs are then checked exactly
on the whole texts, once, so links are exact and each is counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.groups import roots, whole_groups
from eventyard.llm.tables import components, saved
from eventyard.llm.words import minhashes, mix, shingles, slices, text_bytes, words_of

SIMILARITY = 0.8
RECALL = 0.999
SIGNATURE = 64
#: Tokens on which a set is split at each step of a path.
CHOSEN = 4
MAX_STEPS = 3
#: Members of a bucket that are compared at once.
BUCKET = 1000
#: Estimated similarity from which a pair is proposed: five standard errors below the threshold.
PROPOSED = 0.55
#: Texts of a group that one task compares with as many others.
BLOCK = 400


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, words (a hash of the sequence of words, null without words), n_words and signature."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_bytes(batch["text"])
            words = words_of(raw, offsets)
            n = np.diff(words.first)
            place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], n)
            total = np.concatenate([[0], np.cumsum(mix(words.hash + place.astype(np.uint64)), dtype=np.uint64)]).astype(np.uint64)
            sequence = (total[words.first[1:]] - total[words.first[:-1]]).view(np.int64)
            low = minhashes(*shingles(words.hash, words.first), SIGNATURE)
            flat = pa.array([x.tobytes() for x in low], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sequence, mask=n == 0), pa.array(n), flat], ["doc_id", "words", "n_words", "signature"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(compute, "doc_id long, words long, n_words long, signature binary")


def _split(rows: DataFrame, step: int) -> DataFrame:
    """Extends each row's path by ``CHOSEN`` tokens; which ones depends on the path alone."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch["path"].to_numpy(zero_copy_only=False).view(np.uint64)
            low = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
            known, which = np.unique(path, return_inverse=True)
            rank = mix(known[:, None] + np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            chosen = np.argpartition(rank, CHOSEN, axis=1)[:, :CHOSEN]
            for k in range(CHOSEN):
                at = chosen[which, k]
                token = low[np.arange(len(low)), at].astype(np.uint64) + (at.astype(np.uint64) << np.uint64(32))
                new = mix(mix(token + np.uint64(step)) ^ path)
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), batch["rep"], batch["within"]], ["path", "rep", "within"])

    return rows.mapInArrow(compute, "path long, rep long, within long")


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links members of each bucket to the smallest one that they are similar to, directly or not.

    Groups then have the same centre in every bucket, which leaves few links to join.
    """
    for table in whole_groups(batches, "bucket"):
        bucket, rep = table["bucket"].to_numpy(), table["rep"].to_numpy()
        low = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        left = np.repeat(np.append(starts[1:], len(bucket)), np.diff(np.append(starts, len(bucket)))) - np.arange(len(bucket))
        a, b, at, shift = [], [], np.flatnonzero(left > 1), 1
        while len(at):  # compares each row with the one `shift` rows further in its bucket
            alike = np.concatenate([(low[p] == low[p + shift]).mean(1) >= PROPOSED for p in np.array_split(at, len(at) // 50_000 + 1)])
            a.append(at[alike])
            b.append(at[alike] + shift)
            shift += 1
            at = at[left[at] > shift]
        if a:
            root = roots(len(bucket), np.concatenate(a), np.concatenate(b))
            moved = np.flatnonzero(root != np.arange(len(bucket)))
            yield pa.RecordBatch.from_arrays([pa.array(rep[moved]), pa.array(rep[root[moved]])], ["a", "b"])


def _blocks(rows: DataFrame, key: str, size: str, member: str, limit: int, name: str) -> DataFrame:
    """Copies each member of a large group to every pair of blocks that its own block is part of."""
    n = F.ceil(F.col(size) / limit)
    mine = F.pmod(F.xxhash64(member), n)
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda other: F.struct(F.least(mine, other).alias("lo"), F.greatest(mine, other).alias("hi")))
    return (
        rows.withColumn("side", mine).withColumn("pair", F.explode(pairs))
        .withColumn(name, F.xxhash64(key, "pair.lo", "pair.hi")).withColumn("apart", F.col("pair.lo") != F.col("pair.hi")).drop("pair")
    )


def _candidates(reps: DataFrame) -> DataFrame:
    """Links (a, b) between representatives that met in a bucket and look similar."""
    found_each = 1 - (1 - SIMILARITY) ** CHOSEN
    runs = max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - found_each**MAX_STEPS)))
    total = reps.count()
    rows = reps.select(F.explode(F.array(*[F.lit(r * 7919 + 1).cast("long") for r in range(runs)])).alias("path"), "rep", "signature", F.lit(total).cast("long").alias("within"))
    links = []
    for step in range(1, MAX_STEPS + 1):
        split = _split(rows, step)
        sizes = split.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        met = saved(split.join(sizes, "path"), "buckets")
        with_signature = reps.select("rep", "signature")
        last = F.lit(step == MAX_STEPS) | (F.col("size") * 2 > F.col("within")) | (F.col("size") <= BUCKET)
        ready = _blocks(met.where(last), "path", "size", "rep", BUCKET, "bucket").select("bucket", "rep").join(with_signature, "rep")
        links.append(saved(ready.repartition("bucket").sortWithinPartitions("bucket", "rep").mapInArrow(_propose, "a long, b long"), "links"))
        more = met.where(~last)
        if more.isEmpty():
            break
        rows = more.select("path", "rep", F.col("size").alias("within")).join(with_signature, "rep")
    out = links[0]
    for x in links[1:]:
        out = out.unionByName(x)
    return out


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a block: the smallest member that it is linked to, and the number of documents linked to it."""
    for table in whole_groups(batches, "block"):
        block = table["block"].to_numpy()
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        for at, n in zip(starts, np.diff(np.append(starts, len(block)))):
            group = table.slice(at, n)
            sets = []
            for part in slices(group.select(["text"]).to_batches()):
                words = words_of(*text_bytes(part["text"]))
                values, first = shingles(words.hash, words.first)
                sets += [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:])]
            sizes = np.array([len(s) for s in sets])
            shared = np.zeros((n, n), np.float32)
            member = np.repeat(np.arange(n), sizes)
            values, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            order = np.argsort(token, kind="stable")
            order = order[count[token[order]] > 1]
            tokens, token = np.unique(token[order], return_inverse=True)
            width = max(1, (8 << 20) // n)
            edges = np.searchsorted(token, np.arange(0, len(tokens) + width, width))
            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                has = np.zeros((n, width), np.float32)
                has[member[order[a:b]], token[a:b] - k * width] = 1
                shared += has @ has.T
            linked = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
            np.fill_diagonal(linked, False)
            if group["apart"][0].as_py():
                side = group["side"].to_numpy()
                linked &= side[:, None] != side[None, :]
            rep, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
            root = rep[roots(n, *np.nonzero(linked))]
            yield pa.RecordBatch.from_arrays([pa.array(rep), pa.array(root), pa.array(linked @ copies)], ["rep", "root", "links"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """Finds all documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

    Takes ``docs`` (doc_id, text) and returns a row per document: doc_id, class_id
    (the smallest doc_id that it is linked to, directly or through others) and
    n_links (documents similar to it). Texts of fewer than five words are one
    shingle. Documents without words have no links; rows without a doc_id are left
    out, and a doc_id that is repeated with the same words counts as a copy.
    """
    marked = saved(signatures(docs), "signatures")
    reps = saved(
        marked.where("words is not null").groupBy("words", "n_words")
        .agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")),
        "texts",
    )
    group = components(_candidates(reps.select("rep", "signature")))
    sizes = group.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = saved(group.join(sizes, "component").join(reps.select("rep", "copies", "words", "n_words"), F.col("node") == F.col("rep")).drop("node"), "groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(members.hint("merge"), "rep")
    blocks = _blocks(texts, "component", "size", "rep", BLOCK, "block").select("block", "rep", "copies", "side", "apart", "text")
    exact = saved(
        blocks.repartition("block").sortWithinPartitions("block", "rep").mapInArrow(_exact, "rep long, root long, links long"), "similar"
    )
    classes = components(exact.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("rep").agg(F.sum("links").alias("links"))
    result = (
        reps.drop("signature").join(links, "rep", "left").join(classes.withColumnRenamed("node", "rep"), "rep", "left")
        .select("words", "n_words", F.coalesce("component", "rep").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return marked.drop("signature").join(result, ["words", "n_words"], "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")
    )
