"""Finds passages that repeat across documents, by MinHash bands of their paragraphs and by equal runs of words.

A paragraph is a line of at least eight words. Equal paragraphs are joined first;
all different ones that share a band of minimum hashes are then compared exactly.
Components of similar paragraphs are classes.

Passages also start or end within a line, or consist of short lines. So every run
of 25 words that another document has counts as repeated, wherever its lines
break. To find them, the text itself chooses one anchor for each run; only runs
whose anchor occurs in several documents are compared.

Neighbouring repeated words of a document form a passage, which counts from fifty
words on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.groups import roots, whole_groups
from eventyard.llm.similarity_join import BLOCK, _blocks
from eventyard.llm.tables import components, discard, saved
from eventyard.llm.words import Words, minhashes, mix, shingles, slices, text_bytes, words_of

SIMILARITY = 0.8
PARAGRAPH_WORDS = 8
PASSAGE_WORDS = 50
#: Repeated words of a passage in every so many; the others are in short lines or changed.
REPEATED, OF_WORDS = 4, 5
#: Words in a row that count as repeated if another document has them, and those of an anchor.
RUN_WORDS, ANCHOR_WORDS = 25, 8
#: Pairs at the threshold share one of 8 bands of 3 hashes with a probability of 0.995.
BANDS, BAND_ROWS = 8, 3


def _lines(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch; for each line with words its row, its number in the text (from 0) and its range of words."""
    raw, offsets = text_bytes(column)
    words = words_of(raw, offsets)
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    line = breaks[words.start] - breaks[offsets[row]]
    new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(line) != 0))) if len(row) else np.zeros(0, np.int64)
    return words, row[new], line[new], np.append(new, len(row))


def _versions(docs: DataFrame) -> DataFrame:
    """doc_id, version (tells different texts under one id apart) and text."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null")


def _paragraphs(docs: DataFrame) -> DataFrame:
    """Every line with words: doc_id, version, line, n_words; from eight words on also key (a hash of its words) and bands."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, row, line, first = _lines(batch["text"])
            if not len(row):
                continue
            n = np.diff(first)
            place = np.arange(len(words.hash)) - np.repeat(first[:-1], n)
            key = np.add.reduceat(mix(words.hash + place.astype(np.uint64)), first[:-1])
            low = minhashes(*shingles(words.hash, first), BANDS * BAND_ROWS).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            band = mix(np.arange(BANDS, dtype=np.uint64)) + np.zeros((len(row), 1), np.uint64)
            for j in range(BAND_ROWS):
                band = mix(band ^ low[:, :, j])
            short = n < PARAGRAPH_WORDS
            band = band[~short]
            at = np.concatenate([[0], np.cumsum(np.where(short, 0, BANDS))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(at), pa.array(band.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("doc_id", "version")), pa.array(line), pa.array(n), pa.array(key.view(np.int64), mask=short), bands],
                ["doc_id", "version", "line", "n_words", "key", "bands"],
            )

    return _versions(docs).mapInArrow(compute, "doc_id long, version long, line long, n_words long, key long, bands array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """key and the set of shingles of the paragraphs ``wanted`` (key, doc_id, version, line)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, row, line, first = _lines(batch["text"])
            values, at = shingles(words.hash, first)
            number = {(r, k): i for i, (r, k) in enumerate(zip(row.tolist(), line.tolist()))}
            keys, sets = [], []
            for r, places in enumerate(batch["places"].to_pylist()):
                for x in places:
                    i = number.get((r, x["line"]))
                    if i is not None:
                        keys.append(x["key"])
                        sets.append(np.unique(values[at[i] : at[i + 1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["key", "grams"])

    places = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("key", "line")).alias("places"))
    texts = _versions(docs).join(places.hint("merge"), ["doc_id", "version"]).select("text", "places")
    return texts.mapInArrow(compute, "key long, grams array<long>").dropDuplicates(["key"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each member of a block to the smallest one that it is similar to, directly or not; compares all pairs."""
    for table in whole_groups(batches, "block"):
        block, key, side, apart = (table[c].to_numpy() for c in ("block", "key", "side", "apart"))
        grams = table["grams"].combine_chunks()
        sizes = pc.list_value_length(grams).to_numpy().astype(np.int64)
        values, first = grams.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
        found = []
        for i, j in zip(starts[:-1], starts[1:]):
            if j - i < 2:
                continue
            known, token = np.unique(values[first[i] : first[j]], return_inverse=True)
            member, shared = np.repeat(np.arange(j - i), sizes[i:j]), np.zeros((j - i, j - i), np.float32)
            width = max(1, (8 << 20) // int(j - i))
            for low in range(0, len(known), width):
                part = (token >= low) & (token < low + width)
                has = np.zeros((j - i, min(width, len(known) - low)), np.float32)
                has[member[part], token[part] - low] = 1
                shared += has @ has.T
            linked = shared >= SIMILARITY * (sizes[i:j, None] + sizes[None, i:j] - shared) - 1e-6
            if apart[i]:
                linked &= side[i:j, None] != side[None, i:j]
            root = roots(int(j - i), *np.nonzero(linked))
            moved = np.flatnonzero(root != np.arange(j - i))
            found.append((key[i + moved], key[i + root[moved]]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])


def _classes(docs: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """key, class, keeper: paragraphs that occur, alike, in several documents; the keeper is the smallest doc_id."""
    distinct = saved(
        paragraphs.where("key is not null").groupBy("key")
        .agg(F.min(F.struct("doc_id", "version", "line")).alias("at"), F.max("doc_id").alias("last"), F.first("bands").alias("bands")),
        "paragraphs",
    )
    banded = distinct.select("key", F.explode(F.array_distinct("bands")).alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("key")).alias("members")).where("size > 1")
    # Bands with the same members need to be compared only once.
    sizes = saved(sizes.groupBy("members", "size").agg(F.min("band").alias("band")).select("band", "size"), "bands")
    met = saved(banded.join(sizes.hint("merge"), "band"), "bands")
    wanted = met.select("key").distinct().join(distinct, "key").select("key", "at.doc_id", "at.version", "at.line")
    sets = saved(_shingle_sets(docs, wanted), "sets")
    blocks = _blocks(met, "band", "size", "key", BLOCK, "block").select("block", "key", "side", "apart")
    blocks = saved(blocks, "blocks")
    compared = blocks.join(sets.hint("merge"), "key").repartition("block").sortWithinPartitions("block", "key")
    groups = components(compared.mapInArrow(_compare, "a long, b long"))
    discard(sizes, met, sets, blocks)
    joined = distinct.select("key", F.col("at.doc_id").alias("first"), "last").join(groups.withColumnRenamed("node", "key"), "key", "left")
    joined = joined.withColumn("class", F.coalesce("component", "key")).drop("component")
    span = joined.groupBy("class").agg(F.min("first").alias("keeper"), F.max("last").alias("latest")).where("keeper <> latest")
    classes = saved(joined.select("key", "class").join(span.select("class", "keeper"), "class"), "classes")
    discard(distinct)
    return classes


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on."""
    out = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        out[: len(out) - j] = out[: len(out) - j] * np.uint64(0x9E3779B97F4A7C15) + words[j:]
    return mix(out)


def _anchors(docs: DataFrame) -> DataFrame:
    """A row per anchor: doc_id, version, place and n_runs (first of its runs and their number), anchor and around (hashes of it and of all its runs)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(*text_bytes(batch["text"]))
            if len(words.hash) < RUN_WORDS:
                continue
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            low = _rolled(words.hash, ANCHOR_WORDS)
            at = np.lib.stride_tricks.sliding_window_view(low, RUN_WORDS - ANCHOR_WORDS + 1).argmin(1)
            run = np.flatnonzero(np.arange(len(at)) + RUN_WORDS <= words.first[row[: len(at)] + 1])
            if not len(run):
                continue
            at = at[run] + run
            new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            n = np.diff(np.append(new, len(run)))
            number = (np.arange(len(run)) - np.repeat(new, n)).astype(np.uint64)
            around = np.add.reduceat(mix(_rolled(words.hash, RUN_WORDS)[run] + number), new)
            first = run[new]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].take(pa.array(row[first])) for c in ("doc_id", "version")), pa.array(first - words.first[row[first]]), pa.array(n),
                    pa.array(low[at[new]].view(np.int64)), pa.array(around.view(np.int64)),
                ],
                ["doc_id", "version", "place", "n_runs", "anchor", "around"],
            )

    return _versions(docs).mapInArrow(compute, "doc_id long, version long, place long, n_runs long, anchor long, around long")


def _runs(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """around, number, run (a hash of its words), doc_id and last of all runs of the anchors ``wanted``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(*text_bytes(batch["text"]))
            rolled, places = _rolled(words.hash, RUN_WORDS), batch["places"]
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(places).to_numpy())
            place, n, around, last = (x.to_numpy() for x in places.flatten().flatten())
            which = np.repeat(np.arange(len(n)), n)
            number = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            run = rolled[words.first[row[which]] + place[which] + number]
            yield pa.RecordBatch.from_arrays(
                [pa.array(around[which]), pa.array(number), pa.array(run.view(np.int64)), batch["doc_id"].take(pa.array(row[which])), pa.array(last[which])],
                ["around", "number", "run", "doc_id", "last"],
            )

    places = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("place", "n_runs", "around", "last")).alias("places"))
    texts = _versions(docs).join(places.hint("merge"), ["doc_id", "version"]).select("doc_id", "text", "places")
    return texts.mapInArrow(compute, "around long, number long, run long, doc_id long, last long")


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, version, place, anchor, repeated and extra: which runs from ``place`` on (as bits) other documents have, and ones with a smaller doc_id."""
    every = saved(_anchors(docs), "anchors")
    several = every.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("anchor")
    several = saved(several, "anchors")  # written, so that Spark can split a frequent anchor's rows over several join tasks
    anchors = saved(every.join(several.hint("merge"), "anchor"), "anchors")
    discard(every, several)
    # Anchors with equal surroundings have equal runs, so that one of them stands for all.
    wanted = anchors.groupBy("anchor", "around").agg(F.min(F.struct("doc_id", "version", "place", "n_runs")).alias("at"), F.max("doc_id").alias("last"))
    runs = saved(_runs(docs, wanted.select("around", "at.*", "last")), "runs")
    keepers = saved(runs.groupBy("run").agg(F.min("doc_id").alias("keeper"), F.max("last").alias("latest")).where("keeper <> latest").select("run", "keeper"), "runs")
    found = saved(runs.join(keepers.hint("merge"), "run").groupBy("around").agg(F.collect_set(F.struct("number", "keeper")).alias("runs")), "runs")
    discard(runs, keepers)

    def bits(which) -> F.Column:
        return F.aggregate(F.filter("runs", which), F.lit(0).cast("long"), lambda sum_, x: sum_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), x["number"].cast("int"))))

    return anchors.join(found.hint("merge"), "around").select(
        "doc_id", "version", "place", "anchor", bits(lambda x: F.lit(True)).alias("repeated"), bits(lambda x: x["keeper"] < F.col("doc_id")).alias("extra")
    )


def _covered(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in a range ``a[i]`` to ``b[i]``."""
    return np.cumsum(np.bincount(a, minlength=n + 1) - np.bincount(b, minlength=n + 1))[:n] > 0


def _stretches(start: np.ndarray, end: np.ndarray, so_far: np.ndarray) -> list[tuple[int, int]]:
    """Joins repeated ranges of words into the longest stretches that are long enough and of which enough is repeated."""
    opens, closes = (OF_WORDS * so_far[x] - REPEATED * x for x in (start, end))
    best = np.maximum.accumulate(closes[::-1])[::-1]
    until = end[np.searchsorted(-best, -opens, "right") - 1]
    out: list[tuple[int, int]] = []
    for a, b in zip(start.tolist(), until.tolist()):
        if b - a >= PASSAGE_WORDS:
            if out and a <= out[-1][1]:
                out[-1] = (out[-1][0], max(b, out[-1][1]))
            else:
                out.append((a, b))
    return out


def _join_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of documents from their lines and repeated runs."""
    for batch in batches:
        if not batch.num_rows:
            continue
        per_doc = pc.list_value_length(batch["lines"]).to_numpy()
        line, size, group, again = (pc.fill_null(x, 0).to_numpy() for x in batch["lines"].flatten().flatten())
        similar = batch["lines"].flatten().field("class").is_valid().to_numpy(zero_copy_only=False)
        until = np.cumsum(size)
        since, total = until - size, int(until[-1])
        doc = np.repeat(np.arange(batch.num_rows), per_doc)
        base = since[np.cumsum(per_doc) - per_doc]
        place, anchor, repeated, extra = (x.to_numpy() for x in batch["runs"].flatten().flatten())
        place = place + np.repeat(base, pc.list_value_length(batch["runs"]).to_numpy())
        ranges = []
        for lines, bits in ((similar, repeated), (again > 0, extra)):
            which, number = np.nonzero(bits[:, None] >> np.arange(RUN_WORDS) & 1)
            a = place[which] + number
            ranges.append((_covered(total, np.append(since[lines], a), np.append(until[lines], a + RUN_WORDS)), which, a))
        (marked, which, at), (known, *_) = ranges
        # A few short lines between paragraphs that go stay.
        short = size < PARAGRAPH_WORDS
        edge = np.flatnonzero(np.concatenate([[True], (short[1:] != short[:-1]) | (doc[1:] != doc[:-1]), [True]]))
        for i, j in zip(edge[:-1], edge[1:]):
            if short[i] and 0 < i and j < len(line) and doc[i - 1] == doc[j] and again[i - 1] and again[j] and since[j] - since[i] < RUN_WORDS:
                known[since[i] : since[j]] = False
        order = np.argsort(at, kind="stable")
        at, which = at[order], which[order]
        of_line = np.repeat(np.arange(len(line)), size)
        start = np.flatnonzero(np.append(True, (marked[1:] != marked[:-1]) | (of_line[1:] != of_line[:-1])))
        end = np.append(start[1:], total)
        # Many other words in one line end a passage; short lines and changed words go on with it.
        part = np.cumsum(~marked[start] & (end - start >= PARAGRAPH_WORDS))
        of_doc, keep = doc[of_line[start]], marked[start]
        start, end, part, of_doc = start[keep], end[keep], part[keep], of_doc[keep]
        so_far = np.concatenate([[0], np.cumsum(marked)])
        cuts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (of_doc[1:] != of_doc[:-1]), [True]])) if len(start) else []
        found = []
        for i, j in zip(cuts[:-1], cuts[1:]):
            if end[j - 1] - start[i] < PASSAGE_WORDS:
                continue
            for a, b in _stretches(start[i:j], end[i:j], so_far):
                d, first, last = int(of_doc[i]), int(of_line[a]), int(of_line[b - 1])
                inside = slice(first, last + 1)
                changes = np.flatnonzero(np.diff(np.concatenate([[False], known[a:b], [False]]))) + a - base[d]
                whole = [k for k in range(first, last + 1) if known[since[k] : until[k]].all()]
                anchors = anchor[which[np.searchsorted(at, a) : np.searchsorted(at, b)]]
                found.append({
                    "doc_id": batch["doc_id"][d].as_py(), "version": batch["version"][d].as_py(), "first_line": int(line[first]), "last_line": int(line[last]),
                    "first_word": int(a - base[d]), "last_word": int(b - 1 - base[d]), "n_words": b - a,
                    "class_ids": np.unique(np.append(group[inside][similar[inside]], anchors)).tolist(), "extra_lines": line[whole].tolist(),
                    "extra_words": [{"first": x, "last": y - 1} for x, y in changes.reshape(-1, 2).tolist()],
                })
        if found:
            yield pa.RecordBatch.from_pylist(found, _PASSAGES)


_PASSAGES = pa.schema([
    *((c, pa.int64()) for c in ("doc_id", "version", "first_line", "last_line", "first_word", "last_word", "n_words")),
    *((c, pa.list_(pa.int64())) for c in ("class_ids", "extra_lines")), ("extra_words", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
])


def _passages(docs: DataFrame) -> DataFrame:
    paragraphs = saved(_paragraphs(docs), "lines")
    lines = paragraphs.drop("bands").join(_classes(docs, paragraphs), "key", "left")
    again = F.coalesce((F.col("keeper") < F.col("doc_id")).cast("long"), F.lit(0).cast("long"))
    lines = lines.select("doc_id", "version", F.struct("line", "n_words", "class", again.alias("again")).alias("in_line"))
    runs = _repeated_runs(docs).select("doc_id", "version", F.struct("place", "anchor", "repeated", "extra").alias("run"))
    grouped = lines.unionByName(runs, allowMissingColumns=True).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set("in_line")).alias("lines"), F.collect_set("run").alias("runs"), F.count("in_line.class").alias("similar")
    )
    schema = "doc_id long, version long, first_line long, last_line long, first_word long, last_word long, n_words long, class_ids array<long>, extra_lines array<long>, extra_words array<struct<first: long, last: long>>"
    return grouped.where((F.col("similar") > 0) | (F.size("runs") > 0)).drop("similar").mapInArrow(_join_repeats, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least fifty words in ``docs`` (doc_id, text) that other documents have, too.

    Returns a row per passage: doc_id, first_line, last_line, first_word and
    last_word (from 0), n_words, class_ids (of its paragraphs and of the anchors of
    its runs), and extra_lines and extra_words: the whole lines and the ranges of
    words that a document with a smaller doc_id has already. Short lines and single
    changed words within a passage belong to it; fewer than 25 words in short lines
    between two paragraphs are not listed as extra. Rows without doc_id are left out;
    repeated rows of one doc_id count as one document.
    """
    return _passages(docs).drop("version")


def _without_words(text: str, extra: np.ndarray) -> str:
    """``text`` without the words from ``extra[i, 0]`` to ``extra[i, 1]``, and without lines of which nothing is left."""
    words, _, line, first = _lines(pa.array([text]))
    raw = text.encode()
    gone = _covered(len(words.hash), extra[:, 0], extra[:, 1] + 1)
    out = raw.split(b"\n")
    begins = np.cumsum([0, *(len(x) + 1 for x in out)])
    for number, a, b in zip(line.tolist(), first[:-1].tolist(), first[1:].tolist()):
        if not gone[a:b].any():
            continue
        kept = np.flatnonzero(np.diff(np.concatenate([[False], ~gone[a:b], [False]]))).reshape(-1, 2) + a
        parts = [raw[begins[number] if x == a else words.start[x] : begins[number + 1] - 1 if y == b else words.end[y - 1]] for x, y in kept]
        out[number] = b" ".join(parts) if parts else None
    return b"\n".join(x for x in out if x is not None).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in the document with the smallest doc_id.

    Documents of which nothing is left go; all columns stay, and ``n_chars``, if
    there is one, is counted anew. Rows without doc_id stay as they are.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, extra: pd.Series) -> pd.Series:
        return pd.Series([t if x is None else _without_words(t, np.asarray(x, np.int64).reshape(-1, 2)) for t, x in zip(texts, extra)], dtype=object)

    ends = F.flatten(F.transform("extra_words", lambda x: F.array(x["first"], x["last"])))
    extra = _passages(docs).groupBy(F.col("doc_id").alias("other_document_id"), F.col("version").alias("other_document_version")).agg(F.flatten(F.collect_list(ends)).alias("other_document_extra")).where(F.size("other_document_extra") > 0)
    same = (F.col("doc_id") == F.col("other_document_id")) & (F.xxhash64("text") == F.col("other_document_version"))
    out = docs.join(extra.hint("merge"), same, "left").withColumn("text", shortened("text", "other_document_extra"))
    out = out.where(F.col("other_document_id").isNull() | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("other_document_id").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*docs.columns)
