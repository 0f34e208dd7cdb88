"""Packs tokenized documents into as few fixed-length training sequences as possible.

Each task packs its own documents by best fit. Sequences that are nearly full are
done; the others become the items of the next round, in which fewer tasks each
merge the open sequences of several, until one small task has merged the rest.
Only lengths and places move between tasks, never texts or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.encoding import encoder
from eventyard.llm.tables import saved
from eventyard.llm.words import slices

SEQUENCE_TOKENS = 2048
#: Free tokens up to which a sequence counts as full before the last round.
SLACK = 4
#: Pieces that one task packs at once.
TASK_PIECES = 500_000
#: Open sequences of so many tasks meet in one task of the next round.
FAN_IN = 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, used long"
_NAMES = [x.split()[0] for x in PIECES.split(", ")]


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, longest first: each item's bin and offset there, and each bin's total length."""
    bins, offsets, totals = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    free: list[list[int]] = [[] for _ in range(size + 1)]  # bins by free space
    some = 0  # bit i is set if a bin has i tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = some >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                some &= ~(1 << room)
        else:
            room, chosen = size, len(totals)
            totals.append(0)
        bins[i], offsets[i] = chosen, totals[chosen]
        totals[chosen] += n
        if room > n:
            free[room - n].append(chosen)
            some |= 1 << (room - n)
    return bins, offsets, np.array(totals, np.int64)


def _packed(columns: list[np.ndarray], size: int, first_id: int) -> pa.RecordBatch:
    bins, offsets, totals = best_fit(columns[3], size)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, bins + first_id, offsets, totals[bins])], _NAMES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs ``docs`` (doc_id, text); returns a row per piece.

    A document is its ids and ``end_id``; null texts are empty. Documents of more
    than ``size`` tokens are cut into pieces of ``size``, of which the first takes
    the remainder. Returns doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers), sequence_id and offset in the sequence.
    Repeated rows are packed as often as they occur.
    """
    end = np.array([end_id], "<u4").tobytes()

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done, rows = TaskContext.get().partitionId(), 0, []

        def flush() -> pa.RecordBatch:
            nonlocal done, rows
            ids = pa.array([r[0] for r in rows], pa.int64())
            out = _packed([ids, *(np.array(c, t) for c, t in zip(list(zip(*rows))[1:], (np.int32, *[np.int64] * 3)))], size, (task << 32) + done)
            done, rows = done + len(rows), []
            return out

        for batch in slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"])):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if len(rows) >= TASK_PIECES:
                yield flush()
        if rows:
            yield flush()

    def merge(round_no: int):
        def merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
            if table is None or not table.num_rows:
                return
            old, used, offset = (table[c].to_numpy() for c in ("sequence_id", "used", "offset"))
            _, at, item = np.unique(old, return_index=True, return_inverse=True)
            bins, shifts, totals = best_fit(used[at], size)
            first_id = (round_no << 56) + (TaskContext.get().partitionId() << 32)
            new = {"sequence_id": bins[item] + first_id, "offset": offset + shifts[item], "used": totals[bins][item]}
            for name, values in new.items():
                table = table.set_column(table.column_names.index(name), name, pa.array(values))
            yield from table.to_batches()

        return merge_open

    packed = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(first_round, PIECES), "packing")
    full, tasks, round_no = [], packed.select(F.count_distinct(F.shiftright("sequence_id", 32))).first()[0], 0
    while tasks > 1:
        full.append(packed.where(F.col("used") >= size - SLACK))
        rest = packed.where(F.col("used") < size - SLACK)
        pieces, round_no = rest.count(), round_no + 1
        fewer = max(-(-tasks // FAN_IN), -(-pieces // TASK_PIECES))
        met = F.pmod(F.xxhash64("sequence_id"), F.lit(fewer))  # so many groups meet, also if Spark makes more partitions
        packed = saved(rest.repartition(fewer, met).mapInArrow(merge(round_no), PIECES), "packing")
        if fewer >= tasks:  # tasks are as large as they may be
            break
        tasks = fewer
    return reduce(DataFrame.unionByName, [*full, packed]).drop("used")
