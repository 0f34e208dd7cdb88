"""Token ids of documents in length-delimited binary record files with an offset index.

A record is one document's ids::

    length   8 bytes, unsigned little-endian: bytes of data
    check    4 bytes: masked CRC-32 of the length field
    data     the ids, unsigned little-endian, ``id_bytes`` each
    check    4 bytes: masked CRC-32 of the data

The index, a Parquet table, tells each document's file and offset, so a training
job can read records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventyard.llm.encoding import encoder
from eventyard.llm.words import slices

INDEX = "shard int, path string, doc_id long, offset long, n_tokens long, start_in_shard long"
READ_BYTES = 8 << 20


def masked(check: int) -> int:
    """Rotated and shifted, so that a checksum of data that holds checksums stays sound."""
    return (((check >> 15) | (check << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), data, struct.pack("<I", masked(zlib.crc32(data)))))


def unframe(buffer: memoryview) -> bytes:
    """The data of the record at the start of ``buffer``; raises ValueError if a checksum differs."""
    length, check = struct.unpack_from("<QI", buffer)
    if masked(zlib.crc32(buffer[:8])) != check:
        raise ValueError("record length is damaged")
    data = bytes(buffer[12 : 12 + length])
    if len(data) != length or masked(zlib.crc32(data)) != struct.unpack_from("<I", buffer, 12 + length)[0]:
        raise ValueError("record data is damaged")
    return data


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) and writes them in ascending ``doc_id`` order below ``folder``.

    Each task writes one shard under a name of its own, so a repeated task never
    touches another's file; the index names only files of tasks that succeeded.
    Null texts are empty and have the end id alone. Null ids come first.
    ``folder`` is a URI that all executors reach. Returns the index.
    """
    kind = {2: "<u2", 4: "<u4"}[id_bytes]
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(f"{folder}/shards")
        store.create_dir(root, recursive=True)
        path, out, offset, start = f"{root}/{shard:06d}-{uuid.uuid4().hex}.rec", None, 0, 0
        for batch in slices(batches):
            out = out or store.open_output_stream(path)
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer).encode(batch["text"])):
                ids = np.frombuffer(ids + end, "<u4")
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError("ids don't fit two bytes")
                record = frame(ids.astype(kind).tobytes())
                out.write(record)
                rows.append((shard, path, doc_id, offset, len(ids), start))
                offset += len(record)
                start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.string(), *[pa.int64()] * 4))],
                ["shard", "path", "doc_id", "offset", "n_tokens", "start_in_shard"],
            )
        if out:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """Reads the indexed records back: doc_id, start (ids of all documents before it), n_tokens, ids (4 bytes each)."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))  # a row per file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("in_shard").over(before), F.lit(0)).alias("base"))
    placed = index.join(F.broadcast(bases), "shard").select(
        "path", "offset", "doc_id", (F.col("base") + F.col("start_in_shard")).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        path, file, buffer, at = None, None, b"", 0
        for batch in batches:
            rows, size = [], 0
            for p, offset, doc_id, start in zip(*(c.to_pylist() for c in batch.columns)):
                if p != path:
                    path, file, buffer, at = p, store.open_input_file(p), b"", 0
                if not at <= offset <= at + len(buffer) - 12:
                    buffer, at = file.read_at(READ_BYTES, offset), offset
                need = 16 + struct.unpack_from("<Q", buffer, offset - at)[0]
                if offset + need > at + len(buffer):
                    buffer, at = file.read_at(max(need, READ_BYTES), offset), offset
                ids = np.frombuffer(unframe(memoryview(buffer)[offset - at :][:need]), f"<u{id_bytes}").astype("<u4")
                rows.append((doc_id, start, len(ids), ids.tobytes()))
                size += ids.nbytes
                if size > READ_BYTES:
                    yield _rows(rows)
                    rows, size = [], 0
            if rows:
                yield _rows(rows)

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids"])
