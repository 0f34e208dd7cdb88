"""Word hashes, fingerprints, token records and packing."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventyard.llm import packing, records
from eventyard.llm.encoding import Encoder
from eventyard.llm.winnowing import GRAM_CHARS, WINDOW, fingerprints, likeness, winnow
from eventyard.llm.words import minhashes, shingles, slices, text_bytes, words_of
from tests.llm.helpers import ODD_TEXTS, frame, words


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_hashing_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["Some words of a made-up text. " * 60] * 5000})
    tracemalloc.start()
    try:
        for part in slices(iter([batch])):
            found = words_of(*text_bytes(part["text"]))
            minhashes(*shingles(found.hash, found.first), 24)
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


def test_equal_words_have_equal_hashes_wherever_they_are():
    found = words_of(*text_bytes(pa.array(["Ab cd", None, " cd\tAB  x", "", "é É"])))
    assert np.diff(found.first).tolist() == [2, 0, 3, 0, 2]
    a, b, c, d, x, low, high = found.hash.tolist()
    assert (a, b) == (d, c) and len({a, b, x, low, high}) == 5


def test_shingles_stay_within_a_text():
    found = words_of(*text_bytes(pa.array(["a b c d e f", "b c", "", "b c d e f"])))
    values, first = shingles(found.hash, found.first)
    assert np.diff(first).tolist() == [2, 1, 0, 1] and values[1] == values[3]


def test_winnowing_equals_the_definition_and_keeps_its_guarantee():
    rng = random.Random(1)
    text = "".join(rng.choice("ab") for _ in range(900)) + "a" * 200
    hashes, places = winnow(text)
    every = [winnow(text[i : i + GRAM_CHARS])[0][0] for i in range(len(text) - GRAM_CHARS + 1)]
    want = set()
    for a in range(len(every) - WINDOW + 1):
        part = every[a : a + WINDOW]
        want.add(a + max(i for i, h in enumerate(part) if h == min(part)))
    assert places.tolist() == sorted(want) and hashes.tolist() == [every[p] for p in places]
    shared = text[100 : 100 + GRAM_CHARS + WINDOW - 1]
    assert set(winnow("zz" + shared + "yy")[0]) & set(hashes)


def test_fingerprints_of_odd_texts(spark):
    rows = frame(spark, ODD_TEXTS).withColumn("own", fingerprints(F.col("text")))
    assert [r[0] for r in rows.select(likeness(F.col("own"), F.col("own"))).collect()] == [1.0] * len(ODD_TEXTS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_own_ids(name):
    # made up for the test: separators, marks and spaces where a tokenizer could join characters
    texts = [*ODD_TEXTS[:7], "It's  a test.\n\n Don't, 3.5\x1c!\x1d? é <|endoftext|> \x85end. ", "A.B,, c. ,", "İI ǅ ß"]
    mine = Encoder(tokenizer(name))
    for _ in range(2):
        for text, ids in zip(texts, mine.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == mine.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_records_come_back_in_order_and_damage_is_found(spark, scratch):
    docs = frame(spark, ODD_TEXTS).repartition(3)
    index = records.write_records(docs, f"file://{scratch}/records", tokenizer("word_bpe_49k.json"), end_id=1)
    back = records.read_records(index, f"file://{scratch}/records").orderBy("start").collect()
    assert [r.doc_id for r in back] == list(range(len(ODD_TEXTS)))
    own, start = Encoder(tokenizer("word_bpe_49k.json")), 0
    for row, ids in zip(back, own.encode(ODD_TEXTS)):
        assert row.start == start and bytes(row.ids) == ids + b"\1\0\0\0"
        start += row.n_tokens
    damaged = bytearray(records.frame(b"some ids"))
    damaged[14] ^= 1
    with pytest.raises(ValueError):
        records.unframe(memoryview(damaged))


def test_packing_is_gapless_complete_and_tight(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *(" ".join(words(rng, rng.randint(1, 900))) for _ in range(150))]
    pieces = packing.pack(frame(spark, texts).repartition(5), tokenizer("byte_bpe_50k.json")).toPandas()
    own = [ids + bytes(4) for ids in Encoder(tokenizer("byte_bpe_50k.json")).encode(texts)]
    for r in pieces.itertuples():
        assert zlib.crc32(own[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
    assert pieces.length.sum() * 4 == sum(map(len, own))
    ordered = pieces.sort_values(["sequence_id", "offset"])
    until = ordered.groupby("sequence_id").length.cumsum()
    assert (until - ordered.length == ordered.offset).all() and until.max() <= packing.SEQUENCE_TOKENS
    assert pieces.sequence_id.nunique() <= 1.02 * pieces.length.sum() / packing.SEQUENCE_TOKENS + 1


def test_empty_tables(spark, scratch):
    none = frame(spark, [])
    assert packing.pack(none, tokenizer("byte_bpe_50k.json")).count() == 0
    index = records.write_records(none, f"file://{scratch}/none", tokenizer("word_bpe_49k.json"), end_id=1)
    assert records.read_records(index, f"file://{scratch}/none").count() == 0
