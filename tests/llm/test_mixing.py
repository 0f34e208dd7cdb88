"""Shares, permutations and spans of mixed sources."""

from __future__ import annotations

import numpy as np
import pytest

from eventyard.llm.mixing import mix_sources, permuted, shard_counts, taken_words, targets


def test_targets_share_out_what_small_sources_cannot_give():
    assert targets([100, 100, 100], [1, 1, 1]).tolist() == [150, 150, 150]
    found = targets([1000, 10, 1000, 0], [1, 5, 1, 2])
    assert found.tolist() == [1497.5, 20, 1497.5, 0]
    assert targets([0, 0], [5, 2]).tolist() == [0, 0]


def test_permutations_are_one_to_one():
    for n in (1, 2, 3, 5, 64, 1000):
        for key in (0, 9):
            found = permuted(np.arange(n), np.full(n, n), np.full(n, key, np.uint64))
            assert sorted(found.tolist()) == list(range(n))


def test_shards_take_each_source_once():
    quota = np.array([5000, 0, 37, 800])
    for shards in (1, 2, 7):
        parts = [shard_counts(quota, shards, i, 3) for i in range(shards)]
        assert (sum(p[0] for p in parts) == quota).all()
        so_far = np.zeros(4, np.int64)
        for count, before in parts:
            assert (before == so_far).all()
            so_far += count
            assert abs(count.sum() - quota.sum() / shards) <= 2
    large = np.array([6 * 10**12, 10**12])
    parts = [shard_counts(large, 3, i, 3)[0] for i in range(3)]
    assert (sum(parts) == large).all()


@pytest.fixture
def docs(spark):
    # Sizes, sources and texts are made up: one hot source, tiny ones, null and empty texts, null and repeated ids.
    rng = np.random.default_rng(2)
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", " ".join(["w"] * int(rng.integers(0, 900)))) for i in range(300)]
    rows += [(None, "hot", "a b"), (None, "hot", "a b c"), (7, None, "x\ty z"), (7, None, None), (8, "empty", "")]
    return spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, source string, text string, block long")


def test_each_source_meets_its_target(docs):
    documents, spans = mix_sources(docs)
    found = taken_words(documents, spans).toPandas()
    assert len(found) == docs.count()
    assert (found["taken"] <= 2 * found["size"]).all()
    for _, rows in found.groupby("source", dropna=False):
        assert rows["source_size"].iloc[0] == rows["size"].sum()
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 1
    assert found.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * found["size"].sum())
    again = taken_words(*mix_sources(docs.repartition(3))).toPandas()
    order = ["source", "start", "size", "doc_id"]
    assert found.sort_values(order).reset_index(drop=True).equals(again[found.columns].sort_values(order).reset_index(drop=True))


def test_spans_lie_within_their_documents_and_fill_slots_alike(docs):
    documents, spans = mix_sources(docs)
    rows = spans.join(documents.where("size > 0").select("source", "start", "size"), ["source", "start"], "left").where("source is not null").toPandas()
    assert (rows["first_word"] >= 0).all() and (rows["first_word"] + rows["n_words"] <= rows["size"]).all()
    slots = spans.groupBy("shard", "slot").sum("n_words").toPandas()["sum(n_words)"]
    assert slots.max() == 256 and (slots == 256).mean() > 0.8


def test_empty_table(spark):
    documents, spans = mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"))
    assert documents.count() == spans.count() == taken_words(documents, spans).count() == 0
