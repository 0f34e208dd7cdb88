"""Classifiers on held-out rows, and language model scores against plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventyard.llm import jobs, language_id, language_model, quality
from eventyard.llm.language_model import CLASSES
from eventyard.llm.words import text_bytes
from tests.llm.helpers import ODD_TEXTS, frame, words


def test_languages_of_held_out_documents(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, small_dir).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    docs = frame(spark, ODD_TEXTS)
    windows, *_ = language_id.windows_of(*text_bytes(pa.array(["the cat and the dog " * 9, "der Hund und die Katze " * 9])))
    network = language_id.train(windows, ["en", "de"])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, network).collect()}
    assert all(found[i] == ("und", 0.0) for i in (0, 1, 2, 4)) and all(found[i][0] in ("en", "de") for i in (3, 5, 6, 7, 8))
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_fractions_and_numerals_are_no_letters():
    assert not any(map(language_id.readable, (None, "", "½ ²", "Ⅷ ①", "12 _!")))
    assert all(map(language_id.readable, ("1 a", "中", "é", "ª")))


def test_quality_of_held_out_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    held = jobs.document_quality(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_quality_of_odd_texts_is_a_probability(spark):
    stats = quality.document_statistics(frame(spark, ODD_TEXTS))
    rng = np.random.default_rng(1)
    x = rng.random((500, len(quality.STATISTICS))).astype(np.float32)
    trees = quality.boost(x, (x[:, 3] > 0.4).astype(float))
    assert ((trees.scores(x) > 0.5) == (x[:, 3] > 0.4)).mean() > 0.98
    assert all(0 <= r.score <= 1 for r in quality.score(stats, trees).collect())
    assert {r.score for r in quality.score(stats, None).collect()} == {0.5}


@pytest.mark.parametrize("shared", [0, 500_000])
def test_word_count_scores_equal_their_formula(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    rng = random.Random(7)
    known = words(rng, 60)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(known, k=40)) for _ in range(30)), "Never seen"]
    train = [t for i, t in enumerate(texts) if i < len(texts) - 1]
    counts = Counter(w for t in train for w in [*(t or "").encode().lower().split(), b""])
    n, v = sum(counts.values()), len(counts)
    found = language_model.score(frame(spark, texts), F.col("doc_id") < len(texts) - 1).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        tokens = [*(text or "").encode().lower().split(), b""]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))


def test_class_probabilities_add_up_to_one_and_follow_the_counts():
    triples = np.array([5 * CLASSES**2 + 6 * CLASSES + 7, 5 * CLASSES**2 + 8 * CLASSES + 9])
    table = 10.0 ** language_model.train(triples, np.array([500, 500])).reshape(CLASSES, CLASSES, CLASSES)
    assert np.allclose(table.sum(2), 1, atol=1e-3) and table[5, 6].argmax() == 7 and table[5, 8].argmax() == 9
