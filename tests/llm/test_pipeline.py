"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from eventyard.llm.tables import documents, saved


def test_pipeline_packs_each_kept_document_once(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).toPandas()
    texts = documents(spark, small_dir).select("doc_id", "text").toPandas().set_index("doc_id")["text"]
    kept = texts[packed["doc_id"].unique()]
    assert len(kept) and not kept.duplicated().any()
    assert not packed.duplicated(["doc_id", "piece"]).any()
    placed = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert placed["length"].sum().max() <= 2048
    assert (placed["length"].cumsum() - packed["length"] == packed["offset"]).all()


def test_stages_keep_documents_without_or_with_repeated_ids(spark, small_dir):
    # Texts are made up; the names of further columns are ones that a stage might use itself.
    texts = ["Birds sing in the old garden.", "Rain fell on the quiet town all day.", "She reads a book about the sea.", "We baked bread for the neighbours."]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, "½ ²"), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows], "doc_id long, text string, lang string, _id long, row string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, small_dir), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "_id", "row"]
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).count() == 4


def test_empty_table_passes_all_stages(spark, small_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, small_dir), name.replace(" ", "-"))
    assert docs.count() == 0
