"""Prepares a corpus for training: from raw documents to packed sequences.

``run(spark, tables_dir)`` applies ``STAGES`` to the folder's documents. Each stage
gets what the one before it kept and is written before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm import decontamination, language_id, packing, paragraphs, similarity_join
from eventyard.llm.sampling import remainder
from eventyard.llm.tables import documents, saved
from eventyard.sources.tables import read_table

#: Names of joined columns that no table of documents has.
OTHER_ID, SAME_TEXT = "corpus_pipeline_other_id", "corpus_pipeline_same_text"


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: null, empty or without a letter.

    The predicted language replaces a missing one. Each row is judged by itself, also
    without a doc_id or with a repeated one.
    """
    network = language_id.fit(docs, remainder("doc_id", 4) != 2)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = language_id.identify(docs.select("text", rest.alias("row")), network, keep=("text", "row"))
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    values = {"text": F.col("text"), "lang": F.coalesce("row.lang", "lang_pred").alias("lang")}
    return kept.select(*[values.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of similar ones.

    Rows without a doc_id, and different texts with the same one, can't be told apart
    by it, so they stay; of equal texts with the same doc_id one stays.
    """
    classes = similarity_join.similar_documents(docs)
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    extra = classes.where("class_id <> doc_id").select("doc_id").distinct().join(repeated, "doc_id", "left_anti").withColumnRenamed("doc_id", OTHER_ID)
    kept = docs.join(extra.hint("merge"), F.col("doc_id") == F.col(OTHER_ID), "left_anti")
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumns({OTHER_ID: alone, SAME_TEXT: F.xxhash64("text")}).dropDuplicates(["doc_id", OTHER_ID, SAME_TEXT]).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves passages that several documents share in only one of them."""
    return paragraphs.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark; each row is judged by itself, whatever its doc_id."""
    row = F.xxhash64("doc_id", "text")
    leaks = decontamination.contaminated(docs.select(row.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias(OTHER_ID)).distinct(), row == F.col(OTHER_ID), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the remaining documents' tokens in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed corpus made from the documents in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
