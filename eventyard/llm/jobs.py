"""Jobs over a folder of tables, one for each corpus operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.llm import decontamination, language_id, language_model, mixing, packing, paragraphs, quality, records, similarity_join, suffixes
from eventyard.llm.sampling import remainder
from eventyard.llm.tables import documents, saved
from eventyard.sources.tables import read_table
from eventyard.sources.warehouse import work_root

GOOD_QUALITY = 0.7


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of similar documents of every document."""
    return similarity_join.similar_documents(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    stats = saved(quality.document_statistics(documents(spark, tables_dir)), "statistics")
    trees = quality.fit(stats, read_table(spark, tables_dir, "labels").where(remainder("doc_id", 4) != 2))
    return quality.score(stats, trees).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as binary token records and describes each as read back."""
    folder = work_root(spark, "records")
    index = records.write_records(documents(spark, tables_dir), folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    return records.read_records(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out quarter."""
    docs = documents(spark, tables_dir)
    network = language_id.fit(docs, remainder("doc_id", 4) != 2)
    return language_id.identify(docs, network).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2,048 tokens."""
    return packing.pack(documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and word-count scores of every document, learned outside the held-out tenth."""
    scores = language_model.score(documents(spark, tables_dir), remainder("doc_id", 10) != 0)
    return scores.select("doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), *scores.columns[1:])


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of at least fifty words that other documents have, too."""
    return suffixes.repeated_spans(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of similar paragraphs that other documents have, too."""
    return paragraphs.repeated_passages(documents(spark, tables_dir))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values."""
    return decontamination.contaminated(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    taken = mixing.taken_words(*mixing.mix_sources(documents(spark, tables_dir)))
    return taken.select("doc_id", "size", "source_size", "target", "taken")
