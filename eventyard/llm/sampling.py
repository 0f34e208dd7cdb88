"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` folds a document is in: the CRC-32 of its id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts))


def per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer; the same ones in every run."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}  # a row per label
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == value) & (place < min(1.0, most / n)))
    return rows.where(keep)
