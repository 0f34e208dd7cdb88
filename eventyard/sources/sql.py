"""Caller-supplied SQL over the warehouse tables, with bound parameters.

The text may start with ``SELECT``, ``WITH``, ``VALUES`` or anything else
Spark SQL accepts; the result is always returned as a DataFrame. Values are
bound as named parameters (``:name``), never pasted into the text, so a value
containing a quote is safe.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``text`` with ``args`` bound."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))
