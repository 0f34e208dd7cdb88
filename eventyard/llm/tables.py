"""Intermediate tables in the shared folder, and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.sources.warehouse import Warehouse, work_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder beside the session's checkpoints and reads it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and a random task order cannot change what was decided.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.saved_in = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables that ``saved`` returned, once nothing reads them any more."""
    for table in tables:
        Warehouse(table.sparkSession, table.saved_in).remove_path(table.saved_in)


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node either has one edge ``a`` to ``b`` or is only the ``b`` of others."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").agg(F.count(F.lit(1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a long, b long)``.

    Returns ``(node, component)`` for every node that has a link to another; the
    component is its smallest node. Alternates the large-star and small-star
    steps, which keep at most one row per node and neighbour, until only stars are left.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        large = (
            both.join(least, F.col("a") == F.col("n")).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        ).distinct()
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("n"))
        last, edges = edges, saved(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct(), "links"
        )
        discard(last)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
