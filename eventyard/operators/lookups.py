"""Dimension lookups: equi-joins on natural names and point-in-time user joins.

Static dimensions (products, verbs, objects) are seeds of a few rows; Spark decides by
their size whether to broadcast them. The user dimension grows with the user base
and is never hinted; Spark picks the join, and adaptive execution splits a hot
user (such as a shared kiosk account) across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_mapping(columns: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    return dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}


def dimension_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Left join ``dim`` on ``facts[fact_key] == dim[dim_key]`` (exact string equality).

    ``columns`` names the dimension columns to add, or maps them to output
    names. Unmatched facts get NULLs; a key matching several dimension rows
    yields one row per match.
    """
    cols = _as_mapping(columns)
    d = (
        dim.select(F.col(dim_key).alias("_dk"), *[F.col(c).alias(o) for c, o in cols.items()])
    )
    return facts.join(d, facts[fact_key] == d["_dk"], "left").drop("_dk")


#: Parts that the facts of each user are spread over in a join with the user's versions.
USER_PARTS = 16


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    closed: str = "both",
) -> DataFrame:
    """Left join each fact to the user versions valid at its ``time_stamp``.

    ``closed='both'`` matches ``effective_date <= time_stamp <= expiration_date``,
    so an event on a shared boundary matches two versions and appears twice;
    ``closed='left'`` is half-open. The equality on ``user_id`` makes this a
    hash or sort-merge join with a range residual, never a nested loop. Facts of
    one user are spread over ``USER_PARTS`` parts by their time, so that a shared
    account does not end up in one task.
    """
    cols = _as_mapping(columns)
    v = versions.select(
        F.col("user_id").alias("_vk"),
        F.col("effective_date").alias("_eff"),
        F.col("expiration_date").alias("_exp"),
        F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1))).alias("_part"),
        *[F.col(c).alias(o) for c, o in cols.items()],
    )
    ts = facts["time_stamp"]
    upper = v["_exp"] >= ts if closed == "both" else v["_exp"] > ts
    cond = (facts["user_id"] == v["_vk"]) & (F.coalesce(F.pmod(F.xxhash64(ts), F.lit(USER_PARTS)), F.lit(0)) == v["_part"]) & (v["_eff"] <= ts) & upper
    return facts.join(v, cond, "left").drop("_vk", "_eff", "_exp", "_part")


def has_overlapping_versions(versions: DataFrame) -> bool:
    """True when some user has two versions whose half-open validity intervals overlap.

    A window per user over the dimension (a few rows per user), not over facts.
    """
    w = Window.partitionBy("user_id").orderBy("effective_date", "user_sk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_end = F.max("expiration_date").over(w)
    flagged = versions.select((F.col("effective_date") < prior_end).alias("o")).where("o")
    return bool(flagged.limit(1).count())


def one_version_per_fact(
    facts: DataFrame,
    versions: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    fact_keys: Sequence[str] = ("id", "batch_date"),
) -> DataFrame:
    """Half-open point-in-time join that keeps exactly one row per fact.

    A version matches when ``effective_date <= time_stamp < expiration_date``;
    if several match (overlapping history), the latest ``effective_date`` wins.
    When the dimension has no overlaps (checked on the dimension, which is
    small next to the facts) a plain left join already gives one row per fact;
    only otherwise are the join's rows regrouped per fact.
    """
    cols = _as_mapping(columns)
    if not has_overlapping_versions(versions):
        return point_in_time_join(facts, versions, cols, closed="left")
    v = versions.select(
        F.col("user_id").alias("_vk"),
        F.col("effective_date").alias("_eff"),
        F.col("expiration_date").alias("_exp"),
        F.col("user_sk").alias("_vsk"),
        *[F.col(c).alias(o) for c, o in cols.items()],
    )
    ts = facts["time_stamp"]
    joined = facts.join(
        v, (facts["user_id"] == v["_vk"]) & (v["_eff"] <= ts) & (v["_exp"] > ts), "left"
    )
    others = [c for c in facts.columns if c not in fact_keys]
    outs = list(cols.values())
    pick = F.max_by(F.struct(*outs), F.struct("_eff", "_vsk"))
    return (
        joined.groupBy(*fact_keys)
        .agg(*[F.first(c).alias(c) for c in others], pick.alias("_v"))
        .select(*fact_keys, *others, *[F.col(f"_v.{c}").alias(c) for c in outs])
    )


def star_join(
    facts: DataFrame, products: DataFrame, verbs: DataFrame, objects: DataFrame
) -> DataFrame:
    """Facts with product, verb and object attributes via three left lookups."""
    out = dimension_lookup(facts, products, "product", "product_name", ["product_name", "subject_area"])
    out = dimension_lookup(out, verbs, "verb", "verb", {"verb_category": "verb_category"})
    return dimension_lookup(
        out, objects, "object", "object_type", ["object_category", "is_interactive"]
    )
