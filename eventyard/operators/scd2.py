"""Type 2 (slowly changing) user dimension.

A roster change carries a user's full new attributes and the instant it takes
effect. Applying a feed of changes is one set operation:

1. Rows sharing a ``change_id`` are one change (replays collapse).
2. A change is rejected as ``conflict`` when another change of the same user
   takes effect at the same instant, and as ``stale`` when the user's current
   version starts at or after it. Re-applying a feed therefore changes nothing.
3. Each affected user's current version closes at the user's earliest
   accepted change; accepted changes chain into new versions, each expiring at
   the next one's start, the last one open and current.
4. New versions get surrogate keys ``max(user_sk) + 1, + 2, ...`` in
   ``(user_id, changed_at)`` order. The numbering is distributed: rows are
   range-partitioned on that order, numbered inside each partition, and
   shifted by the sizes of the partitions before them; no single task sees
   the whole change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventyard.functions.timestamps import open_end
from eventyard.schemas import USER_ATTRIBUTES, USER_COLUMNS


def rows_counted():
    """COUNT(*) of a group."""
    return F.count(F.lit(1))



def collapse_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with ``copies`` (rows carrying it)."""
    return changes.groupBy("change_id").agg(
        F.any_value("user_id").alias("user_id"),
        F.any_value("changed_at").alias("changed_at"),
        *[F.any_value(c).alias(c) for c in USER_ATTRIBUTES],
        rows_counted().alias("copies"),
    )


def classify_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Collapsed changes with ``status`` (accepted, conflict, stale) and ``new_user``."""
    collapsed = collapse_changes(changes)
    same_instant = collapsed.groupBy("user_id", "changed_at").agg(
        F.count_distinct("change_id").alias("_at_instant")
    )
    current_start = (
        versions.where(F.col("is_current"))
        .groupBy("user_id")
        .agg(F.max("effective_date").alias("_current_start"))
    )
    known = versions.select("user_id").distinct().withColumn("_known", F.lit(True))
    out = (
        collapsed.join(same_instant, ["user_id", "changed_at"], "left")
        .join(current_start, "user_id", "left")
        .join(known, "user_id", "left")
    )
    status = (
        F.when(F.col("_at_instant") > 1, "conflict")
        .when(F.col("_current_start") >= F.col("changed_at"), "stale")
        .otherwise("accepted")
    )
    return out.select(
        "change_id",
        "user_id",
        "changed_at",
        *USER_ATTRIBUTES,
        "copies",
        status.alias("status"),
        F.col("_known").isNull().alias("new_user"),
    )


def dense_numbers(df: DataFrame, order: list[str], start: int, partitions: int) -> DataFrame:
    """Add ``seq``: ``start + 1, start + 2, ...`` in ``order`` over the whole frame.

    ``df`` is range-partitioned on ``order`` and reliably checkpointed, so the
    partition each row lands in is fixed; rows are numbered inside their
    partition, and each partition is shifted by the row counts of the
    partitions before it (a table with one row per partition).
    """
    placed = df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id())
    placed = placed.checkpoint()
    local = placed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    sizes = placed.groupBy("_pid").agg(rows_counted().alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("seq", F.lit(start) + F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def apply_changes(
    versions: DataFrame, changes: DataFrame, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply a change feed to the dimension.

    Returns ``(dimension, rejected)``: the whole resulting dimension, and the
    rejected changes with their ``status`` as reason.
    """
    spark = versions.sparkSession
    classified = classify_changes(changes, versions)
    accepted = classified.where(F.col("status") == "accepted")
    rejected = classified.where(F.col("status") != "accepted")

    w = Window.partitionBy("user_id").orderBy("changed_at")
    chained = accepted.withColumn("_next", F.lead("changed_at").over(w))
    expires = F.coalesce(F.col("_next"), open_end())
    new_versions = chained.select(
        "user_id",
        *USER_ATTRIBUTES,
        F.col("changed_at").alias("effective_date"),
        expires.alias("expiration_date"),
        F.col("_next").isNull().alias("is_current"),
        F.col("changed_at").alias("created_at"),
        F.coalesce(F.col("_next"), F.col("changed_at")).alias("updated_at"),
    )
    max_sk = versions.select(F.max("user_sk")).first()[0] or 0
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = dense_numbers(new_versions, ["user_id", "effective_date"], max_sk, partitions)
    new_rows = numbered.select(F.col("seq").alias("user_sk"), *[c for c in USER_COLUMNS if c != "user_sk"])

    first_change = accepted.groupBy("user_id").agg(F.min("changed_at").alias("_close_at"))
    old = versions.join(first_change, "user_id", "left")
    # One projection, so every condition sees the old values.
    closing = F.col("is_current") & F.col("_close_at").isNotNull()
    updates = {
        "expiration_date": F.when(closing, F.col("_close_at")).otherwise(F.col("expiration_date")),
        "updated_at": F.when(closing, F.col("_close_at")).otherwise(F.col("updated_at")),
        "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
    }
    closed = old.select(*[updates.get(c, F.col(c)).alias(c) for c in USER_COLUMNS])
    return closed.unionByName(new_rows), rejected


def promote_students(versions: DataFrame, at, partitions: int | None = None) -> DataFrame:
    """The dimension after every current student below grade 12 moved up a grade at ``at``.

    Only versions that began before ``at`` are closed and followed by a new one, so
    promoting again at the same instant changes nothing. New surrogate keys follow
    the order of the old ones.
    """
    grade = F.col("grade_level")
    below_last = grade.isin("K", *[str(g) for g in range(1, 12)])
    promoted = F.coalesce(
        F.col("is_current") & (F.col("user_type") == "student") & (F.col("effective_date") < at) & below_last, F.lit(False)
    )
    max_sk = versions.select(F.max("user_sk")).first()[0] or 0
    partitions = partitions or int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = dense_numbers(versions.where(promoted), ["user_sk"], max_sk, partitions)
    successor = {
        "user_sk": F.col("seq"),
        "grade_level": F.when(grade == "K", "1").otherwise((grade.try_cast("int") + 1).cast("string")),
        "effective_date": at,
        "expiration_date": open_end(),
        "created_at": at,
        "updated_at": at,
    }
    closed = {"expiration_date": at, "updated_at": at, "is_current": F.lit(False)}
    old = versions.select(
        *[F.when(promoted, closed[c]).otherwise(F.col(c)).alias(c) if c in closed else F.col(c) for c in USER_COLUMNS]
    )
    return old.unionByName(numbered.select(*[successor.get(c, F.col(c)).alias(c) for c in USER_COLUMNS]))


def valid_at(versions: DataFrame, instant) -> DataFrame:
    """Versions with ``effective_date <= instant < expiration_date``."""
    return versions.where((F.col("effective_date") <= instant) & (instant < F.col("expiration_date")))


def integrity_problems(versions: DataFrame) -> DataFrame:
    """Per user, counts of type 2 rule breaks; only users with at least one break.

    The window runs over one user's versions (a handful of rows per user).
    """
    w = Window.partitionBy("user_id").orderBy("effective_date", "user_sk")
    prev_end = F.lag("expiration_date").over(w)
    rows = versions.withColumn("_prev_end", prev_end)
    per_user = rows.groupBy("user_id").agg(
        rows_counted().alias("versions"),
        F.count(F.when(F.col("is_current"), True)).alias("current_rows"),
        F.count(F.when(F.col("expiration_date") == open_end(), True)).alias("open_rows"),
        F.count(F.when(F.col("effective_date") > F.col("_prev_end"), True)).alias("gaps"),
        F.count(F.when(F.col("effective_date") < F.col("_prev_end"), True)).alias("overlaps"),
        F.count(F.when(F.col("expiration_date") <= F.col("effective_date"), True)).alias("empty_intervals"),
    )
    broken = (
        (F.col("current_rows") != 1)
        | (F.col("open_rows") != 1)
        | (F.col("gaps") > 0)
        | (F.col("overlaps") > 0)
        | (F.col("empty_intervals") > 0)
    )
    return per_user.where(broken)
