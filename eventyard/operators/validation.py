"""Validation of delivered rows and derivation of facts.

A delivered row is *loadable* when it has a non-null id and an event time of
the accepted form that falls on its file's batch day. Of loadable rows, the
latest delivered copy of each ``(id, batch_date)`` becomes the fact: resends
after first deliveries, then by file name, then by position in the file.

The dedupe is an aggregate (``max_by`` keyed on the delivery order), not a
window: partial aggregation collapses repeated copies on the map side, so even
an id repeated in a third of all rows leaves one row per task to shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.functions.files import batch_day, delivery_order, is_resend
from eventyard.functions.timestamps import parse_event_time, timestamp_literal

FACT_VALUE_COLUMNS = ["user_id", "verb", "object", "product", "time_stamp"]

# Reasons a delivered row is set aside, in the order they are tested.
QUARANTINE_REASONS = ["no_common", "null_id", "bad_timestamp", "off_date"]


def with_event_checks(events: DataFrame) -> DataFrame:
    """Add ``batch_day``, ``time_stamp``, ``event_day``, ``resend`` and ``reason``.

    ``reason`` is the first quarantine reason that applies, NULL for a loadable row.
    """
    ts_text = F.col("common.timestamp")
    checked = events.withColumns(
        {
            "batch_day": batch_day(F.col("file_name")),
            "time_stamp": parse_event_time(ts_text),
            "resend": is_resend(F.col("file_name")),
        }
    ).withColumn("event_day", F.when(F.col("time_stamp").isNotNull(), F.substring(ts_text, 1, 10)))
    reason = (
        F.when(F.col("common").isNull(), F.lit("no_common"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("event_day").isNull(), F.lit("bad_timestamp"))
        .when(F.col("event_day") != F.col("batch_day"), F.lit("off_date"))
    )
    return checked.withColumn("reason", reason)


def is_loadable() -> Column:
    """Predicate over :func:`with_event_checks` output."""
    return F.col("reason").isNull()


def event_values(df: DataFrame) -> DataFrame:
    """Expose the fact value columns of checked rows (user_id ... time_stamp, batch_date)."""
    return df.withColumns(
        {
            "user_id": F.col("common.userId"),
            "verb": F.col("common.verb"),
            "object": F.col("common.object"),
            "product": F.col("common.product"),
            "batch_date": F.col("batch_day"),
        }
    )


def loadable_rows(events: DataFrame, min_day: str | None = None) -> DataFrame:
    """Loadable delivered rows with fact values, ``file_name``, ``pos`` and ``resend``.

    ``min_day`` keeps only batch days on or after it. Because a loadable row's
    file name starts with its ``yyyy-MM-dd`` day followed by ``_``, the test is
    written on ``file_name`` itself so that it reaches the Parquet scan.
    """
    if min_day is not None:
        events = events.where(F.col("file_name") >= F.lit(min_day))
    checked = with_event_checks(events).where(is_loadable())
    return event_values(checked).select(
        "id", *FACT_VALUE_COLUMNS, "batch_date", "file_name", "pos", "resend"
    )


def latest_per_key(
    rows: DataFrame, keys: list[str], order: Column, value_columns: list[str]
) -> DataFrame:
    """One row per key: the values of the row with the largest ``order``."""
    winner = F.max_by(F.struct(*value_columns), order).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_columns])


def facts_from_events(
    events: DataFrame,
    min_day: str | None = None,
    loaded_at: str | dt.datetime | None = None,
) -> DataFrame:
    """Facts of delivered rows: ``id, user_id, verb, object, product, time_stamp, batch_date``.

    With ``loaded_at``, an ``elt_created_at`` column carries that load time.
    """
    rows = loadable_rows(events, min_day)
    facts = latest_per_key(
        rows,
        ["id", "batch_date"],
        delivery_order(F.col("file_name"), F.col("pos")),
        FACT_VALUE_COLUMNS,
    ).select("id", *FACT_VALUE_COLUMNS, "batch_date")
    if loaded_at is not None:
        facts = facts.withColumn("elt_created_at", timestamp_literal(loaded_at))
    return facts


def classify_event_rows(events: DataFrame) -> DataFrame:
    """Status of every delivered row: a quarantine reason, ``superseded`` or ``ok``.

    Output: ``file_name, pos, id, batch_day, event_day, status``. A loadable
    row is ``superseded`` when a later loadable copy of its ``(id, batch_day)``
    exists. The latest copy per key comes from a partially aggregated
    ``max``; joining it back lets adaptive execution split a hot key.
    """
    checked = with_event_checks(events).withColumn(
        "_order", delivery_order(F.col("file_name"), F.col("pos"))
    )
    latest = (
        checked.where(is_loadable())
        .groupBy("id", "batch_day")
        .agg(F.max("_order").alias("_latest"))
    )
    joined = checked.join(latest, ["id", "batch_day"], "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_order") < F.col("_latest"), F.lit("superseded"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("file_name", "pos", "id", "batch_day", "event_day", status.alias("status"))
