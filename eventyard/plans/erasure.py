"""Erases users from the stored tables of a warehouse on a privacy request.

Only day partitions that hold rows of these users are written anew. The remaining
rows are staged whole before they replace anything; if a stop leaves a day without files,
the next request restores it from the staged copy. Repeating a request erases what is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.functions.files import batch_day
from eventyard.operators.validation import facts_from_events
from eventyard.plans.dimensions import USER_DIMENSION, load_users_if_absent
from eventyard.plans.facts import with_facts
from eventyard.plans.ingest import now_utc
from eventyard.sources.tables import Tables
from eventyard.sources.warehouse import FACT_TABLE, Warehouse, new_run_id, work_root

RAW_EVENTS, PROFILE_CHANGES = "raw_events", "profile_changes"
#: A shared kiosk account and one student, as an example of a request.
ERASED_USERS = ("7000000000017", "1000001234567")
REPORT = "table_name string, batch_date string, rows_erased long, rows_left long"


@dataclass(frozen=True)
class UserTable:
    """A stored table with a column that holds user ids, and the column of its day partitions, if any."""

    name: str
    user: str
    day: str | None = None


USER_TABLES = (
    UserTable(RAW_EVENTS, "common.userId", "batch_day"), UserTable(FACT_TABLE, "user_id", "batch_date"),
    UserTable(USER_DIMENSION, "user_id"), UserTable(PROFILE_CHANGES, "user_id"),
)


def _stored(wh: Warehouse, table: UserTable) -> DataFrame:
    """The stored rows, with days as text."""
    known = wh.spark.read.parquet(wh.table_path(table.name)).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == table.day else f.dataType) for f in known.fields]
    return wh.read(wh.table_path(table.name), T.StructType(fields))


def _finish_replacement(wh: Warehouse, table: UserTable) -> None:
    """Installs a complete copy of a table without days that a stopped run left."""
    for run in wh.list_dirs(f"{wh.root}/staging"):
        staged = wh.staging_path(run, table.name)
        if wh.is_complete(staged):
            wh.install_staged(run, table.name, wh.spark.read.parquet(staged).schema)


def _restore_lost_days(wh: Warehouse, table: UserTable, schema: T.StructType) -> None:
    """Brings back days that a stopped replacement had removed but not written again."""
    for run in wh.list_dirs(f"{wh.root}/staging"):
        staged = wh.staging_path(run, table.name)
        if run.startswith("erase-") and wh.is_complete(staged):
            lost = set(wh.list_dirs(staged)) - set(wh.list_dirs(wh.table_path(table.name)))
            if lost:
                days = [name.split("=", 1)[1] for name in lost]
                wh.write_partitions(wh.read(staged, schema).where(F.col(table.day).isin(days)), wh.table_path(table.name), table.day)


def _erase_from(wh: Warehouse, table: UserTable, user_ids: Sequence[str]) -> list[tuple]:
    """Writes the table without the users' rows; returns a report row for each day, or table, that had some."""
    path, run_id = wh.table_path(table.name), f"erase-{new_run_id()}"
    if not table.day:
        _finish_replacement(wh, table)
    rows = _stored(wh, table)
    if table.day:
        _restore_lost_days(wh, table, rows.schema)
        rows = _stored(wh, table)
    erased = F.coalesce(F.trim(F.col(table.user)).isin(list(user_ids)), F.lit(False))
    day = F.col(table.day) if table.day else F.lit(None).cast("string")
    counts = rows.groupBy(day.alias("day")).agg(F.count(F.when(erased, 1)).alias("gone"), F.count(F.when(~erased, 1)).alias("left"))
    found = counts.where("gone > 0").collect()  # one row per calendar day
    if not found:
        return []
    report = [(table.name, r.day, r.gone, r.left) for r in found]
    wh.append(wh.spark.createDataFrame(report, REPORT), f"{wh.root}/erasures")  # before the first change, so that a stop loses no record
    left, staged = rows.where(~erased), wh.staging_path(run_id, table.name)
    if not table.day:
        wh.replace_table(left, staged)
        wh.install_staged(run_id, table.name, rows.schema)
        return report
    wh.write_partitions(left.where(day.isin([r.day for r in found if r.left])), staged, table.day)
    wh.mark_complete(staged)
    wh.write_partitions(wh.read(staged, rows.schema), path, table.day)
    nothing = wh.spark.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name != table.day]))
    for r in found:
        if not r.left:  # a day without rows replaces no partition by itself
            wh.replace_table(nothing, f"{path}/{table.day}={r.day}")
    wh.remove_run(run_id)
    return report


def erase_users(wh: Warehouse, user_ids: Sequence[str], tables: Sequence[UserTable] = USER_TABLES) -> DataFrame:
    """Erases all rows whose user id, without surrounding spaces, is one of ``user_ids``.

    Returns table_name, batch_date (null for tables without days), rows_erased and
    rows_left, for tables and days that had such rows. Every request is also kept in the
    warehouse's ``erasures``. Erased facts are not replaced by earlier deliveries.
    """
    report = [row for table in tables for row in _erase_from(wh, table, user_ids)]
    return wh.spark.createDataFrame(report, REPORT)


def store_user_tables(wh: Warehouse, t: Tables) -> None:
    """Fills a new warehouse with all tables that hold user ids."""
    events = t.learning_events
    wh.write_partitions(wh.together(events.withColumn("batch_day", batch_day(F.col("file_name"))), "batch_day"), wh.table_path(RAW_EVENTS), "batch_day")
    wh.write_partitions(wh.together(facts_from_events(events, loaded_at=now_utc()), "batch_date"), wh.table_path(FACT_TABLE), "batch_date")
    load_users_if_absent(wh, t)
    wh.replace_table(t.profile_changes, wh.table_path(PROFILE_CHANGES))


def erase_user_data(
    spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = ERASED_USERS, root: str | None = None
) -> DataFrame:
    """Store all tables with user ids in a warehouse, erase some users from them and report what went where."""
    wh = Warehouse(spark, root or work_root(spark))
    if not wh.exists(wh.table_path(RAW_EVENTS)):
        store_user_tables(wh, Tables(spark, tables_dir))
    return erase_users(wh, user_ids)


ERASE_USER_DATA_SQL = with_facts("""
hit AS (SELECT unnest(['7000000000017', '1000001234567']) AS user_id),
stored AS (
  SELECT 'raw_events' AS table_name, split_part(file_name, '_', 1) AS batch_date, common.userId AS user_id FROM learning_events
  UNION ALL SELECT 'fact_events', batch_date, user_id FROM facts
  UNION ALL SELECT 'dim_user_type2', NULL, user_id FROM user_versions
  UNION ALL SELECT 'profile_changes', NULL, user_id FROM profile_changes)
SELECT table_name, batch_date, count(*) FILTER (WHERE gone) AS rows_erased, count(*) FILTER (WHERE NOT gone) AS rows_left
FROM (SELECT *, coalesce(trim(user_id, ' ') IN (SELECT user_id FROM hit), false) AS gone FROM stored)
GROUP BY table_name, batch_date HAVING count(*) FILTER (WHERE gone) > 0
""")
