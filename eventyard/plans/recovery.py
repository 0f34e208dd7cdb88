"""Brings set-aside events into the fact table if only their day or the form of their time kept them out.

Recovered rows and the rest of the quarantine are written down whole before anything
changes. A run that stops after that is finished by the next one, and adding
a row again does nothing, since rows whose key has a fact are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.functions.files import batch_day, delivery_order
from eventyard.functions.timestamps import parse_event_time, timestamp_literal
from eventyard.operators.validation import FACT_VALUE_COLUMNS, event_values, facts_from_events, latest_per_key, with_event_checks
from eventyard.plans.facts import with_facts
from eventyard.plans.ingest import now_utc, quarantine_rows
from eventyard.schemas import FACT_COLUMNS
from eventyard.sources.tables import read_table
from eventyard.sources.warehouse import FACT_TABLE, Warehouse, new_run_id, work_root

#: A date and a time with a space or T between them, with or without a fraction and a final Z.
WRITTEN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"
KEY = ["id", "batch_date"]
RECOVERED = [*KEY, "user_id", "verb", "object", "product", "time_stamp", "file_name", "reason"]
REST = "quarantine"


def written_time(text: Column) -> Column:
    """The clock time of a real date-time in any of the accepted forms, whatever its zone; else null."""
    clock = F.concat(F.substring(text, 1, 10), F.lit(" "), F.rtrim(F.substring(text, 12, 15), F.lit("Z")))
    return F.when(text.rlike(WRITTEN_TIME), clock.try_cast("timestamp_ntz"))


def recoverable_rows(set_aside: DataFrame) -> DataFrame:
    """The last delivered row of each id and day among rows with an id and a readable time, with its ``pos``."""
    text = F.col("common.timestamp")
    rows = event_values(set_aside.withColumn("time_stamp", written_time(text))).where("id is not null and time_stamp is not null")
    rows = rows.withColumns({"batch_date": F.substring(text, 1, 10), "reason": F.when(parse_event_time(text).isNotNull(), "off_date").otherwise("bad_timestamp")})
    return latest_per_key(rows, KEY, delivery_order(F.col("file_name"), F.col("pos")), [*FACT_VALUE_COLUMNS, "file_name", "pos", "reason"])


def _without_fact(wh: Warehouse, rows: DataFrame) -> DataFrame:
    days = [r[0] for r in rows.select("batch_date").distinct().collect()]  # one value per calendar day
    return rows.join(wh.read_facts().where(F.col("batch_date").isin(days)).select(*KEY), KEY, "left_anti")


def _set_aside(wh: Warehouse) -> DataFrame:
    """The stored quarantine, with days as text."""
    path = f"{wh.quarantine_path}/events"
    known = wh.spark.read.parquet(path).schema
    return wh.read(path, T.StructType([T.StructField(f.name, T.StringType() if f.name == "batch_day" else f.dataType) for f in known.fields]))


def _record(wh: Warehouse, run_id: str) -> str:
    return f"{wh.root}/recoveries/{run_id}"


def _finish(wh: Warehouse, run_id: str) -> None:
    """Adds a run's recovered rows to their days and takes them out of the quarantine."""
    added = _without_fact(wh, wh.spark.read.parquet(_record(wh, run_id)))
    facts = added.withColumn("elt_created_at", timestamp_literal(now_utc())).select(*FACT_COLUMNS)
    wh.append(wh.together(facts, "batch_date"), wh.table_path(FACT_TABLE), "batch_date")
    rest = wh.read(wh.staging_path(run_id, REST), _set_aside(wh).schema)
    wh.write_partitions(rest, f"{wh.quarantine_path}/events", "batch_day")
    wh.remove_run(run_id)


def recover(wh: Warehouse) -> DataFrame:
    """Moves recoverable rows without a fact from the quarantine to the fact table, on the day they happened.

    Returns the rows that this run recovered. Existing facts and days without such rows stay
    as they are, and so do all other rows of the quarantine. ``recoveries`` keeps a record of each run.
    """
    for run in wh.list_dirs(f"{wh.root}/staging"):
        if run.startswith("recover-") and wh.is_complete(wh.staging_path(run, REST)):
            _finish(wh, run)
    run_id = f"recover-{new_run_id()}"
    stored = _set_aside(wh).where("reason is not null")
    wh.replace_table(_without_fact(wh, recoverable_rows(stored)), _record(wh, run_id))
    found = wh.spark.read.parquet(_record(wh, run_id))
    if not found.isEmpty():
        touched = found.groupBy(batch_day(F.col("file_name")).alias("batch_day")).agg(F.min("file_name").alias("file_name"))
        rest = stored.where(F.col("batch_day").isin([r.batch_day for r in touched.collect()]))  # one value per calendar day
        rest = rest.join(found.select("file_name", "pos"), ["file_name", "pos"], "left_anti")
        emptied = touched.join(rest.select("batch_day").distinct(), "batch_day", "left_anti").withColumn("pos", F.lit(-1))
        rest = rest.unionByName(emptied, allowMissingColumns=True)  # replaces a day also if nothing is left
        wh.write_partitions(wh.together(rest, "batch_day"), wh.staging_path(run_id, REST), "batch_day")
        wh.mark_complete(wh.staging_path(run_id, REST))
        _finish(wh, run_id)
    return found.select(*RECOVERED)


def reload_quarantined_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store facts and set-aside rows in a warehouse, then recover what can be recovered."""
    wh = Warehouse(spark, root or work_root(spark))
    if not wh.exists(wh.table_path(FACT_TABLE)):
        events = read_table(spark, tables_dir, "learning_events")
        quarantine_rows(wh, with_event_checks(events))
        wh.write_partitions(wh.together(facts_from_events(events, loaded_at=now_utc()), "batch_date"), wh.table_path(FACT_TABLE), "batch_date")
    return recover(wh)


RELOAD_QUARANTINED_ROWS_SQL = with_facts(r"""
readable AS (
  SELECT *, try_cast(replace(replace(common."timestamp", 'T', ' '), 'Z', '') AS TIMESTAMP) AS written, substr(common."timestamp", 1, 10) AS day
  FROM checked WHERE id IS NOT NULL
    AND regexp_full_match(common."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')),
latest AS (
  SELECT * FROM readable WHERE written IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY resend DESC, file_name DESC, pos DESC) = 1)
SELECT l.id, day AS batch_date, common.userId AS user_id, common.verb AS verb, common."object" AS object, common.product AS product,
       written AS time_stamp, file_name, CASE WHEN l.time_stamp IS NOT NULL THEN 'off_date' ELSE 'bad_timestamp' END AS reason
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.id = l.id AND f.batch_date = l.day)
""")
