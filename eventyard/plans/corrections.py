"""Replaces published days by corrected versions while reports keep reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.functions.files import is_resend
from eventyard.operators.validation import FACT_VALUE_COLUMNS, facts_from_events
from eventyard.plans.facts import with_facts
from eventyard.schemas import FACT_EVENTS
from eventyard.sources.day_table import DayTable
from eventyard.sources.tables import read_table
from eventyard.sources.warehouse import Warehouse, new_run_id, work_root

FACTS = type(FACT_EVENTS)([f for f in FACT_EVENTS.fields if f.name != "elt_created_at"])
OUTCOME = "batch_date string, rows_before long, rows_after long, changed_rows long, republished boolean"


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two versions of the facts per day, and how many ids are new, gone or have another value."""
    old, new = (rows.select("id", "batch_date", F.struct(*FACT_VALUE_COLUMNS).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    changed = F.count(F.when(~F.col("old").eqNullSafe(F.col("new")), 1))
    return old.join(new, ["id", "batch_date"], "full").groupBy("batch_date").agg(
        F.count("old").alias("rows_before"), F.count("new").alias("rows_after"), changed.alias("changed_rows"), (changed > 0).alias("republished")
    )


def republish(published: DayTable, corrected: DataFrame) -> DataFrame:
    """Publish the days of ``corrected`` that differ from what readers see now; other days keep their files.

    Returns a row for each day of ``corrected``. ``corrected`` is read twice: to find the
    days that differ, and to write those. Days that it lacks stay as they are.
    """
    outcome = compare_days(published.read(), corrected).where("rows_after > 0").collect()  # one row per calendar day
    days = [r.batch_date for r in outcome if r.republished]
    if days:
        published.publish(corrected.where(F.col("batch_date").isin(days)))
    return corrected.sparkSession.createDataFrame(outcome, OUTCOME)


def republish_corrected_days(spark: SparkSession, tables_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Publish all facts as first delivered, then the days that redeliveries correct.

    ``table`` names the catalog table; without it a new one is made.
    """
    events = read_table(spark, tables_dir, "learning_events")
    name = table or "facts_" + new_run_id().replace("-", "_").lower()
    published = DayTable(Warehouse(spark, root or work_root(spark)), name, FACTS)
    published.publish(facts_from_events(events.where(~is_resend(F.col("file_name")))))
    return republish(published, facts_from_events(events))


REPUBLISH_CORRECTED_DAYS_SQL = with_facts("""
former AS (
  SELECT id, common.userId AS user_id, common.verb AS verb, common."object" AS object, common.product AS product, time_stamp, batch_day AS batch_date
  FROM loadable WHERE NOT resend
  QUALIFY row_number() OVER (PARTITION BY id, batch_day ORDER BY file_name DESC, pos DESC) = 1),
differing AS (
  SELECT batch_date, count(DISTINCT id) AS n
  FROM ((SELECT * FROM facts EXCEPT SELECT * FROM former) UNION ALL (SELECT * FROM former EXCEPT SELECT * FROM facts)) GROUP BY 1)
SELECT batch_date, (SELECT count(*) FROM former o WHERE o.batch_date = f.batch_date) AS rows_before, count(*) AS rows_after,
       coalesce(any_value(d.n), 0) AS changed_rows, coalesce(any_value(d.n), 0) > 0 AS republished
FROM facts f LEFT JOIN differing d USING (batch_date) GROUP BY batch_date
""")
