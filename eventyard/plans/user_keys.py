"""Keeps the user keys that are stored with facts right when the roster rewrites user history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.operators.lookups import one_version_per_fact
from eventyard.plans.corrections import FACTS
from eventyard.plans.dimensions import APPLY_USER_SCD2_CHANGES_SQL, apply_to_warehouse, load_users_if_absent
from eventyard.plans.facts import load_facts, with_facts
from eventyard.sources.day_table import DayTable
from eventyard.sources.tables import Tables
from eventyard.sources.warehouse import Warehouse, new_run_id, work_root

KEYED_FACTS = T.StructType([*FACTS.fields, T.StructField("user_sk", T.LongType())])
KEY = ["id", "batch_date"]


def rekey(stored: DayTable, versions: DataFrame) -> DataFrame:
    """Give each stored fact the key of the user version valid at its time, and return the facts whose key changed.

    Only days with such facts are written anew, and each is switched in one step. The changes
    are kept under ``rekeyed`` before the first day is switched; repeating a run changes nothing.
    """
    wh, facts = stored.wh, stored.read()
    current = one_version_per_fact(facts.select(*KEY, "user_id", "time_stamp", F.col("user_sk").alias("old_user_sk")), versions, {"user_sk": "new_user_sk"})
    record = f"{wh.root}/rekeyed/{new_run_id()}"
    wh.replace_table(current.where(~F.col("old_user_sk").eqNullSafe(F.col("new_user_sk"))), record)
    changed = wh.spark.read.parquet(record)
    days = [r[0] for r in changed.select("batch_date").distinct().collect()]  # one value per calendar day
    if days:
        new = changed.select(*KEY, "new_user_sk", F.lit(True).alias("rekeyed"))
        key = F.when(F.col("rekeyed"), F.col("new_user_sk")).otherwise(F.col("user_sk"))
        stored.publish(facts.where(F.col("batch_date").isin(days)).join(new, KEY, "left").withColumn("user_sk", key))
    return changed


def rekey_facts_after_roster_changes(spark: SparkSession, tables_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Store facts with their user keys, apply the roster changes, and correct the keys that these change.

    ``table`` names the catalog table of the facts; without it a new one is made.
    """
    t, wh = Tables(spark, tables_dir), Warehouse(spark, root or work_root(spark))
    stored = DayTable(wh, table or "keyed_facts_" + new_run_id().replace("-", "_").lower(), KEYED_FACTS)
    if not stored.days():
        stored.publish(one_version_per_fact(load_facts(spark, tables_dir), t.user_versions, ["user_sk"]))
    load_users_if_absent(wh, t)
    return rekey(stored, apply_to_warehouse(wh, t.profile_changes))


REKEY_FACTS_AFTER_ROSTER_CHANGES_SQL = with_facts(f"""
versions AS (
  SELECT 'old' AS era, user_sk, user_id, effective_date, expiration_date FROM user_versions
  UNION ALL SELECT 'new', user_sk, user_id, effective_date, expiration_date FROM ({APPLY_USER_SCD2_CHANGES_SQL})),
keyed AS (
  SELECT era, id, batch_date, user_sk FROM facts JOIN versions USING (user_id)
  WHERE effective_date <= time_stamp AND time_stamp < expiration_date
  QUALIFY row_number() OVER (PARTITION BY era, id, batch_date ORDER BY effective_date DESC, user_sk DESC) = 1)
SELECT f.id, f.batch_date, f.user_id, f.time_stamp, o.user_sk AS old_user_sk, n.user_sk AS new_user_sk
FROM facts f LEFT JOIN keyed o ON o.era = 'old' AND o.id = f.id AND o.batch_date = f.batch_date
LEFT JOIN keyed n ON n.era = 'new' AND n.id = f.id AND n.batch_date = f.batch_date
WHERE o.user_sk IS DISTINCT FROM n.user_sk
""")
