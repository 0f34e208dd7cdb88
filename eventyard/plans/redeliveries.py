"""What redelivered files would change in the fact table, value by value, for review before they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.functions.files import delivery_order
from eventyard.operators.validation import FACT_VALUE_COLUMNS, loadable_rows
from eventyard.sources.tables import read_table


def redelivery_changes(events: DataFrame) -> DataFrame:
    """Facts that redeliveries insert, and every value that they change.

    Both states of a fact, without and with redeliveries, come from one aggregation.
    Nulls are equal to each other only; facts that stay the same give no row.
    """
    rows = loadable_rows(events)
    order, values = delivery_order(F.col("file_name"), F.col("pos")), F.struct(*FACT_VALUE_COLUMNS)
    states = rows.groupBy("id", "batch_date").agg(
        F.max_by(values, F.when(~F.col("resend"), order)).alias("old"), F.max_by(values, order).alias("new"),
        F.min("resend").alias("inserted"),
    )

    found = [
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(F.lit("changed").alias("change"), F.lit(c).alias("column_name"), _text("old", c).alias("old_value"), _text("new", c).alias("new_value")))
        for c in FACT_VALUE_COLUMNS
    ]
    nothing = F.lit(None).cast("string")
    inserted = F.array(F.struct(F.lit("inserted").alias("change"), nothing.alias("column_name"), nothing.alias("old_value"), nothing.alias("new_value")))
    changes = F.when(F.col("inserted"), inserted).otherwise(F.array_compact(F.array(*found)))
    return states.select("id", "batch_date", F.explode(changes).alias("c")).select("id", "batch_date", "c.*")


def _text(state: str, column: str):
    value = F.col(f"{state}.{column}")
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if column == "time_stamp" else value


def review_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All changes that the redeliveries in the events table bring."""
    return redelivery_changes(read_table(spark, tables_dir, "learning_events"))


REVIEW_REDELIVERY_CHANGES_SQL = r"""
WITH rows AS (
  SELECT id, common.userId AS user_id, common.verb AS verb, common."object" AS object, common.product AS product,
         CASE WHEN regexp_full_match(common."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
              THEN strftime(try_cast(common."timestamp" AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') END AS time_stamp,
         split_part(file_name, '_', 1) AS batch_date, file_name, pos, ends_with(file_name, '-resend.json') AS resend
  FROM learning_events),
loadable AS (SELECT * FROM rows WHERE id IS NOT NULL AND substr(time_stamp, 1, 10) = batch_date),
old AS (SELECT * FROM loadable WHERE NOT resend
        QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY file_name DESC, pos DESC) = 1),
new AS (SELECT * FROM loadable
        QUALIFY row_number() OVER (PARTITION BY id, batch_date ORDER BY resend DESC, file_name DESC, pos DESC) = 1),
both_states AS (SELECT n.id, n.batch_date, o.id IS NULL AS inserted, unnest(['user_id', 'verb', 'object', 'product', 'time_stamp']) AS column_name,
                unnest([o.user_id, o.verb, o.object, o.product, o.time_stamp]) AS old_value,
                unnest([n.user_id, n.verb, n.object, n.product, n.time_stamp]) AS new_value
         FROM new n LEFT JOIN old o USING (id, batch_date))
SELECT id, batch_date, 'changed' AS change, column_name, old_value, new_value FROM both_states
WHERE NOT inserted AND old_value IS DISTINCT FROM new_value
UNION ALL SELECT DISTINCT id, batch_date, 'inserted', NULL, NULL, NULL FROM both_states WHERE inserted
"""
