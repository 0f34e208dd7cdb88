"""Time on task: how long users really worked, however much their activities overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventyard.functions.files import delivery_order
from eventyard.operators.validation import event_values, is_loadable, latest_per_key, with_event_checks
from eventyard.plans.facts import with_facts
from eventyard.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds
LONGEST_MS = 86_400_000


def covered_time(activities: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the number of ``activities`` and the seconds in which at least one runs.

    ``start`` and ``end`` are microseconds on any common scale. Activities are cut at full
    hours, so that the many rows of a shared account are sorted hour by hour and not in one task.
    """
    hours = F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR)))
    pieces = activities.select(*keys, "start", "end", hours.alias("hour")).select(
        *keys, "hour", F.greatest("start", F.col("hour") * HOUR).alias("from"), F.least("end", (F.col("hour") + 1) * HOUR).alias("to"),
        (F.col("start") >= F.col("hour") * HOUR).cast("long").alias("first"),
    )
    merged = pieces.groupBy(*keys, "hour", "from").agg(F.max("to").alias("to"), F.sum("first").alias("first"))
    before = Window.partitionBy(*keys, "hour").orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("to") - F.greatest("from", F.coalesce(F.max("to").over(before), F.col("from"))))
    return merged.withColumn("new", new).groupBy(*keys).agg(F.sum("first").alias("activities"), (F.sum("new") / 1_000_000).alias("active_seconds"))


def weekly_learning_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each user worked in each product per week, for teachers.

    An activity lasts from its event time for its duration, of at most a day, and counts in
    the week in which it begins. Products that are not in the catalog count together as null.
    """
    rows = event_values(with_event_checks(read_table(spark, tables_dir, "learning_events")).where(is_loadable()))
    values = ["user_id", "product", "time_stamp", "ms"]
    facts = latest_per_key(rows.withColumn("ms", F.col("result.duration_ms")), ["id", "batch_date"], delivery_order(F.col("file_name"), F.col("pos")), values)
    names = read_table(spark, tables_dir, "products").select("product_name").distinct()
    day, time = F.col("time_stamp").cast("date"), F.col("time_stamp")
    of_day = (F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)) * 1_000_000
    timed = facts.where(F.col("user_id").isNotNull() & F.col("ms").between(1, LONGEST_MS)).select(
        "user_id", F.date_sub(day, F.weekday(day)).alias("week_start"), "product", "ms", (F.weekday(day).cast("long") * 24 * HOUR + of_day.cast("long")).alias("start")
    )
    known = timed.join(names, F.col("product") == F.col("product_name"), "left").withColumn("end", F.col("start") + F.col("ms") * 1000)
    return covered_time(known, ["user_id", "week_start", "product_name"])


WEEKLY_LEARNING_TIME_SQL = with_facts("""
timed AS (
  SELECT common.userId AS user_id, product_name, CAST(date_trunc('week', time_stamp) AS DATE) AS week_start,
         epoch_us(time_stamp) AS s, epoch_us(time_stamp) + 1000 * result.duration_ms AS e
  FROM (SELECT * FROM loadable QUALIFY row_number() OVER (PARTITION BY id, batch_day ORDER BY resend DESC, file_name DESC, pos DESC) = 1)
  LEFT JOIN (SELECT DISTINCT product_name FROM products) ON common.product = product_name
  WHERE common.userId IS NOT NULL AND result.duration_ms BETWEEN 1 AND 86400000),
reached AS (
  SELECT *, coalesce(max(e) OVER (PARTITION BY user_id, week_start, product_name ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s) AS r FROM timed)
SELECT user_id, week_start, product_name, count(*) AS activities, sum(greatest(0, e - greatest(s, r))) / 1000000 AS active_seconds
FROM reached GROUP BY ALL
""")
