"""The warehouse's activity reports over facts and the star schema.

Time windows have no upper bound: "the last seven days before ``as_of``"
keeps everything at or after ``as_of`` minus seven days, including later
events. Dimension columns group the output, so all unknown names collapse
into one NULL group, sorted last. Point-in-time user lookups include both
ends of each validity interval, so an event on a shared version boundary is
counted once per matching version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventyard.functions.timestamps import cutoff_day, days_before, months_before, year_month
from eventyard.operators.lookups import dimension_lookup, point_in_time_join
from eventyard.plans.facts import load_facts
from eventyard.sources.tables import read_table

REPORT_AS_OF = "2024-04-24 00:00:00"
MONTH_ANCHOR = "2024-05-01 00:00:00"
KIOSK_USER = "7000000000017"


# ---------------------------------------------------------------- active users


def users_above_threshold_by_product(
    facts: DataFrame, products: DataFrame, as_of: str, days: int = 7, threshold: int = 5
) -> DataFrame:
    """Per product, users with more than ``threshold`` events in it since ``as_of - days``."""
    recent = facts.where(F.col("time_stamp") >= days_before(as_of, days))
    per_user = (
        dimension_lookup(recent, products, "product", "product_name", ["product_name"])
        .groupBy("user_id", "product_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .where(F.col("event_count") > threshold)
    )
    return (
        per_user.groupBy("product_name")
        .agg(F.count_distinct("user_id").alias("users_with_more_than_5_events"))
        .orderBy(F.desc("users_with_more_than_5_events"), F.asc_nulls_last("product_name"))
    )


def active_users_by_product(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = 7, threshold: int = 5
) -> DataFrame:
    """Per product, how many users had more than five events in it in the last week."""
    facts = load_facts(spark, tables_dir, min_day=cutoff_day(as_of, days=days))
    return users_above_threshold_by_product(
        facts, read_table(spark, tables_dir, "products"), as_of, days, threshold
    )


# ---------------------------------------------------------------- per user and product


def recent_events_by_user_product(
    facts: DataFrame, products: DataFrame, versions: DataFrame, as_of: str, days: int = 7
) -> DataFrame:
    recent = facts.where(F.col("time_stamp") >= days_before(as_of, days))
    joined = dimension_lookup(recent, products, "product", "product_name", ["product_name"])
    # The user lookup adds no column but multiplies boundary events; keep it.
    joined = point_in_time_join(joined, versions, [], closed="both")
    return (
        joined.groupBy("user_id", "product_name")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.asc_nulls_last("product_name"), F.desc("event_count"), F.asc_nulls_last("user_id"))
    )


def events_by_user_product(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, days: int = 7
) -> DataFrame:
    """Last-week event counts per user and product, through product and user lookups."""
    facts = load_facts(spark, tables_dir, min_day=cutoff_day(as_of, days=days))
    return recent_events_by_user_product(
        facts,
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "user_versions"),
        as_of,
        days,
    )


# ---------------------------------------------------------------- monthly verb events


def monthly_events_of_verb(
    facts: DataFrame, products: DataFrame, verbs: DataFrame, verb: str = "selected"
) -> DataFrame:
    chosen = facts.where(F.col("verb") == F.lit(verb))
    joined = dimension_lookup(chosen, products, "product", "product_name", ["product_name"])
    joined = dimension_lookup(joined, verbs, "verb", "verb", [])
    return (
        joined.groupBy(year_month(F.col("time_stamp")).alias("year_month"), "product_name")
        .agg(F.count(F.lit(1)).alias("selected_events"))
        .orderBy(F.desc("year_month"), F.asc_nulls_last("product_name"))
    )


def monthly_verb_events(spark: SparkSession, tables_dir: str, verb: str = "selected") -> DataFrame:
    """All-time monthly counts of one verb's events per product, newest month first."""
    return monthly_events_of_verb(
        load_facts(spark, tables_dir),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "verb_types"),
        verb,
    )


# ---------------------------------------------------------------- user, verb, object


def counts_by_user_verb_object(
    facts: DataFrame,
    verbs: DataFrame,
    objects: DataFrame,
    versions: DataFrame,
    anchor: str,
    months: int = 1,
) -> DataFrame:
    recent = facts.where(F.col("time_stamp") >= months_before(anchor, months))
    joined = dimension_lookup(recent, verbs, "verb", "verb", {"verb": "dim_verb"})
    joined = dimension_lookup(joined, objects, "object", "object_type", ["object_type"])
    joined = point_in_time_join(joined, versions, ["last_name"], closed="both")
    return (
        joined.groupBy("user_id", "last_name", F.col("dim_verb").alias("verb"), "object_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.asc_nulls_last("user_id"), F.desc("event_count"))
    )


def user_verb_object_counts(
    spark: SparkSession, tables_dir: str, anchor: str = MONTH_ANCHOR, months: int = 1
) -> DataFrame:
    """Counts per user, last name at event time, verb and object since anchor minus a month."""
    facts = load_facts(spark, tables_dir, min_day=cutoff_day(anchor, months=months))
    return counts_by_user_verb_object(
        facts,
        read_table(spark, tables_dir, "verb_types"),
        read_table(spark, tables_dir, "object_types"),
        read_table(spark, tables_dir, "user_versions"),
        anchor,
        months,
    )


# ---------------------------------------------------------------- user history


def history_of_user(versions: DataFrame, user_id: str) -> DataFrame:
    return (
        versions.where(F.col("user_id") == F.lit(user_id))
        .orderBy("effective_date", "user_sk")
        .select(
            "user_id", "first_name", "last_name", "email", "grade_level", "school_id",
            "effective_date", "expiration_date", "is_current",
        )
    )


def user_history(spark: SparkSession, tables_dir: str, user_id: str = KIOSK_USER) -> DataFrame:
    """Every version of one user, oldest first."""
    return history_of_user(read_table(spark, tables_dir, "user_versions"), user_id)


USER_HISTORY_SQL = """
SELECT user_id, first_name, last_name, email, grade_level, school_id,
       effective_date, expiration_date, is_current
FROM user_versions WHERE user_id = '7000000000017'
ORDER BY effective_date, user_sk
"""


# ---------------------------------------------------------------- caller SQL

# Events of active products per subject and weekday, as an example of caller SQL.
SUBJECT_ACTIVITY = """
SELECT d.subject_area, date_format(f.time_stamp, 'EEEE') AS weekday, count(*) AS events,
       count(DISTINCT f.batch_date) AS days
FROM fact_events f JOIN dim_product d ON d.product_name = f.product
WHERE d.is_active AND f.time_stamp < CAST(:until AS TIMESTAMP_NTZ)
GROUP BY ALL HAVING events >= :least
"""


def warehouse_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The star schema under its warehouse names, over the tables of ``tables_dir``."""
    return {
        "fact_events": load_facts(spark, tables_dir),
        "dim_product": read_table(spark, tables_dir, "products"),
        "dim_verb": read_table(spark, tables_dir, "verb_types"),
        "dim_object": read_table(spark, tables_dir, "object_types"),
        "dim_user_type2": read_table(spark, tables_dir, "user_versions"),
    }


def run_sql_report(
    spark: SparkSession,
    tables_dir: str,
    text: str = SUBJECT_ACTIVITY,
    args: dict | None = None,
) -> DataFrame:
    """Run caller SQL with bound parameters over the warehouse views; always returns rows."""
    from eventyard.sources.sql import run_sql

    params = {"until": REPORT_AS_OF, "least": 10} if args is None else args
    return run_sql(spark, text, warehouse_views(spark, tables_dir), params)
