"""Dimension jobs: static seeds, the type 2 user dimension, its change feed and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.functions.timestamps import open_end, timestamp_literal
from eventyard.operators.scd2 import apply_changes, classify_changes, dense_numbers, integrity_problems, promote_students, valid_at
from eventyard.plans.facts import load_facts, with_facts
from eventyard.schemas import DIM_OBJECT, DIM_PRODUCT, DIM_USER, DIM_VERB, FACT_EVENTS, USER_COLUMNS
from eventyard.sources.tables import Tables
from eventyard.sources.warehouse import FACT_TABLE, Warehouse, new_run_id, work_root

USER_DIMENSION = "dim_user_type2"
SNAPSHOT_AT = "2024-03-15 00:00:00"

# Dimension name, seed table, output table, schema, key, natural name and flag columns.
STATIC_DIMENSIONS = [
    ("product", "products", "dim_product", DIM_PRODUCT, "product_sk", "product_name", "is_active"),
    ("object", "object_types", "dim_object", DIM_OBJECT, "object_sk", "object_type", "is_interactive"),
    ("verb", "verb_types", "dim_verb", DIM_VERB, "verb_sk", "verb", "is_active"),
]


# ---------------------------------------------------------------- static dimensions


def build_static(wh: Warehouse, t: Tables) -> DataFrame:
    """Replace dim_product, dim_object and dim_verb with their seeds; create an
    empty fact table only when none exists. Returns the written dimensions.
    """
    parts = []
    for dimension, seed, table, schema, key, name, flag in STATIC_DIMENSIONS:
        rows = getattr(t, seed).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        wh.replace_table(rows, wh.table_path(table))
        written = wh.read(wh.table_path(table), schema)
        parts.append(
            written.select(
                F.lit(dimension).alias("dimension"),
                F.col(key).alias("sk"),
                F.col(name).alias("natural_key"),
                F.col(flag).alias("active"),
            )
        )
    wh.create_if_absent(wh.table_path(FACT_TABLE), FACT_EVENTS, partition_col="batch_date")
    return reduce(DataFrame.unionByName, parts)


def build_static_dimensions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the product, object and verb dimensions from their seeds into a warehouse."""
    wh = Warehouse(spark, root or work_root(spark))
    return build_static(wh, Tables(spark, tables_dir))


# ---------------------------------------------------------------- user dimension


def users_as_of(spark: SparkSession, tables_dir: str, instant: str = SNAPSHOT_AT) -> DataFrame:
    """The user dimension as it stood at ``instant``: the version(s) valid then."""
    versions = Tables(spark, tables_dir).user_versions
    return valid_at(versions, timestamp_literal(instant)).select(*USER_COLUMNS)


USERS_AS_OF_SQL = """
SELECT * FROM user_versions
WHERE effective_date <= TIMESTAMP '2024-03-15 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00' < expiration_date
"""


def check_user_dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose history breaks type 2 rules (current rows, gaps, overlaps, empty intervals)."""
    return integrity_problems(Tables(spark, tables_dir).user_versions).orderBy("user_id")


CHECK_USER_DIMENSION_INTEGRITY_SQL = """
WITH s AS (
  SELECT *, lag(expiration_date) OVER (PARTITION BY user_id ORDER BY effective_date, user_sk) AS prev_end
  FROM user_versions),
a AS (
  SELECT user_id, count(*) AS versions,
         count(*) FILTER (WHERE is_current) AS current_rows,
         count(*) FILTER (WHERE expiration_date = TIMESTAMP '9999-12-31 23:59:59') AS open_rows,
         count(*) FILTER (WHERE effective_date > prev_end) AS gaps,
         count(*) FILTER (WHERE effective_date < prev_end) AS "overlaps",
         count(*) FILTER (WHERE expiration_date <= effective_date) AS empty_intervals
  FROM s GROUP BY user_id)
SELECT * FROM a
WHERE current_rows <> 1 OR open_rows <> 1 OR gaps > 0 OR "overlaps" > 0 OR empty_intervals > 0
"""


def validate_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster change as accepted, or why it is rejected (conflict, stale)."""
    t = Tables(spark, tables_dir)
    return classify_changes(t.profile_changes, t.user_versions).select(
        "change_id", "user_id", "changed_at", "copies", "status", "new_user"
    ).orderBy("change_id")


VALIDATE_PROFILE_CHANGES_SQL = """
WITH c AS (SELECT change_id, any_value(user_id) AS user_id, any_value(changed_at) AS changed_at,
                  count(*) AS copies FROM profile_changes GROUP BY change_id),
k AS (SELECT user_id, changed_at, count(DISTINCT change_id) AS n FROM c GROUP BY 1, 2),
cur AS (SELECT user_id, max(effective_date) AS start FROM user_versions WHERE is_current GROUP BY 1)
SELECT c.change_id, c.user_id, c.changed_at, c.copies,
       CASE WHEN k.n > 1 THEN 'conflict' WHEN cur.start >= c.changed_at THEN 'stale' ELSE 'accepted' END
         AS status,
       c.user_id NOT IN (SELECT user_id FROM user_versions) AS new_user
FROM c JOIN k USING (user_id, changed_at) LEFT JOIN cur USING (user_id)
"""


#: Changes that were applied or rejected before.
APPLIED_CHANGES = "applied_profile_changes"
CHANGE_IDS = T.StructType([T.StructField("change_id", T.LongType())])


def apply_to_warehouse(wh: Warehouse, changes: DataFrame, run_id: str | None = None) -> DataFrame:
    """Apply a change feed to the warehouse's user dimension as one staged replacement.

    The new dimension is written under the run's staging folder, rejected
    changes go to the quarantine with their reason, and only then is the
    published dimension replaced from the staged copy (never from itself). A copy
    that a stopped run completed is installed first, so no history is lost. Each
    change is quarantined at most once, however often the feed is applied.
    """
    wh.finish_installs(USER_DIMENSION, DIM_USER)
    run_id = run_id or new_run_id()
    current = wh.read(wh.table_path(USER_DIMENSION), DIM_USER)
    dimension, rejected = apply_changes(current, changes)
    staged = wh.staging_path(run_id, USER_DIMENSION)
    known = wh.read(wh.table_path(APPLIED_CHANGES), CHANGE_IDS)
    set_aside = rejected.select("change_id", "user_id", "changed_at", F.col("status").alias("reason"))
    quarantine = f"{wh.quarantine_path}/profile_changes"
    earlier = wh.read(quarantine, set_aside.schema).select("change_id").unionByName(known)
    wh.append(set_aside.join(earlier, "change_id", "left_anti"), quarantine)
    new = changes.select(F.col("change_id").cast("long")).distinct().join(known, "change_id", "left_anti")
    wh.append(new, wh.table_path(APPLIED_CHANGES))  # first, as a complete staged copy counts as applied
    wh.replace_table(dimension, staged)
    wh.install_staged(run_id, USER_DIMENSION, DIM_USER)
    return wh.read(wh.table_path(USER_DIMENSION), DIM_USER)


def load_users_if_absent(wh: Warehouse, t: Tables) -> None:
    """Fill a new warehouse's user dimension with the given versions."""
    if not wh.exists(wh.table_path(USER_DIMENSION)):
        wh.replace_table(t.user_versions.select(*USER_COLUMNS), wh.table_path(USER_DIMENSION))


def apply_user_scd2_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the user dimension into a warehouse and apply the roster change feed to it."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, root or work_root(spark))
    load_users_if_absent(wh, t)
    return apply_to_warehouse(wh, t.profile_changes)


APPLY_USER_SCD2_CHANGES_SQL = """
WITH c AS (SELECT change_id, any_value(user_id) AS user_id, any_value(changed_at) AS changed_at,
                  any_value(first_name) AS first_name, any_value(last_name) AS last_name,
                  any_value(email) AS email, any_value(user_type) AS user_type,
                  any_value(grade_level) AS grade_level, any_value(school_id) AS school_id
           FROM profile_changes GROUP BY change_id),
k AS (SELECT user_id, changed_at, count(DISTINCT change_id) AS n FROM c GROUP BY 1, 2),
cur AS (SELECT user_id, max(effective_date) AS start FROM user_versions WHERE is_current GROUP BY 1),
acc AS (SELECT c.* FROM c JOIN k USING (user_id, changed_at) LEFT JOIN cur USING (user_id)
        WHERE k.n = 1 AND (cur.start IS NULL OR cur.start < c.changed_at)),
ch AS (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS nxt FROM acc),
nv AS (SELECT (SELECT max(user_sk) FROM user_versions)
                + row_number() OVER (ORDER BY user_id, changed_at) AS user_sk,
              user_id, first_name, last_name, email, user_type, grade_level, school_id,
              changed_at AS effective_date,
              coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS expiration_date,
              nxt IS NULL AS is_current, changed_at AS created_at,
              coalesce(nxt, changed_at) AS updated_at
       FROM ch),
fc AS (SELECT user_id, min(changed_at) AS close_at FROM acc GROUP BY 1)
SELECT v.user_sk, v.user_id, v.first_name, v.last_name, v.email, v.user_type, v.grade_level,
       v.school_id, v.effective_date,
       CASE WHEN v.is_current AND fc.close_at IS NOT NULL THEN fc.close_at ELSE v.expiration_date END
         AS expiration_date,
       CASE WHEN v.is_current AND fc.close_at IS NOT NULL THEN false ELSE v.is_current END AS is_current,
       v.created_at,
       CASE WHEN v.is_current AND fc.close_at IS NOT NULL THEN fc.close_at ELSE v.updated_at END
         AS updated_at
FROM user_versions v LEFT JOIN fc USING (user_id)
UNION ALL
SELECT * FROM nv
"""


SCHOOL_YEAR_START = "2024-09-01 00:00:00"


def roll_over_school_year(
    spark: SparkSession, tables_dir: str, start: str = SCHOOL_YEAR_START, root: str | None = None
) -> DataFrame:
    """Move every current student up one grade in a warehouse's user dimension.

    The new dimension is staged whole before it replaces the old one, and a copy
    that a stopped run completed is installed first, so no history is lost.
    """
    wh = Warehouse(spark, root or work_root(spark))
    wh.finish_installs(USER_DIMENSION, DIM_USER)
    load_users_if_absent(wh, Tables(spark, tables_dir))
    run_id = new_run_id()
    current = wh.read(wh.table_path(USER_DIMENSION), DIM_USER)
    wh.replace_table(promote_students(current, timestamp_literal(start)), wh.staging_path(run_id, USER_DIMENSION))
    wh.install_staged(run_id, USER_DIMENSION, DIM_USER)
    return wh.read(wh.table_path(USER_DIMENSION), DIM_USER)


ROLL_OVER_SCHOOL_YEAR_SQL = """
WITH marked AS (
  SELECT *, coalesce(is_current AND user_type = 'student' AND effective_date < TIMESTAMP '2024-09-01 00:00:00'
                     AND grade_level IN ('K', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11'), false) AS moves
  FROM user_versions)
SELECT user_sk, user_id, first_name, last_name, email, user_type, grade_level, school_id, effective_date,
       CASE WHEN moves THEN TIMESTAMP '2024-09-01 00:00:00' ELSE expiration_date END AS expiration_date,
       is_current AND NOT moves AS is_current, created_at,
       CASE WHEN moves THEN TIMESTAMP '2024-09-01 00:00:00' ELSE updated_at END AS updated_at
FROM marked
UNION ALL
SELECT (SELECT max(user_sk) FROM user_versions) + row_number() OVER (ORDER BY user_sk),
       user_id, first_name, last_name, email, user_type,
       CASE WHEN grade_level = 'K' THEN '1' ELSE CAST(CAST(grade_level AS INTEGER) + 1 AS VARCHAR) END, school_id,
       TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '9999-12-31 23:59:59', true,
       TIMESTAMP '2024-09-01 00:00:00', TIMESTAMP '2024-09-01 00:00:00'
FROM marked WHERE moves
"""


# ---------------------------------------------------------------- placeholders


def add_placeholders(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Append a row to the warehouse's dimensions for each value that only facts have.

    Values are compared without surrounding spaces and in lower case. Returns the
    appended rows: dimension, name, surrogate_key and first_seen. A stopped run can
    be repeated: it adds what is still missing. A copy of the user dimension that a
    stopped run completed is installed first, as it would replace the new rows later.
    """
    wh.finish_installs(USER_DIMENSION, DIM_USER)
    tables = [(d, table, schema, key, name, d) for d, _, table, schema, key, name, _ in STATIC_DIMENSIONS]
    tables.append(("user", USER_DIMENSION, DIM_USER, "user_sk", "user_id", "user_id"))

    def plain(column: str):
        return F.lower(F.trim(F.col(column)))

    known = reduce(
        DataFrame.unionByName,
        [
            wh.read(wh.table_path(table), schema).select(F.lit(d).alias("dimension"), plain(name).alias("name"), F.col(key).alias("key"))
            for d, table, schema, key, name, _ in tables
        ],
    )
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), plain(c).alias("name")) for d, *_, c in tables]))
    seen = (
        facts.select(values.alias("v"), "time_stamp").select("v.*", "time_stamp").where("name <> ''")
        .groupBy("dimension", "name").agg(F.min("time_stamp").alias("first_seen"))
    )
    last_keys = {r["dimension"]: r["last"] for r in known.groupBy("dimension").agg(F.max("key").alias("last")).collect()}
    missing = seen.join(known, ["dimension", "name"], "left_anti")
    partitions = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = dense_numbers(missing, ["dimension", "name"], 0, partitions)
    before = numbered.groupBy("dimension").agg((F.min("seq") - 1).alias("before"))
    last = F.coalesce(*[F.when(F.col("dimension") == d, F.lit(k or 0)) for d, k in last_keys.items()], F.lit(0))
    added = numbered.join(before, "dimension").select(
        "dimension", "name", (last + F.col("seq") - F.col("before")).cast("long").alias("surrogate_key"), "first_seen"
    ).checkpoint()
    for d, table, schema, key, name, _ in tables:
        row = {key: F.col("surrogate_key"), name: F.col("name")}
        if d == "user":
            row |= {"effective_date": F.col("first_seen"), "expiration_date": open_end(), "is_current": F.lit(True)}
        rows = added.where(F.col("dimension") == d)
        wh.append(rows.select(*[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]), wh.table_path(table))
    return added


def add_missing_dimension_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Give each product, verb, object and user without a dimension row a placeholder, so that every fact finds keys."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, root or work_root(spark))
    if not all(wh.exists(wh.table_path(table)) for _, _, table, *_ in STATIC_DIMENSIONS):
        build_static(wh, t)
    load_users_if_absent(wh, t)
    return add_placeholders(wh, load_facts(spark, tables_dir))


ADD_MISSING_DIMENSION_ROWS_SQL = with_facts("""
seen AS (
  SELECT dimension, lower(trim(value)) AS name, min(time_stamp) AS first_seen
  FROM (SELECT 'product' AS dimension, product AS value, time_stamp FROM facts
        UNION ALL SELECT 'verb', verb, time_stamp FROM facts
        UNION ALL SELECT 'object', object, time_stamp FROM facts
        UNION ALL SELECT 'user', user_id, time_stamp FROM facts)
  WHERE trim(value) <> '' GROUP BY ALL),
known AS (
  SELECT 'product' AS dimension, lower(trim(product_name)) AS name, product_sk AS sk FROM products
  UNION ALL SELECT 'verb', lower(trim(verb)), verb_sk FROM verb_types
  UNION ALL SELECT 'object', lower(trim(object_type)), object_sk FROM object_types
  UNION ALL SELECT 'user', lower(trim(user_id)), user_sk FROM user_versions)
SELECT dimension, name,
       coalesce((SELECT max(sk) FROM known k WHERE k.dimension = s.dimension), 0)
         + row_number() OVER (PARTITION BY dimension ORDER BY name) AS surrogate_key,
       first_seen
FROM seen s WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.dimension = s.dimension AND k.name = s.name)
""")
