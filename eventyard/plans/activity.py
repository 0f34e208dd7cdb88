"""User-activity analytics over the facts: active users, sessions, cohorts,
streaks, rankings, funnels, sequences and time-of-day profiles.

Group-by keys that can be hot (a shared kiosk account holds a large share of
all events) only feed aggregates, which Spark combines on the map side before
shuffling. Ordered per-user logic goes through
:mod:`eventyard.operators.sequences`, which never sends one user's whole
history to one task. Windows over distinct ``(user, day)`` rows are bounded
by the calendar and stay per user.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.functions.files import delivery_order
from eventyard.operators.lookups import dimension_lookup
from eventyard.operators.sequences import users_in_windows, with_previous, with_session_number
from eventyard.operators.validation import event_values, is_loadable, latest_per_key, with_event_checks
from eventyard.plans.facts import load_facts, with_facts
from eventyard.plans.reports import KIOSK_USER
from eventyard.sources.tables import read_table


def rows_counted():
    """COUNT(*) of a group."""
    return F.count(F.lit(1))



def _known_users(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("user_id").isNotNull())


def _names(dim: DataFrame, column: str) -> DataFrame:
    """Distinct non-null names of a dimension, broadcast when small."""
    return dim.select(F.col(column).alias("_name")).where("_name IS NOT NULL").distinct()


def _keep_known(facts: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Facts whose ``fact_col`` equals some ``dim_col`` exactly (a semi join)."""
    names = _names(dim, dim_col)
    return facts.join(names, facts[fact_col] == names["_name"], "left_semi")


# ---------------------------------------------------------------- daily active users


def active_new_returning(facts: DataFrame) -> DataFrame:
    pairs = facts.groupBy("batch_date", "user_id").agg(rows_counted().alias("_n"))
    first = pairs.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("batch_date").alias("_first"))
    joined = pairs.join(first, "user_id", "left")
    return joined.groupBy("batch_date").agg(
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("batch_date") == F.col("_first"), True)).alias("new_users"),
        (F.count("user_id") - F.count(F.when(F.col("batch_date") == F.col("_first"), True))).alias(
            "returning_users"
        ),
        F.sum("_n").cast("long").alias("events"),
    )


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active, new and returning users, and events."""
    return active_new_returning(load_facts(spark, tables_dir)).orderBy("batch_date")


DAILY_ACTIVE_USERS_SQL = with_facts(
    """
d AS (SELECT f.*, min(batch_date) OVER (PARTITION BY user_id) AS first_day FROM facts f)
SELECT batch_date,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN batch_date = first_day THEN user_id END) AS new_users,
       count(DISTINCT user_id) - count(DISTINCT CASE WHEN batch_date = first_day THEN user_id END)
         AS returning_users,
       count(*) AS events
FROM d GROUP BY batch_date
"""
)


# ---------------------------------------------------------------- rolling weekly active users

ALL_PRODUCTS = "*"


def rolling_active_users(facts: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users and events in the ``days`` days ending each day, per product and overall.

    Each user's day counts once per product and once overall, and no day is copied into the windows that hold it.
    """
    joined = dimension_lookup(facts, products, "product", "product_name", ["product_name"])
    per_day = joined.groupBy("product_name", "user_id", F.col("batch_date").cast("date").alias("day")).agg(rows_counted().alias("events"))
    groups = F.explode(F.array("product_name", F.lit(ALL_PRODUCTS)))
    windows = users_in_windows(per_day.select(groups.alias("product_name"), "user_id", "day", "events"), "product_name", days)
    last_day = facts.select(F.max(F.col("batch_date").cast("date"))).scalar()
    return windows.where(F.col("last_day") <= last_day).select(
        F.date_format("last_day", "yyyy-MM-dd").alias("as_of_day"), "product_name", "users", "events"
    )


def rolling_weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, distinct users in the seven days ending that day, per product and overall ('*')."""
    return rolling_active_users(
        load_facts(spark, tables_dir), read_table(spark, tables_dir, "products")
    ).orderBy("as_of_day", F.asc_nulls_last("product_name"))


ROLLING_WEEKLY_ACTIVE_USERS_SQL = with_facts(
    """
prod AS (SELECT f.*, p.product_name FROM facts f LEFT JOIN products p ON f.product = p.product_name),
grp AS (SELECT CAST(batch_date AS DATE) AS d, user_id, product_name AS g FROM prod
        UNION ALL SELECT CAST(batch_date AS DATE), user_id, '*' FROM prod),
days AS (SELECT CAST(t.d AS DATE) AS as_of
         FROM generate_series((SELECT min(CAST(batch_date AS DATE)) FROM facts)::TIMESTAMP,
                              (SELECT max(CAST(batch_date AS DATE)) FROM facts)::TIMESTAMP,
                              INTERVAL 1 DAY) t(d))
SELECT strftime(as_of, '%Y-%m-%d') AS as_of_day, g AS product_name,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM days JOIN grp ON grp.d BETWEEN as_of - 6 AND as_of
GROUP BY 1, 2
"""
)


# ---------------------------------------------------------------- sessions

SESSION_GAP_SECONDS = 30 * 60


def sessions_of(facts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    numbered = with_session_number(
        _known_users(facts), "user_id", "time_stamp", gap_seconds, tiebreak=["id", "batch_date"]
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("time_stamp").alias("session_start"),
        F.max("time_stamp").alias("session_end"),
        rows_counted().alias("events"),
        F.count_distinct("product").alias("products"),
    ).drop("session_no")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per user, split by more than 30 minutes without events."""
    return sessions_of(load_facts(spark, tables_dir))


USER_SESSIONS_SQL = with_facts(
    """
s AS (SELECT user_id, time_stamp, product, id, batch_date,
             lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp, id, batch_date) AS prev
      FROM facts WHERE user_id IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_stamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY time_stamp, id, batch_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
      FROM s)
SELECT user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
       count(*) AS events, count(DISTINCT product) AS products
FROM n GROUP BY user_id, sno
"""
)


# ---------------------------------------------------------------- retention cohorts


def retention_by_cohort(facts: DataFrame) -> DataFrame:
    weeks = (
        _known_users(facts)
        .select("user_id", F.date_trunc("week", "time_stamp").cast("date").alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(rows_counted().alias("cohort_size"))
    active = weeks.join(cohorts, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        active.groupBy("cohort_week", "week_offset")
        .agg(rows_counted().alias("users"))
        .join(sizes, "cohort_week")
        .select("cohort_week", "week_offset", "users", "cohort_size")
    )


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by week of first event, and how many are active in each following week."""
    return retention_by_cohort(load_facts(spark, tables_dir)).orderBy("cohort_week", "week_offset")


WEEKLY_RETENTION_COHORTS_SQL = with_facts(
    """
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time_stamp) AS DATE) AS wk
       FROM facts WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS users, any_value(sz.cohort_size) AS cohort_size
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY 1, 2
"""
)


# ---------------------------------------------------------------- top users per product


def top_users(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most events per known product.

    ``row_number() <= k`` lets Spark keep only each task's local top ``k``
    per product before the shuffle.
    """
    known = _keep_known(_known_users(facts), "product", products, "product_name")
    counts = known.groupBy(F.col("product").alias("product_name"), "user_id").agg(rows_counted().alias("events"))
    w = Window.partitionBy("product_name").orderBy(F.desc("events"), F.asc("user_id"))
    return (
        counts.withColumn("user_rank", F.row_number().over(w))
        .where(F.col("user_rank") <= k)
        .select("product_name", "user_rank", "user_id", "events")
    )


def top_users_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most events in each known product."""
    return top_users(load_facts(spark, tables_dir), read_table(spark, tables_dir, "products")).orderBy(
        "product_name", "user_rank"
    )


TOP_USERS_BY_PRODUCT_SQL = with_facts(
    """
c AS (SELECT product AS product_name, user_id, count(*) AS events FROM facts
      WHERE user_id IS NOT NULL AND product IN (SELECT product_name FROM products)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY events DESC, user_id) AS user_rank
      FROM c)
SELECT product_name, CAST(user_rank AS INTEGER) AS user_rank, user_id, events FROM r WHERE user_rank <= 10
"""
)


# ---------------------------------------------------------------- start to complete


def completion_rates(facts: DataFrame, products: DataFrame, objects: DataFrame) -> DataFrame:
    known = _keep_known(_known_users(facts), "product", products, "product_name")
    known = _keep_known(known, "object", objects, "object_type")
    per_user = known.groupBy(
        F.col("product").alias("product_name"), F.col("object").alias("object_type"), "user_id"
    ).agg(
        F.min(F.when(F.col("verb") == "started", F.col("time_stamp"))).alias("_started"),
        F.max(F.when(F.col("verb") == "completed", F.col("time_stamp"))).alias("_completed"),
    )
    done = F.col("_completed") >= F.col("_started")
    return (
        per_user.where(F.col("_started").isNotNull())
        .groupBy("product_name", "object_type")
        .agg(rows_counted().alias("started_users"), F.count(F.when(done, True)).alias("completed_users"))
        .withColumn("completion_rate", F.col("completed_users") / F.col("started_users"))
    )


def start_to_complete_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and object type, users who started and went on to complete."""
    return completion_rates(
        load_facts(spark, tables_dir),
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "object_types"),
    ).orderBy("product_name", "object_type")


START_TO_COMPLETE_RATES_SQL = with_facts(
    """
k AS (SELECT * FROM facts WHERE user_id IS NOT NULL
        AND product IN (SELECT product_name FROM products)
        AND object IN (SELECT object_type FROM object_types)),
u AS (SELECT product AS product_name, object AS object_type, user_id,
             min(CASE WHEN verb = 'started' THEN time_stamp END) AS s,
             max(CASE WHEN verb = 'completed' THEN time_stamp END) AS c
      FROM k GROUP BY 1, 2, 3)
SELECT product_name, object_type, count(*) AS started_users,
       count(*) FILTER (WHERE c >= s) AS completed_users,
       count(*) FILTER (WHERE c >= s) / count(*) AS completion_rate
FROM u WHERE s IS NOT NULL GROUP BY 1, 2
"""
)


# ---------------------------------------------------------------- streaks


def activity_streaks(facts: DataFrame) -> DataFrame:
    """Active days and the longest run of consecutive active days per user.

    Works on distinct ``(user, day)`` rows, at most one per calendar day per
    user, so the per-user window is bounded by the calendar.
    """
    days = _known_users(facts).select("user_id", F.col("batch_date").cast("date").alias("day")).distinct()
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("user_id", "_grp").agg(rows_counted().alias("_len"), F.min("day").alias("_start"))
    best = runs.groupBy("user_id").agg(
        # Longest first; among equally long streaks the earliest start.
        F.max_by(F.struct("_len", "_start"), F.struct("_len", -F.unix_date("_start"))).alias("_best")
    )
    totals = days.groupBy("user_id").agg(
        rows_counted().alias("active_days"), F.min("day").alias("_first"), F.max("day").alias("_last")
    )
    return totals.join(best, "user_id").select(
        "user_id",
        "active_days",
        F.col("_best._len").alias("longest_streak"),
        F.date_format("_best._start", "yyyy-MM-dd").alias("longest_streak_start"),
        F.date_format("_first", "yyyy-MM-dd").alias("first_day"),
        F.date_format("_last", "yyyy-MM-dd").alias("last_day"),
    )


def user_activity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: active days, longest streak of consecutive days and its start."""
    return activity_streaks(load_facts(spark, tables_dir))


USER_ACTIVITY_STREAKS_SQL = with_facts(
    """
d AS (SELECT DISTINCT user_id, CAST(batch_date AS DATE) AS day FROM facts WHERE user_id IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM d),
s AS (SELECT user_id, grp, count(*) AS len, min(day) AS start FROM g GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS rn FROM s),
t AS (SELECT user_id, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day
      FROM d GROUP BY 1)
SELECT t.user_id, t.active_days, b.len AS longest_streak,
       strftime(b.start, '%Y-%m-%d') AS longest_streak_start,
       strftime(t.first_day, '%Y-%m-%d') AS first_day, strftime(t.last_day, '%Y-%m-%d') AS last_day
FROM t JOIN b ON t.user_id = b.user_id AND b.rn = 1
"""
)


# ---------------------------------------------------------------- verb transitions


def transitions_of(facts: DataFrame) -> DataFrame:
    """``(user_id, from_verb, to_verb)`` for each consecutive pair of a user's facts."""
    seq = with_previous(
        _known_users(facts), "user_id", ["time_stamp", "id", "batch_date"], ["verb", "time_stamp"]
    )
    return seq.where(F.col("prev_time_stamp").isNotNull()).select(
        "user_id", F.col("prev_verb").alias("from_verb"), F.col("verb").alias("to_verb")
    )


def verb_transitions(facts: DataFrame) -> DataFrame:
    return transitions_of(facts).groupBy("from_verb", "to_verb").agg(
        rows_counted().alias("transitions"), F.count_distinct("user_id").alias("users")
    )


def verb_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one verb follows another in users' event sequences."""
    return verb_transitions(load_facts(spark, tables_dir)).orderBy(
        F.desc("transitions"), F.asc_nulls_last("from_verb"), F.asc_nulls_last("to_verb")
    )


VERB_TRANSITION_COUNTS_SQL = with_facts(
    """
s AS (SELECT user_id, verb, lag(verb) OVER w AS from_verb, row_number() OVER w AS rn
      FROM facts WHERE user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY time_stamp, id, batch_date))
SELECT from_verb, verb AS to_verb, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM s WHERE rn > 1 GROUP BY 1, 2
"""
)


# ---------------------------------------------------------------- hourly profile


def weekday_hour_profile(facts: DataFrame, kiosk_user: str = KIOSK_USER) -> DataFrame:
    return facts.groupBy(
        (F.weekday("time_stamp") + 1).cast("int").alias("iso_weekday"),
        F.hour("time_stamp").cast("int").alias("hour_of_day"),
    ).agg(
        rows_counted().alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("batch_date").alias("days"),
        F.count(F.when(F.col("user_id") == F.lit(kiosk_user), True)).alias("kiosk_events"),
    )


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and users by ISO weekday and hour of day."""
    return weekday_hour_profile(load_facts(spark, tables_dir)).orderBy("iso_weekday", "hour_of_day")


HOURLY_ACTIVITY_PROFILE_SQL = with_facts(
    """
SELECT CAST(isodow(time_stamp) AS INTEGER) AS iso_weekday, CAST(hour(time_stamp) AS INTEGER) AS hour_of_day,
       count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT batch_date) AS days,
       count(*) FILTER (WHERE user_id = '7000000000017') AS kiosk_events
FROM facts GROUP BY 1, 2
"""
)


# ---------------------------------------------------------------- engagement summary


def engagement_summary(facts: DataFrame, versions: DataFrame) -> DataFrame:
    first_version = versions.groupBy("user_id").agg(F.min("effective_date").alias("_first_eff"))
    joined = _known_users(facts).join(first_version, "user_id", "left")
    before = F.col("_first_eff").isNull() | (F.col("time_stamp") < F.col("_first_eff"))
    return joined.groupBy("user_id").agg(
        rows_counted().alias("events"),
        F.count_distinct("batch_date").alias("active_days"),
        F.count_distinct("product").alias("products"),
        F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"),
        F.max(F.col("_first_eff").isNotNull()).alias("known_user"),
        F.count(F.when(before, True)).alias("events_before_first_version"),
    )


def user_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user with facts."""
    return engagement_summary(
        load_facts(spark, tables_dir), read_table(spark, tables_dir, "user_versions")
    )


USER_ENGAGEMENT_SUMMARY_SQL = with_facts(
    """
fv AS (SELECT user_id, min(effective_date) AS first_eff FROM user_versions GROUP BY user_id)
SELECT f.user_id, count(*) AS events, count(DISTINCT batch_date) AS active_days,
       count(DISTINCT product) AS products, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen,
       bool_or(fv.first_eff IS NOT NULL) AS known_user,
       count(*) FILTER (WHERE fv.first_eff IS NULL OR f.time_stamp < fv.first_eff)
         AS events_before_first_version
FROM facts f LEFT JOIN fv ON f.user_id = fv.user_id
WHERE f.user_id IS NOT NULL GROUP BY f.user_id
"""
)


# ---------------------------------------------------------------- stationary distribution


def stationary_from_counts(verbs: list[str], counts: dict[tuple[str, str], int]) -> np.ndarray:
    """Stationary vector of the chain with ``P(a, b) = counts[a, b] / counts[a, *]``.

    A verb without outgoing transitions moves to every verb uniformly. The
    limit is taken from the uniform start on the lazy chain ``(I + P) / 2``,
    which has the same stationary vectors, never oscillates, and converges to
    the average of ``uniform @ P^n`` when the stationary vector is not unique.
    """
    n = len(verbs)
    index = {v: i for i, v in enumerate(verbs)}
    p = np.zeros((n, n))
    for (a, b), c in counts.items():
        p[index[a], index[b]] += c
    rows = p.sum(axis=1)
    p[rows == 0] = 1.0
    p = p / p.sum(axis=1, keepdims=True)
    lazy = 0.5 * (np.eye(n) + p)
    pi = np.full(n, 1.0 / n)
    for _ in range(64):
        lazy = lazy @ lazy
        nxt = pi @ lazy
        nxt = nxt / nxt.sum()
        if np.max(np.abs(nxt - pi)) < 1e-15:
            pi = nxt
            break
        pi = nxt
    return pi


def verb_stationary(facts: DataFrame, verbs: DataFrame) -> DataFrame:
    """Long-run verb shares of the verb-to-verb chain.

    The transition counts are aggregated on the cluster; the matrix is
    bounded by the verb dimension (tens of verbs), so only that small matrix
    is brought to the driver to solve for the stationary vector.
    """
    spark = facts.sparkSession
    used = _keep_known(_known_users(facts), "verb", verbs, "verb")
    pairs = transitions_of(used).groupBy("from_verb", "to_verb").agg(rows_counted().alias("n"))
    used_verbs = sorted(r[0] for r in used.select("verb").distinct().collect())
    counts = {(r.from_verb, r.to_verb): r.n for r in pairs.collect()}
    schema = T.StructType(
        [T.StructField("verb", T.StringType()), T.StructField("probability", T.DoubleType())]
    )
    if not used_verbs:
        return spark.createDataFrame([], schema)
    pi = stationary_from_counts(used_verbs, counts)
    return spark.createDataFrame([(v, float(x)) for v, x in zip(used_verbs, pi)], schema)


def verb_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary distribution of the verb-to-verb transition chain over known verbs."""
    return verb_stationary(load_facts(spark, tables_dir), read_table(spark, tables_dir, "verb_types"))


# ---------------------------------------------------------------- scores

#: Weekly changes closer to zero than this count as none.
STEADY = 0.000001


def student_score_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's mean score per product and its change per week, to find who needs help.

    The change is the slope of the least-squares line over the batch days; it is
    null when all scores are of one day. Scores outside 0 to 1 do not count.
    """
    events = with_event_checks(read_table(spark, tables_dir, "learning_events")).where(is_loadable())
    rows = event_values(events).withColumn("score", F.col("result.score"))
    order = delivery_order(F.col("file_name"), F.col("pos"))
    facts = latest_per_key(rows, ["id", "batch_date"], order, ["user_id", "product", "score"])
    scored = _known_users(facts).where(F.col("score").between(0, 1))
    names = _names(read_table(spark, tables_dir, "products"), "product_name")
    day = F.unix_date(F.col("batch_date").cast("date"))
    weekly = 7 * F.regr_slope(F.col("score"), day)
    change = F.when(F.min(day) < F.max(day), F.when(F.abs(weekly) <= STEADY, 0.0).otherwise(weekly))
    return (
        scored.join(names, F.col("product") == F.col("_name"), "left_semi")
        .groupBy("user_id", "product")
        .agg(rows_counted().alias("scores"), F.avg("score").alias("mean_score"), change.alias("weekly_change"))
    )


STUDENT_SCORE_TRENDS_SQL = with_facts("""
latest AS (
  SELECT common.userId AS user_id, common.product AS product, result.score AS score,
         date_diff('day', DATE '2024-01-01', CAST(batch_day AS DATE)) AS day
  FROM loadable
  QUALIFY row_number() OVER (PARTITION BY id, batch_day ORDER BY resend DESC, file_name DESC, pos DESC) = 1),
trends AS (
  SELECT user_id, product, count(*) AS scores, avg(score) AS mean_score,
         CASE WHEN min(day) < max(day) THEN 7 * regr_slope(score, day) END AS change
  FROM latest
  WHERE user_id IS NOT NULL AND score BETWEEN 0 AND 1 AND product IN (SELECT product_name FROM products)
  GROUP BY ALL)
SELECT user_id, product, scores, mean_score, CASE WHEN abs(change) <= 0.000001 THEN 0 ELSE change END AS weekly_change
FROM trends
""")
