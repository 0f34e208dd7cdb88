"""The activity reports on small hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from eventyard.operators.lookups import point_in_time_join
from eventyard.plans import reports

FACT = "id string, user_id string, verb string, object string, product string, time_stamp timestamp_ntz, batch_date string"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


@pytest.fixture
def tables(spark):
    rows = [("u1", "viewed", "math", at(10, 1))] * 6 + [("u2", "viewed", "math", at(10, 2))] * 5
    rows += [("u1", "viewed", "history", at(11))] * 6 + [("u1", "selected", "math", at(12)), ("u1", "viewed", "math", at(2))]
    facts = spark.createDataFrame([(str(i), u, v, "video", p, t, str(t.date())) for i, (u, v, p, t) in enumerate(rows)], FACT)
    versions = [("u1", "Old", at(1), at(12)), ("u1", "New", at(12), dt.datetime(9999, 12, 31))]
    return {
        "facts": facts, "products": spark.createDataFrame([("math",)], "product_name string"),
        "verbs": spark.createDataFrame([("viewed",), ("selected",)], "verb string"),
        "objects": spark.createDataFrame([("video",)], "object_type string"),
        "versions": spark.createDataFrame(versions, "user_id string, last_name string, effective_date timestamp_ntz, expiration_date timestamp_ntz"),
    }


def test_users_above_threshold(tables):
    found = reports.users_above_threshold_by_product(tables["facts"], tables["products"], "2024-03-14 00:00:00").collect()
    assert [tuple(r) for r in found] == [("math", 1), (None, 1)]


def test_boundary_events_count_for_both_versions(tables):
    found = reports.recent_events_by_user_product(tables["facts"], tables["products"], tables["versions"], "2024-03-14 00:00:00")
    assert [tuple(r) for r in found.collect()] == [("u1", "math", 8), ("u2", "math", 5), ("u1", None, 6)]
    found = reports.counts_by_user_verb_object(tables["facts"], tables["verbs"], tables["objects"], tables["versions"], "2024-04-05 00:00:00")
    assert {tuple(r) for r in found.collect()} == {
        ("u1", "Old", "viewed", "video", 12), ("u1", "Old", "selected", "video", 1), ("u1", "New", "selected", "video", 1), ("u2", None, "viewed", "video", 5),
    }


def test_monthly_events_of_one_verb(tables):
    found = reports.monthly_events_of_verb(tables["facts"], tables["products"], tables["verbs"], "selected").collect()
    assert [tuple(r) for r in found] == [("2024-03", "math", 1)]


def test_a_hot_user_is_spread_before_the_aggregate(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = point_in_time_join(tables["facts"], tables["versions"], []).groupBy("user_id").count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(user_id") == 2  # one before the join, one before the aggregate
