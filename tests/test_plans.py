"""Physical plans: filters reach the Parquet scan, the user join is never a nested
loop, and static dimensions are broadcast."""

from __future__ import annotations

from eventyard.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(reports.active_users_by_product(spark, small_dir))
    assert "PushedFilters: [IsNotNull(file_name), GreaterThanOrEqual(file_name,2024-04-17)" in plan


def test_point_in_time_join_is_keyed(spark, small_dir):
    plan = plan_text(reports.events_by_user_product(spark, small_dir))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan
