"""Roster changes reach the user keys stored with facts, once and only on the days concerned."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventyard.plans import user_keys
from eventyard.sources.day_table import DayTable
from eventyard.sources.warehouse import Warehouse


def test_only_days_with_changed_keys_are_switched(spark, scratch):
    table = DayTable(Warehouse(spark, scratch), "keyed_facts_under_test", user_keys.KEYED_FACTS)
    rows = [("a", "u1", "2024-01-01", 1), ("b", "u1", "2024-01-02", 1), ("c", "u2", "2024-01-02", 5), ("d", None, "2024-01-03", None)]  # made up
    facts = spark.createDataFrame(rows, "id string, user_id string, batch_date string, user_sk long")
    for name in ("verb", "object", "product"):
        facts = facts.withColumn(name, F.lit("x"))
    table.publish(facts.withColumn("time_stamp", F.col("batch_date").cast("timestamp_ntz")))
    before = {day: table.version(day) for day in table.days()}
    versions = spark.createDataFrame([(1, "u1", "2023-01-01", "2024-01-02"), (2, "u1", "2024-01-02", "9999-12-31"), (5, "u2", "2023-01-01", "9999-12-31")], "user_sk long, user_id string, a string, b string")
    versions = versions.select("user_sk", "user_id", F.col("a").cast("timestamp_ntz").alias("effective_date"), F.col("b").cast("timestamp_ntz").alias("expiration_date"))
    assert [(r.id, r.old_user_sk, r.new_user_sk) for r in user_keys.rekey(table, versions).collect()] == [("b", 1, 2)]
    assert {r.id: r.user_sk for r in table.read().collect()} == {"a": 1, "b": 2, "c": 5, "d": None}
    assert [day for day in sorted(before) if table.version(day) != before[day]] == ["2024-01-02"]
    assert user_keys.rekey(table, versions).count() == 0
    spark.sql(f"DROP TABLE {table.name}")
