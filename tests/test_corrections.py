"""Corrected days replace published ones at once, for readers too, and can be taken back."""

from __future__ import annotations

import threading

import pytest

from eventyard.plans import corrections
from eventyard.sources.day_table import DayTable
from eventyard.sources.warehouse import Warehouse, new_run_id


def facts(spark, rows):
    """Made-up facts of (id, day, verb)."""
    return spark.createDataFrame(rows, "id string, batch_date string, verb string").selectExpr(
        "id", "'u' AS user_id", "verb", "'o' AS object", "CAST(NULL AS string) AS product", "CAST(batch_date AS timestamp_ntz) AS time_stamp", "batch_date"
    )


@pytest.fixture
def table(spark, scratch):
    name = "days_" + new_run_id().replace("-", "_").lower()
    yield DayTable(Warehouse(spark, scratch), name, corrections.FACTS)
    spark.sql(f"DROP TABLE {name}")


FIRST = [("a", "2024-01-01", "read"), ("b", "2024-01-01", "read"), ("a", "2024-01-02", "read")]
CORRECTED = [("a", "2024-01-01", "wrote"), ("c", "2024-01-01", "read"), ("a", "2024-01-02", "read"), ("d", "2024-01-03", "read")]


def content(table):
    return sorted((r.id, r.batch_date, r.verb) for r in table.read().collect())


def test_only_changed_days_are_switched_and_can_be_taken_back(spark, table):
    table.publish(facts(spark, FIRST))
    before = {day: table.version(day) for day in table.days()}
    outcome = sorted(map(tuple, corrections.republish(table, facts(spark, CORRECTED)).collect()))
    assert outcome == [("2024-01-01", 2, 2, 3, True), ("2024-01-02", 1, 1, 0, False), ("2024-01-03", 0, 1, 1, True)]
    assert content(table) == sorted(CORRECTED)
    assert table.version("2024-01-02") == before["2024-01-02"] and table.version("2024-01-01") != before["2024-01-01"]
    assert not any(r.republished for r in corrections.republish(table, facts(spark, CORRECTED)).collect())
    table.take_back(["2024-01-01"])
    assert content(table) == sorted(FIRST + CORRECTED[3:])
    with pytest.raises(ValueError):
        table.take_back(["2024-01-03"])


def test_a_stop_before_the_switch_changes_nothing(spark, table, monkeypatch):
    table.publish(facts(spark, FIRST))

    def stops(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(DayTable, "_switch", stops)
        with pytest.raises(KeyboardInterrupt):
            corrections.republish(table, facts(spark, CORRECTED))
    assert content(table) == sorted(FIRST)
    corrections.republish(table, facts(spark, CORRECTED))
    assert content(table) == sorted(CORRECTED)


def test_readers_always_find_one_whole_version(spark, table):
    versions = [[(str(i), "2024-01-01", f"v{k}") for i in range(50 + k)] for k in range(5)]
    table.publish(facts(spark, versions[0]))
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(frozenset((r.verb, r["count"]) for r in table.read().groupBy("verb").count().collect()))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for rows in versions[1:]:
            corrections.republish(table, facts(spark, rows))
    finally:
        done.set()
        reader.join()
    assert len(seen) > 1 and set(seen) <= {frozenset({(f"v{k}", 50 + k)}) for k in range(5)}
