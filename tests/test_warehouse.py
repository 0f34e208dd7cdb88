"""Files, the Parquet warehouse, the type 2 dimension and write-audit-publish, on small inputs.

All ids, names and files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventyard.operators.scd2 import apply_changes, integrity_problems
from eventyard.plans import ingest
from eventyard.schemas import DIM_USER, FACT_EVENTS
from eventyard.sources.sql import run_sql
from eventyard.sources.warehouse import Warehouse, new_run_id

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)


def element(id_, ts, user="u1", verb="viewed"):
    return {
        "id": id_,
        "common": {"userId": user, "verb": verb, "object": "video", "product": "math", "timestamp": ts},
        "context": None,
        "tags": ["x"] if id_ else [],
        "result": {"score": 0.5, "duration_ms": 10, "response": "ünïcødé 🎉"},
    }


def write_file(folder, name, elements):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump(elements, fh, indent=2, ensure_ascii=False)


def test_rewriting_one_day_leaves_other_days_files(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [(f"i{i}", "u", "v", "o", "p", dt.datetime(2024, 3, d, 1), f"2024-03-{d:02d}", dt.datetime(2024, 4, 1))
            for i, d in enumerate([1, 1, 2, 3])]
    facts = spark.createDataFrame(rows, FACT_EVENTS)
    path = wh.table_path("fact_events")
    wh.write_partitions(facts, path, "batch_date")
    before = {d: sorted(os.listdir(f"{path}/batch_date=2024-03-0{d}")) for d in (2, 3)}
    wh.write_partitions(facts.where("batch_date = '2024-03-01'").limit(1), path, "batch_date")
    after = {d: sorted(os.listdir(f"{path}/batch_date=2024-03-0{d}")) for d in (2, 3)}
    assert before == after
    back = wh.read_facts()
    assert back.schema["batch_date"].dataType.simpleString() == "string"
    assert back.groupBy("batch_date").count().orderBy("batch_date").collect()[0]["count"] == 1


def _user(sk, uid, eff, exp=OPEN, cur=True, grade="9"):
    return (sk, uid, "F", "L", "e@x", "student", grade, "SCH0001", eff, exp, cur, eff, eff)


def test_scd2_apply_chains_versions_and_replay_changes_nothing(spark):
    d = dt.datetime
    versions = spark.createDataFrame(
        [_user(1, "u1", d(2023, 1, 1)), _user(2, "u2", d(2023, 1, 1)), _user(3, "u3", d(2024, 5, 1))], DIM_USER
    )
    changes = spark.createDataFrame(
        [
            (10, "u1", d(2024, 3, 1), "F", "L", "e@x", "student", "10", "SCH0001", "api", d(2024, 3, 2)),
            (10, "u1", d(2024, 3, 1), "F", "L", "e@x", "student", "10", "SCH0001", "api", d(2024, 3, 2)),
            (11, "u1", d(2024, 4, 1), "F", "L", "e@x", "student", "11", "SCH0001", "api", d(2024, 4, 2)),
            (12, "u2", d(2024, 3, 1), "F", "L", "e@x", "student", "10", "SCH0002", "api", d(2024, 3, 2)),
            (13, "u2", d(2024, 3, 1), "F", "L", "e@x", "student", "12", "SCH0003", "api", d(2024, 3, 2)),
            (14, "u3", d(2024, 4, 1), "F", "L", "e@x", "student", "10", "SCH0001", "api", d(2024, 4, 2)),
            (15, "u9", d(2024, 2, 1), "F", "L", None, "teacher", None, "SCH0001", "api", d(2024, 2, 2)),
        ],
        "change_id long, user_id string, changed_at timestamp_ntz, first_name string, last_name string, "
        "email string, user_type string, grade_level string, school_id string, source string, "
        "received_at timestamp_ntz",
    )
    dim, rejected = apply_changes(versions, changes, partitions=3)
    rows = sorted(dim.collect(), key=lambda r: r.user_sk)
    assert {r.change_id: r.status for r in rejected.collect()} == {12: "conflict", 13: "conflict", 14: "stale"}
    assert [(r.user_sk, r.user_id, r.grade_level, r.is_current) for r in rows] == [
        (1, "u1", "9", False), (2, "u2", "9", True), (3, "u3", "9", True),
        (4, "u1", "10", False), (5, "u1", "11", True), (6, "u9", None, True),
    ]
    assert rows[0].expiration_date == d(2024, 3, 1) and rows[0].updated_at == d(2024, 3, 1)
    assert rows[3].expiration_date == d(2024, 4, 1) and rows[4].expiration_date == OPEN
    assert integrity_problems(dim).count() == 0
    again, _ = apply_changes(dim, changes, partitions=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(f, f[:10], n, dt.datetime(2024, 3, 5), "gw") for f, n in rows],
        "file_name string, batch_id string, declared_rows long, delivered_at timestamp_ntz, sender string",
    )


def test_ingest_publishes_passing_days_keeps_rejected_and_replays_idempotently(spark, scratch):
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    write_file(files, "2024-03-01_a-00.json", [
        element("a", "2024-03-01 10:00:00.00"), element("b", "2024-03-01 11:00:00.00"),
        element("b", "2024-03-01 11:00:00.00"), element(None, "2024-03-01 11:00:00.00"),
        element("c", "2024-02-29 23:00:00.00"),
    ])
    write_file(files, "2024-03-02_a-00.json", [element("d", "2024-03-02 10:00:00.00")])
    # Day one declares 5 rows: 2 set aside + 1 repeat leaves 2 expected; day two declares 3 (wrong).
    manifest = _manifest(spark, [("2024-03-01_a-00.json", 5), ("2024-03-02_a-00.json", 3)])
    root = os.path.join(scratch, "wh")
    first = {r.batch_date: r for r in ingest.ingest_files(spark, f"{files}/*.json", manifest, root).collect()}
    assert (first["2024-03-01"].loaded_rows, first["2024-03-01"].expected_rows, first["2024-03-01"].status) == (
        2, 2, "published")
    assert first["2024-03-01"].quarantined_rows == 2
    assert first["2024-03-02"].status == "rejected"
    wh = Warehouse(spark, root)
    published = wh.read_facts()
    assert sorted(r.id for r in published.collect()) == ["a", "b"]
    staged_runs = wh.list_dirs(f"{root}/staging")
    assert len(staged_runs) == 1 and os.path.isdir(f"{root}/staging/{staged_runs[0]}/fact_events/batch_date=2024-03-02")
    loaded_at = {r.id: r.elt_created_at for r in published.collect()}
    second = {r.batch_date: r for r in ingest.ingest_files(spark, f"{files}/*.json", manifest, root).collect()}
    assert {k: tuple(v) for k, v in second.items()} == {k: tuple(v) for k, v in first.items()}
    again = wh.read_facts().collect()
    assert sorted(r.id for r in again) == ["a", "b"]
    assert all(r.elt_created_at > loaded_at[r.id] for r in again)
    assert spark.read.parquet(f"{root}/quarantine/events").count() == 2


def test_failed_staging_removes_only_its_own_run(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = new_run_id()
    source = spark.createDataFrame(
        [("a", "u", "v", "o", "p", dt.datetime(2024, 3, 1, 1), "2024-03-01", "f.json", 0)],
        "id string, user_id string, verb string, object string, product string, time_stamp timestamp_ntz, "
        "batch_date string, file_name string, pos int",
    )
    ingest.stage_days(wh, good, ["2024-03-01"], "2024-04-01 00:00:00", source=source)
    bad = new_run_id()
    failing = source.withColumn("user_id", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        ingest.stage_days(wh, bad, ["2024-03-01"], "2024-04-01 00:00:00", source=failing)
    assert wh.exists(wh.run_path(good)) and not wh.exists(wh.run_path(bad))
    assert wh.read_facts().count() == 0


def test_sql_binds_values_and_returns_rows_for_with(spark):
    df = spark.createDataFrame([("o'brien",), ("x",)], "name string")
    out = run_sql(spark, "WITH t AS (SELECT * FROM people) SELECT count(*) AS n FROM t WHERE name = :n",
                  {"people": df}, {"n": "o'brien"})
    assert out.collect()[0].n == 1


def test_stored_days_are_copied_without_a_shuffle(spark, scratch):
    wh, context = Warehouse(spark, scratch), spark.sparkContext
    rows = spark.range(40).selectExpr("id", "concat('d', id % 4) as day")
    wh.write_partitions(rows, f"{scratch}/staged", "day")
    context.setJobGroup("copy", "copy stored days")
    wh.write_partitions(wh.read(f"{scratch}/staged", rows.schema), f"{scratch}/table", "day")
    tracker = context.statusTracker()
    assert sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("copy")) == 1
    context.setLocalProperty("spark.jobGroup.id", None)
    assert wh.read(f"{scratch}/table", rows.schema).exceptAll(rows).isEmpty()
