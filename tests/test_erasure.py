"""Erasing users rewrites only the days that hold them, and can be repeated and taken up again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventyard.plans import erasure
from eventyard.sources.warehouse import Warehouse

USERS = ["u1", "u2"]  # made up for the test


def stored(spark, root) -> Warehouse:
    wh = Warehouse(spark, root)
    rows = [("a", " u1 ", "d1"), ("b", "u3", "d1"), ("c", "u3", "d2"), ("d", None, "d2"), ("e", "u2", "d3")]
    wh.write_partitions(spark.createDataFrame(rows, "id string, user_id string, batch_date string"), wh.table_path("facts"), "batch_date")
    wh.replace_table(spark.createDataFrame([(1, "u1"), (2, "u3"), (3, "u1")], "sk long, user_id string"), wh.table_path("people"))
    return wh


TABLES = [erasure.UserTable("facts", "user_id", "batch_date"), erasure.UserTable("people", "user_id")]


def rest(spark, wh):
    facts = spark.read.parquet(wh.table_path("facts")).select("id").collect()
    return sorted(r.id for r in facts), [r.sk for r in spark.read.parquet(wh.table_path("people")).collect()]


def test_only_days_with_the_users_are_written_anew(spark, scratch):
    wh = stored(spark, scratch)
    day = f"{wh.table_path('facts')}/batch_date=d2"
    files = sorted(os.listdir(day))
    report = erasure.erase_users(wh, USERS, TABLES).collect()
    assert sorted(map(tuple, report), key=str) == [("facts", "d1", 1, 1), ("facts", "d3", 1, 0), ("people", None, 2, 1)]
    assert rest(spark, wh) == (["b", "c", "d"], [2]) and sorted(os.listdir(day)) == files
    assert erasure.erase_users(wh, USERS, TABLES).count() == 0
    assert spark.read.parquet(f"{scratch}/erasures").count() == 3


def test_a_stop_while_a_day_is_replaced_loses_no_rows(spark, scratch, monkeypatch):
    wh, write = stored(spark, scratch), Warehouse.write_partitions

    def stops(df, path, *columns):
        if path == wh.table_path("facts"):
            wh.remove_path(f"{path}/batch_date=d1")
            raise KeyboardInterrupt
        write(df, path, *columns)

    monkeypatch.setattr(Warehouse, "write_partitions", staticmethod(stops))
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_users(wh, USERS, TABLES)
    monkeypatch.setattr(Warehouse, "write_partitions", staticmethod(write))
    erasure.erase_users(wh, USERS, TABLES)
    assert rest(spark, wh) == (["b", "c", "d"], [2])


def test_no_erased_user_is_left_in_any_table(spark, small_dir, scratch):
    erasure.erase_user_data(spark, small_dir, root=scratch)
    wh = Warehouse(spark, scratch)
    for table in erasure.USER_TABLES:
        rows = spark.read.parquet(wh.table_path(table.name))
        assert rows.count() and not rows.where(F.trim(table.user).isin(*erasure.ERASED_USERS)).count()
