"""Streams give the same tables in any order of arrival and after a stop; all rows are made up."""

from __future__ import annotations

import os

import pytest

from eventyard.operators.scd2 import apply_changes
from eventyard.plans.dimensions import USER_DIMENSION
from eventyard.schemas import DIM_USER, USER_COLUMNS
from eventyard.sources.warehouse import Warehouse
from eventyard.streaming.roster_stream import CHANGE, RosterSink
from tests.test_warehouse import element, write_file

DAY = "2024-03-01"


@pytest.mark.parametrize("order", ["changed_at desc", "xxhash64(change_id)"])
def test_roster_changes_in_any_order_give_one_history(spark, small_dir, scratch, order):
    versions = spark.read.parquet(f"{small_dir}/user_versions.parquet").select(*USER_COLUMNS)
    changes = spark.read.parquet(f"{small_dir}/profile_changes.parquet").selectExpr(*CHANGE.fieldNames(), f"ntile(3) over (order by {order}) as part").persist()
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace_table(versions, wh.table_path(USER_DIMENSION))
    for part in (1, 2, 2, 3):  # one batch is repeated, as after a stop
        RosterSink(wh)(changes.where(f"part = {part}").drop("part"), part)
    found = wh.read(wh.table_path(USER_DIMENSION), DIM_USER)
    expected, _ = apply_changes(versions, changes)
    assert found.select("user_sk").distinct().count() == found.count() == expected.count()
    assert found.drop("user_sk").exceptAll(expected.drop("user_sk")).count() == 0
    assert versions.select("user_sk", "user_id", "effective_date").exceptAll(found.select("user_sk", "user_id", "effective_date")).count() == 0


def small_files(folder: str) -> list[str]:
    """Six files of one made-up event each, ten minutes apart."""
    os.makedirs(folder)
    names = [f"{DAY}_{i}.json" for i in range(6)]
    for i, name in enumerate(names):
        write_file(folder, name, [element(str(i), f"{DAY} 10:{i}0:00.00")])
    return names
