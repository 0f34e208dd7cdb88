"""Jobs that change stored dimensions can be repeated without changing them again."""

from __future__ import annotations

from eventyard.functions.timestamps import parse_event_time
from eventyard.plans import dimensions
from tests.helpers import assert_same_rows


def test_second_roll_over_changes_nothing(spark, odd_dir, scratch):
    first = dimensions.roll_over_school_year(spark, odd_dir, root=scratch).collect()
    second = dimensions.roll_over_school_year(spark, odd_dir, root=scratch).collect()
    assert_same_rows(first, second)


def test_placeholders_are_added_once(spark, odd_dir, scratch):
    added = dimensions.add_missing_dimension_rows(spark, odd_dir, root=scratch).collect()
    assert {r.dimension for r in added} >= {"product", "user"}
    assert dimensions.add_missing_dimension_rows(spark, odd_dir, root=scratch).count() == 0


def test_time_with_a_line_break_is_no_event_time(spark):
    rows = spark.createDataFrame([("2024-03-01 10:00:00.0",), ("2024-03-01 10:00:00.0\n",)], "t string")
    assert [r[0] is not None for r in rows.select(parse_event_time(rows.t)).collect()] == [True, False]
