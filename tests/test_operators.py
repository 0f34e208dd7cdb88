"""Edge cases of the building blocks, on small rows built by the tests.

Event ids, user ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventyard.functions.timestamps import parse_event_time
from eventyard.operators.lookups import one_version_per_fact, point_in_time_join
from eventyard.operators.validation import classify_event_rows, facts_from_events
from eventyard.plans.activity import stationary_from_counts
from eventyard.schemas import DELIVERED_EVENT, DIM_USER

T0 = dt.datetime(2024, 3, 1, 0, 0)


def event(id_, ts, file_name, pos, user="u1", verb="viewed", obj="video", product="math"):
    common = None if ts is Ellipsis else (user, verb, obj, product, ts)
    return (id_, common, None, [], None, file_name, pos)


def test_event_time_forms(spark):
    texts = [
        ("2024-03-01 10:00:00.1", True),
        ("2024-03-01 10:00:00.123456", True),
        ("2024-03-01 10:00:00", False),  # no fraction
        ("2024-03-01T10:00:00.12Z", False),
        ("2024-02-30 10:00:00.00", False),  # not a real date
        ("0000-00-00 00:00:00.00", False),
        ("2024-03-01 10:00:00.1234567", False),
        ("N/A", False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r.p is not None for r in df.select(parse_event_time(F.col("t")).alias("p")).collect()]
    assert got == [ok for _, ok in texts]
    micro = df.select(parse_event_time(F.col("t")).alias("p")).collect()[1].p
    assert micro == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)


def test_latest_delivered_copy_wins(spark):
    rows = [
        event("a", "2024-03-01 10:00:00.00", "2024-03-01_x-00.json", 0, verb="first"),
        event("a", "2024-03-01 10:00:00.00", "2024-03-01_x-00.json", 1, verb="later pos"),
        event("a", "2024-03-01 11:00:00.00", "2024-03-01_x-01.json", 0, verb="later file"),
        event("a", "2024-03-01 12:00:00.00", "2024-03-01_x-00-resend.json", 0, verb="resend"),
        event("b", "2024-03-01 10:00:00.00", "2024-03-01_x-01.json", 5, verb="b1"),
        event("b", "2024-03-01 10:00:00.00", "2024-03-01_x-01.json", 2, verb="b0"),
        event("c", "2024-02-29 23:00:00.00", "2024-03-01_x-00.json", 3),  # off-date
        event(None, "2024-03-01 10:00:00.00", "2024-03-01_x-00.json", 4),  # null id
        event("d", "junk", "2024-03-01_x-00.json", 6),
        event("e", Ellipsis, "2024-03-01_x-00.json", 7),  # no common
        event("a", "2024-03-02 09:00:00.00", "2024-03-02_x-00.json", 0, verb="next day"),
    ]
    raw = spark.createDataFrame(rows, DELIVERED_EVENT)
    facts = {(r.id, r.batch_date): r.verb for r in facts_from_events(raw).collect()}
    assert facts == {("a", "2024-03-01"): "resend", ("b", "2024-03-01"): "b1", ("a", "2024-03-02"): "next day"}
    status = {(r.file_name, r.pos): r.status for r in classify_event_rows(raw).collect()}
    assert status[("2024-03-01_x-00.json", 3)] == "off_date"
    assert status[("2024-03-01_x-00.json", 4)] == "null_id"
    assert status[("2024-03-01_x-00.json", 6)] == "bad_timestamp"
    assert status[("2024-03-01_x-00.json", 7)] == "no_common"
    assert status[("2024-03-01_x-00-resend.json", 0)] == "ok"
    assert status[("2024-03-01_x-01.json", 0)] == "superseded"
    assert status[("2024-03-01_x-01.json", 2)] == "superseded"


def _versions(spark, rows):
    full = [
        (sk, uid, "F", last, None, "student", "9", "SCH0001", eff, exp, cur, eff, eff)
        for sk, uid, last, eff, exp, cur in rows
    ]
    return spark.createDataFrame(full, DIM_USER)


def test_boundary_event_matches_both_versions_only_when_closed(spark):
    edge = dt.datetime(2024, 3, 10)
    versions = _versions(
        spark,
        [
            (1, "u1", "Old", dt.datetime(2023, 1, 1), edge, False),
            (2, "u1", "New", edge, dt.datetime(9999, 12, 31, 23, 59, 59), True),
        ],
    )
    facts = spark.createDataFrame(
        [("x", "2024-03-10", "u1", edge), ("y", "2024-03-09", "u1", edge - dt.timedelta(hours=1)),
         ("z", "2024-03-09", "ghost", edge), ("w", "2022-03-09", "u1", dt.datetime(2022, 3, 9))],
        "id string, batch_date string, user_id string, time_stamp timestamp_ntz",
    )
    both = point_in_time_join(facts, versions, ["user_sk"], closed="both").collect()
    assert sorted((r.id, r.user_sk) for r in both if r.id == "x") == [("x", 1), ("x", 2)]
    assert [r.user_sk for r in both if r.id in ("z", "w")] == [None, None]
    one = {r.id: r.user_sk for r in one_version_per_fact(facts, versions, ["user_sk"]).collect()}
    assert one == {"x": 2, "y": 1, "z": None, "w": None}


def test_one_version_with_overlapping_history_takes_latest_start(spark):
    versions = _versions(
        spark,
        [
            (1, "u1", "A", dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 1), False),
            (2, "u1", "B", dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), True),
        ],
    )
    facts = spark.createDataFrame(
        [("x", "d", "u1", dt.datetime(2024, 3, 15)), ("y", "d", "u1", dt.datetime(2024, 5, 1))],
        "id string, batch_date string, user_id string, time_stamp timestamp_ntz",
    )
    got = {r.id: r.user_sk for r in one_version_per_fact(facts, versions, ["user_sk"]).collect()}
    assert got == {"x": 2, "y": 1}


def _random_events(n_users=5, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One user holds most events, spread over many hours, to cross bucket edges.
        user = "hot" if rnd.random() < 0.6 else f"u{rnd.randrange(n_users)}"
        minutes = rnd.choice([0, 0, 5, 29, 30, 31, 45, 90, 300]) + rnd.randrange(0, 3000)
        rows.append((f"e{i:04d}", user, T0 + dt.timedelta(minutes=minutes), rnd.choice(["a", "b", None])))
    return rows


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_stationary_vector_solves_pi_equals_pi_p(seed):
    rnd = np.random.default_rng(seed)
    verbs = [f"v{i}" for i in range(6)]
    counts = {(a, b): int(rnd.integers(0, 5)) for a in verbs for b in verbs}
    counts = {k: v for k, v in counts.items() if v}
    counts.pop(("v5", "v0"), None)
    pi = stationary_from_counts(verbs, counts)
    p = np.zeros((6, 6))
    for (a, b), c in counts.items():
        p[int(a[1]), int(b[1])] = c
    p[p.sum(axis=1) == 0] = 1
    p = p / p.sum(axis=1, keepdims=True)
    assert abs(pi.sum() - 1) < 1e-12
    np.testing.assert_allclose(pi @ p, pi, rtol=1e-9, atol=1e-12)


def test_stationary_periodic_chain_is_the_uniform_limit():
    pi = stationary_from_counts(["a", "b"], {("a", "b"): 3, ("b", "a"): 1})
    np.testing.assert_allclose(pi, [0.5, 0.5], rtol=1e-9)
