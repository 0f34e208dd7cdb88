"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "learning_events", "delivery_manifest", "user_versions", "profile_changes",
    "products", "object_types", "verb_types",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as tuples, floats rounded, sorted with NULLs placed consistently."""
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual, expected) -> None:
    a, b = normalized(actual), normalized(expected)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {only_a}; only expected: {only_b}"
        )
