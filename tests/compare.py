"""Helpers to compare Spark results with DuckDB reference results as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pytest

RAW_TABLES = (
    "yellow_trips",
    "yellow_trips_float",
    "green_trips",
    "fhv_trips",
    "taxi_zones",
    "model_replies",
    "query_log",
)


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return Path(root)


def duckdb_over(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table registered as a view under its name."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=0)
    return a == b


def bag_diff(left, right, limit: int = 5) -> list[str]:
    """Differences between two bags of rows (empty when equal)."""
    a, b = as_bag(left), as_bag(right)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
