"""Helpers shared by the tests: the test-data folder, DuckDB runs of expected-result SQL, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return Path(root)


def tables_dir(name: str) -> str:
    return str(data_root() / name)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v) and isinstance(v, list):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    return v


def norm_row(row) -> tuple:
    values = row.asDict(recursive=True).values() if hasattr(row, "asDict") else row
    return tuple(_norm(v) for v in values)


def spark_rows(df) -> list[tuple]:
    return [norm_row(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    exp = [norm_row(r) for r in expected]
    if ordered:
        assert actual == exp
        return
    a, e = Counter(actual), Counter(exp)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(exp)} expected; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
