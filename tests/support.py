"""Helpers shared by the tests: the data folder, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from martstar.sources.raw import SOURCE_FILES


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw export, named after its file."""
    con = duckdb.connect()
    for stem in SOURCE_FILES.values():
        con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{source_dir}/{stem}.parquet')")
    return con


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(source_dir)
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((1, int(v)))
        elif isinstance(v, (int, float)):
            key.append((2, round(float(v), 6)))
        elif isinstance(v, (dt.datetime, dt.date)):
            key.append((3, v.isoformat()))
        else:
            key.append((4, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
