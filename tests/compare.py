"""Comparison of query results as multisets, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math

import duckdb

RAW_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_customers",
    "raw_products",
    "raw_payments",
    "raw_sellers",
    "stage_lines",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    try:
        for name in RAW_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        result = con.execute(sql)
        columns = [d[0] for d in result.description]
        return columns, result.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        v = _norm(v)
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 2):.2f}"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Rows equal as multisets; doubles equal up to rounding."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    left = sorted((tuple(r) for r in actual), key=_sort_key)
    right = sorted((tuple(r) for r in expected), key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """A Spark DataFrame returns the same columns and rows as the SQL in DuckDB."""
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in df.collect()], expected)
