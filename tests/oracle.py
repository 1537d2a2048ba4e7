"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "linejoin"

# Reference SQL sits beside the code of the queries it checks.
SQL_DIRS = (PACKAGE / "plans" / "sql", PACKAGE / "streaming" / "sql")

TABLES = (
    "order_file_lines",
    "product_file_lines",
    "other_file_lines",
    "detail_file_lines",
    "order_records",
    "product_records",
)


def sql_files() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [_norm(r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows; reports a few differences if not."""
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(actual)} actual vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )
