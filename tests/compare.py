"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb

TABLES = ("jobs", "legs", "trip_lines")


def reference_sql(name: str) -> str:
    return (resources.files("legwork.operators") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return (resources.files("legwork.operators") / "sql" / f"{name}.sql").is_file()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""
