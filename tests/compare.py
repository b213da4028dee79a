"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

PROJECT_TABLES = [
    "customer_feed", "tag_rules", "group_catalog", "group_uploads",
    "run_ledger", "access_log", "copy_requests",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duckdb_rows(data_dir, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    cs = Counter(_norm(r) for r in rows_s)
    cd = Counter(_norm(r) for r in rows_d)
    only_s = cs - cd
    only_d = cd - cs
    assert not only_s and not only_d, (
        f"{len(rows_s)} vs {len(rows_d)} rows; only spark: {list(only_s.items())[:5]}; "
        f"only duckdb: {list(only_d.items())[:5]}"
    )
