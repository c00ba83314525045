"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

VIEW_TABLES = (
    "users", "skills", "user_skills", "gigs", "gig_skill_required", "bids",
    "transactions", "reviews", "disputes", "commands", "gig_status_log",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in VIEW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "**", "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def same_rows(got: list[tuple], want: list[tuple]) -> tuple[bool, str]:
    a, b = Counter(map(repr, got)), Counter(map(repr, want))
    if a == b:
        return True, ""
    extra = list((a - b).elements())[:5]
    lost = list((b - a).elements())[:5]
    return False, f"{len(got)} rows vs {len(want)}; only in result: {extra}; only in reference: {lost}"
