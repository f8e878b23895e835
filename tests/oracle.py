"""Helpers that run reference SQL in DuckDB and compare it with a Spark
result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = (
    "zip_codes", "addresses", "user_accounts", "stores", "vehicles", "vehicle_features",
    "vehicle_feature_map", "purchases", "account_requests", "vehicle_submissions",
    "removal_requests", "search_requests",
)


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("", "")
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def compare(spark_df, source: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(source, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected)
    if not ordered:
        got, want = sorted(got), sorted(want)
    if got == want:
        return None
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
