"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

VIEWS = (
    "unit_status", "req_comps", "rework_comps", "checklist", "email_addresses", "tracked_stations", "check_ranks",
    "pinned_components", "feed_lines", "contact_lines", "message_templates", "report_files",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{root}/{v}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    if got == expected:
        return None
    extra = list((got - expected).elements())[:3]
    missing = list((expected - got).elements())[:3]
    return (f"rows differ: spark {sum(got.values())} sql {sum(expected.values())}; "
            f"only spark {extra}; only sql {missing}")
