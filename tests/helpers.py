"""Comparison of Spark results with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = ["feed_posts", "chat_lines", "price_bars", "person_lines", "rep_sales", "intrusion_sessions",
          "churn_accounts", "food_batches", "movie_ratings", "sms_messages", "ship_specs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return ("v", v)


def _close(a, b, rel=1e-9) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
        if a and b and a[0] == "f" and b[0] == "v" and isinstance(b[1], int):
            return math.isclose(a[1], b[1], rel_tol=rel)
        if a and b and b[0] == "f" and a[0] == "v" and isinstance(a[1], int):
            return math.isclose(a[1], b[1], rel_tol=rel)
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _key(row):
    return tuple(("~",) if x is None else (x[0], str(x[1:])) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Same columns and the same multiset of rows, doubles within ``rel``."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a = sorted((tuple(None if x is None else _norm(x) for x in r) for r in s_rows), key=_key)
    b = sorted((tuple(None if x is None else _norm(x) for x in r) for r in d_rows), key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            assert (u is None and v is None) or (u is not None and v is not None and _close(u, v, rel)), (x, y)
    return len(a)
