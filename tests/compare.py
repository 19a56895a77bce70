"""Comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("market_pulls", "candle_pages", "network_pulls", "miner_reports")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) else (1, round(v, 6))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def mismatches(spark_df, root: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the DuckDB SQL, as messages (empty when equal)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(root, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={d_cols}")
        return problems
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count spark={len(s_rows)} sql={len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        bad = [c for c, x, y in zip(cols, a, b) if not _close(x, y)]
        if bad:
            problems.append(f"{bad}: spark={a} sql={b}")
            if len(problems) >= limit:
                break
    return problems
