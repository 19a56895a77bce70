"""Pieces of DuckDB SQL text used by the SQL statements of the queries' results."""

from __future__ import annotations

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def num(expr: str) -> str:
    """Text holding a complete number as DOUBLE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{NUMBER_RE}') "
            f"THEN TRY_CAST({expr} AS DOUBLE) END)")


def rnd(expr: str, digits: int) -> str:
    """Round half to even at ``digits`` places after scaling; -0 becomes 0."""
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def utc_date(expr: str, per_day: int) -> str:
    day = f"floor(({expr}) / {per_day})"
    return f"(CASE WHEN {day} BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + TRY_CAST({day} AS INTEGER) END)"


def nz(expr: str) -> str:
    """NULL instead of zero, for a division that must give NULL on a zero denominator."""
    return f"NULLIF({expr}, 0)"


def div0(a: str, b: str) -> str:
    """a / b, 0 when b is zero or NULL."""
    return f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END)"


def with_ctes(*ctes: tuple[str, str], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes) + "\n" + body


def exact_sum(col: str) -> str:
    """DuckDB: the sum of a DOUBLE column rounded once from the exact sum (see accurate_sum)."""
    k1 = f"round_even({col} * 1024.0, 0)"
    r1 = f"({col} - {k1} / 1024.0)"
    k2 = f"round_even({r1} * 4503599627370496.0, 0)"
    r2 = f"({r1} - {k2} / 4503599627370496.0)"
    k3 = f"round_even({r2} * 1208925819614629174706176.0, 0)"
    total = (f"(sum(CAST({k1} AS HUGEINT)) * CAST(1180591620717411303424 AS HUGEINT)"
             f" + sum(CAST({k2} AS HUGEINT)) * CAST(268435456 AS HUGEINT)"
             f" + sum(CAST({k3} AS HUGEINT)))")
    return f"(CAST(CAST({total} AS VARCHAR) AS DOUBLE) * 8.271806125530277e-25)"


def exact_mean(col: str) -> str:
    return f"({exact_sum(col)} / count({col}))"


def exact_sums(sql: str) -> str:
    """Rewrites fsum(col) into the exact sum, so statements can be written with plain fsum."""
    import re
    return re.sub(r"\bfsum\(([a-z_]+)\)", lambda m: exact_sum(m.group(1)), sql)
