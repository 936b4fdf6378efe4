"""SQL text helpers for the reference queries that tests run in DuckDB.

They spell the same exact rounding rules as `martlens.functions.money` in
portable SQL, so each report can be checked against an independent engine.
"""

from __future__ import annotations

from martlens.sources.star import TABLES


def ratio2(n: str, d: str) -> str:
    """SQL for n / d rounded to 2 places, halves away from zero; NULL if d is 0 or NULL."""
    ni = f"CAST(({n}) * 100 AS HUGEINT)"
    di = f"CAST(({d}) * 100 AS HUGEINT)"
    q = f"((200 * abs({ni}) + abs({di})) // NULLIF(2 * abs({di}), 0))"
    signed = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -{q} ELSE {q} END)"
    return f"CAST(CAST({signed} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(38,2))"


def pct2(n: str, d: str) -> str:
    return ratio2(f"100 * ({n})", d)


def money(x: str) -> str:
    return f"CAST(ROUND({x}, 2) AS DECIMAL(38,2))"


def fraction4(n: str, d: str) -> str:
    """Non-negative integer n / d rounded to 4 places as DOUBLE; 0 when d is 0."""
    return f"COALESCE(CAST((20000 * ({n}) + ({d})) // NULLIF(2 * ({d}), 0) AS DOUBLE) / 10000.0, 0.0)"


def month(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


def discount_band(col: str) -> str:
    return (
        f"CASE WHEN {col} = 0 THEN '0%' WHEN {col} > 0 AND {col} <= 0.03 THEN '1%-3%' "
        f"WHEN {col} > 0.03 AND {col} <= 0.07 THEN '4%-7%' ELSE '8%+' END"
    )


def profit_type(col: str, bound: int = 500) -> str:
    return (
        f"CASE WHEN {col} < -{bound} THEN 'Huge Loss' WHEN {col} BETWEEN -{bound} AND 0 THEN 'Bearable Loss' "
        f"WHEN {col} BETWEEN 0 AND {bound} THEN 'Decent Profit' ELSE 'Great Profit' END"
    )


STAR_TABLES = TABLES
