"""Exact money arithmetic as Spark column expressions.

Every money figure is a sum of decimals, rounded to 2 places half away from
zero only at the end. Quotients (margins, means, order values, growth rates) are
rounded from their exact value with integer division, never through `avg` or a
fixed-scale decimal division, which would round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(x: Column) -> Column:
    """Round a decimal to cents, halves away from zero, as decimal(38,2)."""
    return F.round(x, 2).cast(MONEY)


def _int_div(n: Column, d: Column) -> Column:
    return F.call_function("div", n, d)


def ratio2(n: Column, d: Column) -> Column:
    """n / d rounded to 2 places, halves away from zero; NULL if d is 0 or NULL.

    Computed as sign · ((200·|n| + |d|) div (2·|d|)) / 100, which is exact for
    decimal and integer inputs of any scale.
    """
    an, ad = F.abs(n), F.abs(d)
    q = _int_div(an * 200 + ad, F.nullif(ad * 2, F.lit(0)))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return (signed.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def pct2(n: Column, d: Column) -> Column:
    """100 · n / d rounded to 2 places; NULL if d is 0 or NULL."""
    return ratio2(n * 100, d)


def mean2(total: Column, count: Column) -> Column:
    """Exact mean from a sum and a count, rounded to 2 places."""
    return ratio2(total, count.cast("decimal(20,0)"))


def fraction4(n: Column, d: Column) -> Column:
    """n / d for non-negative integers, rounded to 4 places, as a double; 0 when d is 0."""
    q = _int_div(n * 20000 + d, F.nullif(d * 2, F.lit(0)))
    return F.coalesce(q / F.lit(10000.0), F.lit(0.0))


def order_month(d: Column) -> Column:
    """'YYYY-MM' label of a date; NULL for a NULL date."""
    return F.date_format(d, "yyyy-MM")


def order_year(d: Column) -> Column:
    """Calendar year of a date as bigint."""
    return F.year(d).cast("bigint")
