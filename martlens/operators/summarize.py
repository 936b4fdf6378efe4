"""Named measures at any grain, with the aggregation pushed below dimension joins.

A report asks for measures ("total_sales", "order_count", ...) grouped by some
keys over fact lines joined to dimensions. Spark does not push an aggregate
below a join, so `summarize` does it: it first aggregates the fact at the grain
of the join keys plus any distinct-count keys (map-side combine absorbs hot
keys such as one wholesale customer), joins that much smaller table to the
dimensions, then re-aggregates. Sums, counts, minima and maxima re-aggregate
exactly, and a dimension key stored on k rows still multiplies its lines k times,
so results equal aggregating the joined lines directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.money import mean2, money, pct2, ratio2
from martlens.operators.series import period_key

# Partial aggregate kinds and how each re-aggregates.
_REAGG = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Partial:
    """An associative aggregate of one fact column (None counts lines)."""

    kind: str
    column: str | None = None

    @property
    def name(self) -> str:
        return f"_{self.kind}_{self.column or 'lines'}"

    def over_lines(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1) if self.column is None else F.col(self.column))
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](F.col(self.column))

    def over_partials(self) -> Column:
        return _REAGG[self.kind](F.col(self.name))


@dataclass(frozen=True)
class Measure:
    """An output column computed from partial aggregates and exact distinct counts."""

    partials: tuple[Partial, ...]
    distinct: tuple[str, ...]
    final: Callable[[Callable[[str | Partial], Column]], Column]


def _d(key: str) -> str:
    return f"_distinct_{key}"


def sum_money(column: str) -> Measure:
    """Exact sum of a decimal column rounded to cents; NULL when no value."""
    p = Partial("sum", column)
    return Measure((p,), (), lambda get: money(get(p)))


def raw_sum(column: str) -> Measure:
    """Exact unrounded sum (for ranking and shares)."""
    p = Partial("sum", column)
    return Measure((p,), (), lambda get: get(p))


def sum_int(column: str) -> Measure:
    """Sum of an integer column as bigint."""
    p = Partial("sum", column)
    return Measure((p,), (), lambda get: get(p).cast("bigint"))


def line_count() -> Measure:
    """Number of lines, copies included."""
    p = Partial("count")
    return Measure((p,), (), lambda get: get(p).cast("bigint"))


def distinct_count(column: str) -> Measure:
    """Exact number of distinct non-NULL values."""
    return Measure((), (column,), lambda get: get(column).cast("bigint"))


def margin_pct(profit: str = "profit", sales: str = "sales") -> Measure:
    """100 · sum(profit) / sum(sales) from unrounded sums, rounded to 2."""
    pp, ps = Partial("sum", profit), Partial("sum", sales)
    return Measure((pp, ps), (), lambda get: pct2(get(pp), get(ps)))


def mean_money(column: str) -> Measure:
    """Exact mean over non-NULL values, rounded to 2."""
    ps, pc = Partial("sum", column), Partial("count", column)
    return Measure((ps, pc), (), lambda get: mean2(get(ps), get(pc)))


def per_distinct(column: str, key: str) -> Measure:
    """sum(column) / count(distinct key), rounded to 2; NULL when no key."""
    p = Partial("sum", column)
    return Measure((p,), (key,), lambda get: ratio2(get(p), get(key)))


def minimum(column: str) -> Measure:
    p = Partial("min", column)
    return Measure((p,), (), lambda get: get(p))


def maximum(column: str) -> Measure:
    p = Partial("max", column)
    return Measure((p,), (), lambda get: get(p))


Join = tuple[DataFrame, str]


def _names(cols: Sequence[str | Column]) -> list[str]:
    return [c for c in cols if isinstance(c, str)]


def summarize(
    fact: DataFrame,
    by: Sequence[str | Column],
    measures: dict[str, Measure],
    joins: Sequence[Join] = (),
    fact_columns: Sequence[str] = (),
    preaggregate: bool = True,
) -> DataFrame:
    """Group fact lines (inner-joined to `joins`) by `by` and compute `measures`.

    `by` holds column names or aliased expressions evaluated on the joined rows.
    Fact columns used by expressions in `by` must be listed in `fact_columns`.
    With `preaggregate`, the fact is reduced to the grain of join keys, fact-side
    group columns and distinct-count keys before any join. If the groups hold
    all join keys, distinct counts are finished before the join as well, so a
    customer with very many orders is joined as one row.

    Several distinct counts are taken one by one and merged by group. In one
    aggregation Spark would repeat every line for each of them.
    """
    partials: dict[str, Partial] = {}
    distinct: list[str] = []
    for m in measures.values():
        for p in m.partials:
            partials[p.name] = p
        for k in m.distinct:
            if k not in distinct:
                distinct.append(k)

    if len(distinct) < 2:
        grouped = _grouped(fact, by, partials, distinct, joins, fact_columns, preaggregate)
    else:
        # Sums go with a count by a join key if there is one: that key is all the fact is reduced to.
        join_keys = {key for _, key in joins}
        distinct.sort(key=lambda k: k not in join_keys)
        parts = [
            _grouped(fact, by, {} if i else partials, [k], joins, fact_columns, preaggregate or k in join_keys)
            for i, k in enumerate(distinct)
        ]
        keys = parts[0].columns[: len(by)]
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        grouped = merged.groupBy(*keys).agg(*[F.max(c).alias(c) for c in merged.columns if c not in keys])

    def column_of(item: str | Partial) -> Column:
        return F.col(item.name if isinstance(item, Partial) else _d(item))

    return grouped.select(*grouped.columns[: len(by)], *[m.final(column_of).alias(name) for name, m in measures.items()])


def _aggregated(rows: DataFrame, by: Sequence[str | Column], aggs: list[Column]) -> DataFrame:
    return rows.groupBy(*by).agg(*aggs or [F.count(F.lit(1)).alias("_rows")])


def _grouped(
    fact: DataFrame,
    by: Sequence[str | Column],
    partials: dict[str, Partial],
    distinct: Sequence[str],
    joins: Sequence[Join],
    fact_columns: Sequence[str],
    preaggregate: bool,
) -> DataFrame:
    """The groups of `summarize` with their partial aggregates and distinct counts."""
    if not joins or not preaggregate:
        rows = fact
        for dim, key in joins:
            rows = rows.join(dim, key, "inner")
        aggs = [p.over_lines().alias(n) for n, p in partials.items()]
        return _aggregated(rows, by, aggs + [F.count_distinct(F.col(k)).alias(_d(k)) for k in distinct])

    dim_columns = {c for dim, _ in joins for c in dim.columns}
    fact_side = [c for c in _names(by) if c in fact.columns and c not in dim_columns]
    finished = not fact_columns and all(key in _names(by) for _, key in joins)
    grain = []
    for c in [key for _, key in joins] + fact_side + list(fact_columns) + ([] if finished else list(distinct)):
        if c not in grain:
            grain.append(c)
    # Minima and maxima of dimension columns are taken after the join; they do
    # not depend on how many lines a pre-aggregated row stands for.
    on_fact = {n: p for n, p in partials.items() if p.column is None or p.column in fact.columns}
    on_dims = {n: p for n, p in partials.items() if n not in on_fact}
    for p in on_dims.values():
        if p.kind not in ("min", "max"):
            raise ValueError(f"{p.kind} of dimension column {p.column} needs preaggregate=False")
    reduced = [p.over_lines().alias(n) for n, p in on_fact.items()]
    reduced += [F.count_distinct(F.col(k)).alias(_d(k)) for k in distinct] if finished else []
    rows = _aggregated(fact, grain, reduced)
    if finished and not on_dims and len(_names(by)) == len(by):
        return _joined_once(rows, by, on_fact, distinct, joins)
    for dim, key in joins:
        rows = rows.join(dim, key, "inner")
    aggs = [p.over_partials().alias(n) for n, p in on_fact.items()]
    aggs += [p.over_lines().alias(n) for n, p in on_dims.items()]
    # Repeated dimension rows repeat a finished count; they do not add to it.
    aggs += [(F.max(_d(k)) if finished else F.count_distinct(F.col(k))).alias(_d(k)) for k in distinct]
    return _aggregated(rows, by, aggs)


def _joined_once(rows: DataFrame, by: Sequence[str], partials: dict[str, Partial], distinct: Sequence[str], joins: Sequence[Join]) -> DataFrame:
    """Join reduced fact rows whose groups hold all join keys, so that each joined row is a group.

    Equal dimension rows are joined as one with their number, by which sums and counts are multiplied. No
    grouping follows the join, which leaves Spark free to split the partition of a very large key.
    """
    copies = F.lit(1).cast("decimal(10,0)")
    for i, (dim, key) in enumerate(joins):
        name = f"_copies_{i}"
        versions = dim.groupBy(*[c for c in dim.columns if c == key or c in by]).agg(F.count(F.lit(1)).cast("decimal(10,0)").alias(name))
        rows, copies = rows.join(versions, key, "inner"), copies * F.col(name) if i else F.col(name)
    times = lambda p: F.col(p.name) * copies if p.kind in ("sum", "count") else F.col(p.name)
    return rows.select(*by, *[times(p).alias(n) for n, p in partials.items()], *[_d(k) for k in distinct])


def time_rollup(
    fact: DataFrame,
    date: str,
    grain: str,
    name: str,
    measures: dict[str, Measure],
    joins: Sequence[Join] = (),
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """`measures` per calendar period of `date` ('day', 'month' or 'year'), optionally also by `by`.

    NULL dates form one NULL period; periods without lines are absent.
    """
    return summarize(fact, [*by, period_key(date, grain, name)], measures, joins)
