"""Company-level reports: totals, growth, trends, priorities, shipping and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions import sqltext as q
from martlens.functions.bands import profit_type as profit_type_label
from martlens.functions.money import mean2, money, order_month, pct2
from martlens.operators import summarize as M
from martlens.operators.ranking import top_k
from martlens.operators.series import moving_average, period_growth, running_total
from martlens.operators.summarize import summarize, time_rollup
from martlens.sources.star import CUSTOMERS, ORDERS, PRODUCTS, Star

SALES_PROFIT = {"total_sales": M.sum_money("sales"), "total_profit": M.sum_money("profit")}


def _kpi_measures() -> dict[str, M.Measure]:
    return {
        **SALES_PROFIT,
        "profit_margin_pct": M.margin_pct(),
        "total_orders": M.distinct_count("ord_id"),
        "total_customers": M.distinct_count("cust_id"),
        "total_units_sold": M.sum_int("order_quantity"),
        "average_order_value": M.per_distinct("sales", "ord_id"),
    }


def kpi_summary(star: Star) -> DataFrame:
    """One row of company totals over every fact line, joined to nothing.

    Lines with unknown keys count. An empty fact gives one row with both counts
    0 and the other columns NULL.
    """
    return summarize(star.fact, [], _kpi_measures())


KPI_SUMMARY_SQL = f"""
SELECT {q.money('sum(sales)')} AS total_sales, {q.money('sum(profit)')} AS total_profit,
       {q.pct2('sum(profit)', 'sum(sales)')} AS profit_margin_pct,
       count(DISTINCT ord_id) AS total_orders, count(DISTINCT cust_id) AS total_customers,
       CAST(sum(order_quantity) AS BIGINT) AS total_units_sold,
       {q.ratio2('sum(sales)', 'count(DISTINCT ord_id)')} AS average_order_value
FROM market_fact_full
"""


def _orders(star: Star):
    return [(star.orders, "ord_id")]


def kpi_by_year(star: Star) -> DataFrame:
    """The company KPI row per calendar year of order date (NULL dates form one year)."""
    out = time_rollup(star.fact, "order_date", "year", "order_year", _kpi_measures(), _orders(star))
    return out.orderBy(F.col("order_year").asc_nulls_first())


KPI_BY_YEAR_SQL = f"""
SELECT CAST(year(o.order_date) AS BIGINT) AS order_year,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       {q.pct2('sum(m.profit)', 'sum(m.sales)')} AS profit_margin_pct,
       count(DISTINCT m.ord_id) AS total_orders, count(DISTINCT m.cust_id) AS total_customers,
       CAST(sum(m.order_quantity) AS BIGINT) AS total_units_sold,
       {q.ratio2('sum(m.sales)', 'count(DISTINCT m.ord_id)')} AS average_order_value
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1
"""


def yearly_sales_growth(star: Star) -> DataFrame:
    """Yearly sales and profit, with the change of rounded sales from the previous year present."""
    years = time_rollup(star.fact, "order_date", "year", "order_year", SALES_PROFIT, _orders(star))
    out = period_growth(years, "order_year", "total_sales", "yoy_sales_change", "yoy_sales_growth_pct")
    return out.orderBy(F.col("order_year").asc_nulls_first())


def _growth_sql(period: str, keys: str, value: str, change: str, growth: str, partition: str = "") -> str:
    over = f"OVER ({'PARTITION BY ' + partition + ' ' if partition else ''}ORDER BY {period} NULLS FIRST)"
    return (
        f"CAST({value} - lag({value}) {over} AS DECIMAL(38,2)) AS {change}, "
        f"{q.pct2(f'{value} - lag({value}) {over}', f'lag({value}) {over}')} AS {growth}"
    )


YEARLY_SALES_GROWTH_SQL = f"""
WITH y AS (
  SELECT CAST(year(o.order_date) AS BIGINT) AS order_year,
         {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id GROUP BY 1)
SELECT order_year, total_sales, total_profit,
       {_growth_sql('order_year', '', 'total_sales', 'yoy_sales_change', 'yoy_sales_growth_pct')}
FROM y
"""


def monthly_sales_trend(star: Star) -> DataFrame:
    """Sales, profit and distinct orders per 'YYYY-MM' month of order date."""
    out = time_rollup(
        star.fact, "order_date", "month", "order_month", {**SALES_PROFIT, "order_count": M.distinct_count("ord_id")}, _orders(star)
    )
    return out.orderBy(F.col("order_month").asc_nulls_first())


MONTHLY_SALES_TREND_SQL = f"""
SELECT {q.month('o.order_date')} AS order_month,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       count(DISTINCT m.ord_id) AS order_count
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1
"""


def monthly_sales_growth(star: Star) -> DataFrame:
    """Monthly sales with the change from the previous month present (missing months skipped)."""
    months = time_rollup(star.fact, "order_date", "month", "order_month", {"total_sales": M.sum_money("sales")}, _orders(star))
    out = period_growth(months, "order_month", "total_sales", "mom_sales_change", "mom_sales_growth_pct")
    return out.orderBy(F.col("order_month").asc_nulls_first())


MONTHLY_SALES_GROWTH_SQL = f"""
WITH mo AS (
  SELECT {q.month('o.order_date')} AS order_month, {q.money('sum(m.sales)')} AS total_sales
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id GROUP BY 1)
SELECT order_month, total_sales,
       {_growth_sql('order_month', '', 'total_sales', 'mom_sales_change', 'mom_sales_growth_pct')}
FROM mo
"""


def monthly_moving_average(star: Star, rows: int = 3) -> DataFrame:
    """Monthly sales with a running total and a trailing mean over `rows` months present."""
    months = time_rollup(star.fact, "order_date", "month", "order_month", {"total_sales": M.sum_money("sales")}, _orders(star))
    out = running_total(months, "order_month", "total_sales", "running_sales_total")
    out = moving_average(out, "order_month", "total_sales", rows, f"moving_{rows}_month_avg_sales")
    return out.orderBy(F.col("order_month").asc_nulls_first())


MONTHLY_MOVING_AVERAGE_SQL = f"""
WITH mo AS (
  SELECT {q.month('o.order_date')} AS order_month, {q.money('sum(m.sales)')} AS total_sales
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id GROUP BY 1)
SELECT order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_sales_total,
       {q.ratio2('sum(total_sales) OVER (ORDER BY order_month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)',
                 'count(total_sales) OVER (ORDER BY order_month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')} AS moving_3_month_avg_sales
FROM mo
"""


def order_priority_performance(star: Star) -> DataFrame:
    """Orders, sales, profit and margin per order priority, highest sales first."""
    out = summarize(
        star.fact,
        ["order_priority"],
        {"order_count": M.distinct_count("ord_id"), **SALES_PROFIT, "profit_margin_pct": M.margin_pct()},
        _orders(star),
    )
    return out.orderBy(F.col("total_sales").desc_nulls_last())


ORDER_PRIORITY_PERFORMANCE_SQL = f"""
SELECT o.order_priority, count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       {q.pct2('sum(m.profit)', 'sum(m.sales)')} AS profit_margin_pct
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1
"""


def priority_monthly_trend(star: Star) -> DataFrame:
    """Orders, sales and profit per (month, order priority) pair present."""
    out = time_rollup(
        star.fact, "order_date", "month", "order_month", {"order_count": M.distinct_count("ord_id"), **SALES_PROFIT},
        _orders(star), by=["order_priority"],
    )
    out = out.select("order_month", "order_priority", "order_count", "total_sales", "total_profit")
    return out.orderBy(F.col("order_month").asc_nulls_first(), F.col("order_priority").asc_nulls_first())


PRIORITY_MONTHLY_TREND_SQL = f"""
SELECT {q.month('o.order_date')} AS order_month, o.order_priority, count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1, 2
"""


def top_states_by_sales(star: Star, n: int = 10) -> DataFrame:
    """The n customer states with the highest rounded sales (ties by state, NULL first)."""
    states = summarize(
        star.fact,
        ["state"],
        {**SALES_PROFIT, "profit_margin_pct": M.margin_pct(), "customer_count": M.distinct_count("cust_id")},
        [(star.customers, "cust_id")],
    )
    return top_k(states, [F.col("total_sales").desc_nulls_last(), F.col("state").asc_nulls_first()], n)


TOP_STATES_BY_SALES_SQL = f"""
SELECT c.state, {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       {q.pct2('sum(m.profit)', 'sum(m.sales)')} AS profit_margin_pct, count(DISTINCT m.cust_id) AS customer_count
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id
GROUP BY 1
ORDER BY total_sales DESC NULLS LAST, c.state ASC NULLS FIRST
LIMIT 10
"""


def shipping_mode_performance(star: Star) -> DataFrame:
    """Shipments, shipping cost (total and per line), sales and profit per ship mode."""
    out = summarize(
        star.fact,
        ["ship_mode"],
        {
            "shipment_count": M.distinct_count("ship_id"),
            "total_shipping_cost": M.sum_money("shipping_cost"),
            "avg_shipping_cost": M.mean_money("shipping_cost"),
            **SALES_PROFIT,
        },
        [(star.shipments.select("ship_id", "ship_mode"), "ship_id")],
    )
    return out.orderBy(F.col("total_shipping_cost").desc_nulls_last())


SHIPPING_MODE_PERFORMANCE_SQL = f"""
SELECT s.ship_mode, count(DISTINCT m.ship_id) AS shipment_count,
       {q.money('sum(m.shipping_cost)')} AS total_shipping_cost,
       {q.ratio2('sum(m.shipping_cost)', 'count(m.shipping_cost)')} AS avg_shipping_cost,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit
FROM market_fact_full m JOIN shipping_dimen s ON m.ship_id = s.ship_id
GROUP BY 1
"""


def shipping_mode_by_priority(star: Star) -> DataFrame:
    """Shipments, shipping cost and sales per (ship mode, order priority) pair."""
    out = summarize(
        star.fact,
        ["ship_mode", "order_priority"],
        {
            "shipment_count": M.distinct_count("ship_id"),
            "total_shipping_cost": M.sum_money("shipping_cost"),
            "avg_shipping_cost": M.mean_money("shipping_cost"),
            "total_sales": M.sum_money("sales"),
        },
        [(star.shipments.select("ship_id", "ship_mode"), "ship_id"), (star.orders, "ord_id")],
    )
    return out.orderBy(F.col("ship_mode").asc_nulls_first(), F.col("order_priority").asc_nulls_first())


SHIPPING_MODE_BY_PRIORITY_SQL = f"""
SELECT s.ship_mode, o.order_priority, count(DISTINCT m.ship_id) AS shipment_count,
       {q.money('sum(m.shipping_cost)')} AS total_shipping_cost,
       {q.ratio2('sum(m.shipping_cost)', 'count(m.shipping_cost)')} AS avg_shipping_cost,
       {q.money('sum(m.sales)')} AS total_sales
FROM market_fact_full m JOIN shipping_dimen s ON m.ship_id = s.ship_id JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1, 2
"""


def loss_making_lines(star: Star, n: int = 25, first_candidates: int | None = None) -> DataFrame:
    """The n joined lines with the lowest negative unrounded profit (ties by line id).

    Rows are lines, not orders; money is rounded for display only. Joining every
    losing line (a third of the fact) to three dimensions would be wasted work:
    instead the first m losing lines in (profit, line id) order are joined. Any
    line beyond them sorts after all of them, so n joined rows are the answer;
    if there are fewer, all losing lines are joined after all.
    """
    order = [F.col("profit").asc(), F.col("market_fact_id").asc_nulls_first()]
    losing = star.fact.where(F.col("profit") < 0)
    m = first_candidates or 4 * n
    # A distributed partial top-m; the result is small and checkpointed so it is
    # computed once for the count and the join.
    candidates = top_k(losing, order, m).checkpoint(eager=True)
    rows = star.joined(ORDERS, CUSTOMERS, PRODUCTS, fact=candidates)
    if candidates.count() == m and rows.count() < n:
        rows = star.joined(ORDERS, CUSTOMERS, PRODUCTS, fact=losing)
    worst = top_k(rows, order, n)
    return worst.select(
        "ord_id",
        "order_date",
        "customer_name",
        "customer_segment",
        "product_category",
        "product_sub_category",
        money(F.col("sales")).alias("sales"),
        "discount",
        "order_quantity",
        money(F.col("profit")).alias("profit"),
        money(F.col("shipping_cost")).alias("shipping_cost"),
    )


LOSS_MAKING_LINES_SQL = f"""
SELECT m.ord_id, o.order_date, c.customer_name, c.customer_segment, p.product_category, p.product_sub_category,
       {q.money('m.sales')} AS sales, m.discount, m.order_quantity, {q.money('m.profit')} AS profit,
       {q.money('m.shipping_cost')} AS shipping_cost
FROM market_fact_full m
JOIN orders_dimen o ON m.ord_id = o.ord_id
JOIN cust_dimen c ON m.cust_id = c.cust_id
JOIN prod_dimen p ON m.prod_id = p.prod_id
WHERE m.profit < 0
ORDER BY m.profit ASC, m.market_fact_id ASC
LIMIT 25
"""


def daily_sales_running(star: Star, rows: int = 7) -> DataFrame:
    """Daily sales and profit with a running total and a trailing mean over `rows` days present."""
    days = time_rollup(
        star.fact, "order_date", "day", "order_date",
        {"daily_sales": M.sum_money("sales"), "daily_profit": M.sum_money("profit")}, _orders(star),
    )
    out = running_total(days, "order_date", "daily_sales", "running_sales_total")
    out = moving_average(out, "order_date", "daily_sales", rows, f"moving_{rows}_day_avg_sales")
    return out.orderBy(F.col("order_date").asc_nulls_first())


DAILY_SALES_RUNNING_SQL = f"""
WITH d AS (
  SELECT o.order_date, {q.money('sum(m.sales)')} AS daily_sales, {q.money('sum(m.profit)')} AS daily_profit
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id GROUP BY 1)
SELECT order_date, daily_sales, daily_profit,
       CAST(sum(daily_sales) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_sales_total,
       {q.ratio2('sum(daily_sales) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)',
                 'count(daily_sales) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)')} AS moving_7_day_avg_sales
FROM d
"""


def profit_classification(star: Star, bound: int = 500) -> DataFrame:
    """Every stored line labelled by its unrounded profit; money rounded for display."""
    return star.fact.select(
        "market_fact_id",
        "ord_id",
        money(F.col("sales")).alias("sales"),
        money(F.col("profit")).alias("profit"),
        profit_type_label(F.col("profit"), bound).alias("profit_type"),
    )


PROFIT_CLASSIFICATION_SQL = f"""
SELECT market_fact_id, ord_id, {q.money('sales')} AS sales, {q.money('profit')} AS profit,
       {q.profit_type('profit')} AS profit_type
FROM market_fact_full
"""


def profit_type_summary(star: Star, bound: int = 500) -> DataFrame:
    """Lines, sales and profit per profit class; line counts add up to the table's rows."""
    lines = star.fact.withColumn("profit_type", profit_type_label(F.col("profit"), bound))
    out = summarize(lines, ["profit_type"], {"line_items": M.line_count(), **SALES_PROFIT})
    return out.orderBy("profit_type")


PROFIT_TYPE_SUMMARY_SQL = f"""
SELECT {q.profit_type('profit')} AS profit_type, count(*) AS line_items,
       {q.money('sum(sales)')} AS total_sales, {q.money('sum(profit)')} AS total_profit
FROM market_fact_full GROUP BY 1
"""


def order_totals(star: Star) -> DataFrame:
    """One row per non-NULL order key with its lines, units, sales and profit, from the fact alone."""
    out = summarize(
        star.fact.where(F.col("ord_id").isNotNull()),
        ["ord_id"],
        {
            "line_items": M.line_count(),
            "units_sold": M.sum_int("order_quantity"),
            "order_sales": M.sum_money("sales"),
            "order_profit": M.sum_money("profit"),
        },
    )
    return out


ORDER_TOTALS_SQL = f"""
SELECT ord_id, count(*) AS line_items, CAST(sum(order_quantity) AS BIGINT) AS units_sold,
       {q.money('sum(sales)')} AS order_sales, {q.money('sum(profit)')} AS order_profit
FROM market_fact_full WHERE ord_id IS NOT NULL GROUP BY 1
"""


def loss_making_orders(star: Star) -> DataFrame:
    """Orders whose rounded net profit over all their lines is below 0, worst first."""
    out = summarize(
        star.fact,
        ["ord_id", "order_date"],
        {"line_items": M.line_count(), "order_sales": M.sum_money("sales"), "order_profit": M.sum_money("profit")},
        _orders(star),
    )
    return out.where(F.col("order_profit") < 0).orderBy(F.col("order_profit").asc(), F.col("ord_id").asc())


LOSS_MAKING_ORDERS_SQL = f"""
SELECT m.ord_id, o.order_date, count(*) AS line_items,
       {q.money('sum(m.sales)')} AS order_sales, {q.money('sum(m.profit)')} AS order_profit
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1, 2
HAVING {q.money('sum(m.profit)')} < 0
"""



def shipping_delay_by_mode(star: Star) -> DataFrame:
    """Days from order to shipment per (ship mode, order priority).

    One row per pair present among the shipments of the lines: shipments
    (distinct ship_id), the exact mean and the longest delay in whole days over
    distinct (shipment, order) pairs with both dates known, and the share of
    such pairs shipped on the order day. Lines reduce to distinct (shipment,
    order) pairs before either dimension is joined, and an order stored twice
    counts once.
    """
    pairs = star.fact.select("ship_id", "ord_id").distinct()
    rows = pairs.join(star.shipments.select("ship_id", "ship_mode", "ship_date"), "ship_id").join(
        star.orders.select("ord_id", "order_date", "order_priority").distinct(), "ord_id"
    )
    delay = F.datediff("ship_date", "order_date")
    out = rows.groupBy("ship_mode", "order_priority").agg(
        F.count_distinct("ship_id").alias("shipment_count"),
        F.sum(delay).alias("_days"),
        F.count(delay).alias("_known"),
        F.max(delay).cast("bigint").alias("max_ship_days"),
        F.sum(F.when(delay == 0, 1).otherwise(0)).alias("_same_day"),
    )
    return out.select(
        "ship_mode",
        "order_priority",
        F.col("shipment_count").cast("bigint"),
        mean2(F.col("_days"), F.col("_known")).alias("mean_ship_days"),
        "max_ship_days",
        pct2(F.col("_same_day"), F.col("_known")).alias("same_day_pct"),
    ).orderBy(F.col("ship_mode").asc_nulls_first(), F.col("order_priority").asc_nulls_first())


SHIPPING_DELAY_BY_MODE_SQL = f"""
WITH p AS (SELECT DISTINCT ship_id, ord_id FROM market_fact_full),
r AS (
  SELECT p.ship_id, s.ship_mode, o.order_priority, date_diff('day', o.order_date, s.ship_date) AS d
  FROM p JOIN shipping_dimen s ON p.ship_id = s.ship_id
    JOIN (SELECT DISTINCT ord_id, order_date, order_priority FROM orders_dimen) o ON p.ord_id = o.ord_id)
SELECT ship_mode, order_priority, count(DISTINCT ship_id) AS shipment_count,
       {q.ratio2('sum(d)', 'count(d)')} AS mean_ship_days, CAST(max(d) AS BIGINT) AS max_ship_days,
       {q.pct2('sum(CASE WHEN d = 0 THEN 1 ELSE 0 END)', 'count(d)')} AS same_day_pct
FROM r GROUP BY 1, 2
"""


# Arrival bands of a line, by whole days from its order date to the (UTC) day it
# was loaded: before the order day, the order day itself, within a week, within
# a month, and later.
ARRIVAL_BANDS = (
    ("early_lines", None, -1),
    ("same_day_lines", 0, 0),
    ("within_week_lines", 1, 7),
    ("within_month_lines", 8, 30),
    ("later_lines", 31, None),
)


def late_arrival_profile(star: Star) -> DataFrame:
    """How long lines take to reach the warehouse after their order date, per order month.

    Every line (copies included) whose order has a known date is counted once
    per order row. The delay is whole days from order_date to the UTC date of
    loaded_at. Per order month: lines, lines per arrival band (0 when none), the
    exact mean and the longest delay, and `late_pct`, the share of lines loaded
    more than 30 days after the order. A streaming job whose event-time state
    must cover late lines needs to keep a month open for about the longest delay.
    Lines reduce to (order, load day) counts before the orders are joined, so
    copies and a very large order combine map-side.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int"))
    loads = star.fact.groupBy("ord_id", utc_day.alias("_load_day")).agg(F.count(F.lit(1)).alias("_n"))
    dated = star.orders.where(F.col("order_date").isNotNull()).select("ord_id", "order_date")
    rows = loads.join(dated, "ord_id").select(
        order_month(F.col("order_date")).alias("order_month"),
        F.datediff("_load_day", "order_date").alias("_d"),
        "_n",
    )
    d, n = F.col("_d"), F.col("_n")

    def lines_in(low, high):
        cond = d.isNotNull()
        if low is not None:
            cond = cond & (d >= low)
        if high is not None:
            cond = cond & (d <= high)
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    out = rows.groupBy("order_month").agg(
        F.sum(n).cast("bigint").alias("line_count"),
        *[lines_in(low, high).alias(name) for name, low, high in ARRIVAL_BANDS],
        F.sum(d * n).alias("_days"),
        F.sum(F.when(d.isNotNull(), n)).alias("_known"),
        F.max(d).cast("bigint").alias("max_delay_days"),
    )
    return out.select(
        "order_month",
        "line_count",
        *[name for name, _, _ in ARRIVAL_BANDS],
        mean2(F.col("_days"), F.col("_known")).alias("mean_delay_days"),
        "max_delay_days",
        pct2(F.col("later_lines"), F.col("_known")).alias("late_pct"),
    ).orderBy("order_month")


def _band_sql(low, high) -> str:
    parts = ["d IS NOT NULL"] + ([f"d >= {low}"] if low is not None else []) + ([f"d <= {high}"] if high is not None else [])
    return f"CAST(count(*) FILTER (WHERE {' AND '.join(parts)}) AS BIGINT)"


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH r AS (
  SELECT {q.month('o.order_date')} AS order_month, date_diff('day', o.order_date, CAST(m.loaded_at AS DATE)) AS d
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
  WHERE o.order_date IS NOT NULL)
SELECT order_month, CAST(count(*) AS BIGINT) AS line_count,
       {', '.join(f'{_band_sql(low, high)} AS {name}' for name, low, high in ARRIVAL_BANDS)},
       {q.ratio2('sum(d)', 'count(d)')} AS mean_delay_days, CAST(max(d) AS BIGINT) AS max_delay_days,
       {q.pct2('count(*) FILTER (WHERE d > 30)', 'count(d)')} AS late_pct
FROM r GROUP BY 1
"""
