"""Customer reports: segments, rankings, tiers, purchase intervals and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.functions import sqltext as q
from martlens.functions.bands import TIERS, discount_band
from martlens.functions.money import fraction4, mean2, money, order_month, order_year, pct2, ratio2
from martlens.operators import summarize as M
from martlens.operators.ranking import percentile_tiers, quantile_buckets, rank_small, top_k, top_k_per_group
from martlens.operators.sequences import event_gaps
from martlens.operators.summarize import summarize
from martlens.sources.star import Star

SALES_PROFIT = {"total_sales": M.sum_money("sales"), "total_profit": M.sum_money("profit")}


def _cust(star: Star):
    return [(star.customers, "cust_id")]


def segment_performance(star: Star) -> DataFrame:
    """Buying customers, orders, sales, profit, margin and order value per customer segment."""
    out = summarize(
        star.fact,
        ["customer_segment"],
        {
            "customer_count": M.distinct_count("cust_id"),
            "order_count": M.distinct_count("ord_id"),
            **SALES_PROFIT,
            "profit_margin_pct": M.margin_pct(),
            "avg_order_value": M.per_distinct("sales", "ord_id"),
        },
        _cust(star),
    )
    return out.orderBy(F.col("total_sales").desc_nulls_last())


SEGMENT_PERFORMANCE_SQL = f"""
SELECT c.customer_segment, count(DISTINCT m.cust_id) AS customer_count, count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       {q.pct2('sum(m.profit)', 'sum(m.sales)')} AS profit_margin_pct,
       {q.ratio2('sum(m.sales)', 'count(DISTINCT m.ord_id)')} AS avg_order_value
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id
GROUP BY 1
"""


def top_customers_by_sales(star: Star, n: int = 20) -> DataFrame:
    """The n customer rows with the highest rounded sales (ties by cust_id)."""
    groups = summarize(
        star.fact,
        ["cust_id", "customer_name", "city", "state", "customer_segment"],
        {"order_count": M.distinct_count("ord_id"), **SALES_PROFIT, "profit_margin_pct": M.margin_pct()},
        _cust(star),
    )
    order = [F.col("total_sales").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("cust_id", "customer_name", "city", "state", "customer_segment")
    ]
    return top_k(groups, order, n)


TOP_CUSTOMERS_BY_SALES_SQL = f"""
SELECT m.cust_id, c.customer_name, c.city, c.state, c.customer_segment, count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       {q.pct2('sum(m.profit)', 'sum(m.sales)')} AS profit_margin_pct
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id
GROUP BY 1, 2, 3, 4, 5
ORDER BY total_sales DESC NULLS LAST, m.cust_id ASC NULLS FIRST, c.customer_name ASC NULLS FIRST,
         c.city ASC NULLS FIRST, c.state ASC NULLS FIRST, c.customer_segment ASC NULLS FIRST
LIMIT 20
"""


def customer_value_tiers(star: Star, gold: float = 0.10, silver: float = 0.50) -> DataFrame:
    """Every buying customer with a percent rank by unrounded sales and a Gold/Silver/Bronze tier.

    The rank is computed without one task holding all customers (see `ranks`).
    """
    groups = summarize(
        star.fact,
        ["cust_id", "customer_name", "customer_segment"],
        {**SALES_PROFIT, "order_count": M.distinct_count("ord_id"), "_raw_sales": M.raw_sum("sales")},
        _cust(star),
    )
    ranked = percentile_tiers(groups, "_raw_sales", [gold, silver], TIERS, "customer_tier")
    out = ranked.select(
        "cust_id",
        "customer_name",
        "customer_segment",
        "total_sales",
        "total_profit",
        "order_count",
        fraction4(F.col("_pt_rank") - 1, F.col("_pt_n") - 1).alias("sales_percent_rank"),
        "customer_tier",
        "_raw_sales",
    )
    return out.orderBy(F.col("_raw_sales").desc_nulls_last(), "cust_id").drop("_raw_sales")


CUSTOMER_VALUE_TIERS_SQL = f"""
WITH g AS (
  SELECT m.cust_id, c.customer_name, c.customer_segment, sum(m.sales) AS raw_sales,
         {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
         count(DISTINCT m.ord_id) AS order_count
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (ORDER BY raw_sales DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM g)
SELECT cust_id, customer_name, customer_segment, total_sales, total_profit, order_count,
       {q.fraction4('rk - 1', 'n - 1')} AS sales_percent_rank,
       CASE WHEN n <= 1 OR (rk - 1) * 1.0 / (n - 1) < 0.10 THEN 'Gold'
            WHEN (rk - 1) * 1.0 / (n - 1) < 0.50 THEN 'Silver' ELSE 'Bronze' END AS customer_tier
FROM r
"""


def customer_order_rank(star: Star, n: int = 25) -> DataFrame:
    """The n customers with the most distinct orders, with rank and dense rank by order count.

    Ranks are over all customers; taking the top n first keeps every customer
    that outranks a kept one, so ranking only the kept rows gives the same values.
    """
    groups = summarize(
        star.fact,
        ["cust_id", "customer_name", "customer_segment"],
        {"order_count": M.distinct_count("ord_id"), "total_sales": M.sum_money("sales")},
        _cust(star),
    )
    order = [
        F.col("order_count").desc(),
        F.col("total_sales").desc_nulls_last(),
        F.col("cust_id").asc_nulls_first(),
        F.col("customer_name").asc_nulls_first(),
        F.col("customer_segment").asc_nulls_first(),
    ]
    kept = top_k(groups, order, n)
    kept = rank_small(kept, [F.col("order_count").desc()], "order_rank")
    kept = rank_small(kept, [F.col("order_count").desc()], "dense_order_rank", dense=True)
    return kept.orderBy(*order)


CUSTOMER_ORDER_RANK_SQL = """
WITH g AS (
  SELECT m.cust_id, c.customer_name, c.customer_segment, count(DISTINCT m.ord_id) AS order_count,
         CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS total_sales
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id GROUP BY 1, 2, 3)
SELECT cust_id, customer_name, customer_segment, order_count, total_sales,
       rank() OVER (ORDER BY order_count DESC) AS order_rank,
       dense_rank() OVER (ORDER BY order_count DESC) AS dense_order_rank
FROM g
ORDER BY order_count DESC, total_sales DESC NULLS LAST, cust_id ASC NULLS FIRST,
         customer_name ASC NULLS FIRST, customer_segment ASC NULLS FIRST
LIMIT 25
"""


def customer_orders(star: Star) -> DataFrame:
    """One row per (cust_id, customer_name, ord_id, order_date) with its rounded sales."""
    return summarize(
        star.fact,
        ["cust_id", "customer_name", "ord_id", "order_date"],
        {"order_sales": M.sum_money("sales")},
        [(star.customers.select("cust_id", "customer_name"), "cust_id"), (star.orders.select("ord_id", "order_date"), "ord_id")],
    )


def days_between_purchases(star: Star) -> DataFrame:
    """Each customer order after the first with the previous order's date and the days since.

    Orders are sequenced per customer by date (NULL first) and order key.
    """
    out = event_gaps(
        customer_orders(star), "cust_id", "order_date", ["ord_id", "customer_name"],
        "previous_order_date", "days_since_previous_order", direction=-1,
    )
    out = out.select(
        "cust_id", "customer_name", "ord_id", "order_date", "previous_order_date", "days_since_previous_order", "order_sales"
    )
    return out.orderBy(
        F.col("days_since_previous_order").desc(), F.col("order_sales").desc_nulls_last(), "cust_id", "ord_id"
    )


DAYS_BETWEEN_PURCHASES_SQL = """
WITH co AS (
  SELECT m.cust_id, c.customer_name, m.ord_id, o.order_date, CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS order_sales
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id
  GROUP BY 1, 2, 3, 4),
s AS (SELECT *, lag(order_date) OVER (PARTITION BY cust_id ORDER BY order_date NULLS FIRST, ord_id, customer_name) AS previous_order_date FROM co)
SELECT cust_id, customer_name, ord_id, order_date, previous_order_date,
       CAST(date_diff('day', previous_order_date, order_date) AS BIGINT) AS days_since_previous_order, order_sales
FROM s WHERE previous_order_date IS NOT NULL
"""


def customer_purchase_gap_stats(star: Star) -> DataFrame:
    """Per repeat customer: number of purchase gaps, their exact mean (rounded) and the longest."""
    gaps = days_between_purchases(star)
    out = gaps.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("gap_count"),
        mean2(F.sum("days_since_previous_order"), F.count("days_since_previous_order")).alias("mean_gap_days"),
        F.max("days_since_previous_order").alias("max_gap_days"),
    )
    return out.orderBy("cust_id")


CUSTOMER_PURCHASE_GAP_STATS_SQL = f"""
WITH co AS (
  SELECT DISTINCT m.cust_id, c.customer_name, m.ord_id, o.order_date
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id),
s AS (SELECT *, lag(order_date) OVER (PARTITION BY cust_id ORDER BY order_date NULLS FIRST, ord_id, customer_name) AS prev FROM co),
g AS (SELECT cust_id, date_diff('day', prev, order_date) AS gap FROM s WHERE prev IS NOT NULL)
SELECT cust_id, count(*) AS gap_count, {q.ratio2('sum(gap)', 'count(gap)')} AS mean_gap_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days
FROM g GROUP BY 1
"""


def state_segment_matrix(star: Star) -> DataFrame:
    """Customers, orders, sales and profit per (state, segment) pair with sales, in long form."""
    out = summarize(
        star.fact,
        ["state", "customer_segment"],
        {"customer_count": M.distinct_count("cust_id"), "order_count": M.distinct_count("ord_id"), **SALES_PROFIT},
        _cust(star),
    )
    return out.orderBy(F.col("state").asc_nulls_first(), F.col("total_sales").desc_nulls_last())


STATE_SEGMENT_MATRIX_SQL = f"""
SELECT c.state, c.customer_segment, count(DISTINCT m.cust_id) AS customer_count, count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id
GROUP BY 1, 2
"""


def top_customers_per_state(star: Star, n: int = 3) -> DataFrame:
    """The n highest-selling customers within each state."""
    groups = summarize(star.fact, ["state", "cust_id", "customer_name"], {"total_sales": M.sum_money("sales")}, _cust(star))
    order = [F.col("total_sales").desc_nulls_last(), F.col("cust_id").asc_nulls_first(), F.col("customer_name").asc_nulls_first()]
    out = top_k_per_group(groups, ["state"], order, n, "state_rank")
    return out.select("state", "state_rank", "cust_id", "customer_name", "total_sales").orderBy(
        F.col("state").asc_nulls_first(), "state_rank"
    )


TOP_CUSTOMERS_PER_STATE_SQL = """
WITH g AS (
  SELECT c.state, m.cust_id, c.customer_name, CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS total_sales
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_sales DESC NULLS LAST, cust_id ASC NULLS FIRST,
                                   customer_name ASC NULLS FIRST) AS state_rank FROM g)
SELECT state, state_rank, cust_id, customer_name, total_sales FROM r WHERE state_rank <= 3
"""


def customer_lifetime_summary(star: Star) -> DataFrame:
    """Per customer key: first and last order date, days between, orders, sales and profit."""
    out = summarize(
        star.fact.where(F.col("cust_id").isNotNull()),
        ["cust_id"],
        {
            "first_order_date": M.minimum("order_date"),
            "last_order_date": M.maximum("order_date"),
            "order_count": M.distinct_count("ord_id"),
            **SALES_PROFIT,
        },
        [(star.orders.select("ord_id", "order_date"), "ord_id")],
    )
    out = out.withColumn("active_days", F.datediff("last_order_date", "first_order_date").cast("bigint"))
    return out.select(
        "cust_id", "first_order_date", "last_order_date", "active_days", "order_count", "total_sales", "total_profit"
    ).orderBy("cust_id")


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT m.cust_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
       CAST(date_diff('day', min(o.order_date), max(o.order_date)) AS BIGINT) AS active_days,
       count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
WHERE m.cust_id IS NOT NULL
GROUP BY 1
"""


def customers_without_sales(star: Star) -> DataFrame:
    """Distinct customer records whose key no fact line refers to."""
    buyers = star.fact.where(F.col("cust_id").isNotNull()).select("cust_id").distinct()
    return star.customers.distinct().join(buyers, "cust_id", "left_anti").orderBy("cust_id")


CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT DISTINCT c.* FROM cust_dimen c
WHERE NOT EXISTS (SELECT 1 FROM market_fact_full m WHERE m.cust_id = c.cust_id)
"""


def segment_yearly_sales(star: Star) -> DataFrame:
    """Customers, orders, sales and profit per (segment, order year)."""
    out = summarize(
        star.fact,
        ["customer_segment", order_year(F.col("order_date")).alias("order_year")],
        {"customer_count": M.distinct_count("cust_id"), "order_count": M.distinct_count("ord_id"), **SALES_PROFIT},
        [(star.customers, "cust_id"), (star.orders.select("ord_id", "order_date"), "ord_id")],
    )
    return out.orderBy(F.col("customer_segment").asc_nulls_first(), F.col("order_year").asc_nulls_first())


SEGMENT_YEARLY_SALES_SQL = f"""
SELECT c.customer_segment, CAST(year(o.order_date) AS BIGINT) AS order_year,
       count(DISTINCT m.cust_id) AS customer_count, count(DISTINCT m.ord_id) AS order_count,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1, 2
"""


def state_yearly_share(star: Star) -> DataFrame:
    """Each state's sales per order year and its share of that year's sales."""
    groups = summarize(
        star.fact,
        [order_year(F.col("order_date")).alias("order_year"), "state"],
        {"total_sales": M.sum_money("sales"), "_raw": M.raw_sum("sales")},
        [(star.customers.select("cust_id", "state"), "cust_id"), (star.orders.select("ord_id", "order_date"), "ord_id")],
    )
    # States per year are few; the year total is a window over that small result.
    year_total = F.sum("_raw").over(Window.partitionBy("order_year"))
    out = groups.withColumn("share_of_year_pct", pct2(F.col("_raw"), year_total)).drop("_raw")
    return out.orderBy(F.col("order_year").asc_nulls_first(), F.col("state").asc_nulls_first())


STATE_YEARLY_SHARE_SQL = f"""
WITH g AS (
  SELECT CAST(year(o.order_date) AS BIGINT) AS order_year, c.state, sum(m.sales) AS raw
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id
  GROUP BY 1, 2)
SELECT order_year, state, {q.money('raw')} AS total_sales,
       {q.pct2('raw', 'sum(raw) OVER (PARTITION BY order_year)')} AS share_of_year_pct
FROM g
"""


def repeat_vs_one_time_buyers(star: Star) -> DataFrame:
    """Customers, sales and sales per customer for one-time against repeat buyers."""
    per_customer = summarize(
        star.fact,
        ["cust_id"],
        {"order_count": M.distinct_count("ord_id"), "_raw": M.raw_sum("sales")},
        [(star.customers.select("cust_id"), "cust_id")],
    )
    typed = per_customer.withColumn(
        "buyer_type", F.when(F.col("order_count") == 1, "one-time").otherwise("repeat")
    )
    out = typed.groupBy("buyer_type").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("_raw").alias("_total")
    )
    return out.select(
        "buyer_type",
        "customer_count",
        money(F.col("_total")).alias("total_sales"),
        ratio2(F.col("_total"), F.col("customer_count").cast("decimal(20,0)")).alias("avg_sales_per_customer"),
    ).orderBy("buyer_type")


REPEAT_VS_ONE_TIME_BUYERS_SQL = f"""
WITH pc AS (
  SELECT m.cust_id, count(DISTINCT m.ord_id) AS order_count, sum(m.sales) AS raw
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id GROUP BY 1)
SELECT CASE WHEN order_count = 1 THEN 'one-time' ELSE 'repeat' END AS buyer_type,
       count(*) AS customer_count, {q.money('sum(raw)')} AS total_sales,
       {q.ratio2('sum(raw)', 'count(*)')} AS avg_sales_per_customer
FROM pc GROUP BY 1
"""


def customer_sales_buckets(star: Star, buckets: int) -> DataFrame:
    """(cust_id, customer_name, rounded total_sales, bucket) in equal-count buckets, 1 the highest.

    Rows are ordered by rounded sales descending (NULL last), cust_id and name;
    earlier buckets take one extra row when the count does not divide evenly.
    """
    groups = summarize(star.fact, ["cust_id", "customer_name"], {"total_sales": M.sum_money("sales")}, _cust(star))
    order = [
        F.col("total_sales").desc_nulls_last(),
        F.col("cust_id").asc_nulls_first(),
        F.col("customer_name").asc_nulls_first(),
    ]
    return quantile_buckets(groups, order, buckets, "bucket")


def customer_sales_quartiles(star: Star, buckets: int = 4) -> DataFrame:
    """Buying customers in equal-count sales quartiles, 1 the highest."""
    out = customer_sales_buckets(star, buckets)
    return out.select("cust_id", "customer_name", "total_sales", F.col("bucket").alias("sales_quartile")).orderBy(
        F.col("total_sales").desc_nulls_last(), "cust_id", "customer_name"
    )


CUSTOMER_SALES_QUARTILES_SQL = """
WITH g AS (
  SELECT m.cust_id, c.customer_name, CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS total_sales
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id GROUP BY 1, 2)
SELECT cust_id, customer_name, total_sales,
       CAST(ntile(4) OVER (ORDER BY total_sales DESC NULLS LAST, cust_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS BIGINT) AS sales_quartile
FROM g
"""


def revenue_concentration_deciles(star: Star, buckets: int = 10) -> DataFrame:
    """Share of sales held by each tenth of buying customers, with the cumulative share."""
    per_bucket = (
        customer_sales_buckets(star, buckets)
        .groupBy(F.col("bucket").alias("decile"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("total_sales").alias("_sales"))
    )
    # At most `buckets` rows: windows over them are trivially small.
    everything = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_sales").over(everything)
    return per_bucket.select(
        "decile",
        "customer_count",
        money(F.col("_sales")).alias("decile_sales"),
        pct2(F.col("_sales"), total).alias("share_pct"),
        pct2(F.sum("_sales").over(so_far), total).alias("cumulative_share_pct"),
    ).orderBy("decile")


REVENUE_CONCENTRATION_DECILES_SQL = f"""
WITH g AS (
  SELECT m.cust_id, c.customer_name, CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS total_sales
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id GROUP BY 1, 2),
b AS (SELECT *, ntile(10) OVER (ORDER BY total_sales DESC NULLS LAST, cust_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS decile FROM g),
d AS (SELECT CAST(decile AS BIGINT) AS decile, count(*) AS customer_count, sum(total_sales) AS s FROM b GROUP BY 1)
SELECT decile, customer_count, {q.money('s')} AS decile_sales,
       {q.pct2('s', 'sum(s) OVER ()')} AS share_pct,
       {q.pct2('sum(s) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sum(s) OVER ()')} AS cumulative_share_pct
FROM d
"""


def _cohort_activity(star: Star) -> DataFrame:
    """Active customers and unrounded sales per (cohort month, order month), unsorted.

    The cohort month of a customer is the 'YYYY-MM' of their earliest dated line.
    """
    lines = star.fact.where(F.col("cust_id").isNotNull())
    dated = star.orders.where(F.col("order_date").isNotNull()).select(
        "ord_id", order_month(F.col("order_date")).alias("order_month")
    )
    monthly = summarize(lines, ["cust_id", "order_month"], {"_raw": M.raw_sum("sales")}, [(dated, "ord_id")])
    # The first month per customer is an aggregate joined back (partial aggregation
    # keeps a customer with very many months from landing in one task).
    firsts = monthly.groupBy("cust_id").agg(F.min("order_month").alias("cohort_month"))
    rows = monthly.join(firsts, "cust_id")
    # `monthly` holds one row per (customer, month), so counting rows counts
    # distinct customers without a second shuffle on cust_id.
    out = rows.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_raw").alias("_raw")
    )

    def months(label: str):
        return F.substring(label, 1, 4).cast("bigint") * 12 + F.substring(label, 6, 2).cast("bigint")

    return out.select(
        "cohort_month",
        "order_month",
        (months("order_month") - months("cohort_month")).alias("months_since_first"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        "_raw",
    )


def first_order_cohorts(star: Star) -> DataFrame:
    """Customers grouped by the month of their first order, with activity in each later month."""
    return (
        _cohort_activity(star)
        .select(
            "cohort_month",
            "order_month",
            "months_since_first",
            "active_customers",
            money(F.col("_raw")).alias("total_sales"),
        )
        .orderBy("cohort_month", "order_month")
    )


FIRST_ORDER_COHORTS_SQL = f"""
WITH l AS (
  SELECT m.cust_id, {q.month('o.order_date')} AS order_month, m.sales
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
  WHERE m.cust_id IS NOT NULL AND o.order_date IS NOT NULL),
f AS (SELECT cust_id, min(order_month) AS cohort_month FROM l GROUP BY 1)
SELECT f.cohort_month, l.order_month,
       CAST((CAST(substr(l.order_month, 1, 4) AS BIGINT) * 12 + CAST(substr(l.order_month, 6, 2) AS BIGINT))
          - (CAST(substr(f.cohort_month, 1, 4) AS BIGINT) * 12 + CAST(substr(f.cohort_month, 6, 2) AS BIGINT)) AS BIGINT) AS months_since_first,
       count(DISTINCT l.cust_id) AS active_customers, {q.money('sum(l.sales)')} AS total_sales
FROM l JOIN f ON l.cust_id = f.cust_id
GROUP BY 1, 2
"""


def customer_retention_by_cohort(star: Star) -> DataFrame:
    """Share of each first-order cohort still buying N months after its first month.

    `cohort_customers` counts the customers whose earliest order falls in
    `cohort_month`; `retention_pct` = 100 · active_customers / cohort_customers,
    rounded to 2, for every later month in which the cohort has lines. Every
    customer has lines in their own cohort month, so the month-0 row holds the
    cohort size. The cohort table has one row per (cohort month, order month),
    at most the square of the number of calendar months, so the size is spread
    over a cohort's rows by a window on that small table.
    """
    activity = _cohort_activity(star)
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        activity.withColumn("cohort_customers", size.cast("bigint"))
        .select(
            "cohort_month",
            "months_since_first",
            "order_month",
            "cohort_customers",
            "active_customers",
            pct2(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH l AS (
  SELECT m.cust_id, {q.month('o.order_date')} AS order_month
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
  WHERE m.cust_id IS NOT NULL AND o.order_date IS NOT NULL),
f AS (SELECT cust_id, min(order_month) AS cohort_month FROM l GROUP BY 1),
a AS (SELECT f.cohort_month, l.order_month, count(DISTINCT l.cust_id) AS active_customers
      FROM l JOIN f ON l.cust_id = f.cust_id GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY 1)
SELECT a.cohort_month,
       CAST((CAST(substr(a.order_month, 1, 4) AS BIGINT) * 12 + CAST(substr(a.order_month, 6, 2) AS BIGINT))
          - (CAST(substr(a.cohort_month, 1, 4) AS BIGINT) * 12 + CAST(substr(a.cohort_month, 6, 2) AS BIGINT)) AS BIGINT) AS months_since_first,
       a.order_month, CAST(s.cohort_customers AS BIGINT) AS cohort_customers,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       {q.pct2('a.active_customers', 's.cohort_customers')} AS retention_pct
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""


def customer_churn_by_month(star: Star) -> DataFrame:
    """Customers active in a month who order nothing in the next three, per customer segment.

    A customer is active in a calendar month with at least one line of a dated
    order. `churned_customers` and `churn_pct` are NULL for the last three months
    up to the latest order month, whose outcome is not known yet. Lines reduce to
    distinct (customer, month) pairs first, so the window that looks up the next
    active month holds at most one row per month of a customer.
    """
    month = F.year("order_date") * 12 + F.month("order_date")
    dated = star.orders.where(F.col("order_date").isNotNull()).select("ord_id", month.alias("_m"), order_month(F.col("order_date")).alias("order_month"))
    active = star.fact.select("ord_id", "cust_id").distinct().join(dated, "ord_id").select("cust_id", "_m", "order_month").distinct()
    following = F.lead("_m").over(Window.partitionBy("cust_id").orderBy("_m"))
    active = active.withColumn("_gone", F.when(following <= F.col("_m") + 3, 0).otherwise(1))
    groups = (
        active.join(star.customers.select("cust_id", "customer_segment").distinct(), "cust_id")
        .groupBy("customer_segment", "order_month", "_m")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_gone").alias("_gone"))
    )
    # The groups are at most segments x months rows.
    known = F.col("_m") <= F.max("_m").over(Window.partitionBy(F.lit(0))) - 3
    rows = groups.withColumn("churned_customers", F.when(known, F.col("_gone")))
    return rows.select(
        "customer_segment",
        "order_month",
        F.col("active_customers").cast("bigint"),
        F.col("churned_customers").cast("bigint"),
        pct2(F.col("churned_customers"), F.col("active_customers")).alias("churn_pct"),
    ).orderBy(F.col("customer_segment").asc_nulls_first(), "order_month")


CUSTOMER_CHURN_BY_MONTH_SQL = f"""
WITH a AS (
  SELECT DISTINCT c.customer_segment, m.cust_id, date_trunc('month', o.order_date) AS d
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id
  WHERE o.order_date IS NOT NULL),
b AS (
  SELECT *, EXISTS (SELECT 1 FROM a n WHERE n.cust_id = a.cust_id AND n.d > a.d AND n.d <= a.d + INTERVAL 3 MONTH) AS back,
         a.d + INTERVAL 3 MONTH <= (SELECT max(d) FROM a) AS known
  FROM a),
g AS (
  SELECT customer_segment, {q.month('d')} AS order_month, count(*) AS active_customers,
         CASE WHEN bool_and(known) THEN count(*) FILTER (WHERE NOT back) END AS churned_customers
  FROM b GROUP BY 1, 2)
SELECT customer_segment, order_month, active_customers, churned_customers,
       {q.pct2('churned_customers', 'active_customers')} AS churn_pct
FROM g
"""


def customer_sales_bridge(star: Star) -> DataFrame:
    """Each year's change in sales, split by customers gained, lost, buying more and buying less.

    Lines join orders_dimen; undated orders drop out and lines without a cust_id are one customer. The
    previous year is the latest earlier year with lines. Each customer's sales of a year count for that year
    and, as previous sales, for the next, so that no join of the customers with themselves is needed.
    """
    dated = star.orders.where(F.col("order_date").isNotNull()).select("ord_id", order_year(F.col("order_date")).alias("order_year"))
    yearly = (
        star.fact.groupBy("ord_id", "cust_id").agg(F.sum("sales").alias("sales"))
        .join(dated, "ord_id")
        .groupBy("cust_id", "order_year").agg(F.sum("sales").alias("sales"))
    )
    # One row per year.
    order = Window.partitionBy(F.lit(0)).orderBy("order_year")
    years = yearly.select("order_year").distinct().select(
        "order_year", F.lag("order_year").over(order).alias("before"), F.lead("order_year").over(order).alias("after")
    )
    nothing = F.lit(None).cast("decimal(38,2)")
    counted = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("order_year")).alias("year"), F.col("sales").cast("decimal(38,2)").alias("now"), nothing.alias("then")),
        F.struct(F.col("after").alias("year"), nothing.alias("now"), F.col("sales").cast("decimal(38,2)").alias("then")),
    )
    pairs = (
        yearly.join(years, "order_year")
        .select("cust_id", F.inline(counted))
        .where(F.col("year").isNotNull())
        .groupBy("cust_id", "year").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    )
    now, then = F.col("now"), F.col("then")
    gained, lost = then.isNull(), now.isNull()
    kept, change = ~gained & ~lost, now - then

    def total(value: Column, where: Column) -> Column:
        return money(F.coalesce(F.sum(F.when(where, value)), F.lit(0)))

    return pairs.groupBy(F.col("year").alias("order_year")).agg(
        total(then, ~gained).alias("previous_sales"),
        total(now, gained).alias("gained_sales"),
        total(-then, lost).alias("lost_sales"),
        total(change, kept & (change > 0)).alias("increased_sales"),
        total(change, kept & (change < 0)).alias("decreased_sales"),
        total(now, ~lost).alias("total_sales"),
        F.count_if(gained).alias("gained_customers"),
        F.count_if(lost).alias("lost_customers"),
        F.count_if(kept).alias("kept_customers"),
    ).orderBy("order_year")


CUSTOMER_SALES_BRIDGE_SQL = f"""
WITH s AS (
  SELECT m.cust_id, year(o.order_date) AS y, sum(m.sales) AS sales
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM (SELECT DISTINCT y FROM s)),
c AS (
  SELECT p.y, s.cust_id, sum(s.sales) FILTER (WHERE s.y = p.y) AS a, sum(s.sales) FILTER (WHERE s.y = p.before) AS b
  FROM p JOIN s ON s.y IN (p.y, p.before) WHERE p.before IS NOT NULL GROUP BY 1, 2)
SELECT CAST(y AS BIGINT) AS order_year, {q.money('coalesce(sum(b), 0)')} AS previous_sales,
       {q.money('coalesce(sum(a) FILTER (WHERE b IS NULL), 0)')} AS gained_sales,
       {q.money('coalesce(-sum(b) FILTER (WHERE a IS NULL), 0)')} AS lost_sales,
       {q.money('coalesce(sum(a - b) FILTER (WHERE a > b), 0)')} AS increased_sales,
       {q.money('coalesce(sum(a - b) FILTER (WHERE a < b), 0)')} AS decreased_sales,
       {q.money('coalesce(sum(a), 0)')} AS total_sales, count(*) FILTER (WHERE b IS NULL) AS gained_customers,
       count(*) FILTER (WHERE a IS NULL) AS lost_customers, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS kept_customers
FROM c GROUP BY y
"""


def segment_category_mix(star: Star) -> DataFrame:
    """Each customer segment's sales split by product category, with the category's share of the segment.

    Lines join cust_dimen and prod_dimen. Per (segment, category) pair present:
    rounded sales, distinct orders, and `segment_share_pct` = 100 · category
    sales / segment sales from unrounded sums, rounded to 2. The pairs are at
    most segments × categories rows, so the segment total is a window on them.
    An order seldom has two lines of one product, so reducing lines before the
    joins would only hold them in memory once more.
    """
    pairs = summarize(
        star.fact,
        ["customer_segment", "product_category"],
        {"total_sales": M.sum_money("sales"), "order_count": M.distinct_count("ord_id"), "_raw": M.raw_sum("sales")},
        [
            (star.customers.select("cust_id", "customer_segment"), "cust_id"),
            (star.products.select("prod_id", "product_category"), "prod_id"),
        ],
        preaggregate=False,
    )
    segment = F.sum("_raw").over(Window.partitionBy("customer_segment"))
    return pairs.select(
        "customer_segment",
        "product_category",
        "total_sales",
        "order_count",
        pct2(F.col("_raw"), segment).alias("segment_share_pct"),
        "_raw",
    ).orderBy(
        F.col("customer_segment").asc_nulls_first(), F.col("_raw").desc_nulls_last(), F.col("product_category").asc_nulls_first()
    ).drop("_raw")


SEGMENT_CATEGORY_MIX_SQL = f"""
WITH g AS (
  SELECT c.customer_segment, p.product_category, sum(m.sales) AS raw_sales, count(DISTINCT m.ord_id) AS order_count
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN prod_dimen p ON m.prod_id = p.prod_id
  GROUP BY 1, 2)
SELECT customer_segment, product_category, {q.money('raw_sales')} AS total_sales,
       CAST(order_count AS BIGINT) AS order_count,
       {q.pct2('raw_sales', 'sum(raw_sales) OVER (PARTITION BY customer_segment)')} AS segment_share_pct
FROM g
"""


def customer_rfm_scores(star: Star, levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores (1..levels, higher is better) per buying customer.

    Lines join cust_dimen and orders_dimen; one row per (cust_id, customer_name).
    recency_days counts from the customer's last order date to the latest order
    date over all joined lines (NULL when the customer has no dated order). Each
    score is an equal-count bucket: r_score by recency ascending (NULL last),
    f_score by distinct orders descending, m_score by unrounded sales descending
    (NULL last), ties broken by cust_id then customer_name; the best bucket
    scores `levels`. `rfm_cell` joins the three scores, e.g. '545'. The latest
    date is a scalar subquery and every bucket comes from a range-partitioned
    sort, so no task holds all customers.
    """
    groups = summarize(
        star.fact,
        ["cust_id", "customer_name"],
        {
            "last_order_date": M.maximum("order_date"),
            "order_count": M.distinct_count("ord_id"),
            "total_sales": M.sum_money("sales"),
            "_raw": M.raw_sum("sales"),
        },
        [(star.customers.select("cust_id", "customer_name"), "cust_id"), (star.orders.select("ord_id", "order_date"), "ord_id")],
    )
    latest = groups.agg(F.max("last_order_date")).scalar()
    scored = groups.withColumn("recency_days", F.datediff(latest, F.col("last_order_date")).cast("bigint"))
    ties = [F.col("cust_id").asc_nulls_first(), F.col("customer_name").asc_nulls_first()]
    for name, order in (
        ("r_score", F.col("recency_days").asc_nulls_last()),
        ("f_score", F.col("order_count").desc_nulls_last()),
        ("m_score", F.col("_raw").desc_nulls_last()),
    ):
        scored = quantile_buckets(scored, [order, *ties], levels, "_bucket")
        scored = scored.withColumn(name, (F.lit(levels + 1) - F.col("_bucket")).cast("bigint")).drop("_bucket")
    return scored.select(
        "cust_id",
        "customer_name",
        "last_order_date",
        "recency_days",
        "order_count",
        "total_sales",
        "r_score",
        "f_score",
        "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_cell"),
    ).orderBy("cust_id", "customer_name")


CUSTOMER_RFM_SCORES_SQL = f"""
WITH g AS (
  SELECT m.cust_id, c.customer_name, max(o.order_date) AS last_order_date,
         count(DISTINCT m.ord_id) AS order_count, sum(m.sales) AS raw_sales
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id
  GROUP BY 1, 2),
r AS (SELECT *, CAST(date_diff('day', last_order_date, (SELECT max(last_order_date) FROM g)) AS BIGINT) AS recency_days FROM g),
s AS (
  SELECT *,
         6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, cust_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS r_score,
         6 - ntile(5) OVER (ORDER BY order_count DESC NULLS LAST, cust_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS f_score,
         6 - ntile(5) OVER (ORDER BY raw_sales DESC NULLS LAST, cust_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS m_score
  FROM r)
SELECT cust_id, customer_name, last_order_date, recency_days, CAST(order_count AS BIGINT) AS order_count,
       {q.money('raw_sales')} AS total_sales, CAST(r_score AS BIGINT) AS r_score, CAST(f_score AS BIGINT) AS f_score,
       CAST(m_score AS BIGINT) AS m_score, concat(r_score, f_score, m_score) AS rfm_cell
FROM s
"""


def discount_band_by_segment(star: Star) -> DataFrame:
    """Lines, sales, profit and margin per (customer segment, discount band)."""
    lines = star.fact.withColumn("discount_band", discount_band(F.col("discount")))
    out = summarize(
        lines,
        ["customer_segment", "discount_band"],
        {"line_items": M.line_count(), **SALES_PROFIT, "profit_margin_pct": M.margin_pct()},
        [(star.customers.select("cust_id", "customer_segment"), "cust_id")],
    )
    return out.orderBy(F.col("customer_segment").asc_nulls_first(), "discount_band")


DISCOUNT_BAND_BY_SEGMENT_SQL = f"""
SELECT c.customer_segment, {q.discount_band('m.discount')} AS discount_band, count(*) AS line_items,
       {q.money('sum(m.sales)')} AS total_sales, {q.money('sum(m.profit)')} AS total_profit,
       {q.pct2('sum(m.profit)', 'sum(m.sales)')} AS profit_margin_pct
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id
GROUP BY 1, 2
"""


def customer_ranking_at_scale(star: Star, gold: float = 0.10, silver: float = 0.50, buckets: int = 4) -> DataFrame:
    """Percent rank, tier and sales quartile of every customer, computed without one task holding all customers.

    Percent rank and tier are those of `customer_value_tiers` (groups of
    cust_id, name and segment by unrounded sales); the quartile is that of
    `customer_sales_quartiles` for the customer's (cust_id, name).
    """
    tiers = customer_value_tiers(star, gold, silver).select(
        "cust_id", "customer_name", "customer_segment", "total_sales", "sales_percent_rank", "customer_tier"
    )
    quartiles = customer_sales_buckets(star, buckets).select(
        "cust_id", "customer_name", F.col("bucket").alias("sales_quartile")
    )
    return tiers.join(quartiles, ["cust_id", "customer_name"], "left").orderBy(
        F.col("sales_percent_rank"), "cust_id", "customer_name", "customer_segment"
    )

