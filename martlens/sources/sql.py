"""Expose a bound star to Spark SQL users.

`register_star` names the five tables as temporary views, and defines the
parameterised customer threshold report as a temporary SQL table function, so
`SELECT * FROM customers_above_sales(10000)` runs the same plan as the Python
function `martlens.plans.orders.customers_above_sales`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martlens.sources.star import TABLES, Star

CUSTOMERS_ABOVE_SALES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION customers_above_sales(min_sales DECIMAL(12,2) DEFAULT 10000.00)
RETURNS TABLE (cust_id BIGINT, customer_name STRING, customer_segment STRING,
               total_sales DECIMAL(38,2), total_profit DECIMAL(38,2))
RETURN
  SELECT m.cust_id, c.customer_name, c.customer_segment,
         CAST(ROUND(SUM(m.sales), 2) AS DECIMAL(38,2)) AS total_sales,
         CAST(ROUND(SUM(m.profit), 2) AS DECIMAL(38,2)) AS total_profit
  FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id
  GROUP BY m.cust_id, c.customer_name, c.customer_segment
  HAVING CAST(ROUND(SUM(m.sales), 2) AS DECIMAL(38,2)) >= min_sales
"""


def register_star(spark: SparkSession, star: Star) -> None:
    """Create temporary views for the five tables and the SQL table functions over them."""
    for name in TABLES:
        star.table(name).createOrReplaceTempView(name)
    spark.sql(CUSTOMERS_ABOVE_SALES_FUNCTION)
