"""A clean star: one row per line and per dimension key, so that a join neither loses nor repeats a line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlens.sources.quality import FACT_KEYS, read_raw, unknown_keys
from martlens.sources.star import CUSTOMERS, FACT, ORDERS, PRODUCTS, SCHEMAS, SHIPMENTS

# Text that people typed as it came and that is kept so.
AS_TYPED = ("customer_name",)

CONFORMED_COLUMNS = (
    "market_fact_id", "ord_id", "cust_id", "prod_id", "ship_id", "order_date", "order_priority", "customer_name",
    "city", "state", "customer_segment", "product_category", "product_sub_category", "ship_mode", "ship_date", "sales",
    "discount", "order_quantity", "profit", "shipping_cost", "product_base_margin",
)


class LostLines(RuntimeError):
    """Joining the clean tables changed the lines, their keys or their total sales."""


def clean_dimension(name: str, stored: DataFrame, unknown: DataFrame) -> DataFrame:
    """One row per key of a dimension, and one with NULL attributes per key in `unknown`.

    Texts but names lose outer spaces and turn to upper case. A key stored in several versions keeps one of
    them whole: the greatest, column by column, so that a value goes before NULL.
    """
    key, *attributes = SCHEMAS[name].fieldNames()
    texts = {f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() == "string"} - set(AS_TYPED)
    tidy = [(F.upper(F.trim(c)) if c in texts else F.col(c)).alias(c) for c in attributes]
    one = stored.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*tidy)).alias("row")).select(key, "row.*")
    return one.unionByName(unknown, allowMissingColumns=True)


def _joined(tables: dict[str, DataFrame]) -> DataFrame:
    """The lines with their dimension rows. Keys are taken from the dimensions: NULL where there is no row.

    Each join moves what the joins before it added, so the long texts of customers come last.
    """
    lines = tables[FACT]
    for name in (SHIPMENTS, ORDERS, CUSTOMERS, PRODUCTS):
        key = FACT_KEYS[name]
        dimension = tables[name].withColumnRenamed(key, "found")
        lines = lines.join(dimension, F.col(key) == F.col("found"), "left").drop(key).withColumnRenamed("found", key)
    return lines.select(*CONFORMED_COLUMNS)


def conformed_star(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the clean star and its joined lines below `target`; return the joined lines.

    `<target>/<table>.parquet` holds the clean fact (one row per market_fact_id) and the four clean
    dimensions, to be bound like any star; `<target>/lines` holds each line with its dimension attributes.
    Lines without a customer stay, with NULL customer attributes. Raises `LostLines` if the joined lines
    differ from the clean fact in number, keys or total sales.
    """
    raw = read_raw(spark, source)
    clean = {name: clean_dimension(name, raw[name], unknown) for name, unknown in unknown_keys(raw[FACT], raw).items()}
    # Totals are taken while the lines are written, which saves reading them again.
    totals = [F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), *[F.count(key).alias(key) for key in FACT_KEYS.values()]]
    before, after = Observation(), Observation()
    clean[FACT] = raw[FACT].dropDuplicates(["market_fact_id"]).observe(before, *totals)
    for name, table in clean.items():
        table.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    _joined(read_raw(spark, target)).observe(after, *totals).write.mode("overwrite").parquet(f"{target}/lines")
    if before.get != after.get:
        raise LostLines(f"lines, sales and keys were {before.get} before the join and {after.get} after it")
    return spark.read.parquet(f"{target}/lines")


# Reference SQL (DuckDB). The version of a customer stored in several ones is open, so customer attributes are left out.
CONFORMED_STAR_SQL = """
WITH f AS (SELECT DISTINCT * FROM market_fact_full),
o AS (SELECT DISTINCT ord_id, order_date, upper(trim(order_priority, ' ')) AS order_priority FROM orders_dimen)
SELECT f.market_fact_id, f.ord_id, f.cust_id, f.prod_id, f.ship_id, o.order_date, o.order_priority,
       upper(trim(p.product_category, ' ')) AS product_category, upper(trim(p.product_sub_category, ' ')) AS product_sub_category,
       upper(trim(s.ship_mode, ' ')) AS ship_mode, s.ship_date, f.sales, f.discount, f.order_quantity, f.profit, f.shipping_cost,
       f.product_base_margin
FROM f LEFT JOIN o ON f.ord_id = o.ord_id LEFT JOIN prod_dimen p ON f.prod_id = p.prod_id
       LEFT JOIN shipping_dimen s ON f.ship_id = s.ship_id
"""
