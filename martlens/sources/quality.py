"""Landing and checking the raw star: ingest, health report, key conflicts, dedup and quarantine.

All checks are aggregations and joins against distinct dimension keys, so they
scale with the fact like any report; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.sources.star import (
    CUSTOMERS,
    FACT,
    KEYS,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
    SHIPMENTS,
    TABLES,
    SchemaError,
    check_schema,
    conform,
    table_path,
)

DIMENSIONS = (CUSTOMERS, ORDERS, PRODUCTS, SHIPMENTS)
# Fact column referring to each dimension.
FACT_KEYS = {ORDERS: "ord_id", CUSTOMERS: "cust_id", PRODUCTS: "prod_id", SHIPMENTS: "ship_id"}


def read_raw(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the five raw tables and check all of them before anything else happens.

    Raises `SchemaError` listing every missing or incompatible column.
    """
    raw = {name: spark.read.parquet(table_path(source, name)) for name in TABLES}
    problems = [p for name in TABLES for p in check_schema(name, raw[name])]
    if problems:
        raise SchemaError("; ".join(problems))
    return {name: conform(name, raw[name]) for name in TABLES}


def _counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def star_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Land the five raw tables unchanged under `target`, one folder per table.

    Every table is checked against its declared schema before any write. A rerun
    replaces each landed table as a whole. Returns rows read and written per table.
    """
    tables = read_raw(spark, source)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
    landed = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}") for name in TABLES}
    read = _counts(tables, "rows_read")
    written = _counts(landed, "rows_written")
    return read.join(written, "table_name").select(
        "table_name", F.col("rows_read").cast("bigint"), F.col("rows_written").cast("bigint")
    )


def unknown_keys(fact: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per dimension, the distinct non-NULL fact keys with no row in that dimension.

    The keys of all dimensions are found in one pass over the lines and kept in the checkpoint folder. Each
    task reduces its lines to distinct keys first, so the rest of the work grows with the keys, not the lines.
    """
    used = fact.select(F.posexplode(F.array(*FACT_KEYS.values())).alias("dimension", "key"), F.lit(False).alias("stored"))
    stored = [tables[dim].select(F.lit(i).alias("dimension"), F.col(KEYS[dim]).alias("key"), F.lit(True).alias("stored")) for i, dim in enumerate(FACT_KEYS)]
    keys = reduce(DataFrame.unionByName, stored, used).where("key IS NOT NULL")
    unknown = keys.groupBy("dimension", "key").agg(F.max("stored").alias("stored")).where("NOT stored").checkpoint()
    return {dim: unknown.where(F.col("dimension") == i).select(F.col("key").alias(key)) for i, (dim, key) in enumerate(FACT_KEYS.items())}


# Largest set of unknown keys per dimension that is broadcast to the line scan.
BROADCAST_UNKNOWN_KEYS = 1_000_000


def _key_presence(
    fact: DataFrame, tables: dict[str, DataFrame], broadcast_limit: int = BROADCAST_UNKNOWN_KEYS
) -> DataFrame:
    """Fact rows with a boolean `_known_<dim>` per dimension key (NULL key counts as known).

    Lines are joined only to the sets of unknown keys, which are small when the
    data is mostly clean. A set of at most `broadcast_limit` keys is broadcast,
    so the lines are flagged in the scan without a shuffle, and a larger one is
    joined by a sort-merge join.
    """
    out = fact
    for dim, missing in unknown_keys(fact, tables).items():
        key = FACT_KEYS[dim]
        flags = missing.withColumn(f"_unknown_{dim}", F.lit(True))
        if missing.count() <= broadcast_limit:
            flags = F.broadcast(flags)
        out = out.join(flags, key, "left")
        out = out.withColumn(f"_known_{dim}", F.col(f"_unknown_{dim}").isNull()).drop(f"_unknown_{dim}")
    return out


def star_load_validation(spark: SparkSession, source: str) -> DataFrame:
    """Per table: rows, NULL keys, rows with a repeated key, and fact lines with unknown keys."""
    tables = read_raw(spark, source)
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        health = per_key.agg(
            F.sum("_n").alias("row_count"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_key_rows"),
            F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("repeated_key_rows"),
        )
        parts.append(health.select(F.lit(name).alias("table_name"), "*"))
    health = reduce(DataFrame.unionByName, parts)
    # Orphans: lines looked up against the (small) sets of unknown keys.
    flagged = _key_presence(tables[FACT].select(*FACT_KEYS.values()), tables)
    orphan = ~reduce(lambda a, b: a & b, [F.col(f"_known_{d}") for d in FACT_KEYS])
    orphans = flagged.agg(F.sum(F.when(orphan, 1).otherwise(0)).alias("orphan_rows")).select(
        F.lit(FACT).alias("table_name"), "orphan_rows"
    )
    out = health.join(orphans, "table_name", "left").select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce("repeated_key_rows", F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    return out.orderBy("table_name")


def write_health_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the health table of `star_load_validation` to `target` and return it as stored."""
    star_load_validation(spark, source).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dimension_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Dimension keys stored on two or more rows, with rows and distinct full-row versions."""
    tables = read_raw(spark, source)
    parts = []
    for name in DIMENSIONS:
        df = tables[name]
        key = KEYS[name]
        # Grouping treats NULLs as equal, so each distinct full row is one group.
        versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.groupBy(key).agg(
            F.sum("_n").cast("bigint").alias("stored_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_versions")
        )
        parts.append(
            per_key.where(F.col("stored_rows") > 1).select(
                F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "stored_rows", "distinct_versions"
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "key_value")


def dedup_lines(fact: DataFrame) -> DataFrame:
    """One row per distinct stored line: rows equal in every column are one line."""
    return fact.distinct()


def fact_line_dedup(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the deduplicated line table to `target` and return it as stored."""
    fact = read_raw(spark, source)[FACT]
    dedup_lines(fact).write.mode("overwrite").parquet(target)
    return spark.read.schema(SCHEMAS[FACT]).parquet(target)


# Quarantine reasons, in the order they are checked.
REASONS = (
    "null_key",
    "orphan_order",
    "orphan_customer",
    "orphan_product",
    "orphan_shipment",
    "negative_quantity",
    "discount_out_of_range",
    "null_measure",
)


def line_reasons(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored fact line with `reasons`, the array of quarantine reasons that apply."""
    fact = _key_presence(tables[FACT], tables)
    null_key = F.col("ord_id").isNull() | F.col("cust_id").isNull() | F.col("prod_id").isNull() | F.col("ship_id").isNull()
    checks = [
        (null_key, REASONS[0]),
        (~F.col(f"_known_{ORDERS}"), REASONS[1]),
        (~F.col(f"_known_{CUSTOMERS}"), REASONS[2]),
        (~F.col(f"_known_{PRODUCTS}"), REASONS[3]),
        (~F.col(f"_known_{SHIPMENTS}"), REASONS[4]),
        (F.coalesce(F.col("order_quantity") < 0, F.lit(False)), REASONS[5]),
        (F.coalesce((F.col("discount") < 0) | (F.col("discount") > 1), F.lit(False)), REASONS[6]),
        (F.col("sales").isNull() | F.col("order_quantity").isNull(), REASONS[7]),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
    return fact.select(*SCHEMAS[FACT].fieldNames(), reasons.alias("reasons"))


def fact_line_quarantine(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Split lines into `<target>/clean` (one copy per identical row) and `<target>/quarantine`.

    The quarantine table holds each quarantined line with all its columns and
    `reasons`, so clean and quarantined lines together are every distinct stored
    line. Returns one row per quarantined line and reason.
    """
    checked = line_reasons(read_raw(spark, source))
    clean = checked.where(F.size("reasons") == 0).drop("reasons").distinct()
    quarantined = checked.where(F.size("reasons") > 0).distinct()
    clean.write.mode("overwrite").parquet(f"{target}/clean")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    stored = spark.read.parquet(f"{target}/quarantine")
    return stored.select("market_fact_id", F.explode("reasons").alias("reason")).distinct()


ENRICHED_COLUMNS = (
    "market_fact_id", "ord_id", "cust_id", "prod_id", "ship_id", "order_date", "order_priority", "customer_name",
    "city", "state", "customer_segment", "product_category", "product_sub_category", "ship_mode", "sales", "discount",
    "order_quantity", "profit", "shipping_cost", "product_base_margin",
)


# Largest catalogue that is broadcast to the lines, about 10 MB.
BROADCAST_PRODUCTS = 100_000


def enriched_lines(tables: dict[str, DataFrame], broadcast_limit: int = BROADCAST_PRODUCTS) -> DataFrame:
    """Fact lines inner-joined to all four dimensions, measures as stored, plus `order_month`.

    Each join moves what the joins before it added, so the long texts of customers come last. The lines of a
    month are brought together in few tasks, to be written to few files; a month that holds a large share of all
    lines is still split. A catalogue of at most `broadcast_limit` rows is joined after that move, so its texts
    are not part of it.
    """
    rows = (
        tables[FACT]
        .join(tables[SHIPMENTS].select("ship_id", "ship_mode"), "ship_id")
        .join(tables[ORDERS], "ord_id")
        .join(tables[CUSTOMERS], "cust_id")
        .withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    )
    products = tables[PRODUCTS]
    if products.count() <= broadcast_limit:
        rows = rows.hint("rebalance", "order_month").join(F.broadcast(products), "prod_id")
    else:
        rows = rows.join(products, "prod_id").hint("rebalance", "order_month")
    return rows.select(*ENRICHED_COLUMNS, "order_month")


def enriched_line_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the star-joined wide line table partitioned by order month.

    NULL dates land in their own partition; with dynamic partition overwrite a
    rerun replaces only the months it writes. Returns the table as stored.
    """
    lines = enriched_lines(read_raw(spark, source))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(target)
    # With the schema given, a table to which no line was written can be read as well.
    return spark.read.schema(lines.schema).parquet(target).select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB) for the checks above, over views named as the five tables.

STAR_LOAD_VALIDATION_SQL = """
WITH k AS (
  SELECT 'market_fact_full' AS table_name, CAST(market_fact_id AS VARCHAR) AS k FROM market_fact_full
  UNION ALL SELECT 'cust_dimen', CAST(cust_id AS VARCHAR) FROM cust_dimen
  UNION ALL SELECT 'orders_dimen', CAST(ord_id AS VARCHAR) FROM orders_dimen
  UNION ALL SELECT 'prod_dimen', CAST(prod_id AS VARCHAR) FROM prod_dimen
  UNION ALL SELECT 'shipping_dimen', CAST(ship_id AS VARCHAR) FROM shipping_dimen),
c AS (SELECT table_name, k, count(*) AS n FROM k GROUP BY 1, 2),
h AS (SELECT table_name, sum(n) AS row_count, sum(CASE WHEN k IS NULL THEN n ELSE 0 END) AS null_key_rows,
             sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n ELSE 0 END) AS repeated_key_rows FROM c GROUP BY 1),
o AS (SELECT count(*) AS orphan_rows FROM market_fact_full m
      WHERE (m.ord_id IS NOT NULL AND m.ord_id NOT IN (SELECT ord_id FROM orders_dimen WHERE ord_id IS NOT NULL))
         OR (m.cust_id IS NOT NULL AND m.cust_id NOT IN (SELECT cust_id FROM cust_dimen WHERE cust_id IS NOT NULL))
         OR (m.prod_id IS NOT NULL AND m.prod_id NOT IN (SELECT prod_id FROM prod_dimen WHERE prod_id IS NOT NULL))
         OR (m.ship_id IS NOT NULL AND m.ship_id NOT IN (SELECT ship_id FROM shipping_dimen WHERE ship_id IS NOT NULL)))
SELECT h.table_name, CAST(row_count AS BIGINT) AS row_count, CAST(null_key_rows AS BIGINT) AS null_key_rows,
       CAST(repeated_key_rows AS BIGINT) AS repeated_key_rows,
       CAST(CASE WHEN h.table_name = 'market_fact_full' THEN o.orphan_rows ELSE 0 END AS BIGINT) AS orphan_rows
FROM h, o
"""

DIMENSION_KEY_CONFLICTS_SQL = """
WITH v AS (
  SELECT 'cust_dimen' AS table_name, cust_id AS key_value, count(*) AS n FROM cust_dimen WHERE cust_id IS NOT NULL
    GROUP BY cust_id, customer_name, city, state, customer_segment
  UNION ALL SELECT 'orders_dimen', ord_id, count(*) FROM orders_dimen WHERE ord_id IS NOT NULL
    GROUP BY ord_id, order_date, order_priority
  UNION ALL SELECT 'prod_dimen', prod_id, count(*) FROM prod_dimen WHERE prod_id IS NOT NULL
    GROUP BY prod_id, product_category, product_sub_category
  UNION ALL SELECT 'shipping_dimen', ship_id, count(*) FROM shipping_dimen WHERE ship_id IS NOT NULL
    GROUP BY ship_id, ship_mode, ship_date)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, CAST(sum(n) AS BIGINT) AS stored_rows,
       count(*) AS distinct_versions
FROM v GROUP BY 1, 2 HAVING sum(n) > 1
"""

FACT_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM market_fact_full"

FACT_LINE_QUARANTINE_SQL = """
WITH r AS (
  SELECT m.market_fact_id,
    [CASE WHEN m.ord_id IS NULL OR m.cust_id IS NULL OR m.prod_id IS NULL OR m.ship_id IS NULL THEN 'null_key' END,
     CASE WHEN m.ord_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_dimen d WHERE d.ord_id = m.ord_id) THEN 'orphan_order' END,
     CASE WHEN m.cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cust_dimen d WHERE d.cust_id = m.cust_id) THEN 'orphan_customer' END,
     CASE WHEN m.prod_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prod_dimen d WHERE d.prod_id = m.prod_id) THEN 'orphan_product' END,
     CASE WHEN m.ship_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shipping_dimen d WHERE d.ship_id = m.ship_id) THEN 'orphan_shipment' END,
     CASE WHEN m.order_quantity < 0 THEN 'negative_quantity' END,
     CASE WHEN m.discount < 0 OR m.discount > 1 THEN 'discount_out_of_range' END,
     CASE WHEN m.sales IS NULL OR m.order_quantity IS NULL THEN 'null_measure' END] AS reasons
  FROM market_fact_full m)
SELECT DISTINCT market_fact_id, reason FROM (SELECT market_fact_id, unnest(reasons) AS reason FROM r) WHERE reason IS NOT NULL
"""

STAR_INGEST_SQL = """
SELECT 'market_fact_full' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM market_fact_full
UNION ALL SELECT 'cust_dimen', count(*), count(*) FROM cust_dimen
UNION ALL SELECT 'orders_dimen', count(*), count(*) FROM orders_dimen
UNION ALL SELECT 'prod_dimen', count(*), count(*) FROM prod_dimen
UNION ALL SELECT 'shipping_dimen', count(*), count(*) FROM shipping_dimen
"""

ENRICHED_LINE_TABLE_SQL = """
SELECT m.market_fact_id, m.ord_id, m.cust_id, m.prod_id, m.ship_id, o.order_date, o.order_priority, c.customer_name,
       c.city, c.state, c.customer_segment, p.product_category, p.product_sub_category, s.ship_mode, m.sales, m.discount,
       m.order_quantity, m.profit, m.shipping_cost, m.product_base_margin
FROM market_fact_full m
JOIN orders_dimen o ON m.ord_id = o.ord_id
JOIN cust_dimen c ON m.cust_id = c.cust_id
JOIN prod_dimen p ON m.prod_id = p.prod_id
JOIN shipping_dimen s ON m.ship_id = s.ship_id
"""
