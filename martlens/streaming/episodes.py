"""Buying episodes: orders of one customer that follow each other closely, kept current as lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.functions.money import money
from martlens.sources.star import Star
from martlens.streaming.jobs import latest_batch, overwrite_batch, read_or, run

MAX_GAP_DAYS = 30
_KEPT = "cust_id bigint, first_order_date date, last_order_date date, order_count bigint, sales decimal(22,2)"


def episodes(lines: DataFrame, star: Star, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Episodes of all `lines`, a table or a stream: (cust_id, first and last date, orders, sales).

    Order dates of a customer belong together if each is at most `max_gap_days` after the one before. A
    late line extends its episode or joins two. Lines without a customer or order date drop out; an order
    counts once, and a key stored on k rows counts its lines k times.
    """
    dated = star.orders.where("order_date is not null").select("ord_id", "order_date")
    joined = lines.where("cust_id is not null").select("cust_id", "ord_id", "sales").join(dated, "ord_id")
    # Streams cannot count distinct values; the first line of an order carries it instead.
    sums = joined.withColumn("ord_id", F.lit(None).cast("bigint"))
    firsts = joined.dropDuplicates(["cust_id", "ord_id"]).withColumn("sales", F.lit(None).cast("decimal(12,2)"))
    # Half a day more than the gap, so that the last allowed day is inside whatever the clock change.
    near = F.session_window(F.col("order_date").cast("timestamp"), f"{max_gap_days} days 12 hours")
    grouped = sums.unionByName(firsts).groupBy("cust_id", near.alias("near")).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("ord_id").alias("order_count"),
        F.sum("sales").alias("sales"),
    )
    return grouped.drop("near")


def numbered(found: DataFrame) -> DataFrame:
    """Episodes with each customer's numbered from 1 by date, sales rounded."""
    by_date = Window.partitionBy("cust_id").orderBy("first_order_date")  # at most one row a gap
    return found.select(
        "cust_id",
        F.row_number().over(by_date).cast("bigint").alias("episode_number"),
        "first_order_date",
        "last_order_date",
        F.col("order_count").cast("bigint"),
        money(F.col("sales")).alias("total_sales"),
    )


def run_buying_episodes(lines: DataFrame, star: Star, target: str, checkpoint: str, max_gap_days: int = MAX_GAP_DAYS, once: bool = True) -> StreamingQuery:
    """Keep the episodes of all lines seen so far at `target`, each batch in a folder of its own.

    Open sessions stay in the state store without a watermark, so every line counts however late it comes.
    A batch writes all episodes; let it run at the pace at which they are read.
    """
    writer = episodes(lines, star, max_gap_days).writeStream.outputMode("complete").foreachBatch(overwrite_batch(target))
    return run(writer, checkpoint, once)


def read_buying_episodes(spark: SparkSession, target: str) -> DataFrame:
    """The episodes after the latest batch; no rows before any."""
    return numbered(latest_batch(read_or(spark, target, spark.createDataFrame([], _KEPT))))


BUYING_EPISODES_SQL = """
WITH l AS (
  SELECT m.cust_id, m.ord_id, o.order_date, m.sales FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
  WHERE m.cust_id IS NOT NULL AND o.order_date IS NOT NULL),
g AS (SELECT *, lag(order_date) OVER (PARTITION BY cust_id ORDER BY order_date) AS before FROM l),
e AS (SELECT *, sum(CASE WHEN before IS NULL OR order_date - before > 30 THEN 1 ELSE 0 END)
                OVER (PARTITION BY cust_id ORDER BY order_date RANGE UNBOUNDED PRECEDING) AS n FROM g)
SELECT cust_id, CAST(n AS BIGINT) AS episode_number, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT ord_id) AS order_count, CAST(sum(sales) AS DECIMAL(38,2)) AS total_sales
FROM e GROUP BY 1, 2
"""
