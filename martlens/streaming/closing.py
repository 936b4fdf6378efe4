"""Monthly closing of the books: each month's sales are published once, later lines become corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.functions.money import money, order_month
from martlens.sources.star import Star
from martlens.streaming.jobs import latest_batch, overwrite_batch, read_or, run

CLOSE_DAYS = 10
_BOOKS = "order_month string, lines bigint, sales decimal(38,2)"
_OPEN = f"{_BOOKS}, clock timestamp"
_CORRECTIONS = "market_fact_id string, order_month string, loaded_at timestamp, sales decimal(12,2)"


def closes_at(month: Column, close_days: int) -> Column:
    """When the books of a 'YYYY-MM' month close: midnight UTC, `close_days` days into the next month."""
    day = F.date_add(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), close_days)
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_month").agg(F.sum("lines").alias("lines"), F.sum("sales").cast("decimal(38,2)").alias("sales"))


def run_month_close(lines: DataFrame, star: Star, target: str, checkpoint: str, close_days: int = CLOSE_DAYS, once: bool = True) -> StreamingQuery:
    """Publish each order month when its books close, and post lines loaded later as corrections.

    Lines must arrive in the order of `loaded_at`, the clock of the books: a month is published once any
    line is loaded at or after its close. Below `target`, `published` holds months, `corrections` lines, and
    `open` the sums of months that are still open, with the clock. Nothing published is changed: a line that
    turns up for a published month is a correction, whenever it was loaded. Each batch has its own folders
    and starts from those of the batches before it, so one that is repeated after a stop writes the same again.
    """
    orders = star.orders.where("order_date is not null").select("ord_id", order_month(F.col("order_date")).alias("order_month"))

    def post(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("market_fact_id", "ord_id", "loaded_at", "sales").persist()
        earlier = F.col("batch_id") < batch_id
        kept = latest_batch(read_or(spark, f"{target}/open", spark.createDataFrame([], _OPEN)).where(earlier))
        published = read_or(spark, f"{target}/published", spark.createDataFrame([], _BOOKS)).where(earlier)
        done = [r.order_month for r in published.select("order_month").distinct().collect()]  # calendar months

        dated = batch.join(orders, "ord_id")
        late = (F.col("loaded_at") >= closes_at(F.col("order_month"), close_days)) | F.col("order_month").isin(done)
        overwrite_batch(f"{target}/corrections")(dated.where(late).select("market_fact_id", "order_month", "loaded_at", "sales"), batch_id)

        new = dated.where(~late).groupBy("order_month").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
        books = _totals(new.unionByName(kept.where("order_month is not null").select("order_month", "lines", "sales")))
        clock = kept.select("clock").union(batch.select("loaded_at")).agg(F.max("clock")).first()[0]
        closed = closes_at(F.col("order_month"), close_days) <= F.lit(clock)
        overwrite_batch(f"{target}/published")(books.where(closed), batch_id)
        # The row without a month keeps the clock when no month is open.
        marks = spark.createDataFrame([(None, None, None, clock)], _OPEN)
        overwrite_batch(f"{target}/open")(books.where(~closed).withColumn("clock", F.lit(clock)).unionByName(marks), batch_id)
        batch.unpersist()

    return run(lines.writeStream.foreachBatch(post), checkpoint, once)


def read_month_close(spark: SparkSession, target: str) -> DataFrame:
    """Per published month: lines and sales when its books closed, and those posted since, 0 if none."""
    published = read_or(spark, f"{target}/published", spark.createDataFrame([], _BOOKS))
    later = read_or(spark, f"{target}/corrections", spark.createDataFrame([], _CORRECTIONS))
    rows = published.select("order_month", F.col("lines").alias("published_lines"), F.col("sales").alias("published_sales")).unionByName(
        later.select("order_month", F.lit(1).alias("correction_lines"), F.col("sales").alias("correction_sales")), allowMissingColumns=True
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return rows.groupBy("order_month").agg(
        total("published_lines").cast("bigint").alias("published_lines"),
        money(total("published_sales")).alias("published_sales"),
        total("correction_lines").cast("bigint").alias("correction_lines"),
        money(total("correction_sales")).alias("correction_sales"),
    )


STREAMING_MONTH_CLOSE_SQL = """
WITH l AS (
  SELECT strftime(o.order_date, '%Y-%m') AS order_month, m.sales, CAST(m.loaded_at AS TIMESTAMP) AS loaded,
         CAST(date_trunc('month', o.order_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS TIMESTAMP) AS closes
  FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id WHERE o.order_date IS NOT NULL)
SELECT order_month, count(*) FILTER (loaded < closes) AS published_lines,
       CAST(coalesce(sum(sales) FILTER (loaded < closes), 0) AS DECIMAL(38,2)) AS published_sales,
       count(*) FILTER (loaded >= closes) AS correction_lines,
       CAST(coalesce(sum(sales) FILTER (loaded >= closes), 0) AS DECIMAL(38,2)) AS correction_sales
FROM l WHERE closes <= (SELECT max(CAST(loaded_at AS TIMESTAMP)) FROM market_fact_full)
GROUP BY 1
"""
