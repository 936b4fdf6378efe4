"""Orders matched to their shipments as both stream in, with alerts for orders that are not shipped in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.sources.star import ORDERS, SCHEMAS, SHIPMENTS, Star
from martlens.streaming.jobs import latest_batch, overwrite_batch, read_or, run

MAX_DAYS = 5
_PAIR = "ord_id bigint, ship_id bigint, order_date date, ship_date date"
ALERTS = f"{_PAIR}, status string"


def dimension_streams(spark: SparkSession, orders: str, shipments: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream the rows of orders and shipments from Parquet files landing in two folders (or matching two patterns)."""

    def stream(name: str, folder: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)

    return stream(ORDERS, orders), stream(SHIPMENTS, shipments)


def pair_updates(orders: DataFrame, shipments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Streaming dates of each pair of order and shipment; either may come first, and copies change nothing.

    A row without keys holds the latest date seen in any row, which is the clock.
    """
    ordered = orders.select("ord_id", "order_date").join(pairs, "ord_id").select("ord_id", "ship_id", "order_date")
    shipped = shipments.select("ship_id", "ship_date").join(pairs, "ship_id").select("ord_id", "ship_id", "ship_date")
    dates = orders.select("order_date").unionByName(shipments.select("ship_date"), allowMissingColumns=True)
    rows = ordered.unionByName(shipped, allowMissingColumns=True).unionByName(dates, allowMissingColumns=True)
    return rows.groupBy("ord_id", "ship_id").agg(F.max("order_date").alias("order_date"), F.max("ship_date").alias("ship_date"))


def shipping_status(clock: Column, max_days: int = MAX_DAYS) -> Column:
    """'in time' or 'late' for a shipped pair; 'overdue' or 'open' for others, by the days from order date to `clock`."""
    too_long = F.datediff(F.coalesce("ship_date", clock), "order_date") > max_days
    shipped = F.when(too_long, "late").otherwise("in time")
    return F.when(F.col("ship_date").isNotNull(), shipped).when(too_long, "overdue").otherwise("open")


def run_order_shipments(
    orders: DataFrame, shipments: DataFrame, star: Star, target: str, checkpoint: str, max_days: int = MAX_DAYS, once: bool = True
) -> StreamingQuery:
    """Keep the dates of all pairs below `target`, and write one alert for each that becomes late or overdue.

    `star.fact` tells which shipments belong to which order. `changes` holds the pairs that changed in each
    batch, `alerts` the new alerts, and `waiting` the ordered pairs that have not shipped, marked once an
    alert is out, so that a later shipment raises none again. What a batch reads and writes is in proportion
    to its own rows and to the pairs that wait. Each batch starts from the folders of the one before it, so one
    that is repeated after a stop writes the same again.
    """
    pairs = star.fact.select("ord_id", "ship_id").distinct()

    def post(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        overwrite_batch(f"{target}/changes")(batch, batch_id)
        changed = spark.read.schema(_PAIR).parquet(f"{target}/changes/batch_id={batch_id}")
        before = read_or(spark, f"{target}/waiting", spark.createDataFrame([], f"{ALERTS}, clock date"))
        before = latest_batch(before.where(F.col("batch_id") < batch_id))
        seen = changed.where("ord_id is null").select(F.greatest("order_date", "ship_date").alias("clock"))
        clock = F.lit(before.select("clock").union(seen).agg(F.max("clock")).first()[0]).cast("date")

        marks = before.where("ord_id is not null").select("ord_id", "ship_id", F.col("status").alias("alerted"), F.col("order_date").alias("ordered"))
        joined = changed.where("ord_id is not null").join(marks, ["ord_id", "ship_id"], "full")
        current = joined.select(
            "ord_id", "ship_id", F.coalesce("order_date", "ordered").alias("order_date"), "ship_date", "alerted"
        ).where("order_date is not null").withColumn("status", shipping_status(clock, max_days))
        new = current.where(F.col("alerted").isNull() & F.col("status").isin("late", "overdue"))
        overwrite_batch(f"{target}/alerts")(new.drop("alerted"), batch_id)
        alerted = F.coalesce("alerted", F.when(F.col("status") == "overdue", F.col("status")))
        waiting = current.where("ship_date is null").withColumn("status", alerted).drop("alerted").withColumn("clock", clock)
        # The row without keys keeps the clock when no pair waits.
        mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in waiting.schema.fields[:-1]], clock.alias("clock"))
        overwrite_batch(f"{target}/waiting")(waiting.unionByName(mark), batch_id)

    writer = pair_updates(orders, shipments, pairs).writeStream.outputMode("update").foreachBatch(post)
    return run(writer, checkpoint, once)


def read_order_shipments(spark: SparkSession, target: str, max_days: int = MAX_DAYS) -> DataFrame:
    """Every ordered pair with its dates, days to ship and status after the latest batch."""
    changes = read_or(spark, f"{target}/changes", spark.createDataFrame([], _PAIR))
    last = F.max_by(F.struct("order_date", "ship_date"), "batch_id")
    latest = changes.groupBy("ord_id", "ship_id").agg(last.alias("dates")).select("ord_id", "ship_id", "dates.*")
    clock = latest.where("ord_id is null").select(F.greatest("order_date", "ship_date")).first()
    dated = latest.where("ord_id is not null and order_date is not null")
    return dated.select(
        "*",
        F.datediff("ship_date", "order_date").cast("bigint").alias("days_to_ship"),
        shipping_status(F.lit(clock and clock[0]).cast("date"), max_days).alias("status"),
    )


def read_shipping_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far, one per pair, with the dates known and the status at that time."""
    return read_or(spark, f"{target}/alerts", spark.createDataFrame([], ALERTS)).drop("batch_id")


STREAMING_ORDER_SHIPMENTS_SQL = """
WITH p AS (SELECT DISTINCT ord_id, ship_id FROM market_fact_full),
o AS (SELECT DISTINCT ord_id, order_date FROM orders_dimen WHERE order_date IS NOT NULL),
t AS (SELECT greatest((SELECT max(order_date) FROM orders_dimen), (SELECT max(ship_date) FROM shipping_dimen)) AS latest)
SELECT p.ord_id, p.ship_id, o.order_date, s.ship_date, date_diff('day', o.order_date, s.ship_date) AS days_to_ship,
       CASE WHEN s.ship_date - o.order_date <= 5 THEN 'in time' WHEN s.ship_date IS NOT NULL THEN 'late'
            WHEN t.latest - o.order_date > 5 THEN 'overdue' ELSE 'open' END AS status
FROM p JOIN o ON p.ord_id = o.ord_id LEFT JOIN shipping_dimen s ON p.ship_id = s.ship_id CROSS JOIN t
"""
