"""Structured Streaming jobs over fact lines arriving as Parquet files.

Fact files are read as a stream (`readStream`), dimensions are static
DataFrames joined per micro-batch. Every job keeps its progress in a checkpoint
folder, so a stop and restart resumes from the last committed batch:

* running aggregates keep their groups in the state store (no watermark, so a
  line counts however late it arrives); exact distinct counts come from
  `dropDuplicates` state, which grows with the number of keys and is spread
  over the state store's partitions;
* results go to `foreachBatch` writers that overwrite by batch id, so a batch
  replayed after a failure rewrites the same output instead of adding to it;
* alerts use the file sink, whose commit log makes each alert appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from martlens.functions.money import money, order_month, pct2, ratio2
from martlens.sources.star import FACT, SCHEMAS, Star


def fact_stream(spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the fact lines from Parquet files landing in `folder` (optionally only names matching `pattern`)."""
    reader = spark.readStream.schema(SCHEMAS[FACT])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(query_writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream that resumes from `checkpoint`; with `once` it stops after all files that are there."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def overwrite_batch(path: str):
    """A writer of (rows, batch id) that gives each batch its own folder, written anew if the batch is repeated."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


# Daily sales -----------------------------------------------------------------


def daily_sales_updates(lines: DataFrame, star: Star) -> DataFrame:
    """Streaming daily sales, profit and joined line counts (a complete result per batch)."""
    joined = lines.select("ord_id", "sales", "profit").join(star.orders.select("ord_id", "order_date"), "ord_id")
    return joined.groupBy("order_date").agg(
        F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"), F.count(F.lit(1)).alias("line_count")
    )


def run_daily_sales(lines: DataFrame, star: Star, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep `target` equal to the daily sales of all lines seen so far (days are bounded by the calendar)."""
    writer = daily_sales_updates(lines, star).writeStream.outputMode("complete").foreachBatch(overwrite_batch(target))
    return run(writer, checkpoint, once)


def read_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """Daily sales, profit and line count kept at `target`, money rounded; no rows before any batch."""
    empty = spark.createDataFrame([], "order_date date, _sales decimal(22,2), _profit decimal(22,2), line_count bigint")
    return latest_batch(read_or(spark, target, empty)).select(
        "order_date",
        money(F.col("_sales")).alias("daily_sales"),
        money(F.col("_profit")).alias("daily_profit"),
        F.col("line_count").cast("bigint"),
    )


# Company KPI totals ------------------------------------------------------------


def kpi_updates(lines: DataFrame) -> DataFrame:
    """Streaming KPI totals; distinct orders and customers come from deduplication state."""
    nothing = {
        "sales": F.lit(None).cast("decimal(12,2)"),
        "profit": F.lit(None).cast("decimal(12,2)"),
        "order_quantity": F.lit(None).cast("int"),
        "ord_id": F.lit(None).cast("bigint"),
        "cust_id": F.lit(None).cast("bigint"),
    }

    def shaped(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        return df.select(*[(F.col(c) if c in keep else v).alias(c) for c, v in nothing.items()])

    sums = shaped(lines, ("sales", "profit", "order_quantity"))
    first_orders = shaped(lines.where(F.col("ord_id").isNotNull()).dropDuplicates(["ord_id"]), ("ord_id",))
    first_customers = shaped(lines.where(F.col("cust_id").isNotNull()).dropDuplicates(["cust_id"]), ("cust_id",))
    return (
        sums.unionByName(first_orders)
        .unionByName(first_customers)
        .groupBy()
        .agg(
            F.sum("sales").alias("_sales"),
            F.sum("profit").alias("_profit"),
            F.count("ord_id").alias("total_orders"),
            F.count("cust_id").alias("total_customers"),
            F.sum("order_quantity").alias("total_units_sold"),
        )
    )


def run_kpi_totals(lines: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Emit the updated KPI totals after each batch to `<target>/batch_id=<n>`."""
    writer = kpi_updates(lines).writeStream.outputMode("complete").foreachBatch(overwrite_batch(target))
    return run(writer, checkpoint, once)


def read_or(spark: SparkSession, target: str, empty: DataFrame) -> DataFrame:
    """The table at `target`, or `empty` if no batch has written it yet. Any other failure to read it is raised."""
    try:
        return spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty.withColumn("batch_id", F.lit(-1))


def latest_batch(rows: DataFrame) -> DataFrame:
    """The rows of the latest batch. Earlier ones stay in place, so a reader always finds a whole table."""
    return rows.where(F.col("batch_id") == rows.agg(F.max("batch_id")).first()[0])


def read_kpi_totals(spark: SparkSession, target: str, latest_only: bool = True) -> DataFrame:
    """The KPI row emitted after the latest batch (or every batch's row with its batch id).

    Before any line has arrived this is the row of no lines: both counts 0, the rest NULL.
    """
    none_yet = kpi_updates(spark.createDataFrame([], SCHEMAS[FACT]))
    rows = read_or(spark, target, none_yet)
    if latest_only:
        rows = latest_batch(rows)
    return rows.select(
        money(F.col("_sales")).alias("total_sales"),
        money(F.col("_profit")).alias("total_profit"),
        pct2(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        F.col("total_units_sold").cast("bigint"),
        ratio2(F.col("_sales"), F.col("total_orders").cast("decimal(20,0)")).alias("average_order_value"),
        *([] if latest_only else ["batch_id"]),
    )


# Segment and month ------------------------------------------------------------


def segment_month_updates(lines: DataFrame, star: Star) -> DataFrame:
    """Streaming sales, profit and exact distinct orders per (customer segment, order month)."""
    joined = (
        lines.select("ord_id", "cust_id", "sales", "profit")
        .join(star.customers.select("cust_id", "customer_segment"), "cust_id")
        .join(star.orders.select("ord_id", "order_date"), "ord_id")
        .select("customer_segment", order_month(F.col("order_date")).alias("order_month"), "ord_id", "sales", "profit")
    )
    sums = joined.withColumn("ord_id", F.lit(None).cast("bigint"))
    firsts = (
        joined.dropDuplicates(["customer_segment", "order_month", "ord_id"])
        .withColumn("sales", F.lit(None).cast("decimal(12,2)"))
        .withColumn("profit", F.lit(None).cast("decimal(12,2)"))
    )
    return (
        sums.unionByName(firsts)
        .groupBy("customer_segment", "order_month")
        .agg(F.count("ord_id").alias("order_count"), F.sum("sales").alias("_sales"), F.sum("profit").alias("_profit"))
    )


def run_segment_monthly(lines: DataFrame, star: Star, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep `target` equal to the segment-month table of all lines seen so far."""
    writer = segment_month_updates(lines, star).writeStream.outputMode("complete").foreachBatch(overwrite_batch(target))
    return run(writer, checkpoint, once)


def read_segment_monthly(spark: SparkSession, target: str) -> DataFrame:
    """The segment-month table kept at `target`, money rounded; no rows before any batch."""
    empty = spark.createDataFrame(
        [], "customer_segment string, order_month string, order_count bigint, _sales decimal(22,2), _profit decimal(22,2)"
    )
    return latest_batch(read_or(spark, target, empty)).select(
        "customer_segment",
        "order_month",
        F.col("order_count").cast("bigint"),
        money(F.col("_sales")).alias("total_sales"),
        money(F.col("_profit")).alias("total_profit"),
    )


# Loss alerts ---------------------------------------------------------------------


ALERT_COLUMNS = (
    "market_fact_id", "ord_id", "loaded_at", "customer_name", "customer_segment", "product_category",
    "product_sub_category", "sales", "profit",
)


def loss_alerts(lines: DataFrame, star: Star) -> DataFrame:
    """Each arriving line with negative unrounded profit, with customer and product labels."""
    losing = lines.where(F.col("profit") < 0)
    joined = losing.join(star.customers.select("cust_id", "customer_name", "customer_segment"), "cust_id").join(
        star.products, "prod_id"
    )
    return joined.select(
        "market_fact_id", "ord_id", "loaded_at", "customer_name", "customer_segment", "product_category",
        "product_sub_category", money(F.col("sales")).alias("sales"), money(F.col("profit")).alias("profit"),
    )


def run_loss_alerts(lines: DataFrame, star: Star, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append alerts to the Parquet table at `target`; the file sink's log makes each appear once."""
    writer = loss_alerts(lines, star).writeStream.outputMode("append").format("parquet").option("path", target)
    return run(writer, checkpoint, once)


# Incremental merge of lines ------------------------------------------------------


def latest_per_line(rows: DataFrame, extra_order: tuple[str, ...] = ()) -> DataFrame:
    """One row per market_fact_id: the copy with the latest loaded_at (ties: any, here the greatest row)."""
    cols = SCHEMAS[FACT].fieldNames()
    ordering = F.struct(F.col("loaded_at"), *[F.col(c) for c in extra_order], F.struct(*cols).alias("_row"))
    best = rows.groupBy("market_fact_id").agg(F.max(ordering).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def run_line_merge(
    lines: DataFrame, target: str, checkpoint: str, once: bool = True, fold_every: int = 10
) -> StreamingQuery:
    """Merge each batch into the curated line table at `target`, keyed by market_fact_id.

    Each batch's newest copy per key goes to `<target>/changes/batch_id=<n>`. Every `fold_every` batches
    the changes are merged into a new base table with one row per key (see `fold_changes`), so a read
    never goes through more than that many batches of changes. A batch replayed after a failure
    rewrites its own changes. Folders of changes and bases that a later base covers are no longer read
    and may be removed by the owner of `target`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(f"{target}/changes")(latest_per_line(batch), batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_changes(batch.sparkSession, target, batch_id)

    writer = lines.writeStream.foreachBatch(merge)
    return run(writer, checkpoint, once)


def _folded_through(spark: SparkSession, target: str) -> int:
    """The last batch that the newest finished base table covers, -1 without one."""
    folds = read_or(spark, f"{target}/folds", spark.createDataFrame([], "line_count bigint"))
    last = folds.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def fold_changes(spark: SparkSession, target: str, batch_id: int) -> None:
    """Write the table as of `batch_id` to `<target>/base/batch_id=<n>`, then announce it in `<target>/folds`.

    Readers go by the announcement, so a stop before it leaves them with the older base and all changes
    since. An announced base is never written again.
    """
    if _folded_through(spark, target) >= batch_id:
        return
    overwrite_batch(f"{target}/base")(read_merged_lines(spark, target), batch_id)
    written = spark.read.parquet(f"{target}/base/batch_id={batch_id}")
    overwrite_batch(f"{target}/folds")(written.agg(F.count(F.lit(1)).alias("line_count")), batch_id)


def read_merged_lines(spark: SparkSession, target: str) -> DataFrame:
    """The curated line table: per market_fact_id, the copy with the latest loaded_at.

    Reads the newest base table and the changes since.
    """
    folded = _folded_through(spark, target)
    rows = spark.read.parquet(f"{target}/changes").where(F.col("batch_id") > folded)
    if folded >= 0:
        base = spark.read.parquet(f"{target}/base/batch_id={folded}")
        rows = rows.unionByName(base.withColumn("batch_id", F.lit(folded)))
    return latest_per_line(rows, extra_order=("batch_id",))


def compact_merged_lines(spark: SparkSession, target: str, into: str) -> DataFrame:
    """Write the current curated table once to `into` (for readers that want plain files)."""
    read_merged_lines(spark, target).write.mode("overwrite").parquet(into)
    return spark.read.schema(SCHEMAS[FACT]).parquet(into)



# Reference SQL (DuckDB) for the final result of each stream after all lines.

DAILY_SALES_STREAM_SQL = """
SELECT o.order_date, CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS daily_sales,
       CAST(ROUND(sum(m.profit), 2) AS DECIMAL(38,2)) AS daily_profit, count(*) AS line_count
FROM market_fact_full m JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1
"""

STREAMING_SEGMENT_MONTHLY_SALES_SQL = """
SELECT c.customer_segment, strftime(o.order_date, '%Y-%m') AS order_month, count(DISTINCT m.ord_id) AS order_count,
       CAST(ROUND(sum(m.sales), 2) AS DECIMAL(38,2)) AS total_sales, CAST(ROUND(sum(m.profit), 2) AS DECIMAL(38,2)) AS total_profit
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN orders_dimen o ON m.ord_id = o.ord_id
GROUP BY 1, 2
"""

STREAMING_LOSS_LINE_ALERTS_SQL = """
SELECT m.market_fact_id, m.ord_id, m.loaded_at, c.customer_name, c.customer_segment, p.product_category,
       p.product_sub_category, CAST(ROUND(m.sales, 2) AS DECIMAL(38,2)) AS sales, CAST(ROUND(m.profit, 2) AS DECIMAL(38,2)) AS profit
FROM market_fact_full m JOIN cust_dimen c ON m.cust_id = c.cust_id JOIN prod_dimen p ON m.prod_id = p.prod_id
WHERE m.profit < 0
"""

INCREMENTAL_LINE_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY market_fact_id ORDER BY loaded_at DESC) AS rn FROM market_fact_full)
WHERE rn = 1
"""
