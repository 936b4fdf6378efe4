"""Tables stored as folders of several files, and tables that lack a column."""

import os

import pytest
from conftest import duck_connection
from helpers import rows_of, sql_rows
from pyspark.sql import functions as F

from martlens import jobs
from martlens.plans import kpis
from martlens.sources.star import FACT, ORDERS, SHIPMENTS, TABLES, SchemaError
from martlens.streaming import jobs as streams

STREAMS = {
    "daily_sales_stream": streams.DAILY_SALES_STREAM_SQL,
    "streaming_kpi_totals": kpis.KPI_SUMMARY_SQL,
    "streaming_segment_monthly_sales": streams.STREAMING_SEGMENT_MONTHLY_SALES_SQL,
    "streaming_loss_line_alerts": streams.STREAMING_LOSS_LINE_ALERTS_SQL,
    "incremental_line_merge": streams.INCREMENTAL_LINE_MERGE_SQL,
}


def _copy(spark, source, folder, change=lambda fact: fact):
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table = change(table).repartition(3) if name == FACT else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_every_file_of_the_fact(spark, data_dir, scratch, name):
    source = os.path.join(data_dir, "sf0.001")
    expected = sql_rows(duck_connection(source), STREAMS[name])
    assert rows_of(getattr(jobs, name)(spark, _copy(spark, source, scratch))) == expected
    assert rows_of(getattr(jobs, name)(spark, source)) == expected


def test_a_missing_column_fails(spark, data_dir, scratch):
    folder = _copy(spark, os.path.join(data_dir, "sf0.001"), scratch, lambda fact: fact.drop("profit"))
    with pytest.raises(SchemaError, match="profit"):
        jobs.kpi_summary(spark, folder)


def test_an_unreadable_result_is_not_taken_for_an_empty_one(spark, scratch):
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("not a table")  # made up for the test
    with pytest.raises(Exception, match="(?i)parquet"):
        streams.read_daily_sales(spark, f"{scratch}/broken").collect()


def test_load_days_are_in_utc(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    expected = rows_of(jobs.late_arrival_profile(spark, source))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows_of(jobs.late_arrival_profile(spark, source)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_order_stored_twice_counts_once(spark):
    from datetime import date

    from edge_star import edge_star

    star = edge_star(spark)
    ships = star.shipments.withColumn("ship_date", F.when(F.col("ship_id") == 1, F.lit(date(2020, 1, 5))).when(F.col("ship_id") == 3, F.lit(date(2020, 2, 28))))
    ships = ships.withColumn("ship_mode", F.lit("AIR"))
    orders = star.orders.union(star.orders.where("ord_id = 1"))
    rows = {r.order_priority: r for r in kpis.shipping_delay_by_mode(star.with_table(SHIPMENTS, ships).with_table(ORDERS, orders)).collect()}
    high = rows["HIGH"]  # order 1 takes 4 days, order 3 none
    assert (float(high.mean_ship_days), high.max_ship_days, float(high.same_day_pct)) == (2.0, 4, 50.0)
