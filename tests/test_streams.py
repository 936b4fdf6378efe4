"""Streaming jobs: final results equal the batch reports, also across a stop and restart."""

import os

import pytest
from conftest import duck_connection
from helpers import rows_of, sql_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from martlens.plans import kpis
from martlens.sources.quality import dedup_lines
from martlens.sources.star import FACT, load_star
from martlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return os.path.join(data_dir, "sf0.01")


def _split_fact(spark, star, folder, parts=4):
    """Write the fact as `parts` files in loaded_at order, returning their folders."""
    ordered = star.fact.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "market_fact_id")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, parts, inbox, upto):
    """Copy the first `upto` parts into the stream's input folder (as new files)."""
    for i, path in enumerate(parts[:upto]):
        target = f"{inbox}/batch{i}"
        if not os.path.exists(target):
            spark.read.parquet(path).coalesce(1).write.parquet(target)


def _restarted(spark, star, scratch, run, read):
    """Run a stream on half the files, stop, add the rest and resume from the checkpoint."""
    parts = _split_fact(spark, star, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox, exist_ok=True)
    _feed(spark, parts, inbox, 2)
    lines = streams.fact_stream(spark, f"{inbox}/*", files_per_batch=1)
    run(lines, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    _feed(spark, parts, inbox, 4)
    lines = streams.fact_stream(spark, f"{inbox}/*", files_per_batch=1)
    run(lines, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    return read(spark, f"{scratch}/out")


def test_kpi_totals_survive_restart(spark, source, scratch):
    star = load_star(spark, source)
    got = _restarted(spark, star, scratch, streams.run_kpi_totals, streams.read_kpi_totals)
    assert got.collect() == kpis.kpi_summary(star).collect()


def test_daily_sales_survive_restart(spark, source, scratch):
    star = load_star(spark, source)
    got = _restarted(
        spark, star, scratch, lambda l, t, c: streams.run_daily_sales(l, star, t, c), streams.read_daily_sales
    )
    want = kpis.daily_sales_running(star).select("order_date", "daily_sales", "daily_profit")
    assert sorted(map(tuple, got.drop("line_count").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_segment_monthly_survive_restart(spark, source, scratch):
    star = load_star(spark, source)
    got = _restarted(
        spark, star, scratch, lambda l, t, c: streams.run_segment_monthly(l, star, t, c), streams.read_segment_monthly
    )
    assert rows_of(got) == sql_rows(duck_connection(source), streams.STREAMING_SEGMENT_MONTHLY_SALES_SQL)


def test_merge_and_alerts_exactly_once(spark, source, scratch):
    star = load_star(spark, source)
    merged = _restarted(spark, star, scratch + "/m", streams.run_line_merge, streams.read_merged_lines)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, dedup_lines(star.fact).collect()), key=str)
    alerts = _restarted(
        spark, star, scratch + "/a", lambda l, t, c: streams.run_loss_alerts(l, star, t, c), lambda s, p: s.read.parquet(p)
    )
    want = streams.loss_alerts(star.fact, star)
    assert alerts.count() == want.count()
    assert alerts.select("market_fact_id").distinct().count() == want.select("market_fact_id").distinct().count()


def test_folded_merge_reads_the_base_and_newer_changes(spark, data_dir, scratch):
    star = load_star(spark, os.path.join(data_dir, "sf0.001"))
    want = rows_of(dedup_lines(star.fact))

    def run(lines, target, checkpoint):
        return streams.run_line_merge(lines, target, checkpoint, fold_every=3)

    merged = _restarted(spark, star, scratch, run, streams.read_merged_lines)
    assert rows_of(merged) == want
    # Changes that the base covers are no longer read: these made-up later copies would win.
    out = f"{scratch}/out"
    later = star.fact.withColumn("loaded_at", F.current_timestamp()).withColumn("sales", F.lit(0).cast("decimal(12,2)"))
    later.write.mode("overwrite").parquet(f"{out}/changes/batch_id=2")
    assert rows_of(streams.read_merged_lines(spark, out)) == want

    # A stop while a base is written leaves files that nothing announces.
    star.fact.limit(5).write.parquet(f"{out}/base/batch_id=3")
    assert rows_of(streams.read_merged_lines(spark, out)) == want
    # The replayed batch folds again; a second replay finds the base announced and leaves it.
    for _ in range(2):
        streams.fold_changes(spark, out, 3)
        assert rows_of(streams.read_merged_lines(spark, out)) == want
    assert spark.read.parquet(f"{out}/folds").count() == 2


def test_merge_keeps_latest_copy(spark):
    # two deliveries of one line with different load times (made-up values)
    rows = spark.createDataFrame(
        [("L1", 1, 1, 1, 1, 1, "2024-01-01 00:00:00"), ("L1", 1, 1, 1, 1, 2, "2024-01-02 00:00:00")],
        "market_fact_id string, ord_id bigint, prod_id bigint, ship_id bigint, cust_id bigint, order_quantity int, loaded_at string",
    )
    from martlens.sources.star import SCHEMAS

    full = rows.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in SCHEMAS[FACT].fields
        ]
    )
    assert streams.latest_per_line(full).first()["order_quantity"] == 2


def test_kpi_totals_before_any_line(spark, scratch):
    import os as _os

    inbox = f"{scratch}/empty"
    _os.makedirs(inbox)
    lines = streams.fact_stream(spark, inbox)
    streams.run_kpi_totals(lines, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    row = streams.read_kpi_totals(spark, f"{scratch}/out").collect()
    assert len(row) == 1 and (row[0]["total_orders"], row[0]["total_customers"]) == (0, 0)
    assert row[0]["total_sales"] is None
    assert streams.read_daily_sales(spark, f"{scratch}/nothing").count() == 0
