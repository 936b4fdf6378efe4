"""Streams whose later lines change or correct earlier results. Small rows are made up for the tests."""

import datetime
import os
from collections import Counter
from decimal import Decimal

import pytest
from conftest import duck_connection
from edge_star import edge_star
from helpers import rows_of, sql_rows
from pyspark.sql import functions as F
from test_streams import _restarted

from martlens.sources.star import FACT, ORDERS, SCHEMAS, load_star
from martlens.streaming import closing, episodes, shipments
from martlens.streaming import jobs as streams

DAY = datetime.date.fromisoformat


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_episodes_survive_restart(spark, source, scratch):
    star = load_star(spark, source)
    found = _restarted(spark, star, scratch, lambda lines, t, c: episodes.run_buying_episodes(lines, star, t, c), episodes.read_buying_episodes)
    assert rows_of(found) == sql_rows(duck_connection(source), episodes.BUYING_EPISODES_SQL)


def _line(number, order, customer=1, sales="10.00", loaded="2024-01-01 00:00:00"):
    day = datetime.datetime.fromisoformat(loaded)
    return (f"m{number}", order, 1, 1, customer, Decimal(sales), None, 1, None, None, None, day)


def _star(spark, orders):
    star = edge_star(spark)
    return star.with_table(ORDERS, spark.createDataFrame([(i, DAY(d) if d else None, None) for i, d in orders], SCHEMAS[ORDERS]))


def _arrive(spark, inbox, batches, run):
    """Let each batch of lines arrive and be read before the next one."""
    for n, lines in enumerate(batches):
        spark.createDataFrame(lines, SCHEMAS[FACT]).coalesce(1).write.parquet(f"{inbox}/{n}")
        run(streams.fact_stream(spark, f"{inbox}/*", files_per_batch=1)).awaitTermination()


def test_a_late_line_joins_two_episodes(spark, scratch):
    star = _star(spark, [(1, "2024-01-01"), (2, "2024-03-01"), (3, "2024-01-31"), (4, "2024-04-01"), (5, None)])
    run = lambda lines: episodes.run_buying_episodes(lines, star, f"{scratch}/out", f"{scratch}/log")
    read = lambda: [tuple(r) for r in episodes.read_buying_episodes(spark, f"{scratch}/out").orderBy("episode_number").collect()]
    assert read() == []
    first = [_line(1, 1), _line(2, 2), _line(3, 4), _line(4, 5), _line(5, 1, customer=None)]
    _arrive(spark, f"{scratch}/a", [first], run)
    day, ten = DAY, Decimal("10.00")
    apart = [(1, 1, day("2024-01-01"), day("2024-01-01"), 1, ten), (1, 2, day("2024-03-01"), day("2024-03-01"), 1, ten)]
    assert read() == [*apart, (1, 3, day("2024-04-01"), day("2024-04-01"), 1, ten)]  # 31 days apart
    # The whole is read once more as one table: the same function serves batches.
    lines = spark.createDataFrame([*first, _line(6, 3), _line(6, 3)], SCHEMAS[FACT])
    joined = [(1, 1, day("2024-01-01"), day("2024-03-01"), 3, Decimal("40.00")), (1, 2, day("2024-04-01"), day("2024-04-01"), 1, ten)]
    assert [tuple(r) for r in episodes.numbered(episodes.episodes(lines, star)).orderBy("episode_number").collect()] == joined
    late = f"{scratch}/a/late"
    spark.createDataFrame([_line(6, 3), _line(6, 3)], SCHEMAS[FACT]).coalesce(1).write.parquet(late)
    run(streams.fact_stream(spark, f"{scratch}/a/*", files_per_batch=1)).awaitTermination()
    assert read() == joined


def test_month_close_survives_restart(spark, source, scratch):
    star = load_star(spark, source)
    found = _restarted(spark, star, scratch, lambda lines, t, c: closing.run_month_close(lines, star, t, c), closing.read_month_close)
    assert rows_of(found) == sql_rows(duck_connection(source), closing.STREAMING_MONTH_CLOSE_SQL)
    published = spark.read.parquet(f"{scratch}/out/published")
    assert published.select("order_month").distinct().count() == published.count()
    assert published.select("batch_id").distinct().count() > 1


def test_a_published_month_never_changes(spark, scratch):
    star = _star(spark, [(1, "2024-01-05"), (2, "2024-02-05"), (3, None)])
    run = lambda lines: closing.run_month_close(lines, star, f"{scratch}/out", f"{scratch}/log")
    state = lambda: {r[0]: tuple(r)[1:] for r in closing.read_month_close(spark, f"{scratch}/out").collect()}
    assert state() == {}
    _arrive(spark, f"{scratch}/in", [[_line(1, 1, loaded="2024-01-06 00:00:00"), _line(2, 1, loaded="2024-02-10 23:59:59")]], run)
    assert state() == {}
    nought = Decimal("0.00")
    # A line without a dated order moves the clock as well.
    _arrive(spark, f"{scratch}/in/x", [[_line(3, 3, loaded="2024-02-11 00:00:00")]], lambda lines: run(streams.fact_stream(spark, f"{scratch}/in/{{0,x/0}}")))
    assert state() == {"2024-01": (2, Decimal("20.00"), 0, nought)}
    later = [_line(4, 1, loaded="2024-03-10 00:00:00"), _line(5, 1, loaded="2024-02-10 00:00:00"), _line(6, 2, loaded="2024-03-11 00:00:00")]
    _arrive(spark, f"{scratch}/in/y", [later], lambda lines: run(streams.fact_stream(spark, f"{scratch}/in/{{0,x/0,y/0}}")))
    assert state() == {"2024-01": (2, Decimal("20.00"), 2, Decimal("20.00")), "2024-02": (0, nought, 1, Decimal("10.00"))}


def test_shipments_in_any_order_with_one_alert_a_pair(spark, source, scratch):
    star = load_star(spark, source)
    for name, table, parts in (("orders", star.orders, [0, 1, 2, 3]), ("ships", star.shipments, [3, 1, 0, 2])):
        for n, part in enumerate(parts):
            table.where(F.pmod(F.xxhash64(table.columns[0]), F.lit(4)) == part).coalesce(1).write.parquet(f"{scratch}/{name}/late{n // 2}/{n}")
    for seen in ("late0", "late*"):
        orders, ships = shipments.dimension_streams(spark, f"{scratch}/orders/{seen}/*", f"{scratch}/ships/{seen}/*", files_per_batch=1)
        shipments.run_order_shipments(orders, ships, star, f"{scratch}/out", f"{scratch}/log").awaitTermination()
    found = shipments.read_order_shipments(spark, f"{scratch}/out")
    assert rows_of(found) == sql_rows(duck_connection(source), shipments.STREAMING_ORDER_SHIPMENTS_SQL)
    alerts = Counter((r.ord_id, r.ship_id) for r in shipments.read_shipping_alerts(spark, f"{scratch}/out").collect())
    assert set(alerts.values()) == {1}
    assert {(r.ord_id, r.ship_id) for r in found.where("status in ('late', 'overdue')").collect()} <= set(alerts)


def test_no_rows_before_any_batch(spark, scratch):
    assert closing.read_month_close(spark, f"{scratch}/none").count() == 0
    assert shipments.read_order_shipments(spark, f"{scratch}/none").count() == 0
    assert shipments.read_shipping_alerts(spark, f"{scratch}/none").count() == 0
