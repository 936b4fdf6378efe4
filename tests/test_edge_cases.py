"""Report semantics on a small hand-built star (see edge_star.py)."""

from decimal import Decimal as D

import pytest
from edge_star import LINES, edge_star

from martlens.plans import customers, kpis


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def test_kpi_summary_counts_orphan_lines(star):
    row = kpis.kpi_summary(star).first()
    assert tuple(row) == (D("30049.98"), D("109.01"), D("0.36"), 9, 5, 55, D("3338.89"))


def test_kpi_summary_on_empty_fact(spark, star):
    empty = star.with_fact(star.fact.limit(0))
    row = kpis.kpi_summary(empty).collect()
    assert len(row) == 1
    assert (row[0]["total_orders"], row[0]["total_customers"]) == (0, 0)
    assert row[0]["total_sales"] is None and row[0]["average_order_value"] is None


def test_yearly_growth_compares_with_previous_year_present(star):
    rows = kpis.yearly_sales_growth(star).collect()
    assert [r["order_year"] for r in rows] == [2020, 2022]
    assert rows[0]["total_sales"] == D("19999.99") and rows[0]["yoy_sales_change"] is None
    assert rows[1]["total_sales"] == D("10049.99")
    assert rows[1]["yoy_sales_change"] == D("-9950.00") and rows[1]["yoy_sales_growth_pct"] == D("-49.75")


def test_shipping_mean_is_per_line(star):
    rows = {r["ship_mode"]: r for r in kpis.shipping_mode_performance(star).collect()}
    assert (rows["AIR"]["shipment_count"], rows["AIR"]["total_shipping_cost"], rows["AIR"]["avg_shipping_cost"]) == (
        1, D("2.01"), D("1.01"))
    assert (rows["TRUCK"]["shipment_count"], rows["TRUCK"]["total_shipping_cost"], rows["TRUCK"]["avg_shipping_cost"]) == (
        8, D("35.00"), D("5.00"))


def test_loss_making_lines_worst_first(star):
    ords = [r["ord_id"] for r in kpis.loss_making_lines(star).collect()]
    assert ords == [4, 3, 8]


def test_segment_performance_drops_orphans(star):
    rows = {r["customer_segment"]: r for r in customers.segment_performance(star).collect()}
    assert sum(r["total_sales"] for r in rows.values()) == D("29999.98")
    assert rows["CONSUMER"]["customer_count"] == 2
    assert rows["HOME OFFICE"]["profit_margin_pct"] is None


def test_value_tiers_use_strict_cuts(star):
    rows = {r["cust_id"]: (r["sales_percent_rank"], r["customer_tier"]) for r in customers.customer_value_tiers(star).collect()}
    assert rows == {1: (0.0, "Gold"), 2: (0.3333, "Silver"), 3: (0.3333, "Silver"), 4: (1.0, "Bronze")}


def test_order_rank_ranks_on_order_count_alone(star):
    rows = [(r["cust_id"], r["order_rank"], r["dense_order_rank"]) for r in customers.customer_order_rank(star).collect()]
    assert rows == [(1, 1, 1), (3, 2, 2), (2, 3, 3), (4, 3, 3)]


def test_daily_running_and_moving_average(star):
    rows = kpis.daily_sales_running(star).collect()
    assert len(rows) == 8
    assert rows[-1]["running_sales_total"] == D("30049.98")
    assert rows[-1]["moving_7_day_avg_sales"] == D("3150.00")


def test_profit_classes(star):
    got = {r["market_fact_id"]: r["profit_type"] for r in kpis.profit_classification(star).collect()}
    assert [got[f"f{i:02d}"] for i in range(1, 11)] == [
        "Decent Profit", "Great Profit", "Bearable Loss", "Bearable Loss", "Huge Loss", "Great Profit",
        "Decent Profit", "Decent Profit", "Bearable Loss", "Decent Profit"]
    summary = {r["profit_type"]: r["line_items"] for r in kpis.profit_type_summary(star).collect()}
    assert sum(summary.values()) == len(LINES)


def test_quartiles(star):
    got = {r["cust_id"]: r["sales_quartile"] for r in customers.customer_sales_quartiles(star).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4}


def test_repeated_dimension_row_doubles_sums_not_counts(spark):
    from edge_star import CUSTOMER_ROWS

    doubled = edge_star(spark, customers=CUSTOMER_ROWS + [CUSTOMER_ROWS[1]])
    base = {r["customer_segment"]: r for r in customers.segment_performance(edge_star(spark)).collect()}
    more = {r["customer_segment"]: r for r in customers.segment_performance(doubled).collect()}
    assert more["CONSUMER"]["total_sales"] == base["CONSUMER"]["total_sales"] + D("9999.99")
    assert more["CONSUMER"]["customer_count"] == base["CONSUMER"]["customer_count"]


def test_customers_without_sales(star):
    assert [r["cust_id"] for r in customers.customers_without_sales(star).collect()] == [5]


def test_loss_lines_candidate_growth_is_exact(spark, data_dir):
    import os

    from martlens.sources.star import load_star

    big = load_star(spark, os.path.join(data_dir, "odd"))
    everything = big.fact.count() + 1
    want = kpis.loss_making_lines(big, 25, first_candidates=everything).collect()
    for start in (1, 3, 25):
        assert kpis.loss_making_lines(big, 25, first_candidates=start).collect() == want


def test_late_arrival_profile_bands_and_utc_days(spark):
    import datetime

    from martlens.sources.star import CUSTOMERS, FACT, ORDERS, PRODUCTS, SCHEMAS, SHIPMENTS, star_from_tables

    utc = datetime.timezone.utc

    def line(key, ord_id, loaded):
        return (key, ord_id, 1, 1, 1, D("1.00"), D("0.00"), 1, D("0.00"), D("0.00"), None, loaded)

    fact = [
        line("a", 1, datetime.datetime(2020, 1, 10, 23, 59, 59, tzinfo=utc)),  # order day
        line("a", 1, datetime.datetime(2020, 1, 10, 23, 59, 59, tzinfo=utc)),  # a copy counts again
        line("b", 1, datetime.datetime(2020, 1, 11, 0, 0, 0, tzinfo=utc)),  # next day
        line("c", 1, datetime.datetime(2020, 1, 9, 12, 0, 0, tzinfo=utc)),  # before the order day
        line("d", 2, datetime.datetime(2020, 3, 15, 8, 0, 0, tzinfo=utc)),  # 44 days, order stored twice
        line("e", 3, datetime.datetime(2020, 1, 20, tzinfo=utc)),  # order without a date
        line("f", 4, datetime.datetime(2020, 1, 20, tzinfo=utc)),  # order without a row
        line("g", 5, datetime.datetime(2020, 2, 8, tzinfo=utc)),  # 7 days
        line("h", 5, datetime.datetime(2020, 2, 9, tzinfo=utc)),  # 8 days
    ]
    day = datetime.date.fromisoformat
    order_rows = [(1, day("2020-01-10"), "HIGH"), (2, day("2020-01-31"), "HIGH"), (2, day("2020-01-31"), "LOW"),
                  (3, None, "LOW"), (5, day("2020-02-01"), "LOW")]
    star = star_from_tables({
        FACT: spark.createDataFrame(fact, SCHEMAS[FACT]),
        CUSTOMERS: spark.createDataFrame([(1, "Ash", "Town", "State", "CONSUMER")], SCHEMAS[CUSTOMERS]),
        ORDERS: spark.createDataFrame(order_rows, SCHEMAS[ORDERS]),
        PRODUCTS: spark.createDataFrame([(1, "Technology", "Phones")], SCHEMAS[PRODUCTS]),
        SHIPMENTS: spark.createDataFrame([(1, "AIR", None)], SCHEMAS[SHIPMENTS]),
    })
    rows = [tuple(r) for r in kpis.late_arrival_profile(star).collect()]
    assert rows == [
        ("2020-01", 6, 1, 2, 1, 0, 2, D("14.67"), 44, D("33.33")),
        ("2020-02", 2, 0, 0, 1, 1, 0, D("7.50"), 8, D("0.00")),
    ]


def test_rfm_scores_by_hand(star):
    # Latest joined order date is 2022-06-01 (the orphan line of 2022-06-30 drops out);
    # four customers over five levels take buckets 1-4, scored 5-2; equal sales tie by cust_id.
    rows = {r["cust_id"]: (r["recency_days"], r["order_count"], r["total_sales"], r["rfm_cell"])
            for r in customers.customer_rfm_scores(star).collect()}
    assert rows == {
        1: (822, 4, D("10000.00"), "255"),
        2: (517, 1, D("9999.99"), "334"),
        3: (150, 2, D("9999.99"), "443"),
        4: (0, 1, D("0.00"), "522"),
    }


def test_churn_by_hand(spark):
    # Customer 1 orders in January, February and March 2020, customer 3 only in January 2022; orders end in June 2022.
    rows = {(r.customer_segment, r.order_month): r[2:] for r in customers.customer_churn_by_month(edge_star(spark)).collect()}
    assert rows["CORPORATE", "2020-01"][:2] == (1, 0)
    assert rows["CORPORATE", "2020-03"] == (1, 1, D("100.00"))
    assert rows["CONSUMER", "2020-12"] == (1, 1, D("100.00"))
    assert rows["CONSUMER", "2022-01"] == (1, 1, D("100.00"))
    assert rows["HOME OFFICE", "2022-06"] == (1, None, None)
