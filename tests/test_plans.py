"""Physical plans: built-in expressions only, no Cartesian products, distributed top-k."""

import os

import pytest

from martlens.plans.export import SUITE
from martlens.sources.star import load_star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize("report", sorted(SUITE))
def test_no_python_udf_or_cartesian_product(star, report):
    plan = _plan(SUITE[report](star))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{report} plans {node}"


@pytest.mark.parametrize("report", ["top_states_by_sales", "top_customers_by_sales", "loss_making_lines"])
def test_global_top_k_is_partial(star, report):
    assert "TakeOrderedAndProject" in _plan(SUITE[report](star))


def test_scan_prunes_columns(star):
    plan = _plan(SUITE["profit_type_summary"](star))
    assert "ReadSchema: struct<sales:decimal(12,2),profit:decimal(12,2)>" in plan


def test_a_customer_with_many_orders_is_joined_as_few_rows(spark, star):
    """With broadcasts off, each customer enters the customer join with one row, or with the top orders only."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in ("top_customers_by_sales", "customer_order_rank"):
            below_join = _plan(SUITE[report](star)).split("SortMergeJoin", 1)[1]
            grouped = [line for line in below_join.splitlines() if "HashAggregate" in line]
            assert "keys=[cust_id" in grouped[0] and "ord_id" not in grouped[0].split("functions")[0]
        assert "WindowGroupLimit" in _plan(SUITE["top_orders_per_customer"](star)).split("SortMergeJoin", 1)[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


@pytest.mark.parametrize("report", ["kpi_summary", "category_performance", "segment_performance", "kpi_by_year"])
def test_distinct_counts_do_not_repeat_lines(star, report):
    assert "Expand" not in _plan(SUITE[report](star))
