"""Run the whole report suite on one bound star and write each result to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.plans import backlog, cube, customers, estimates, forecast, kpis, margins, orders, prices, products, recommendations, segments
from martlens.sources.star import Star

# Every report that reads only the bound star, by the folder name it is written to.
_REPORTS = (
    kpis.kpi_summary,
    kpis.kpi_by_year,
    kpis.yearly_sales_growth,
    kpis.monthly_sales_trend,
    kpis.monthly_sales_growth,
    kpis.monthly_moving_average,
    kpis.order_priority_performance,
    kpis.priority_monthly_trend,
    kpis.top_states_by_sales,
    kpis.shipping_mode_performance,
    kpis.shipping_mode_by_priority,
    kpis.loss_making_lines,
    kpis.daily_sales_running,
    kpis.profit_classification,
    kpis.profit_type_summary,
    kpis.order_totals,
    kpis.loss_making_orders,
    kpis.shipping_delay_by_mode,
    kpis.late_arrival_profile,
    customers.segment_performance,
    customers.top_customers_by_sales,
    customers.customer_value_tiers,
    customers.customer_order_rank,
    customers.days_between_purchases,
    customers.customer_purchase_gap_stats,
    customers.state_segment_matrix,
    customers.top_customers_per_state,
    customers.customer_lifetime_summary,
    customers.customers_without_sales,
    customers.segment_yearly_sales,
    customers.state_yearly_share,
    customers.repeat_vs_one_time_buyers,
    customers.customer_sales_quartiles,
    customers.revenue_concentration_deciles,
    customers.first_order_cohorts,
    customers.customer_retention_by_cohort,
    customers.discount_band_by_segment,
    customers.segment_category_mix,
    customers.customer_rfm_scores,
    customers.customer_churn_by_month,
    customers.customer_sales_bridge,
    products.category_performance,
    products.subcategory_performance,
    products.high_sales_low_margin_subcategories,
    products.loss_making_subcategories,
    products.discount_band_analysis,
    products.base_vs_actual_margin,
    products.top_products_by_profit,
    products.top_products_per_category,
    products.subcategory_rank_within_category,
    products.product_value_tiers,
    products.category_yearly_growth,
    products.products_bought_together,
    forecast.category_sales_forecast,
    forecast.customer_value_forecast,
    recommendations.customer_product_recommendations,
    orders.order_sales_rank,
    orders.top_orders_per_customer,
    orders.days_to_next_order,
    orders.customers_above_sales,
    prices.price_change_since_last_sale,
    backlog.open_orders_by_day,
    cube.sales_cube,
    segments.active_customers_30_days,
    segments.order_value_percentiles,
    margins.margin_change_drivers,
    customers.customer_ranking_at_scale,
    estimates.approx_kpi_distinct_counts,
    estimates.approx_monthly_distinct_customers,
    estimates.approx_customer_sales_quartiles,
    estimates.approx_customer_value_tiers,
)
SUITE: dict[str, Callable[[Star], DataFrame]] = {report.__name__: report for report in _REPORTS}
AT_ONCE = 6


def export_reports(spark: SparkSession, star: Star, target: str, reports: dict[str, Callable[[Star], DataFrame]] | None = None) -> DataFrame:
    """Write each report to `<target>/<report>` (replacing it) and return rows written per report.

    Several reports run at once: most end in steps with few tasks, during which others can use the cluster.
    """
    chosen = SUITE if reports is None else reports

    def written(name: str) -> DataFrame:
        path = f"{target}/{name}"
        report = chosen[name](star)
        report.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(report.schema).parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
        return rows.select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows_written")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        # Each report gets its own copy of the caller's job properties.
        runs = [pool.submit(inheritable_thread_target(spark)(written), name) for name in chosen]
        try:
            return reduce(DataFrame.unionByName, [run.result() for run in runs])
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
