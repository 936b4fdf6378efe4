"""Entry points: bind the star from a folder of Parquet tables and run one report.

Each function takes a session and the folder holding `<table>.parquet` for the
five star tables, and returns the report as a lazy DataFrame. Reports that
write tables (ingest, curated tables, exports, streams) write under a fresh
folder inside the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlens.plans import backlog, cube, customers, estimates, export, forecast, kpis, margins, orders, prices, products, recommendations, segments
from martlens.session import run_dir
from martlens.sources import conformed, quality
from martlens.sources.star import FACT, ORDERS, SHIPMENTS, load_star
from martlens.streaming import closing, episodes, shipments
from martlens.streaming import jobs as streams


def _report(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The job that binds the star from a folder and runs `plan` on it, with the plan's own options."""

    def job(spark: SparkSession, source: str, **options) -> DataFrame:
        return plan(load_star(spark, source), **options)

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


kpi_summary = _report(kpis.kpi_summary)
kpi_by_year = _report(kpis.kpi_by_year)
yearly_sales_growth = _report(kpis.yearly_sales_growth)
monthly_sales_trend = _report(kpis.monthly_sales_trend)
monthly_sales_growth = _report(kpis.monthly_sales_growth)
monthly_moving_average = _report(kpis.monthly_moving_average)
order_priority_performance = _report(kpis.order_priority_performance)
priority_monthly_trend = _report(kpis.priority_monthly_trend)
top_states_by_sales = _report(kpis.top_states_by_sales)
shipping_mode_performance = _report(kpis.shipping_mode_performance)
shipping_mode_by_priority = _report(kpis.shipping_mode_by_priority)
loss_making_lines = _report(kpis.loss_making_lines)
daily_sales_running = _report(kpis.daily_sales_running)
profit_classification = _report(kpis.profit_classification)
profit_type_summary = _report(kpis.profit_type_summary)
order_totals = _report(kpis.order_totals)
loss_making_orders = _report(kpis.loss_making_orders)
shipping_delay_by_mode = _report(kpis.shipping_delay_by_mode)
late_arrival_profile = _report(kpis.late_arrival_profile)
segment_performance = _report(customers.segment_performance)
top_customers_by_sales = _report(customers.top_customers_by_sales)
customer_value_tiers = _report(customers.customer_value_tiers)
customer_order_rank = _report(customers.customer_order_rank)
days_between_purchases = _report(customers.days_between_purchases)
customer_purchase_gap_stats = _report(customers.customer_purchase_gap_stats)
state_segment_matrix = _report(customers.state_segment_matrix)
top_customers_per_state = _report(customers.top_customers_per_state)
customer_lifetime_summary = _report(customers.customer_lifetime_summary)
customers_without_sales = _report(customers.customers_without_sales)
segment_yearly_sales = _report(customers.segment_yearly_sales)
state_yearly_share = _report(customers.state_yearly_share)
repeat_vs_one_time_buyers = _report(customers.repeat_vs_one_time_buyers)
customer_sales_quartiles = _report(customers.customer_sales_quartiles)
revenue_concentration_deciles = _report(customers.revenue_concentration_deciles)
first_order_cohorts = _report(customers.first_order_cohorts)
customer_retention_by_cohort = _report(customers.customer_retention_by_cohort)
customer_churn_by_month = _report(customers.customer_churn_by_month)
customer_sales_bridge = _report(customers.customer_sales_bridge)
customer_rfm_scores = _report(customers.customer_rfm_scores)
segment_category_mix = _report(customers.segment_category_mix)
discount_band_by_segment = _report(customers.discount_band_by_segment)
customer_ranking_at_scale = _report(customers.customer_ranking_at_scale)
category_performance = _report(products.category_performance)
subcategory_performance = _report(products.subcategory_performance)
high_sales_low_margin_subcategories = _report(products.high_sales_low_margin_subcategories)
loss_making_subcategories = _report(products.loss_making_subcategories)
discount_band_analysis = _report(products.discount_band_analysis)
base_vs_actual_margin = _report(products.base_vs_actual_margin)
top_products_by_profit = _report(products.top_products_by_profit)
top_products_per_category = _report(products.top_products_per_category)
subcategory_rank_within_category = _report(products.subcategory_rank_within_category)
product_value_tiers = _report(products.product_value_tiers)
category_yearly_growth = _report(products.category_yearly_growth)
products_bought_together = _report(products.products_bought_together)
category_sales_forecast = _report(forecast.category_sales_forecast)
customer_value_forecast = _report(forecast.customer_value_forecast)
customer_product_recommendations = _report(recommendations.customer_product_recommendations)
order_sales_rank = _report(orders.order_sales_rank)
top_orders_per_customer = _report(orders.top_orders_per_customer)
days_to_next_order = _report(orders.days_to_next_order)
customers_above_sales = _report(orders.customers_above_sales)
price_change_since_last_sale = _report(prices.price_change_since_last_sale)
open_orders_by_day = _report(backlog.open_orders_by_day)
sales_cube = _report(cube.sales_cube)
active_customers_30_days = _report(segments.active_customers_30_days)
order_value_percentiles = _report(segments.order_value_percentiles)
margin_change_drivers = _report(margins.margin_change_drivers)

# Approximate reports -----------------------------------------------------------


approx_kpi_distinct_counts = _report(estimates.approx_kpi_distinct_counts)
approx_monthly_distinct_customers = _report(estimates.approx_monthly_distinct_customers)
approx_customer_sales_quartiles = _report(estimates.approx_customer_sales_quartiles)
approx_customer_value_tiers = _report(estimates.approx_customer_value_tiers)

# Landing, checks and curated tables ----------------------------------------------


def star_ingest(spark: SparkSession, source: str) -> DataFrame:
    return quality.star_ingest(spark, source, run_dir(spark, "star_ingest"))


def star_load_validation(spark: SparkSession, source: str) -> DataFrame:
    return quality.write_health_table(spark, source, run_dir(spark, "star_load_validation"))


def dimension_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return quality.dimension_key_conflicts(spark, source)


def fact_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    return quality.fact_line_dedup(spark, source, run_dir(spark, "fact_line_dedup"))


def fact_line_quarantine(spark: SparkSession, source: str) -> DataFrame:
    return quality.fact_line_quarantine(spark, source, run_dir(spark, "fact_line_quarantine"))


def enriched_line_table(spark: SparkSession, source: str) -> DataFrame:
    return quality.enriched_line_table(spark, source, run_dir(spark, "enriched_line_table"))


def conformed_star(spark: SparkSession, source: str) -> DataFrame:
    return conformed.conformed_star(spark, source, run_dir(spark, "conformed_star"))


def report_suite_export(spark: SparkSession, source: str) -> DataFrame:
    return export.export_reports(spark, load_star(spark, source), run_dir(spark, "report_suite_export"))


# Streams over the fact file -------------------------------------------------------


def _stream_run(spark: SparkSession, source: str, job: str):
    base = run_dir(spark, job)
    return base, streams.fact_stream(spark, _pattern(source, FACT))


def _pattern(source: str, name: str) -> str:
    """The path of a table as a pattern, which a stream reads whether it is one file or a folder of files."""
    return f"{source.rstrip('/')}/{name}.parque[t]"


def daily_sales_stream(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "daily_sales_stream")
    streams.run_daily_sales(lines, load_star(spark, source), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return streams.read_daily_sales(spark, f"{base}/table")


def streaming_kpi_totals(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "streaming_kpi_totals")
    streams.run_kpi_totals(lines, f"{base}/totals", f"{base}/checkpoint").awaitTermination()
    return streams.read_kpi_totals(spark, f"{base}/totals")


def streaming_segment_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "streaming_segment_monthly_sales")
    streams.run_segment_monthly(lines, load_star(spark, source), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return streams.read_segment_monthly(spark, f"{base}/table")


def streaming_loss_line_alerts(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "streaming_loss_line_alerts")
    streams.run_loss_alerts(lines, load_star(spark, source), f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/alerts").select(*streams.ALERT_COLUMNS)


def incremental_line_merge(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "incremental_line_merge")
    streams.run_line_merge(lines, f"{base}/lines", f"{base}/checkpoint").awaitTermination()
    return streams.read_merged_lines(spark, f"{base}/lines")


def buying_episodes(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "buying_episodes")
    episodes.run_buying_episodes(lines, load_star(spark, source), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return episodes.read_buying_episodes(spark, f"{base}/table")


def streaming_month_close(spark: SparkSession, source: str) -> DataFrame:
    base, lines = _stream_run(spark, source, "streaming_month_close")
    closing.run_month_close(lines, load_star(spark, source), f"{base}/books", f"{base}/checkpoint").awaitTermination()
    return closing.read_month_close(spark, f"{base}/books")


def streaming_order_shipments(spark: SparkSession, source: str) -> DataFrame:
    base = run_dir(spark, "streaming_order_shipments")
    orders, ships = shipments.dimension_streams(spark, _pattern(source, ORDERS), _pattern(source, SHIPMENTS))
    shipments.run_order_shipments(orders, ships, load_star(spark, source), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return shipments.read_order_shipments(spark, f"{base}/table")
