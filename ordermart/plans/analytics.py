"""Analyses as jobs over a folder of input tables (``<dir>/<table>.parquet``).

Each function reads the tables it needs and returns the analysis DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import (
    baskets,
    current_state,
    customers,
    gold,
    lifecycle,
    models,
    payments,
    prices,
    quality,
    sales,
    sketches,
    timeseries,
)
from ordermart.sources.tables import read_source_table

RAW_TABLES = [
    "order_status_lookup", "order_item_status_lookup", "order_header", "order_item", "product",
    "payment", "payment_method", "customer_account", "customer_address",
]


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, source_dir, name)


def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: _t(spark, source_dir, n) for n in names}


# Current state and deduplication ------------------------------------------

def latest_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.latest_order_state(_t(spark, source_dir, "order_header"))


def latest_order_item_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.latest_order_item_state(_t(spark, source_dir, "order_item"))


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.customer_scd2_history(_t(spark, source_dir, "customer_account"))


def dedupe_exact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_state.dedupe_report(
        _tables(spark, source_dir, ["order_header", "order_item", "product", "customer_account"]))


# Data quality ---------------------------------------------------------------

def validate_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_order_header(
        _t(spark, source_dir, "order_header"), _t(spark, source_dir, "order_status_lookup"),
    ).select("order_id", "updated_at", "is_valid", "reason")


def validate_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["order_item", "order_header", "product",
                                    "order_item_status_lookup"])
    return quality.check_order_items(**t).select("order_item_id", "updated_at", "is_valid",
                                                 "reason")


def validate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir, ["payment", "order_header", "payment_method"])
    return quality.check_payments(**t).select("payment_id", "is_valid", "reason")


def unknown_status_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_status_codes(**_tables(spark, source_dir, [
        "order_header", "order_item", "order_status_lookup", "order_item_status_lookup"]))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.referential_integrity(_tables(spark, source_dir, [
        "order_item", "order_header", "product", "payment", "payment_method",
        "customer_account", "customer_address"]))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_profile(_tables(spark, source_dir, RAW_TABLES))


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_payments(_t(spark, source_dir, "payment"),
                                   _t(spark, source_dir, "order_header"))


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orders_without_items(_t(spark, source_dir, "order_header"),
                                        _t(spark, source_dir, "order_item"))


# Customers -----------------------------------------------------------------

def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_order_summary(_t(spark, source_dir, "order_header"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_t(spark, source_dir, "order_header"))


def customer_rfm_segments(spark: SparkSession, source_dir: str,
                          as_of: dt.datetime | str | None = None) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return customers.customer_rfm_segments(_t(spark, source_dir, "order_header"), as_of)


def customer_duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_duplicate_emails(_t(spark, source_dir, "customer_account"))


def address_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.standardize_addresses(_t(spark, source_dir, "customer_address"))


def primary_address_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.primary_address_per_customer(_t(spark, source_dir, "customer_address"))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.revenue_by_country(_t(spark, source_dir, "order_header"),
                                        _t(spark, source_dir, "customer_address"))


def payment_method_default_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.payment_method_default_check(_t(spark, source_dir, "payment_method"))


def customer_household_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_household_components(_t(spark, source_dir, "customer_address"))


def new_vs_returning_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_customers_by_day(_t(spark, source_dir, "order_header"))


# Products ------------------------------------------------------------------

def product_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_revenue_by_month(**_tables(spark, source_dir, [
        "order_item", "order_header", "product"]))


def top_products_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_products_per_week(_t(spark, source_dir, "order_item"),
                                       _t(spark, source_dir, "order_header"))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_products_per_category(**_tables(spark, source_dir, [
        "order_item", "order_header", "product"]))


def product_running_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_running_units(_t(spark, source_dir, "order_item"),
                                       _t(spark, source_dir, "order_header"))


def product_week_over_week_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_week_over_week_change(_t(spark, source_dir, "order_item"),
                                               _t(spark, source_dir, "order_header"))


def cancellation_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.cancellation_rate_by_product(_t(spark, source_dir, "order_item"),
                                              _t(spark, source_dir, "order_header"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.basket_size_distribution(_t(spark, source_dir, "order_header"),
                                          _t(spark, source_dir, "order_item"))


# Payments ------------------------------------------------------------------

def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_reconciliation(_t(spark, source_dir, "order_header"),
                                           _t(spark, source_dir, "payment"))


def payment_method_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_method_usage(_t(spark, source_dir, "payment"),
                                         _t(spark, source_dir, "payment_method"))


# Time series ---------------------------------------------------------------

def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.rolling_7day_revenue(_t(spark, source_dir, "order_header"))


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.daily_revenue_anomalies(_t(spark, source_dir, "order_header"))


def order_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.order_amount_outliers(_t(spark, source_dir, "order_header"))


def order_status_daily_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.order_status_daily_funnel(_t(spark, source_dir, "order_header"),
                                                _t(spark, source_dir, "order_status_lookup"))


def currency_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.currency_mix_by_month(_t(spark, source_dir, "order_header"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.late_arrival_report(_t(spark, source_dir, "order_header"))


# Baskets, sketches and models ------------------------------------------------

def product_pair_copurchase(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    return baskets.product_pair_copurchase(_t(spark, source_dir, "order_header"),
                                           _t(spark, source_dir, "order_item"), min_orders)


def frequent_product_sets(spark: SparkSession, source_dir: str, min_orders: int = 20) -> DataFrame:
    return baskets.frequent_product_sets(_t(spark, source_dir, "order_header"),
                                         _t(spark, source_dir, "order_item"), min_orders)


def product_association_rules(spark: SparkSession, source_dir: str, min_orders: int = 5,
                              min_confidence: float = 0.05) -> DataFrame:
    return baskets.product_association_rules(_t(spark, source_dir, "order_header"),
                                             _t(spark, source_dir, "order_item"),
                                             min_orders, min_confidence)


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_copurchase_rank(_t(spark, source_dir, "order_header"),
                                           _t(spark, source_dir, "order_item"))


def approx_distinct_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_day(_t(spark, source_dir, "order_header"))


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_order_amount_quantiles(_t(spark, source_dir, "order_header"))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_products(_t(spark, source_dir, "order_item"))


def order_cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.order_cancellation_model(**_tables(spark, source_dir, [
        "order_header", "order_item", "payment"]))


def customer_segments_kmeans(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime | str | None = None) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return models.customer_segments_kmeans(_t(spark, source_dir, "order_header"), as_of)


def weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.weekly_demand_forecast(_t(spark, source_dir, "order_item"),
                                         _t(spark, source_dir, "order_header"))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.product_recommendations(_t(spark, source_dir, "order_item"),
                                          _t(spark, source_dir, "order_header"))


# Order lifecycle ---------------------------------------------------------------

def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.order_status_transitions(_t(spark, source_dir, "order_header"),
                                              _t(spark, source_dir, "order_status_lookup"))


def order_fulfillment_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.order_fulfillment_hours(_t(spark, source_dir, "order_header"),
                                             _t(spark, source_dir, "order_status_lookup"))


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifecycle.open_orders_by_day(_t(spark, source_dir, "order_header"))


# Prices and restated figures ------------------------------------------------

def order_item_price_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.order_item_price_at_sale(
        **_tables(spark, source_dir, ["order_item", "order_header", "product"]))


def order_amount_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.order_amount_by_item(**_tables(spark, source_dir, ["order_item", "order_header", "product"]))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return prices.product_price_changes(**_tables(spark, source_dir, ["product", "order_item", "order_header"]))


def payment_failure_rate_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_failure_rate_by_method(
        **_tables(spark, source_dir, ["payment", "payment_attempt", "payment_method"]))


def restated_days_report(spark: SparkSession, source_dir: str, earlier: str, later: str) -> DataFrame:
    return gold.restated_days(_t(spark, source_dir, "order_header"), earlier, later)


def customer_reorder_model(spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> DataFrame:
    return models.customer_reorder_model(**_tables(spark, source_dir, ["order_header", "order_item"]), cutoff=cutoff)
