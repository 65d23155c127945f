"""Data-quality and breakdown jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnisales.operators import breakdowns, profiles, quality, upserts
from omnisales.sources.raw import RawTables


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return profiles.profile_tables({
        "customers": t.customers, "products": t.products, "online_orders": t.online_orders,
        "pos_transactions": t.pos_transactions, "order_items": t.order_items,
    })


def validate_raw_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.validate_raw_headers(t.online_orders, t.pos_transactions, t.customers)


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.orphan_lines(t.online_orders, t.pos_transactions, t.order_items)


def unknown_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.unknown_product_lines(t.order_items, t.products)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.duplicate_dimension_keys(t.customers, t.products)


def shared_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.shared_transaction_ids(t.online_orders, t.pos_transactions, t.order_items)


def headers_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.headers_without_lines(t.online_orders, t.pos_transactions, t.order_items)


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.header_line_reconciliation(t.online_orders, t.pos_transactions, t.order_items)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.late_arrivals(t.online_orders, t.pos_transactions)


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_customers(RawTables(spark, data_dir).customers)


def dedupe_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_order_items(RawTables(spark, data_dir).order_items)


def price_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return quality.price_mismatch_lines(t.order_items, t.products)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_status_history(RawTables(spark, data_dir).online_orders)


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.store_daily_totals(RawTables(spark, data_dir).fact)


def channel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.channel_share_by_month(RawTables(spark, data_dir).fact)


def anonymous_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.anonymous_share_by_store(RawTables(spark, data_dir).fact)


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.hourly_weekday_profile(RawTables(spark, data_dir).fact)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return breakdowns.payment_method_mix(t.pos_transactions, t.order_items)


def true_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.true_average_order_value(RawTables(spark, data_dir).fact)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.basket_size_distribution(RawTables(spark, data_dir).fact)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.revenue_rollup(RawTables(spark, data_dir).fact)


def revenue_pivot_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.revenue_pivot_by_channel(RawTables(spark, data_dir).fact)


def refund_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    current = upserts.latest_versions(RawTables(spark, data_dir).online_orders)
    return breakdowns.refund_rate_by_month(current)
