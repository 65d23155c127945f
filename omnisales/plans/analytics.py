"""Customer, product and revenue-series jobs over a folder of raw tables.

Each job builds the unified fact as a lazy plan (it is not stored) and runs
one analytics operator over it, so Catalyst prunes the fact to the columns the
operator needs and pushes its filters down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnisales.operators import after_sales, catalog_history, customers, products, timeseries
from omnisales.sources.raw import RawTables


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).fact


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(_fact(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segments(_fact(spark, data_dir))


def new_vs_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_by_month(_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_fact(spark, data_dir))


def cross_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cross_channel_customers(_fact(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_gaps(_fact(spark, data_dir))


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_churn_flags(_fact(spark, data_dir))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return products.unsold_products(t.fact, t.products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return products.top_products_per_category(t.fact, t.products)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_month(_fact(spark, data_dir))


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return products.revenue_by_category_month(t.fact, t.products)


def category_channel_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return products.category_channel_price_elasticity(t.fact, t.products)


def daily_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_revenue_by_channel(_fact(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.running_revenue(_fact(spark, data_dir))


def moving_average_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.moving_average_7day(_fact(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.revenue_anomalies(_fact(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.month_over_month_growth(_fact(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.calendar_gaps(_fact(spark, data_dir))


def markdown_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return catalog_history.markdown_by_category_month(t.fact, t.product_versions)


def reconcile_till_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return after_sales.reconcile_till_payments(t.pos_transactions, t.till_payments)


def return_reasons_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return after_sales.return_reasons_by_product(t.order_returns, t.order_items)


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return after_sales.month_end_restatement(t.online_orders, t.pos_transactions, t.order_items)
