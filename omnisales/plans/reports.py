"""Report-view jobs over a folder of raw tables (the fact is built, not stored)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnisales.operators import reports, star
from omnisales.sources.raw import RawTables


def v_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.v_revenue_by_channel(RawTables(spark, data_dir).fact, star.dim_channels(spark))


def v_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return reports.v_top_products(t.fact, star.dim_products(t.products))


def v_sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.v_sales_by_weekday(RawTables(spark, data_dir).fact)


def v_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return reports.v_customer_segments(t.fact, star.dim_customers(t.customers))
