"""Star-schema jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from omnisales.operators import reports, star
from omnisales.session import work_path
from omnisales.sources.catalog import read_parquet, write_parquet
from omnisales.sources.raw import RawTables

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sale_hour", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("sale_date", T.DateType()),
])


def store_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by ``sale_date`` and read it back in column order."""
    write_parquet(fact, path, partition_by="sale_date")
    return read_stored_fact(fact.sparkSession, path)


def read_stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored, date-partitioned fact in its contract column order."""
    return read_parquet(spark, path, FACT_SCHEMA).select(*star.FACT_COLUMNS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customers(RawTables(spark, data_dir).customers)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_products(RawTables(spark, data_dir).products)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return star.dim_date(t.online_orders, t.pos_transactions)


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_channels(spark)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, store it partitioned by sale date, and return the stored rows."""
    t = RawTables(spark, data_dir)
    return store_fact(t.fact, work_path(spark, "fact_sales"))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.check_row_count(RawTables(spark, data_dir).fact)


def check_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.check_channel_totals(RawTables(spark, data_dir).fact)


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.check_date_range(RawTables(spark, data_dir).fact)
