"""Raw tables as they land, read from a folder of Parquet files.

A data folder holds one ``<table>.parquet`` per raw table. Reads are lazy, so
each job scans only the columns and rows its plan needs (column pruning and
filter pushdown reach the Parquet scan).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE_NAMES = (
    "customers", "products", "online_orders", "pos_transactions", "order_items", "till_feed_lines",
    "order_returns", "till_payments", "customer_changes", "product_versions",
)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw tables of one data folder, plus the unified fact built from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def online_orders(self) -> DataFrame:
        return self._read("online_orders")

    @cached_property
    def pos_transactions(self) -> DataFrame:
        return self._read("pos_transactions")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._read("order_items")

    @cached_property
    def till_feed_lines(self) -> DataFrame:
        return self._read("till_feed_lines")

    @cached_property
    def order_returns(self) -> DataFrame:
        return self._read("order_returns")

    @cached_property
    def till_payments(self) -> DataFrame:
        return self._read("till_payments")

    @cached_property
    def customer_changes(self) -> DataFrame:
        return self._read("customer_changes")

    @cached_property
    def product_versions(self) -> DataFrame:
        return self._read("product_versions")

    @cached_property
    def fact(self) -> DataFrame:
        """The unified sales fact, as an unmaterialized plan."""
        from omnisales.operators.star import fact_sales

        return fact_sales(self.online_orders, self.pos_transactions, self.order_items)

    @cached_property
    def completed(self) -> DataFrame:
        """Completed sales: fact rows with status ``completed``."""
        from omnisales.operators.star import completed_sales

        return completed_sales(self.fact)
