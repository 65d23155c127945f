"""Large tables are dealt to more tasks, so that no task has to hold a growing share; tables here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from omnisales import session
from omnisales.operators import quality, star
from test_golden import Tables

LINES = ("item_id string, order_id string, product_id string, product_name string, category string, "
         "quantity long, unit_price double, line_total double")


@pytest.fixture
def lines(spark, monkeypatch):
    """300 lines, each twice, where 20 rows are enough for one task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    return spark.createDataFrame([(f"I{i}", f"O{i}", "P1", "Tea", "Pantry", 1, 2.0, 2.0) for i in range(300)] * 2, LINES)


def partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_lines_are_compared_in_enough_tasks(lines):
    unique = quality.dedupe_order_items(lines)
    assert unique.count() == 300
    assert partitions(unique) > 20


def test_fact_is_joined_in_enough_tasks(spark, lines):
    t = Tables(spark, online_orders=[])
    pos = t.pos_transactions.limit(1).crossJoin(spark.range(300)).withColumn("transaction_id", F.format_string("O%d", "id")).drop("id")
    fact = star.fact_sales(t.online_orders, pos, lines)
    assert fact.count() == 600
    assert partitions(fact) > 20
