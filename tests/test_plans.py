"""Physical plans: no Python UDFs, no cartesian products, no unpartitioned window over sales."""

from __future__ import annotations

import datetime as dt

import pytest

from omnisales.jobs import JOBS
from omnisales.operators import breakdowns, quality


def test_reports_scan_only_needed_columns(spark, sf0001):
    plan = JOBS["v_revenue_by_channel"](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    line_scan = [l for l in plan.split("\n") if "order_items.parquet" in l or "ReadSchema: struct<order_id" in l]
    assert all("product_name" not in l for l in line_scan)


def test_headers_without_lines_needs_no_join_and_keeps_null_ids(spark):
    ids = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    found = quality.headers_without_lines(
        ids("order_id", "a", "b", "b", "c", None), ids("transaction_id", "b", "d", "e", None, None), ids("order_id", "a", "e", "e", None)
    )
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("shopify", "b"), ("pos", "b"), ("shopify", "c"), ("pos", "d"), ("shopify", None), ("pos", None)], key=str
    )


def test_late_arrivals_parse_a_sale_time_once_to_compare_it(spark):
    at = lambda day, hour=0, second=0: dt.datetime(2024, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)
    rows = [("a", " 2024-03-10 02:00:00 ", at(12, 2)), ("b", "2024-03-10 02:00:00", at(12, 2, 1)), ("b", "2024-03-10 02:00:00", at(12, 2, 1)),
            ("c", "2024-02-30 02:00:00", at(12)), ("d", "", at(12)), ("e", None, at(12)), ("f", "2024-03-10 02:00:00", None),
            (None, "2024-03-01 00:00:00\n", at(12)), ("g", "2024-03-01T00:00:00", at(12))]
    orders = spark.createDataFrame(rows, "order_id string, order_date string, received_at timestamp")
    late = quality.late_arrivals(orders, orders.selectExpr("order_id transaction_id", "order_date transaction_date", "received_at").limit(0))
    condition = next(line for line in late._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in line)
    assert condition.count("regexp") == 1
    assert {(r.id, r.sale_time, r.delay_seconds) for r in late.collect()} == {
        ("b", dt.datetime(2024, 3, 10, 2), 172801), (None, dt.datetime(2024, 3, 1), 950400)}
    assert late.count() == 2


def test_rollup_counts_a_transaction_once_a_subtotal_without_keeping_its_id(spark):
    day = lambda year, month: dt.date(year, month, 1)
    rows = [("t", "pos", day(2024, 1)), ("t", "pos", day(2024, 1)), ("t", "pos", day(2024, 2)), ("t", "pos", day(2025, 1)),
            ("t", "shopify", day(2025, 1)), ("u", "pos", day(2025, 1))]
    fact = spark.createDataFrame(rows, "transaction_id string, channel_id string, sale_date date").selectExpr(
        "*", "1.5D AS revenue", "'completed' AS transaction_status")
    rollup = breakdowns.revenue_rollup(fact)
    assert "count(distinct" not in rollup._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.channel_id, r.year, r.month): (r.level, r.revenue, r.num_transactions) for r in rollup.collect()} == {
        ("pos", 2024, 1): (0, 3.0, 1), ("pos", 2024, 2): (0, 1.5, 1), ("pos", 2025, 1): (0, 3.0, 2), ("shopify", 2025, 1): (0, 1.5, 1),
        ("pos", 2024, None): (1, 4.5, 1), ("pos", 2025, None): (1, 3.0, 2), ("shopify", 2025, None): (1, 1.5, 1),
        ("pos", None, None): (2, 7.5, 2), ("shopify", None, None): (2, 1.5, 1), (None, None, None): (3, 9.0, 2),
    }
