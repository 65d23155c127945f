"""Deletion requests, merged customer records and catalog history on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from omnisales.operators import catalog_history, star
from omnisales.plans import warehouse
from fixtures import Tables

CHANGES = "change_id long, customer_id string, change_type string, name string, email string, city string, loyalty_member string, changed_at timestamp"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


def test_erasure_keeps_sales_and_a_second_run_changes_nothing(spark):
    t = Tables(spark)
    changes = spark.createDataFrame([
        (1, "C001", "upsert", "Ada Stone", "ada@email.com", "Paris", "True", day(1)),
        (2, "C001", "erase", None, None, None, None, day(2)),
        (3, "C002", "erase", None, None, None, None, day(1)),
        (4, "C002", "upsert", "Zoé Marsh", "zoe@email.com", "Lyon", "False", day(3)),  # came back later
    ], CHANGES)
    tables = {"customer_changes": changes, "customers": t.customers, "online_orders": t.online_orders, "pos_transactions": t.pos_transactions}
    first = {tuple(r) for r in warehouse.store_erased(spark, tables, "erase_test").collect()}
    assert first == {("customer_changes", 1, 0, 3), ("customers", 1, 0, 3), ("online_orders", 0, 4, 6), ("pos_transactions", 0, 0, 3)}
    stored = {name: spark.table(f"erase_test.{name}") for name in tables}
    assert stored["customers"].where("customer_id = 'C001'").isEmpty()
    revenue = [star.fact_sales(o, p, t.order_items).groupBy("channel_id").sum("revenue").collect()
               for o, p in ((t.online_orders, t.pos_transactions), (stored["online_orders"], stored["pos_transactions"]))]
    assert sorted(revenue[0]) == sorted(revenue[1])
    again = {tuple(r) for r in warehouse.store_erased(spark, stored, "erase_test").collect()}
    assert again == {(name, 0, 0, left) for name, _, _, left in first}


def test_catalog_periods_merge_unchanged_versions(spark):
    d = dt.date
    versions = spark.createDataFrame([
        (1, "P001", "Tea", "Drinks", 9.5, "both", d(2024, 1, 1)),
        (2, "P001", "Tea", "Drinks", 9.5, "both", d(2024, 3, 1)),  # changes nothing
        (3, "P001", "Tea", None, 9.5, "both", d(2024, 5, 1)),
        (3, "P001", "Tea", None, 9.5, "both", d(2024, 5, 1)),
        (5, "P001", "Tea", "Drinks", 8.0, "both", d(2024, 6, 1)),  # counts instead of version 4
        (4, "P001", "Tea", "Drinks", 7.0, "both", d(2024, 6, 1)),
        (6, "P002", None, None, None, None, d(2024, 2, 1)),
    ], "version_id long, product_id string, name string, category string, price double, channel string, valid_from date")
    rows = catalog_history.dim_products_history(versions).orderBy("product_id", "valid_from").collect()
    assert [(r.product_id, r.category, r.unit_price, r.valid_from, r.valid_to, r.is_current) for r in rows] == [
        ("P001", "Drinks", 9.5, d(2024, 1, 1), d(2024, 4, 30), False),
        ("P001", None, 9.5, d(2024, 5, 1), d(2024, 5, 31), False),
        ("P001", "Drinks", 8.0, d(2024, 6, 1), None, True),
        ("P002", None, None, d(2024, 2, 1), None, True),
    ]
