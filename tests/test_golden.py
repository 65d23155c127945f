"""The star schema, reports and checks on the hand-made fixture, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from omnisales.operators import reports, star
from fixtures import Tables

LOADED = dt.datetime(2025, 8, 2, 12, 0, 0)


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark)


@pytest.fixture(scope="module")
def fact(t):
    return star.fact_sales(t.online_orders, t.pos_transactions, t.order_items)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(spark, t):
    assert star.dim_customers(t.customers, LOADED).count() == 3
    flags = dict(rows(star.dim_customers(t.customers, LOADED).select("customer_id", "is_loyalty_member")))
    assert flags == {"C001": True, "C002": False, "C003": None}
    assert star.dim_products(t.products, LOADED).count() == 5
    assert star.dim_channels(spark).count() == 2


def test_fact_keeps_every_status_and_drops_unmatched_lines(fact):
    ids = sorted(r.transaction_id + "/" + r.product_id for r in fact.collect())
    assert len(ids) == 9
    assert "SHP-0005/P001" not in ids and "POS-9999/P001" not in ids
    assert fact.columns == star.FACT_COLUMNS


def test_checks(fact):
    assert rows(reports.check_channel_totals(fact)) == [("pos", 4, 36.5), ("shopify", 5, 73.0)]
    assert rows(reports.check_date_range(fact)) == [(dt.date(2025, 6, 1), dt.date(2025, 7, 5))]
    assert rows(reports.check_row_count(fact)) == [(9,)]


def test_dim_date(t):
    d = {r.sale_date: r for r in star.dim_date(t.online_orders, t.pos_transactions).collect()}
    assert d[dt.date(2025, 1, 1)].week_number == 0 and d[dt.date(2025, 1, 1)].day_name == "Wednesday"
    assert d[dt.date(2025, 6, 1)].week_number == 22 and d[dt.date(2025, 6, 1)].is_weekend
    assert d[dt.date(2025, 7, 5)].day_of_week == 7 and d[dt.date(2025, 7, 5)].month_name == "July"


def test_revenue_by_channel_rounds_line_means_half_up(spark, fact):
    got = rows(reports.v_revenue_by_channel(fact, star.dim_channels(spark)))
    assert got == [
        ("In-Store (POS)", 2025, 6, "June", 3, 36.5, 9.13),
        ("Online (Shopify)", 2025, 6, "June", 1, 24.0, 12.0),
        ("Online (Shopify)", 2025, 7, "July", 1, 22.0, 22.0),
    ]


def test_top_products_merge_by_name(t, fact):
    got = rows(reports.v_top_products(fact, star.dim_products(t.products, LOADED)))
    assert got == [("Tea", "Drinks", 4, 40.5, 10.33), ("Flask", "Lifestyle", 1, 22.0, 22.0),
                   ("Cocoa Bar", "Snacks", 2, 10.0, 5.0)]


def test_sales_by_weekday(fact):
    got = rows(reports.v_sales_by_weekday(fact))
    assert got == [("Sunday", 1, True, 2, 39.75), ("Monday", 2, False, 1, 10.0), ("Saturday", 7, True, 2, 32.75)]


def test_customer_segments(t, fact):
    got = sorted(rows(reports.v_customer_segments(fact, star.dim_customers(t.customers, LOADED))))
    assert got == [("Anonymous", 1, 15.75, 7.88), ("Loyalty Member", 1, 24.0, 12.0), ("Registered", 3, 42.75, 14.25)]


def test_repeated_customer_key_repeats_the_sale(spark):
    dup = Tables(spark, customers=[
        ("C001", "Ada Stone", "a@x", "Paris", "True"), ("C001", "Ada Stone", "a@y", "Paris", "false"),
        ("C002", "Zoé Marsh", "z@x", "Lyon", "False"), ("C003", "Kim Vale", "k@x", "Lille", None),
    ])
    f = star.fact_sales(dup.online_orders, dup.pos_transactions, dup.order_items)
    seg = {r.customer_segment: r for r in reports.v_customer_segments(f, star.dim_customers(dup.customers, LOADED)).collect()}
    assert seg["Loyalty Member"].total_revenue == 24.0
    assert seg["Registered"].total_revenue == 42.75 + 24.0


def test_empty_tables_give_empty_reports(spark):
    e = Tables(spark, online_orders=[], pos_transactions=[], order_items=[])
    f = star.fact_sales(e.online_orders, e.pos_transactions, e.order_items)
    assert reports.v_revenue_by_channel(f, star.dim_channels(spark)).count() == 0
    assert rows(reports.check_row_count(f)) == [(0,)]
    assert rows(reports.check_date_range(f)) == [(None, None)]
