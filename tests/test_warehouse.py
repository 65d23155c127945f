"""Stored tables: rebuilds, partitioned reads, CSV exports and loads, schema inference."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from omnisales.operators import reports
from omnisales.jobs import JOBS
from omnisales.plans import warehouse
from omnisales.plans.report_views import REPORT_VIEWS
from fixtures import Tables


def test_rebuild_twice_gives_the_same_rows(spark, scratch):
    stamp = dt.datetime(2025, 1, 1)

    def rebuild(t):
        warehouse.store_star(spark, t.online_orders, t.pos_transactions, t.order_items, t.customers, t.products, "wh_test", stamp)
        return {tuple(r) for r in warehouse.count_star(spark, "wh_test").collect()}

    first = rebuild(Tables(spark))
    fact1 = sorted(tuple(r) for r in spark.table("wh_test.fact_sales").collect())
    assert rebuild(Tables(spark)) == first
    assert sorted(tuple(r) for r in spark.table("wh_test.fact_sales").collect()) == fact1
    assert ("fact_sales", "table", 9) in first and ("v_customer_segments", "view", 3) in first
    # a rerun with fewer dates leaves no stale partition behind, and the views follow
    rebuild(Tables(spark, online_orders=[], pos_transactions=[]))
    assert spark.table("wh_test.fact_sales").count() == 0
    assert spark.newSession().table("wh_test.v_top_products").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_published_views_give_the_reports_to_other_sessions(spark, folder, request):
    data = request.getfixturevalue(folder)
    published = {r.view_name: (r.num_rows, r.total_revenue) for r in warehouse.publish_report_views(spark, data).collect()}
    other = spark.newSession()
    for name in REPORT_VIEWS:
        view, want = other.table(f"{warehouse.WAREHOUSE_NAMESPACE}.{name}"), JOBS[name](spark, data)
        assert view.dtypes == want.dtypes
        rows = want.collect()
        assert sorted(map(tuple, view.collect()), key=str) == sorted(map(tuple, rows), key=str)
        assert published[name] == (len(rows), round(sum(r.total_revenue or 0 for r in rows), 2))


def test_date_range_reads_only_its_partitions(spark, sf0001):
    df = warehouse.revenue_for_date_range(spark, sf0001, dt.date(2025, 11, 1), dt.date(2025, 11, 30))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "2025-11-01" in plan
    assert all(dt.date(2025, 11, 1) <= r.sale_date <= dt.date(2025, 11, 30) for r in df.collect())


def test_csv_export_round_trip(spark, scratch):
    t = Tables(spark)
    from omnisales.operators import star

    fact = star.fact_sales(t.online_orders, t.pos_transactions, t.order_items)
    frames = {"v_top_products": reports.v_top_products(fact, star.dim_products(t.products)),
              "empty": fact.limit(0)}
    out = {r.report: (r.num_rows, r.written) for r in warehouse.export_reports(spark, frames, scratch).collect()}
    assert out == {"v_top_products": (3, True), "empty": (0, False)}
    assert not os.path.exists(f"{scratch}/empty")
    back = spark.read.options(**warehouse.CSV_OPTIONS).schema(frames["v_top_products"].schema).csv(f"{scratch}/v_top_products")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, frames["v_top_products"].collect()))


def write_csv(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_load_binds_by_header_and_skips_missing_files(spark, scratch):
    # made-up export files: reordered header, quotes, an accent and a doubled quote
    write_csv(f"{scratch}/raw_products.csv", 'price,product_id,name,category,channel\n9.5,P001,"Tea ""Gold"", loose",Drinks,both\n5.0,P002,Crème,Snacks,\n')
    out = {r.table_name: (r.status, r.num_rows) for r in warehouse.load_raw_layer(spark, scratch, "raw_test").collect()}
    assert out["products"] == ("loaded", 2) and out["customers"] == ("missing", None)
    rows = sorted(map(tuple, spark.table("raw_test.products").collect()), key=str)
    assert rows == [("P001", 'Tea "Gold", loose', "Drinks", 9.5, "both"), ("P002", "Crème", "Snacks", 5.0, None)]
    os.remove(f"{scratch}/raw_products.csv")
    out = {r.table_name: (r.status, r.num_rows) for r in warehouse.load_raw_layer(spark, scratch, "raw_test").collect()}
    assert out["products"] == ("missing", 2)


def test_raw_load_fails_on_a_value_of_the_wrong_type(spark, scratch):
    write_csv(f"{scratch}/raw_products.csv", "product_id,name,category,price,channel\nP001,Tea,Drinks,cheap,both\n")
    with pytest.raises(Exception):
        warehouse.load_raw_layer(spark, scratch, "raw_test_bad").collect()


def test_schema_inference(spark, scratch):
    write_csv(f"{scratch}/t.csv", "a,b,c,d,e,f,g\n1,1.5,TRUE,2025-01-01 10:00:00.5,x,,-3\n-2,2,false,2025-01-02 11:00:00, 7,,9223372036854775807\n")
    got = {r.column_name: r.inferred_type for r in warehouse.infer_csv_schema(spark, f"{scratch}/t.csv", "t").collect()}
    assert got == {"a": "bigint", "b": "double", "c": "boolean", "d": "timestamp", "e": "string", "f": "string",
                   "g": "bigint"}
