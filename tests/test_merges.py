"""Upserts and identity resolution against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from omnisales.operators import upserts
from omnisales.plans.warehouse import RAW_SCHEMAS, merge_into_table
from omnisales.sources.till_feed import parse_till_feed


def test_batches_in_any_order_equal_one_pass(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/online_orders.parquet")
    one_pass = {tuple(r) for r in upserts.latest_versions(orders).collect()}
    month = F.month("received_at") % 3
    name = "merge_test.current_orders"
    for part in (2, 0, 1, 0):
        merge_into_table(spark, orders.where(month == part), name, fresh=part == 2)
    merged = spark.table(name)
    assert {tuple(r) for r in merged.collect()} == one_pass
    assert merged.count() == orders.select("order_id").distinct().count()


def test_older_version_never_replaces_newer(spark):
    schema = RAW_SCHEMAS["online_orders"]
    new = [("SHP-1", "shopify", "C1", "2025-01-01 10:00:00", "refunded", 5.0, 1, "Lyon", dt.datetime(2025, 1, 9))]
    old = [("SHP-1", "shopify", "C1", "2025-01-01 10:00:00", "completed", 5.0, 1, "Lyon", dt.datetime(2025, 1, 2))]
    cur = upserts.merge_online_orders(None, spark.createDataFrame(new, schema))
    cur = upserts.merge_online_orders(cur, spark.createDataFrame(old, schema))
    assert [r.status for r in cur.collect()] == ["refunded"]


def test_store_feed_replaces_resent_transactions(spark, sf0001):
    pos = spark.read.parquet(f"{sf0001}/pos_transactions.parquet")
    feed = spark.read.parquet(f"{sf0001}/till_feed_lines.parquet")
    records, _ = parse_till_feed(feed)
    merged = upserts.merge_store_transactions(pos, records)
    rows = merged.collect()
    assert len(rows) == len({r.transaction_id for r in rows})
    newest = {}
    for r in records.collect():
        if r.transaction_id is not None:
            key = (r.file_name, r.line_no)
            if r.transaction_id not in newest or key > newest[r.transaction_id][0]:
                newest[r.transaction_id] = (key, r.payment_method)
    got = {r.transaction_id: r.payment_method for r in rows}
    for tid, (_, method) in newest.items():
        assert got[tid] == method
    again = upserts.merge_store_transactions(merged, records)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}


def union_find(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in records:
        parent.setdefault(cid, cid)
        if email is not None and email.strip():
            by_email.setdefault(email.strip().lower(), []).append(cid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), set()).add(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_store_transactions_are_shuffled_once_to_drop_repeats_and_apply_the_feed(spark):
    at = dt.datetime(2025, 1, 2)
    row = lambda i, method="cash", total=5.0: (i, "pos", None, "2025-01-01 10:00:00", method, total, 1, "Lyon", at)
    table = [row("a"), row("a"), row("a", "card"), row("b"), row("b", None, None), row("b", None, None), row(None), row(None), row(None, "card"), row("c")]
    fed = [("c", "till/store_01/2025-01-03/a.csv", 2), ("d", "till/store_01/2025-01-03/a.csv", 3), (None, "till/store_01/2025-01-03/a.csv", 4)]
    feed = spark.createDataFrame(fed, "transaction_id string, file_name string, line_no long").selectExpr(
        "*", "'pos' source", "'C1' customer_id", "'2025-01-03 10:00:00' transaction_date", "'card' payment_method", "2D total_amount",
        "1L num_items", "'Rome' store_location")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upserts.merge_store_transactions(spark.createDataFrame(table, RAW_SCHEMAS["pos_transactions"]), feed)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        got = [(r.transaction_id, r.payment_method, r.total_amount) for r in merged.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3  # the table, the ids of the feed and its records
    want = [("a", "cash", 5.0), ("a", "card", 5.0), ("b", "cash", 5.0), ("b", None, None), (None, "cash", 5.0), (None, "card", 5.0),
            ("c", "card", 2.0), ("d", "card", 2.0)]
    assert sorted(got, key=str) == sorted(want, key=str)
