"""Learned models: held-out accuracy, recovery of planted groups, and a brute-force forecast."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from omnisales.operators import models, star, timeseries
from omnisales.plans import insights
from omnisales.plans.warehouse import RAW_SCHEMAS


def _orders_and_items(spark, n=600, seed=7):
    # made-up orders: refunds depend mostly on the shipping city, with some noise
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1, 9, 0, 0)
    orders, items = [], []
    for i in range(n):
        city = rng.choice(["Lyon", "Nantes", "Lille"])
        p_refund = {"Lyon": 0.85, "Nantes": 0.1, "Lille": 0.1}[city]
        status = "refunded" if rng.random() < p_refund else "completed"
        sold = start + dt.timedelta(hours=i * 20)
        oid = f"SHP-{i:05d}"
        n_lines = rng.randint(1, 3)
        total = 0.0
        for j in range(n_lines):
            price = round(rng.uniform(1, 20), 2)
            items.append((f"{oid}-{j}", oid, f"P{rng.randint(1, 30)}", "x", "c", 1, price, price))
            total += price
        orders.append((oid, "shopify", f"C{i % 50}", sold.strftime("%Y-%m-%d %H:%M:%S"), status, round(total, 2),
                       n_lines, city, sold + dt.timedelta(hours=1)))
    # an order whose sale time cannot be read is left out of the scores
    orders.append(("SHP-bad", "shopify", "C1", "not a time", "completed", 1.0, 1, "Lyon", start))
    o = spark.createDataFrame(orders, RAW_SCHEMAS["online_orders"])
    it = spark.createDataFrame(items, RAW_SCHEMAS["order_items"])
    c = spark.createDataFrame([(f"C{i}", "n", "e", "x", "true" if i % 2 else "false") for i in range(50)],
                              RAW_SCHEMAS["customers"])
    return o, it, c, start + dt.timedelta(hours=int(n * 0.7) * 20)


def test_refund_model_ranks_held_out_orders_well(spark):
    orders, items, customers, split = _orders_and_items(spark)
    scores, auc = models.refund_risk_model(orders, items, customers, train_before=split)
    rows = scores.collect()
    assert len(rows) == 600 and len({r.order_id for r in rows}) == 600
    assert all(0.0 <= r.refund_probability <= 1.0 for r in rows)
    assert auc > 0.8


def test_refund_model_quality_is_stored(spark, sf0001):
    insights.refund_risk_model(spark, sf0001)
    stored = spark.table(insights.METRICS_TABLE).collect()
    assert [(r.model, r.metric) for r in stored] == [("refund_risk_model", "holdout_area_under_roc")]
    assert 0.0 <= stored[0].value <= 1.0


def _fact_rows(groups):
    rows = []
    for cust, n_txn, value, channel in groups:
        for t in range(n_txn):
            day = dt.date(2025, 6, 1) + dt.timedelta(days=t * 3)
            rows.append((f"{cust}-{t}", channel, cust, "P1", day, 10, 1, value, value, "completed", "Lyon"))
    return rows


FACT_DDL = ("transaction_id string, channel_id string, customer_id string, product_id string, sale_date date, "
            "sale_hour long, quantity long, unit_price double, revenue double, transaction_status string, "
            "location string")


def test_clusters_recover_two_planted_groups(spark):
    # made-up buyers: small frequent online baskets versus large rare store baskets
    small = [(f"S{i}", 20 + i % 3, 5.0 + i % 2, "shopify") for i in range(15)]
    large = [(f"L{i}", 2 + i % 2, 200.0 + 5 * (i % 3), "pos") for i in range(15)]
    fact = spark.createDataFrame(_fact_rows(small + large), FACT_DDL)
    out = {r.customer_id: r.cluster for r in models.customer_clusters(fact, k=2, seed=3).collect()}
    assert len(out) == 30
    assert len({out[c] for c, *_ in small}) == 1
    assert len({out[c] for c, *_ in large}) == 1
    assert out["S0"] != out["L0"]


def test_forecast_equals_seasonal_naive_by_hand(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/online_orders.parquet")
    pos = spark.read.parquet(f"{sf0001}/pos_transactions.parquet")
    items = spark.read.parquet(f"{sf0001}/order_items.parquet")
    fact = star.fact_sales(orders, pos, items)
    series = {(r.channel_id, r.sale_date): r._cents for r in timeseries.daily_series(fact).collect()}
    last = max(d for _, d in series)
    want = {}
    for channel in (star.ONLINE, star.STORE):
        for ahead in range(1, 29):
            day = last + dt.timedelta(days=ahead)
            hist = [(series[(channel, d)] or 0) / 100 for (ch, d) in series
                    if ch == channel and d.weekday() == day.weekday()]
            mean, sd = statistics.fmean(hist), statistics.pstdev(hist)
            want[(channel, day)] = (round(mean, 2), round(max(mean - 2 * sd, 0.0), 2), round(mean + 2 * sd, 2),
                                    len(hist))
    got = {(r.channel_id, r.sale_date): (r.forecast_revenue, r.lower, r.upper, r.history_days)
           for r in models.daily_revenue_forecast(fact).collect()}
    assert set(got) == set(want)
    for key, (mean, lower, upper, n) in want.items():
        g = got[key]
        assert g[3] == n
        assert abs(g[0] - mean) <= 0.011 and abs(g[1] - lower) <= 0.011 and abs(g[2] - upper) <= 0.011
