"""Trips, waits, name matches and recommendations on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from omnisales.operators import  recommendations
from omnisales.plans.warehouse import RAW_SCHEMAS

DAY = dt.date(2025, 3, 1)
FACT = ("transaction_id string, channel_id string, customer_id string, product_id string, sale_date date, sale_hour long, "
        "quantity long, unit_price double, revenue double, transaction_status string, location string")


def sales(spark, rows):
    """A fact of (customer, product, channel, day, hour) sales, each a transaction of its own."""
    full = [(f"T{i}", channel, customer, product, DAY + dt.timedelta(days=day), hour, 1, 2.5, 2.5, "completed", "x")
            for i, (customer, product, channel, day, hour) in enumerate(rows)]
    return spark.createDataFrame(full, FACT)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_recommendations_are_new_to_the_customer_and_beat_bestsellers(spark):
    # Online and store buyers choose from different halves of the catalog.
    draw = random.Random(5)
    rows = []
    for c in range(300):
        channel, half = ("shopify", 0) if c % 3 else ("pos", 20)
        rows += [(f"C{c}", f"P{half + min(int(draw.expovariate(0.15)), 19)}", channel, 0, 9) for _ in range(8)]
    rows += [("ALL", f"P{i}", "pos", 0, 9) for i in range(38)]
    products = spark.createDataFrame([(f"P{i}", "n", "c", 1.0, "both") for i in range(40)] + [(None, "n", "c", 1.0, "both")], RAW_SCHEMAS["products"])
    bought = recommendations.product_purchases(sales(spark, rows))
    found = recommendations.recommend(bought, products).collect()
    have = {(c, p) for c, p, *_ in rows}
    assert not have & {(r.customer_id, r.product_id) for r in found}
    assert sorted(r["rank"] for r in found if r.customer_id == "C7") == list(range(1, 11))
    assert {r.product_id for r in found if r.customer_id == "ALL"} == {"P38", "P39"}
    recall = recommendations.held_out_recall(bought, products)
    assert recall["recall"] > 1.2 * recall["bestseller_recall"] > 0
