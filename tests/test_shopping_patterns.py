"""Purchase sequences, lasting changes of demand, shared customers and coming purchases, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from omnisales.operators import demand, next_purchases, overlap
from test_journeys import DAY, sales


def followed(days: dict[int, set[str]]) -> set[tuple[str, ...]]:
    """All product sequences over the days of one customer."""
    out: set[tuple[str, ...]] = {()}
    for day in sorted(days):
        out |= {s + (p,) for s in out for p in days[day]}
    return out


def cheapest(units: list[int], shortest: int, price: float) -> list[int]:
    """The cheapest cutting among all, then the fewest breaks, then the earliest."""
    n = len(units)
    variance = float(np.var(units))
    best: tuple | None = None
    for k in range(n // shortest):
        for cut in combinations(range(1, n), k):
            ends = [0, *cut, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                squares = sum(float(np.var(units[a:b])) * (b - a) for a, b in zip(ends, ends[1:]))
                cost = (round(squares + k * price * math.log(n) * variance, 9), k, cut)
                best = min(best or cost, cost)
    return list(best[2]) if best else []


def test_breaks_equal_all_cuttings():
    draw = random.Random(3)
    broken = 0
    for trial in range(120):
        levels = [draw.randint(0, 4) for _ in range(4)]
        units = [levels[i * 4 // 15] + draw.randint(0, trial % 3) for i in range(15)]
        want = cheapest(units, 3, 0.5)
        assert demand.level_breaks(np.array(units, float), 3, 0.5) == want
        broken += bool(want)
    assert 30 < broken < 120
    # Symmetric series: two cuttings cost the same, and the earlier one counts.
    assert demand.level_breaks(np.array([0, 0, 1, 0, 0], float), 2, 0.01) == cheapest([0, 0, 1, 0, 0], 2, 0.01) == [2]


def test_a_planted_change_of_level_is_found(spark):
    rows = [("A", "steady", "pos", d, 9) for d in range(200)]
    rows += [("A", "up", "pos", d, 9) for d in range(80, 200) for _ in range(3)] + [("A", "up", "pos", 0, 9)]
    found = demand.demand_breaks_by_product(sales(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("up", DAY + dt.timedelta(days=80), 1 / 80, 3.0)]


def test_shared_customers_are_close_to_the_exact_numbers(spark):
    # 30,000 customers in March in store, 20,000 of them and 15,000 others in April, none of them online.
    ids = spark.range(45_000)
    row = lambda lo, hi, channel, day: ids.where(f"id >= {lo} AND id < {hi}").selectExpr(
        "concat('T', id) AS transaction_id", f"'{channel}' AS channel_id", "if(id = 7, '', concat('C', id)) AS customer_id", "'P' AS product_id",
        f"DATE'{day}' AS sale_date", "9L AS sale_hour", "1L AS quantity", "1D AS unit_price", "1D AS revenue", "'completed' AS transaction_status", "'x' AS location")
    march, april, online = row(0, 30_000, "pos", "2025-03-09"), row(10_000, 45_000, "pos", "2025-04-30"), row(0, 10, "shopify", "2025-03-01")
    found = overlap.shared_customers(overlap.customer_summaries(march.union(march).union(april).union(online))).collect()
    want = {("pos", 3, "shopify", 3): (10, 29_990, 0), ("pos", 3, "pos", 4): (20_000, 10_000, 15_000), ("shopify", 3, "pos", 4): (0, 10, 35_000)}
    assert len(found) == 3
    for r in found:
        exact = want[r.channel_a, r.month_a.month, r.channel_b, r.month_b.month]
        assert all(abs(x - y) <= 0.05 * sum(exact) for x, y in zip((r.shared, r.only_a, r.only_b), exact))


def test_next_month_is_scored_by_earlier_months_alone(spark):
    # Regular customers buy about every other week, the others about twice a year.
    draw = random.Random(6)
    start = (dt.date(2025, 3, 1) - DAY).days
    rows = [(f"{'R' if c % 3 else 'S'}{c}", "P", "pos", day, 9) for c in range(300) for day in range(start - 300, start + 30)
            if draw.random() < (1 / 14 if c % 3 else 1 / 180)]
    month = dt.date(2025, 3, 1)
    table = sales(spark, rows)
    found, area = next_purchases.next_month_buyers(table, month, 6)
    scores = {r.customer_id: r for r in found.collect()}
    known = {c for c, _, _, day, _ in rows if day < start}
    bought = {c for c, _, _, day, _ in rows if day >= start}
    assert scores.keys() == known and {c for c, r in scores.items() if r.bought} == known & bought
    wins = [(a.buy_probability > b.buy_probability) + (a.buy_probability == b.buy_probability) / 2
            for a in scores.values() if a.bought for b in scores.values() if not b.bought]
    assert area >= 0.75 and abs(area - sum(wins) / len(wins)) < 1e-6

    # Without the month itself, nobody has bought, but the scores stay.
    blind, none = next_purchases.next_month_buyers(table.where(table.sale_date < month), month, 6)
    assert none is None and all(not r.bought and abs(r.buy_probability - scores[r.customer_id].buy_probability) < 1e-6 for r in blind.collect())
    assert next_purchases.next_month_buyers(table.limit(0), month)[0].collect() == []
