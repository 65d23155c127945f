"""Sketches within their stated error, and frequent product sets against brute-force counting."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from omnisales.operators import baskets, star
from omnisales.sources.raw import RawTables


def completed(spark, folder):
    t = RawTables(spark, folder)
    return t.fact


def test_distinct_customer_estimates_within_five_percent(spark, sf001):
    fact = completed(spark, sf001)
    est = {(r.channel_id, r.year, r.month): r.approx_customers for r in baskets.approx_distinct_customers_by_month(fact).collect()}
    exact = {}
    for r in star.completed_sales(fact).where("sale_date is not null").select("channel_id", "sale_date", "customer_id").collect():
        exact.setdefault((r.channel_id, r.sale_date.year, r.sale_date.month), set()).add(r.customer_id)
    assert est.keys() == exact.keys()
    for k, ids in exact.items():
        n = len(ids - {None})
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    fact = completed(spark, sf001)
    values = {}
    for r in baskets.transaction_values(fact).collect():
        values.setdefault(r.channel_id, []).append(r._cents / 100)
    for r in baskets.approx_basket_quantiles(fact).collect():
        v = sorted(values[r.channel_id])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert ranks and min(abs(rank - r.quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    fact = completed(spark, sf001)
    lines = [r.product_id for r in star.completed_sales(fact).where("product_id is not null").select("product_id").collect()]
    counts, n = Counter(lines), len(lines)
    got = {r.product_id: r.estimated_lines for r in baskets.approx_heavy_hitter_products(fact).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


def brute_force_sets(basket_sets, min_count):
    found = {}
    level = Counter(frozenset([p]) for b in basket_sets for p in b)
    size = 1
    while level:
        frequent = {s: c for s, c in level.items() if c >= min_count}
        found.update(frequent)
        size += 1
        items = sorted({p for s in frequent for p in s})
        candidates = Counter()
        for b in basket_sets:
            kept = sorted(set(b) & set(items))
            for combo in itertools.combinations(kept, size):
                s = frozenset(combo)
                if all(frozenset(sub) in frequent for sub in itertools.combinations(combo, size - 1)):
                    candidates[s] += 1
        level = candidates
    return found


def test_frequent_itemsets_match_brute_force(spark, sf0001):
    fact = completed(spark, sf0001)
    bs = [set(r.items) for r in baskets.baskets(fact).collect()]
    n = len(bs)
    want = brute_force_sets(bs, max(1, math.ceil(0.002 * n - 1e-9)))
    got = {frozenset(r.itemset): (r.size, r.baskets) for r in baskets.frequent_itemsets(fact).collect()}
    assert got == {s: (len(s), c) for s, c in want.items()}
