"""Stand-in tables keep their laws: ids, shares, distinct picks and totals, the same on any layout."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from omnisales.operators import quality
from omnisales.plans.warehouse import RAW_SCHEMAS

N, SEED = 2000, 7
CHANNELS = ("both", "online", "instore")


def assert_shares(values, shares: dict) -> None:
    """Every share lies within four standard deviations of its target."""
    counts, n = Counter(values), len(values)
    assert set(counts) <= set(shares)
    for value, p in shares.items():
        assert abs(counts[value] - p * n) <= 4 * math.sqrt(p * (1 - p) * n) + 1, value


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def customers(spark):
    # made-up customers, one of them repeated and one without an id
    people = [(f"C{i:03d}", f"Buyer {i}", None, ("Paris", "Lyon")[i % 2], "True") for i in range(20)]
    return spark.createDataFrame([*people, people[0], (None, "No Id", None, "Paris", None)], RAW_SCHEMAS["customers"])


@pytest.fixture(scope="module")
def products(spark):
    catalog = [(f"P{i}", f"Item {i}", "Food", 1.15 + i, CHANNELS[i % 3]) for i in range(9)]
    return spark.createDataFrame([*catalog, catalog[0]], RAW_SCHEMAS["products"])


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([("North",), ("South",), ("South",), (None,)], "store_location string")


def test_one_whole_row_per_customer_id(spark):
    # made-up exports of the same customers with changed and missing fields
    given = [("C1", "Ada", None, "Paris", "True"), ("C1", "Ada", "a@x", "Lyon", None), ("c1", "Kim", None, None, None),
             (None, "No Id", None, None, None), ("C1", "Ada", None, "Paris", "True")]
    out = rows(quality.dedupe_customers(spark.createDataFrame(given, RAW_SCHEMAS["customers"])))
    assert [r[0] for r in out] == ["C1", "c1"] and set(out) <= set(given)
