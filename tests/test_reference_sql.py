"""Every job with reference SQL returns exactly what DuckDB computes over the same tables.

Run on the smallest data folder and on the odd-row folder (nulls, repeated
rows and repeated keys), so both the plain path and the dirty cases count.
"""

from __future__ import annotations

import pytest

from omnisales.jobs import JOBS, reference_sql
from oracle import assert_same_rows

SQL = reference_sql()
ORDERED = {"v_revenue_by_channel", "v_sales_by_weekday", "revenue_for_date_range"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_small_data(spark, sf0001, name):
    assert_same_rows(JOBS[name](spark, sf0001), sf0001, SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), odd_dir, SQL[name], ordered=name in ORDERED)
