"""Reference SQL for DuckDB, used by the test suite as an independent oracle.

Each query that can state its result in SQL keeps that SQL as a constant beside
its Spark code. The constants read the raw tables by name, plus two shared
relations that :func:`duckdb_query` defines in front of them:

* ``fact_sales``: the unified fact (with helper columns ``revenue_cents`` and
  ``unit_price_cents`` holding exact cents);
* ``completed_sales``: its rows with status ``completed``.
"""

from __future__ import annotations


def sale_time_sql(column: str) -> str:
    """DuckDB form of the strict sale-time parse."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime(trim({column}), '%Y-%m-%d %H:%M:%S') END"
    )


def cents_sql(column: str) -> str:
    """Whole-cent double as integer cents."""
    return f"CAST(round({column} * 100) AS BIGINT)"


def money_sql(cents_sum: str) -> str:
    """Integer cents sum back to a euro double."""
    return f"(CAST({cents_sum} AS DOUBLE) / 100)"


def mean_sql(cents_sum: str, count: str) -> str:
    """Mean in cents rounded half away from zero, as euros; null over no values."""
    s, n = cents_sum, count
    return (
        f"(CASE WHEN ({n}) > 0 THEN CAST(sign({s}) * ((2 * abs(CAST({s} AS HUGEINT)) + ({n})) // (2 * ({n}))) "
        f"AS DOUBLE) / 100 END)"
    )


def fact_sales_sql() -> str:
    ot = sale_time_sql("order_date")
    pt = sale_time_sql("transaction_date")
    return f"""
SELECT h.transaction_id, h.channel_id, h.customer_id, i.product_id,
       CAST(h.sale_ts AS DATE) AS sale_date, CAST(hour(h.sale_ts) AS BIGINT) AS sale_hour,
       i.quantity, i.unit_price, i.line_total AS revenue, h.transaction_status, h.location,
       {cents_sql('i.line_total')} AS revenue_cents, {cents_sql('i.unit_price')} AS unit_price_cents
FROM (
  SELECT order_id AS transaction_id, 'shopify' AS channel_id, customer_id, {ot} AS sale_ts,
         status AS transaction_status, shipping_city AS location
  FROM online_orders WHERE source = 'shopify'
  UNION ALL
  SELECT transaction_id, 'pos' AS channel_id, customer_id, {pt} AS sale_ts,
         'completed' AS transaction_status, store_location AS location
  FROM pos_transactions WHERE source = 'pos'
) h JOIN order_items i ON i.order_id = h.transaction_id
"""


def duckdb_query(body: str) -> str:
    """Wrap a reference query so that it can refer to ``fact_sales`` and ``completed_sales``."""
    return (
        f"WITH fact_sales AS ({fact_sales_sql()}),\n"
        "completed_sales AS (SELECT * FROM fact_sales WHERE transaction_status = 'completed')\n"
        f"SELECT * FROM ({body}) AS result"
    )
