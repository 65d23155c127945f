"""SQL of the four report views over the stored star tables.

A lasting view has to be SQL text. These queries give the rows of the operators
of the same names in :mod:`omnisales.operators.reports`; ``{db}`` stands for the
namespace that holds the tables.
"""

from __future__ import annotations

REVENUE_CENTS = "sum(CAST(round(revenue * 100) AS BIGINT))"


def mean(cents: str, count: str) -> str:
    """Mean of whole cents in euros, to 2 places; null over no values."""
    return f"CAST(round(CAST({cents} AS DECIMAL(20, 0)) / CAST(nullif({count}, 0) AS DECIMAL(20, 0))) AS BIGINT) / 100D"


# Month and weekday follow from the sale date, so neither view reads the date dimension.
V_REVENUE_BY_CHANNEL = f"""
WITH monthly AS (
  SELECT channel_id, trunc(sale_date, 'MM') AS month_start, count(DISTINCT transaction_id) AS num_transactions,
         {REVENUE_CENTS} AS cents, count(revenue) AS n
  FROM {{db}}.fact_sales WHERE transaction_status = 'completed' AND sale_date IS NOT NULL GROUP BY channel_id, month_start
)
SELECT channel_name, CAST(year(month_start) AS BIGINT) AS year, CAST(month(month_start) AS BIGINT) AS month,
       date_format(month_start, 'MMMM') AS month_name, num_transactions, cents / 100D AS total_revenue,
       {mean('cents', 'n')} AS avg_basket_size
FROM monthly JOIN {{db}}.dim_channels USING (channel_id)
ORDER BY year, month, channel_name
"""

V_TOP_PRODUCTS = f"""
WITH sold AS (
  SELECT product_id, sum(quantity) AS units, {REVENUE_CENTS} AS cents,
         sum(CAST(round(unit_price * 100) AS BIGINT)) AS price_cents, count(unit_price) AS prices
  FROM {{db}}.fact_sales WHERE transaction_status = 'completed' GROUP BY product_id
)
SELECT p.product_name, p.category, sum(s.units) AS units_sold, sum(s.cents) / 100D AS total_revenue,
       {mean('sum(s.price_cents)', 'sum(s.prices)')} AS avg_price
FROM sold s JOIN {{db}}.dim_products p ON p.product_id = s.product_id
GROUP BY p.product_name, p.category
ORDER BY total_revenue DESC NULLS LAST, product_name, category
"""

V_SALES_BY_WEEKDAY = f"""
WITH weekly AS (
  SELECT CAST(dayofweek(sale_date) AS BIGINT) AS day_of_week, min(sale_date) AS any_day,
         count(DISTINCT transaction_id) AS num_transactions, {REVENUE_CENTS} AS cents
  FROM {{db}}.fact_sales WHERE transaction_status = 'completed' AND sale_date IS NOT NULL GROUP BY day_of_week
)
SELECT date_format(any_day, 'EEEE') AS day_name, day_of_week, day_of_week IN (1, 7) AS is_weekend, num_transactions,
       cents / 100D AS total_revenue
FROM weekly ORDER BY day_of_week
"""

# Anonymous sales stay out of the join: they are too many for one key.
V_CUSTOMER_SEGMENTS = f"""
WITH sold AS (
  SELECT customer_id, transaction_id, {REVENUE_CENTS} AS cents, count(revenue) AS n
  FROM {{db}}.fact_sales WHERE transaction_status = 'completed' GROUP BY customer_id, transaction_id
),
listed AS (
  SELECT customer_id, count(*) AS entries, count_if(is_loyalty_member) AS loyal FROM {{db}}.dim_customers GROUP BY customer_id
),
known AS (
  SELECT s.*, coalesce(l.entries, 1) AS entries, coalesce(l.loyal, 0) AS loyal
  FROM (SELECT * FROM sold WHERE customer_id != 'ANONYMOUS') s LEFT JOIN listed l ON l.customer_id = s.customer_id
),
weighted AS (
  SELECT 'Anonymous' AS segment, transaction_id, cents, n,
         coalesce((SELECT max(entries) FROM listed WHERE customer_id = 'ANONYMOUS'), 1) AS weight
  FROM sold WHERE customer_id = 'ANONYMOUS'
  UNION ALL SELECT 'Registered', transaction_id, cents, n, 1 FROM sold WHERE customer_id IS NULL
  UNION ALL SELECT 'Loyalty Member', transaction_id, cents, n, loyal FROM known WHERE loyal > 0
  UNION ALL SELECT 'Registered', transaction_id, cents, n, entries - loyal FROM known WHERE entries > loyal
)
SELECT segment AS customer_segment, count(DISTINCT transaction_id) AS num_transactions,
       sum(cents * weight) / 100D AS total_revenue, {mean('sum(cents * weight)', 'sum(n * weight)')} AS avg_spend_per_transaction
FROM weighted GROUP BY segment
"""

REPORT_VIEWS = {
    "v_revenue_by_channel": V_REVENUE_BY_CHANNEL,
    "v_top_products": V_TOP_PRODUCTS,
    "v_sales_by_weekday": V_SALES_BY_WEEKDAY,
    "v_customer_segments": V_CUSTOMER_SEGMENTS,
}
