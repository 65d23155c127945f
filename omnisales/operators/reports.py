"""Report views and load checks over the sales fact.

Reports read completed sales only. Their quirks are the model's, kept on purpose:

* ``avg_basket_size`` and ``avg_spend_per_transaction`` are means per fact row
  (per sale line), not revenue divided by transactions.
* ``v_top_products`` merges products by name and category, not by id, and its
  ``avg_price`` is the plain mean of the charged price, ignoring quantity.
* In ``v_customer_segments`` the ``ANONYMOUS`` sentinel is tested first, then
  the loyalty flag; a null id, an unknown id and a null flag are ``Registered``.

The checks read every status. Money is summed in exact cents (see
:mod:`omnisales.functions.money`).

Calendar attributes of a sale are computed from its date with the same
expressions the date dimension uses. The dimension holds exactly one row per
date of every header, so this equals the lookup join and needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import completed_sales


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sale_date").isNotNull())


def v_revenue_by_channel(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Monthly completed revenue per channel, in calendar order.

    The channel dimension is a two-row constant, so it is broadcast.
    """
    sales = _dated(completed_sales(fact)).join(F.broadcast(channels), "channel_id")
    d = F.col("sale_date")
    g = sales.groupBy(
        "channel_name",
        cal.year_of(d).alias("year"),
        cal.month_of(d).alias("month"),
        cal.month_name(d).alias("month_name"),
    ).agg(
        F.countDistinct("transaction_id").alias("num_transactions"),
        money.sum_money("revenue").alias("_cents"),
        F.count("revenue").alias("_n"),
    )
    return g.select(
        "channel_name", "year", "month", "month_name", "num_transactions",
        money.from_cents("_cents").alias("total_revenue"),
        money.mean_money("_cents", "_n").alias("avg_basket_size"),
    ).orderBy("year", "month", "channel_name")


def v_top_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Completed units and revenue per product name and category, highest revenue first.

    Sales are summed per product id before the product join, so a product on a
    large share of the lines is combined map-side and the join only sees one
    row per id. Every dimension row of an id then receives that id's totals,
    which reproduces how repeated ids multiply a sale.
    """
    per_id = completed_sales(fact).groupBy("product_id").agg(
        F.sum("quantity").alias("_units"),
        money.sum_money("revenue").alias("_cents"),
        money.sum_money("unit_price").alias("_price_cents"),
        F.count("unit_price").alias("_price_n"),
    )
    dims = products.select("product_id", "product_name", "category")
    g = per_id.join(dims, "product_id").groupBy("product_name", "category").agg(
        F.sum("_units").alias("units_sold"),
        F.sum("_cents").alias("_cents"),
        F.sum("_price_cents").alias("_price_cents"),
        F.sum("_price_n").alias("_price_n"),
    )
    return g.select(
        "product_name", "category", "units_sold",
        money.from_cents("_cents").alias("total_revenue"),
        money.mean_money("_price_cents", "_price_n").alias("avg_price"),
    ).orderBy(F.desc_nulls_last("total_revenue"), "product_name", "category")


def v_sales_by_weekday(fact: DataFrame) -> DataFrame:
    """Completed transactions and revenue per day of the week, Sunday first."""
    d = F.col("sale_date")
    g = _dated(completed_sales(fact)).groupBy(
        cal.day_name(d).alias("day_name"),
        cal.day_of_week(d).alias("day_of_week"),
        cal.is_weekend(d).alias("is_weekend"),
    ).agg(
        F.countDistinct("transaction_id").alias("num_transactions"),
        money.sum_money("revenue").alias("_cents"),
    )
    return g.select(
        "day_name", "day_of_week", "is_weekend", "num_transactions",
        money.from_cents("_cents").alias("total_revenue"),
    ).orderBy("day_of_week")


def v_customer_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed transactions, revenue and mean line spend per customer segment.

    The left join to the customer dimension repeats a sale once per dimension
    row of its id. Instead of materializing those copies, the dimension is
    reduced to one row per id holding how many of its rows are loyal and how
    many are not; each sale then contributes to a segment with that weight.
    Sales are first combined per (customer, transaction), so a hot id such as
    ``ANONYMOUS`` reaches the join as few rows, and the join is many-to-one.
    """
    weights = customers.groupBy("customer_id").agg(
        F.sum(F.when(F.col("is_loyalty_member"), 1).otherwise(0)).alias("_loyal"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_txn = completed_sales(fact).groupBy("customer_id", "transaction_id").agg(
        money.sum_money("revenue").alias("_cents"),
        F.count("revenue").alias("_n"),
    )
    # Sales without a known buyer skip the join: they are too many for one key.
    nameless = F.col("customer_id").isNull() | (F.col("customer_id") == "ANONYMOUS")
    listed = weights.where(F.col("customer_id") == "ANONYMOUS")
    known = F.col("customer_id").isNotNull()
    direct = per_txn.where(nameless).select(
        *per_txn.columns, *(F.when(known, listed.select(F.max(c)).scalar()).alias(c) for c in ("_loyal", "_rows"))
    )
    j = per_txn.where(~nameless).join(weights, "customer_id", "left").unionByName(direct)
    rows = F.coalesce(F.col("_rows"), F.lit(1))
    loyal = F.coalesce(F.col("_loyal"), F.lit(0))
    anonymous = F.col("customer_id") == "ANONYMOUS"
    segments = F.when(
        anonymous,
        F.array(F.struct(F.lit("Anonymous").alias("segment"), rows.alias("weight"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("Loyalty Member").alias("segment"), loyal.alias("weight")),
            F.struct(F.lit("Registered").alias("segment"), (rows - loyal).alias("weight")),
        )
    )
    exploded = j.select("transaction_id", "_cents", "_n", F.explode(segments).alias("s")).where(
        F.col("s.weight") > 0
    )
    g = exploded.groupBy(F.col("s.segment").alias("customer_segment")).agg(
        F.countDistinct("transaction_id").alias("num_transactions"),
        F.sum(F.col("_cents") * F.col("s.weight")).alias("_cents"),
        F.sum(F.col("_n") * F.col("s.weight")).alias("_n"),
    )
    return g.select(
        "customer_segment", "num_transactions",
        money.from_cents("_cents").alias("total_revenue"),
        money.mean_money("_cents", "_n").alias("avg_spend_per_transaction"),
    )


def check_row_count(fact: DataFrame) -> DataFrame:
    """Load check: number of fact rows, all statuses."""
    return fact.agg(F.count(F.lit(1)).alias("row_count"))


def check_channel_totals(fact: DataFrame) -> DataFrame:
    """Load check: fact rows and revenue per channel, all statuses."""
    g = fact.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("rows"), money.sum_money("revenue").alias("_cents")
    )
    return g.select("channel_id", "rows", money.from_cents("_cents").alias("revenue")).orderBy("channel_id")


def check_date_range(fact: DataFrame) -> DataFrame:
    """Load check: first and last sale date."""
    return fact.agg(F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))


V_REVENUE_BY_CHANNEL_SQL = """
SELECT CASE f.channel_id WHEN 'shopify' THEN 'Online (Shopify)' WHEN 'pos' THEN 'In-Store (POS)' END AS channel_name,
       year(f.sale_date) AS year, month(f.sale_date) AS month, strftime(f.sale_date, '%B') AS month_name,
       count(DISTINCT f.transaction_id) AS num_transactions,
       CAST(sum(f.revenue_cents) AS DOUBLE) / 100 AS total_revenue,
       {mean} AS avg_basket_size
FROM completed_sales f
WHERE f.sale_date IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY year, month, channel_name
"""

V_TOP_PRODUCTS_SQL = """
SELECT p.name AS product_name, p.category,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sum(f.revenue_cents) AS DOUBLE) / 100 AS total_revenue,
       {mean} AS avg_price
FROM completed_sales f JOIN products p ON f.product_id = p.product_id
GROUP BY p.name, p.category
ORDER BY total_revenue DESC NULLS LAST
"""

V_SALES_BY_WEEKDAY_SQL = """
SELECT strftime(sale_date, '%A') AS day_name, CAST(dayofweek(sale_date) + 1 AS BIGINT) AS day_of_week,
       dayofweek(sale_date) IN (0, 6) AS is_weekend,
       count(DISTINCT transaction_id) AS num_transactions,
       CAST(sum(revenue_cents) AS DOUBLE) / 100 AS total_revenue
FROM completed_sales WHERE sale_date IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY day_of_week
"""

V_CUSTOMER_SEGMENTS_SQL = """
WITH dim AS (
  SELECT customer_id,
         CASE lower(trim(loyalty_member)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_loyalty_member
  FROM customers WHERE customer_id IS NOT NULL
)
SELECT CASE WHEN f.customer_id = 'ANONYMOUS' THEN 'Anonymous'
            WHEN c.is_loyalty_member THEN 'Loyalty Member' ELSE 'Registered' END AS customer_segment,
       count(DISTINCT f.transaction_id) AS num_transactions,
       CAST(sum(f.revenue_cents) AS DOUBLE) / 100 AS total_revenue,
       {mean} AS avg_spend_per_transaction
FROM completed_sales f LEFT JOIN dim c ON f.customer_id = c.customer_id
GROUP BY 1
"""

FACT_SALES_SQL = """
SELECT transaction_id, channel_id, customer_id, product_id, sale_date, sale_hour, quantity, unit_price, revenue,
       transaction_status, location
FROM fact_sales
"""

DIM_DATE_SQL = """
SELECT d AS sale_date, CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, strftime(d, '%B') AS month_name,
       CAST(strftime(d, '%U') AS BIGINT) AS week_number, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       strftime(d, '%A') AS day_name, coalesce(dayofweek(d) IN (0, 6), FALSE) AS is_weekend
FROM (SELECT CAST({online_time} AS DATE) AS d FROM online_orders
      UNION SELECT CAST({store_time} AS DATE) FROM pos_transactions)
ORDER BY sale_date NULLS FIRST
"""

CHECK_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM fact_sales"

CHECK_CHANNEL_TOTALS_SQL = """
SELECT channel_id, count(*) AS rows, CAST(sum(revenue_cents) AS DOUBLE) / 100 AS revenue
FROM fact_sales GROUP BY channel_id ORDER BY channel_id
"""

CHECK_DATE_RANGE_SQL = "SELECT min(sale_date) AS first_sale, max(sale_date) AS last_sale FROM fact_sales"


def _with_mean(sql: str, cents: str, count: str) -> str:
    from omnisales.sqlcheck import mean_sql

    return sql.replace("{mean}", mean_sql(cents, count))


def reference_sql() -> dict[str, str]:
    """DuckDB reference SQL of the reports and checks (bodies over ``fact_sales``)."""
    from omnisales.sqlcheck import sale_time_sql

    dim_date = DIM_DATE_SQL.replace("{online_time}", sale_time_sql("order_date")).replace(
        "{store_time}", sale_time_sql("transaction_date")
    )
    return {
        "fact_sales": FACT_SALES_SQL,
        "dim_date": dim_date,
        "v_revenue_by_channel": _with_mean(V_REVENUE_BY_CHANNEL_SQL, "sum(f.revenue_cents)", "count(f.revenue_cents)"),
        "v_top_products": _with_mean(V_TOP_PRODUCTS_SQL, "sum(f.unit_price_cents)", "count(f.unit_price_cents)"),
        "v_sales_by_weekday": V_SALES_BY_WEEKDAY_SQL,
        "v_customer_segments": _with_mean(V_CUSTOMER_SEGMENTS_SQL, "sum(f.revenue_cents)", "count(f.revenue_cents)"),
        "check_row_count": CHECK_ROW_COUNT_SQL,
        "check_channel_totals": CHECK_CHANNEL_TOTALS_SQL,
        "check_date_range": CHECK_DATE_RANGE_SQL,
    }
