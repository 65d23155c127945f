"""Product analytics over completed sales.

Sales are summed per product id (and month or category) before any catalog
join. A product on a large share of the lines is then combined map-side, and
the catalog join sees one row per product id. Rankings are windows partitioned
by category or month over those per-product totals, so a window never holds
more rows than the catalog has products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import completed_sales


def unsold_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog ids that no completed sale mentions, with their number of channels."""
    sold = completed_sales(fact).select("product_id").where(F.col("product_id").isNotNull()).distinct()
    catalog = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.countDistinct("channel").alias("channel_count")
    )
    return catalog.join(sold, "product_id", "left_anti")


def _category_pairs(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category").where(F.col("product_id").isNotNull()).distinct()


def top_products_per_category(fact: DataFrame, products: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` best-selling product ids by completed revenue per category, ties included."""
    per_id = completed_sales(fact).groupBy("product_id").agg(
        F.coalesce(money.sum_money("revenue"), F.lit(0)).alias("_cents"),
        F.sum("quantity").alias("units"),
    )
    joined = per_id.join(_category_pairs(products), "product_id")
    ranked = joined.withColumn("rank", F.rank().over(Window.partitionBy("category").orderBy(F.desc("_cents"))))
    return ranked.where(F.col("rank") <= top).select(
        "category", "product_id", money.from_cents("_cents").alias("revenue"), "units", F.col("rank").cast("int")
    ).orderBy("category", "rank", "product_id")


def top_products_by_month(fact: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` product ids by completed units in each calendar month, ties included."""
    sales = completed_sales(fact).where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
    g = sales.groupBy(
        cal.year_of("sale_date").alias("year"), cal.month_of("sale_date").alias("month"), "product_id"
    ).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        money.sum_money("revenue").alias("_cents"),
    )
    ranked = g.withColumn("rank", F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("units"))))
    return ranked.where(F.col("rank") <= top).select(
        "year", "month", "product_id", F.col("units").cast("long"),
        money.from_cents("_cents").alias("revenue"), F.col("rank").cast("int"),
    ).orderBy("year", "month", "rank", "product_id")


def revenue_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Completed units, revenue and transactions per catalog category and month."""
    sales = completed_sales(fact).where(F.col("sale_date").isNotNull())
    per_txn = sales.groupBy(
        "product_id", cal.month_start("sale_date").alias("_month"), "transaction_id"
    ).agg(F.sum("quantity").alias("_units"), money.sum_money("revenue").alias("_cents"))
    joined = per_txn.join(_category_pairs(products), "product_id")
    g = joined.groupBy("category", "_month").agg(
        F.sum("_units").alias("units"),
        F.sum("_cents").alias("_cents"),
        F.countDistinct("transaction_id").alias("num_transactions"),
    )
    return g.select(
        "category", cal.year_of("_month").alias("year"), cal.month_of("_month").alias("month"),
        "units", money.from_cents("_cents").alias("revenue"), "num_transactions",
    ).orderBy("category", "year", "month")


# Below this variance of log prices the prices count as unchanged and no slope is fitted.
PRICE_VARIANCE_FLOOR = 1e-12


def category_channel_price_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units and average unit price per category and channel, with a price elasticity.

    Per category, channel and month: completed units, revenue and the average
    unit price paid (revenue over units). The elasticity of a category in a
    channel is the least-squares slope of log units on log average price over
    its months with positive units and revenue; it is null with fewer than two
    such months or no change in price. Sales are summed per product, channel and
    month before the catalog join, so the join sees one row per product and
    month whatever the number of lines.
    """
    sales = completed_sales(fact).where(F.col("sale_date").isNotNull())
    per_product = sales.groupBy("product_id", "channel_id", cal.month_start("sale_date").alias("_month")).agg(
        F.sum("quantity").alias("_units"), money.sum_money("revenue").alias("_cents")
    )
    joined = per_product.join(_category_pairs(products), "product_id")
    monthly = joined.groupBy("category", "channel_id", "_month").agg(
        F.sum("_units").alias("units"), F.sum("_cents").alias("_cents")
    )
    price = money.from_cents("_cents") / F.col("units")
    monthly = monthly.withColumn("avg_unit_price", F.when(F.col("units") > 0, price))
    usable = (F.col("units") > 0) & (F.col("_cents") > 0)
    log_units = F.when(usable, F.log(F.col("units").cast("double")))
    log_price = F.when(usable, F.log("avg_unit_price"))
    fit = monthly.groupBy("category", "channel_id").agg(
        F.regr_slope(log_units, log_price).alias("_slope"),
        F.count(log_price).alias("_n"),
        F.var_pop(log_price).alias("_var"),
    )
    defined = (F.col("_n") >= 2) & (F.col("_var") > F.lit(PRICE_VARIANCE_FLOOR))
    slope = fit.select("category", "channel_id", F.when(defined, F.col("_slope")).alias("elasticity"))
    return monthly.join(slope, ["category", "channel_id"]).select(
        "category", "channel_id", cal.year_of("_month").alias("year"), cal.month_of("_month").alias("month"),
        "units", money.from_cents("_cents").alias("revenue"), "avg_unit_price", "elasticity",
    )


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, count(DISTINCT channel) AS channel_count
FROM products WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM completed_sales WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH p AS (SELECT product_id, CAST(coalesce(sum(revenue_cents), 0) AS BIGINT) AS cents,
                  CAST(sum(quantity) AS BIGINT) AS units
           FROM completed_sales GROUP BY product_id),
c AS (SELECT DISTINCT product_id, category FROM products WHERE product_id IS NOT NULL),
r AS (SELECT c.category, p.product_id, p.cents, p.units,
             rank() OVER (PARTITION BY c.category ORDER BY p.cents DESC) AS rnk
      FROM p JOIN c USING (product_id))
SELECT category, product_id, CAST(cents AS DOUBLE) / 100 AS revenue, units, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 3
"""

TOP_PRODUCTS_BY_MONTH_SQL = """
WITH g AS (SELECT year(sale_date) AS year, month(sale_date) AS month, product_id,
                  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, sum(revenue_cents) AS cents
           FROM completed_sales WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY year, month ORDER BY units DESC) AS rnk FROM g)
SELECT year, month, product_id, units, CAST(cents AS DOUBLE) / 100 AS revenue, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 5
"""

REVENUE_BY_CATEGORY_MONTH_SQL = """
WITH c AS (SELECT DISTINCT product_id, category FROM products WHERE product_id IS NOT NULL)
SELECT c.category, year(f.sale_date) AS year, month(f.sale_date) AS month,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.revenue_cents) AS DOUBLE) / 100 AS revenue,
       count(DISTINCT f.transaction_id) AS num_transactions
FROM completed_sales f JOIN c USING (product_id)
WHERE f.sale_date IS NOT NULL GROUP BY 1, 2, 3
"""


CATEGORY_CHANNEL_PRICE_ELASTICITY_SQL = """
WITH cp AS (SELECT DISTINCT product_id, category FROM products WHERE product_id IS NOT NULL),
m AS (SELECT cp.category, s.channel_id, date_trunc('month', s.sale_date) AS mo,
             sum(s.quantity) AS units, sum(s.revenue_cents) AS cents
      FROM completed_sales s JOIN cp ON cp.product_id = s.product_id
      WHERE s.sale_date IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT *, CASE WHEN units > 0 THEN (cents / 100.0) / units END AS avg_unit_price FROM m),
u AS (SELECT category, channel_id, ln(units) AS y, ln(avg_unit_price) AS x FROM p WHERE units > 0 AND cents > 0),
f AS (SELECT category, channel_id, regr_slope(y, x) AS slope, count(x) AS n, var_pop(x) AS v FROM u GROUP BY 1, 2),
e AS (SELECT k.category, k.channel_id, CASE WHEN f.n >= 2 AND f.v > 1e-12 THEN f.slope END AS elasticity
      FROM (SELECT DISTINCT category, channel_id FROM p) k
      LEFT JOIN f ON f.category = k.category AND f.channel_id = k.channel_id)
SELECT p.category, p.channel_id, year(p.mo) AS year, month(p.mo) AS month, CAST(p.units AS BIGINT) AS units,
       CAST(p.cents AS DOUBLE) / 100 AS revenue, p.avg_unit_price, e.elasticity
FROM p JOIN e USING (category, channel_id)
"""


def reference_sql() -> dict[str, str]:
    return {
        "unsold_products": UNSOLD_PRODUCTS_SQL,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
        "top_products_by_month": TOP_PRODUCTS_BY_MONTH_SQL,
        "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
        "category_channel_price_elasticity": CATEGORY_CHANNEL_PRICE_ELASTICITY_SQL,
    }
