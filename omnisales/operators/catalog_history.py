"""Catalog versions of products over time, and what selling below the catalog price costs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import completed_sales

LISTING = ["name", "category", "price", "channel"]


def version_periods(versions: DataFrame) -> DataFrame:
    """Each distinct listing of a product in a row, with the days from and to which it was valid.

    The greatest ``version_id`` of a product and day counts, and versions that
    change nothing are merged into the one before. The last period is open.
    """
    per_day = versions.groupBy("product_id", "valid_from").agg(
        F.max(F.struct("version_id", F.struct(*LISTING).alias("listing"))).getField("listing").alias("listing")
    )
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    changes = per_day.withColumn("_before", F.lag("listing").over(in_time)).where(
        F.col("_before").isNull() | ~F.col("listing").eqNullSafe(F.col("_before"))
    )
    return changes.select(
        "product_id", "listing.*", "valid_from", F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to")
    )


def dim_products_history(versions: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The product dimension with history: one row per product and period."""
    return version_periods(versions).select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        F.col("price").cast("double").alias("unit_price"),
        "channel",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        (F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")).alias("loaded_at"),
    )


def markdown_by_category_month(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Completed sales at the catalog price of their day against the money charged.

    Sales are summed per product and day before they meet the catalog, so the
    join sees at most one row per product and day, however well a product sells.
    """
    priced = F.col("sale_date").isNotNull() & F.col("quantity").isNotNull() & F.col("revenue").isNotNull()
    per_day = completed_sales(fact).where(priced).groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("_units"), money.sum_money("revenue").alias("_cents")
    )
    listed = version_periods(versions).where(F.col("price").isNotNull()).withColumnRenamed("product_id", "_product")
    valid = (F.col("sale_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("sale_date") <= F.col("valid_to")))
    totals = per_day.join(listed, (F.col("product_id") == F.col("_product")) & valid).groupBy(
        "category", cal.year_of("sale_date").alias("year"), cal.month_of("sale_date").alias("month")
    ).agg(
        F.sum("_units").alias("units"),
        F.sum("_cents").alias("_cents"),
        F.sum(F.col("_units") * money.to_cents("price")).alias("_list"),
    )
    return totals.select(
        "category", "year", "month", "units",
        money.from_cents("_cents").alias("revenue"),
        money.from_cents("_list").alias("list_value"),
        money.from_cents(F.col("_list") - F.col("_cents")).alias("markdown"),
        money.ratio(F.col("_list") - F.col("_cents"), "_list").alias("markdown_share"),
    )


MARKDOWN_BY_CATEGORY_MONTH_SQL = """
WITH daily AS (
  SELECT * FROM product_versions QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY version_id DESC) = 1
),
marked AS (
  SELECT *, row_number() OVER w AS i, lag(name) OVER w AS n0, lag(category) OVER w AS c0, lag(price) OVER w AS p0,
         lag(channel) OVER w AS h0
  FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
),
changed AS (
  SELECT product_id, category, price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS next_from
  FROM marked
  WHERE i = 1 OR name IS DISTINCT FROM n0 OR category IS DISTINCT FROM c0 OR price IS DISTINCT FROM p0 OR channel IS DISTINCT FROM h0
),
sums AS (
  SELECT c.category, CAST(year(s.sale_date) AS BIGINT) AS year, CAST(month(s.sale_date) AS BIGINT) AS month,
         CAST(sum(s.quantity) AS BIGINT) AS units, sum(s.revenue_cents) AS paid,
         sum(s.quantity * CAST(round(c.price * 100) AS BIGINT)) AS listed
  FROM completed_sales s JOIN changed c ON c.product_id = s.product_id AND s.sale_date >= c.valid_from
       AND (c.next_from IS NULL OR s.sale_date < c.next_from)
  WHERE s.quantity IS NOT NULL AND s.revenue IS NOT NULL AND c.price IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT category, year, month, units, CAST(paid AS DOUBLE) / 100 AS revenue, CAST(listed AS DOUBLE) / 100 AS list_value,
       CAST(listed - paid AS DOUBLE) / 100 AS markdown,
       CASE WHEN listed != 0 THEN CAST(listed - paid AS DOUBLE) / CAST(listed AS DOUBLE) END AS markdown_share
FROM sums
"""


def reference_sql() -> dict[str, str]:
    return {"markdown_by_category_month": MARKDOWN_BY_CATEGORY_MONTH_SQL}
