"""The ledger of sales and returns, from which revenue can be read net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.operators.after_sales import utc_date
from omnisales.operators.star import ONLINE, conformed_headers
from omnisales.operators.upserts import latest_versions
from omnisales.session import checkpoint

LEDGER_COLUMNS = ["channel_id", "entry_type", "entry_id", "transaction_id", "product_id", "booked_on", "units", "amount"]


def sale_entries(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """One entry per sold line and channel, on the day of the sale.

    A refund doesn't take back the sale: refunded orders count as completed ones do.
    """
    headers = conformed_headers(latest_versions(orders), pos).where(F.col("transaction_status").isin("completed", "refunded"))
    lines = items.dropDuplicates(["item_id"]).withColumnRenamed("order_id", "transaction_id")
    return headers.dropDuplicates(["channel_id", "transaction_id"]).join(lines, "transaction_id").select(
        "channel_id", F.lit("sale").alias("entry_type"), F.col("item_id").alias("entry_id"), "transaction_id", "product_id",
        cal.sale_date("sale_ts").alias("booked_on"), F.col("quantity").cast("long").alias("units"), F.col("line_total").alias("amount"),
    )


def net_sales_ledger(orders: DataFrame, pos: DataFrame, items: DataFrame, returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All sales and, as negative entries on the day they came back, the returns of lines sold online.

    The second table holds the returns without such a line. Copies of a row count once.
    """
    sales = checkpoint(sale_entries(orders, pos, items))
    sold = sales.where(F.col("channel_id") == ONLINE).select(
        F.col("entry_id").alias("item_id"), F.col("transaction_id").alias("_sold_in"), "product_id", F.lit(True).alias("_sold")
    )
    unique = returns.dropDuplicates(["return_id"])
    matched = checkpoint(unique.join(sold, "item_id", "left"))
    taken_back = matched.where("_sold").select(
        F.lit(ONLINE).alias("channel_id"), F.lit("return").alias("entry_type"), F.col("return_id").cast("string").alias("entry_id"),
        F.col("_sold_in").alias("transaction_id"), "product_id", utc_date(F.col("returned_at")).alias("booked_on"),
        (0 - F.col("quantity")).cast("long").alias("units"), (0 - F.col("refund_amount")).alias("amount"),
    )
    return sales.unionByName(taken_back), matched.where("_sold IS NULL").select(returns.columns)


NET_SALES_LEDGER_SQL = """
WITH head AS (
  SELECT 'shopify' AS channel_id, order_id AS id, CAST({online_time} AS DATE) AS d
  FROM (SELECT * FROM online_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1)
  WHERE source = 'shopify' AND status IN ('completed', 'refunded')
  UNION
  SELECT 'pos', transaction_id, CAST({store_time} AS DATE) FROM pos_transactions WHERE source = 'pos'
),
sale AS (
  SELECT h.channel_id, i.item_id, i.order_id, i.product_id, h.d, i.quantity, i.line_total
  FROM head h JOIN (SELECT DISTINCT ON (item_id) * FROM order_items) i ON i.order_id = h.id
)
SELECT channel_id, 'sale' AS entry_type, item_id AS entry_id, order_id AS transaction_id, product_id, d AS booked_on, quantity AS units, line_total AS amount
FROM sale
UNION ALL
SELECT 'shopify', 'return', CAST(r.return_id AS VARCHAR), s.order_id, s.product_id, CAST(timezone('UTC', r.returned_at) AS DATE), -r.quantity, 0 - r.refund_amount
FROM (SELECT DISTINCT ON (return_id) * FROM order_returns) r JOIN sale s ON s.item_id = r.item_id AND s.channel_id = 'shopify'
"""


def reference_sql() -> dict[str, str]:
    from omnisales.sqlcheck import sale_time_sql

    query = NET_SALES_LEDGER_SQL.replace("{online_time}", sale_time_sql("order_date"))
    return {"net_sales_ledger": query.replace("{store_time}", sale_time_sql("transaction_date"))}
