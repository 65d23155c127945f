"""What happens after a sale: payments at the till, returned lines, and months that change once closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import completed_sales, conformed_headers

# A month's books close at midnight UTC before this day of the next month.
CLOSING_DAY = 5


def utc_date(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def reconcile_till_payments(pos: DataFrame, payments: DataFrame) -> DataFrame:
    """Per store transaction: the stated total, what was paid, and whether the two agree."""
    sales = pos.select("transaction_id", "total_amount", "transaction_date").dropDuplicates(["transaction_id"])
    paid = payments.select("payment_id", "transaction_id", "amount", "paid_at").dropDuplicates(["payment_id"]).groupBy(
        "transaction_id"
    ).agg(F.count(F.lit(1)).alias("_payments"), money.sum_money("amount").alias("_paid"), F.min("paid_at").alias("_first"))
    both = sales.withColumn("_sold", F.lit(True)).join(paid, "transaction_id", "full")
    outcome = (
        F.when(F.col("_sold").isNull(), "no sale")
        .when(F.col("_payments").isNull(), "unpaid")
        .when(F.col("_paid") == money.to_cents("total_amount"), "matched")
        .otherwise("differs")
    )
    sold_at = cal.as_utc_instant(cal.sale_time("transaction_date"))
    return both.select(
        "transaction_id",
        F.col("total_amount").alias("stated_total"),
        F.coalesce("_payments", F.lit(0)).alias("num_payments"),
        money.from_cents("_paid").alias("paid_total"),
        outcome.alias("outcome"),
        (F.unix_seconds("_first") - F.unix_seconds(sold_at)).alias("seconds_to_pay"),
    )


def return_reasons_by_product(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Refunded lines, units and money per product, month and reason.

    The line table is cut down to returned lines first. Returns of unknown
    lines count under a null product.
    """
    unique = returns.dropDuplicates(["return_id"])
    sold = items.select("item_id", "product_id").join(returns.select("item_id"), "item_id", "left_semi").dropDuplicates(["item_id"])
    day = utc_date(F.col("returned_at"))
    reason = F.lower(F.trim("reason"))
    totals = unique.join(sold, "item_id", "left").groupBy(
        "product_id", cal.year_of(day).alias("year"), cal.month_of(day).alias("month"),
        F.when(reason != "", reason).alias("reason"),
    ).agg(
        F.countDistinct("item_id").alias("refunded_lines"),
        F.sum("quantity").alias("units"),
        money.sum_money("refund_amount").alias("_cents"),
    )
    return totals.select(
        "product_id", "year", "month", "reason", "refunded_lines", "units", money.from_cents("_cents").alias("refunded")
    )


def month_end_restatement(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """Completed revenue per channel and month, when the month's books closed and now.

    A version of an order holds from its arrival to that of the next version.
    So each version tells by itself whether it was the current one at the close
    of its month, and all months are settled in one pass over the orders.
    """
    versions = orders.dropDuplicates(["order_id", "received_at"]).withColumn(
        "_next", F.lead("received_at").over(Window.partitionBy("order_id").orderBy("received_at"))
    )
    sales = pos.dropDuplicates(["transaction_id"]).withColumn("_next", F.lit(None).cast("timestamp"))
    headers = completed_sales(conformed_headers(versions, sales, "received_at", "_next"))
    day = cal.sale_date("sale_ts")
    month_start = F.trunc(day, "month")
    close = cal.as_utc_instant(F.date_add(F.add_months(month_start, 1), CLOSING_DAY - 1).cast("timestamp_ntz"))
    then = (F.col("received_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close))
    stated = headers.where(day.isNotNull()).select(
        "transaction_id", "channel_id", month_start.alias("_month"), then.alias("_then"), F.col("_next").isNull().alias("_now")
    ).where(F.col("_then") | F.col("_now"))
    lines = items.select("order_id", "item_id", "line_total").dropDuplicates(["order_id", "item_id"])
    baskets = lines.groupBy(F.col("order_id").alias("transaction_id")).agg(
        F.coalesce(money.sum_money("line_total"), F.lit(0)).alias("_cents")
    )
    per_sale = stated.join(baskets, "transaction_id").groupBy("transaction_id", "channel_id", "_month").agg(
        F.max("_then").alias("_then"),
        F.max("_now").alias("_now"),
        F.sum(F.when(F.col("_then"), F.col("_cents")).otherwise(0)).alias("_cents_then"),
        F.sum(F.when(F.col("_now"), F.col("_cents")).otherwise(0)).alias("_cents_now"),
    )
    totals = per_sale.groupBy("channel_id", "_month").agg(
        F.sum("_cents_then").alias("_cents_then"),
        F.sum("_cents_now").alias("_cents_now"),
        F.count_if(F.col("_now") & ~F.col("_then")).alias("sales_added"),
        F.count_if(F.col("_then") & ~F.col("_now")).alias("sales_removed"),
    )
    return totals.select(
        "channel_id", cal.year_of("_month").alias("year"), cal.month_of("_month").alias("month"),
        money.from_cents("_cents_then").alias("revenue_at_close"),
        money.from_cents("_cents_now").alias("revenue_now"),
        money.from_cents(F.col("_cents_now") - F.col("_cents_then")).alias("restated"),
        "sales_added", "sales_removed",
    )


RECONCILE_TILL_PAYMENTS_SQL = """
WITH sale AS (
  SELECT DISTINCT transaction_id, total_amount, {sale_time} AS sold_at FROM pos_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
),
one AS (SELECT * FROM till_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
paid AS (
  SELECT transaction_id, count(*) AS n, sum(CAST(round(amount * 100) AS BIGINT)) AS cents, min(paid_at) AS first_paid
  FROM one GROUP BY 1
)
SELECT coalesce(s.transaction_id, p.transaction_id) AS transaction_id, s.total_amount AS stated_total,
       coalesce(p.n, 0) AS num_payments, CAST(p.cents AS DOUBLE) / 100 AS paid_total,
       CASE WHEN s.transaction_id IS NULL THEN 'no sale' WHEN p.transaction_id IS NULL THEN 'unpaid'
            WHEN p.cents = CAST(round(s.total_amount * 100) AS BIGINT) THEN 'matched' ELSE 'differs' END AS outcome,
       CAST(floor((epoch_us(p.first_paid) - epoch_us(s.sold_at)) / 1000000) AS BIGINT) AS seconds_to_pay
FROM sale s FULL JOIN paid p ON s.transaction_id = p.transaction_id
"""

RETURN_REASONS_BY_PRODUCT_SQL = """
WITH r AS (SELECT * FROM order_returns QUALIFY row_number() OVER (PARTITION BY return_id) = 1),
i AS (SELECT item_id, any_value(product_id) AS product_id FROM order_items GROUP BY 1)
SELECT i.product_id, CAST(year(r.returned_at AT TIME ZONE 'UTC') AS BIGINT) AS year,
       CAST(month(r.returned_at AT TIME ZONE 'UTC') AS BIGINT) AS month, nullif(lower(trim(r.reason)), '') AS reason,
       count(DISTINCT r.item_id) AS refunded_lines, CAST(sum(r.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(round(r.refund_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS refunded
FROM r LEFT JOIN i ON i.item_id = r.item_id GROUP BY 1, 2, 3, 4
"""

# States the rule month by month: the newest versions before each close, then the newest of all.
MONTH_END_RESTATEMENT_SQL = """
WITH line AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY item_id) = 1),
header AS (
  SELECT 'shopify' AS channel_id, order_id AS id, source = 'shopify' AND status = 'completed' AS counts, received_at,
         {online_time} AS sold_at FROM online_orders
  UNION ALL
  SELECT 'pos', transaction_id, source = 'pos', received_at, {store_time} FROM pos_transactions
),
closing AS (
  SELECT DISTINCT date_trunc('month', sold_at) AS m, timezone('UTC', date_trunc('month', sold_at) + INTERVAL 1 MONTH + INTERVAL 4 DAY) AS at
  FROM header WHERE sold_at IS NOT NULL
),
state AS (
  SELECT c.m, 'then' AS state, h.* FROM closing c JOIN header h ON h.received_at < c.at
  QUALIFY row_number() OVER (PARTITION BY c.m, channel_id, id ORDER BY received_at DESC) = 1
  UNION ALL
  SELECT date_trunc('month', sold_at), 'now', * FROM header
  QUALIFY row_number() OVER (PARTITION BY channel_id, id ORDER BY received_at DESC) = 1
),
sale AS (
  SELECT channel_id, m, id, bool_or(state = 'then') AS was, bool_or(state = 'now') AS is_now,
         coalesce(sum(CAST(round(line_total * 100) AS BIGINT)) FILTER (WHERE state = 'then'), 0) AS cents_then,
         coalesce(sum(CAST(round(line_total * 100) AS BIGINT)) FILTER (WHERE state = 'now'), 0) AS cents_now
  FROM state JOIN line ON line.order_id = state.id
  WHERE counts AND date_trunc('month', sold_at) = m GROUP BY 1, 2, 3
)
SELECT channel_id, CAST(year(m) AS BIGINT) AS year, CAST(month(m) AS BIGINT) AS month,
       CAST(sum(cents_then) AS DOUBLE) / 100 AS revenue_at_close, CAST(sum(cents_now) AS DOUBLE) / 100 AS revenue_now,
       CAST(sum(cents_now) - sum(cents_then) AS DOUBLE) / 100 AS restated,
       count(*) FILTER (WHERE is_now AND NOT was) AS sales_added, count(*) FILTER (WHERE was AND NOT is_now) AS sales_removed
FROM sale GROUP BY 1, 2, 3
"""


def reference_sql() -> dict[str, str]:
    from omnisales.sqlcheck import sale_time_sql

    online, store = sale_time_sql("order_date"), sale_time_sql("transaction_date")
    return {
        "reconcile_till_payments": RECONCILE_TILL_PAYMENTS_SQL.replace("{sale_time}", store),
        "return_reasons_by_product": RETURN_REASONS_BY_PRODUCT_SQL,
        "month_end_restatement": MONTH_END_RESTATEMENT_SQL.replace("{online_time}", online).replace("{store_time}", store),
    }
