"""Revenue breakdowns over completed sales: by store, hour, payment, month and channel.

Every breakdown is a grouped aggregate over the fact with exact cent sums.
Shares are computed over the already aggregated result (a handful of rows per
month or channel), never over the fact itself. Multi-level subtotals use
``rollup`` over sales pre-combined per transaction, so the expansion into
grouping levels multiplies transactions, not sale lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import ONLINE, STORE, completed_sales

DEFAULT_RANGE = (_dt.date(2025, 11, 1), _dt.date(2025, 11, 30))


def _dated(fact: DataFrame) -> DataFrame:
    return completed_sales(fact).where(F.col("sale_date").isNotNull())


def _year_month(d: str = "sale_date") -> list:
    return [cal.year_of(d).alias("year"), cal.month_of(d).alias("month")]


def store_daily_totals(fact: DataFrame) -> DataFrame:
    """Completed transactions, units and revenue per channel, location and day."""
    g = completed_sales(fact).groupBy("channel_id", "location", "sale_date").agg(
        F.countDistinct("transaction_id").alias("num_transactions"),
        F.sum("quantity").alias("units"),
        money.sum_money("revenue").alias("_cents"),
    )
    return g.select(
        "channel_id", "location", "sale_date", "num_transactions", "units", money.from_cents("_cents").alias("revenue")
    )


def channel_share_by_month(fact: DataFrame) -> DataFrame:
    """Each channel's share of the month's completed revenue."""
    sales = _dated(fact).where(F.col("revenue").isNotNull())
    g = sales.groupBy(*_year_month(), "channel_id").agg(money.sum_money("revenue").alias("_cents"))
    month_total = F.sum("_cents").over(Window.partitionBy("year", "month"))
    return g.select(
        "year", "month", "channel_id", money.from_cents("_cents").alias("revenue"),
        money.ratio("_cents", month_total).alias("share"),
    )


def anonymous_share_by_store(fact: DataFrame) -> DataFrame:
    """Per store and month, the share of completed store revenue paid by anonymous buyers."""
    sales = _dated(fact).where((F.col("channel_id") == STORE) & F.col("revenue").isNotNull())
    anon = F.col("customer_id") == "ANONYMOUS"
    g = sales.groupBy("location", *_year_month()).agg(
        money.sum_money("revenue").alias("_cents"),
        F.coalesce(F.sum(F.when(anon, money.to_cents("revenue"))), F.lit(0)).alias("_anon"),
    )
    return g.select(
        "location", "year", "month", money.from_cents("_cents").alias("revenue"),
        money.from_cents("_anon").alias("anonymous_revenue"),
        money.ratio("_anon", "_cents").alias("anonymous_share"),
    )


def hourly_weekday_profile(fact: DataFrame) -> DataFrame:
    """Completed transactions and revenue per channel, weekday (1 = Sunday) and hour."""
    g = _dated(fact).groupBy("channel_id", cal.day_of_week("sale_date").alias("day_of_week"), "sale_hour").agg(
        F.countDistinct("transaction_id").alias("num_transactions"), money.sum_money("revenue").alias("_cents")
    )
    return g.select(
        "channel_id", "day_of_week", "sale_hour", "num_transactions", money.from_cents("_cents").alias("revenue")
    )


def payment_method_mix(pos: DataFrame, items: DataFrame) -> DataFrame:
    """Store transactions, their line revenue and transaction share per payment method.

    Lines are summed per order id before the join, so each store transaction
    meets exactly one row.
    """
    txns = pos.where(F.col("source") == STORE).select("transaction_id", "payment_method").distinct()
    lines = items.groupBy(F.col("order_id").alias("transaction_id")).agg(
        money.sum_money("line_total").alias("_line_cents")
    )
    g = txns.join(lines, "transaction_id", "left").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.coalesce(F.sum("_line_cents"), F.lit(0)).alias("_cents"),
    )
    total = F.sum("num_transactions").over(Window.partitionBy())
    return g.select(
        "payment_method", "num_transactions", money.from_cents("_cents").alias("revenue"),
        money.ratio("num_transactions", total).alias("share"),
    )


def true_average_order_value(fact: DataFrame) -> DataFrame:
    """Completed revenue per transaction (not per line) per channel and month."""
    g = _dated(fact).groupBy("channel_id", *_year_month()).agg(
        F.countDistinct("transaction_id").alias("num_transactions"), money.sum_money("revenue").alias("_cents")
    )
    return g.select(
        "channel_id", "year", "month", "num_transactions", money.from_cents("_cents").alias("revenue"),
        money.mean_money("_cents", "num_transactions").alias("avg_order_value"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Completed transactions per channel by their number of lines, with shares."""
    per_txn = completed_sales(fact).groupBy("channel_id", "transaction_id").agg(F.count(F.lit(1)).alias("lines"))
    g = per_txn.groupBy("channel_id", "lines").agg(F.count(F.lit(1)).alias("num_transactions"))
    total = F.sum("num_transactions").over(Window.partitionBy("channel_id"))
    return g.select("channel_id", "lines", "num_transactions", money.ratio("num_transactions", total).alias("share"))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Completed revenue by channel, year and month with all rollup subtotals.

    ``level`` is 0 for (channel, year, month), 1 for (channel, year), 2 for
    channel and 3 for the grand total. Sales are first combined per
    transaction and month. A transaction counts once in every subtotal it falls
    into: its first row there is marked, so the subtotals are plain sums and no
    task has to remember the transactions of each.
    """
    per_txn = _dated(fact).groupBy("channel_id", *_year_month(), "transaction_id").agg(
        money.sum_money("revenue").alias("_cents")
    )
    own = Window.partitionBy("transaction_id").orderBy("channel_id", "year", "month")
    before = F.lag(F.struct("channel_id", "year")).over(own)
    marked = per_txn.withColumn("_before", before).select(
        "channel_id", "year", "month", "_cents",
        (~F.col("_before").eqNullSafe(F.struct("channel_id", "year"))).cast("long").alias("_in_year"),
        (~F.col("_before.channel_id").eqNullSafe(F.col("channel_id"))).cast("long").alias("_in_channel"),
        F.col("_before").isNull().cast("long").alias("_in_all"),
    )
    level = (F.grouping("channel_id") + F.grouping("year") + F.grouping("month")).cast("long")
    g = marked.rollup("channel_id", "year", "month").agg(
        level.alias("level"), F.sum("_cents").alias("_cents"), F.count(F.lit(1)).alias("_in_month"),
        *(F.sum(c).alias(c) for c in ("_in_year", "_in_channel", "_in_all")),
    )
    counted = F.get(F.array("_in_month", "_in_year", "_in_channel", "_in_all"), F.col("level").cast("int"))
    return g.select(
        "channel_id", "year", "month", "level", money.from_cents("_cents").alias("revenue"), counted.alias("num_transactions")
    )


def revenue_pivot_by_channel(fact: DataFrame) -> DataFrame:
    """One row per month: each channel's completed revenue side by side, and the total."""
    cents = money.to_cents("revenue")
    ch = F.col("channel_id")
    g = _dated(fact).groupBy(*_year_month()).agg(
        F.sum(F.when(ch == ONLINE, cents)).alias("_on"),
        F.sum(F.when(ch == STORE, cents)).alias("_st"),
        F.sum(cents).alias("_all"),
    )
    return g.select(
        "year", "month", money.from_cents("_on").alias("shopify_revenue"),
        money.from_cents("_st").alias("pos_revenue"), money.from_cents("_all").alias("total_revenue"),
    )


def revenue_for_date_range(
    stored_fact: DataFrame, start: _dt.date = DEFAULT_RANGE[0], end: _dt.date = DEFAULT_RANGE[1]
) -> DataFrame:
    """Completed revenue per day and channel between two dates, both included.

    Over a fact stored partitioned by ``sale_date``, the range filter becomes a
    partition filter: only the folders of the requested dates are listed and read.
    """
    in_range = F.col("sale_date").between(F.lit(start), F.lit(end))
    g = completed_sales(stored_fact.where(in_range)).groupBy("sale_date", "channel_id").agg(
        F.countDistinct("transaction_id").alias("num_transactions"),
        F.sum("quantity").alias("units"),
        money.sum_money("revenue").alias("_cents"),
    )
    return g.select(
        "sale_date", "channel_id", "num_transactions", "units", money.from_cents("_cents").alias("revenue")
    ).orderBy("sale_date", "channel_id")


def refund_rate_by_month(current_orders: DataFrame) -> DataFrame:
    """Monthly share of current online orders that are refunded or cancelled."""
    ts = cal.sale_time("order_date")
    kept = current_orders.where((F.col("source") == ONLINE) & ts.isNotNull()).select(
        cal.year_of(ts).alias("year"), cal.month_of(ts).alias("month"), "status"
    )
    g = kept.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "refunded", 1)).alias("refunded"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
    )
    return g.select(
        "year", "month", "orders", "refunded", "cancelled",
        money.ratio("refunded", "orders").alias("refund_rate"),
        money.ratio("cancelled", "orders").alias("cancel_rate"),
    )


CENTS = "sum(revenue_cents)"
EUROS = f"CAST({CENTS} AS DOUBLE) / 100"

STORE_DAILY_TOTALS_SQL = f"""
SELECT channel_id, location, sale_date, count(DISTINCT transaction_id) AS num_transactions,
       CAST(sum(quantity) AS BIGINT) AS units, {EUROS} AS revenue
FROM completed_sales GROUP BY 1, 2, 3
"""

CHANNEL_SHARE_BY_MONTH_SQL = f"""
WITH g AS (SELECT year(sale_date) AS year, month(sale_date) AS month, channel_id, {CENTS} AS cents
           FROM completed_sales WHERE sale_date IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, channel_id, CAST(cents AS DOUBLE) / 100 AS revenue,
       CASE WHEN sum(cents) OVER (PARTITION BY year, month) <> 0
            THEN CAST(cents AS DOUBLE) / sum(cents) OVER (PARTITION BY year, month) END AS share
FROM g
"""

ANONYMOUS_SHARE_BY_STORE_SQL = f"""
WITH g AS (SELECT location, year(sale_date) AS year, month(sale_date) AS month, {CENTS} AS cents,
                  coalesce(sum(revenue_cents) FILTER (WHERE customer_id = 'ANONYMOUS'), 0) AS anon
           FROM completed_sales WHERE channel_id = 'pos' AND sale_date IS NOT NULL AND revenue IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT location, year, month, CAST(cents AS DOUBLE) / 100 AS revenue, CAST(anon AS DOUBLE) / 100 AS anonymous_revenue,
       CASE WHEN cents <> 0 THEN CAST(anon AS DOUBLE) / cents END AS anonymous_share
FROM g
"""

HOURLY_WEEKDAY_PROFILE_SQL = f"""
SELECT channel_id, CAST(dayofweek(sale_date) + 1 AS BIGINT) AS day_of_week, sale_hour,
       count(DISTINCT transaction_id) AS num_transactions, {EUROS} AS revenue
FROM completed_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
"""

PAYMENT_METHOD_MIX_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, payment_method FROM pos_transactions WHERE source = 'pos'),
l AS (SELECT order_id, sum(CAST(round(line_total * 100) AS BIGINT)) AS cents FROM order_items GROUP BY 1),
g AS (SELECT payment_method, count(*) AS num_transactions, coalesce(sum(l.cents), 0) AS cents
      FROM t LEFT JOIN l ON l.order_id = t.transaction_id GROUP BY 1)
SELECT payment_method, num_transactions, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(num_transactions AS DOUBLE) / sum(num_transactions) OVER () AS share
FROM g
"""

TRUE_AVERAGE_ORDER_VALUE_SQL = """
SELECT channel_id, year(sale_date) AS year, month(sale_date) AS month,
       count(DISTINCT transaction_id) AS num_transactions, CAST(sum(revenue_cents) AS DOUBLE) / 100 AS revenue,
       {mean} AS avg_order_value
FROM completed_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH t AS (SELECT channel_id, transaction_id, count(*) AS lines FROM completed_sales GROUP BY 1, 2),
g AS (SELECT channel_id, lines, count(*) AS num_transactions FROM t GROUP BY 1, 2)
SELECT channel_id, lines, num_transactions,
       CAST(num_transactions AS DOUBLE) / sum(num_transactions) OVER (PARTITION BY channel_id) AS share
FROM g
"""

REVENUE_ROLLUP_SQL = """
SELECT channel_id, year(sale_date) AS year, month(sale_date) AS month,
       CAST(grouping(channel_id) + grouping(year(sale_date)) + grouping(month(sale_date)) AS BIGINT) AS level,
       CAST(sum(revenue_cents) AS DOUBLE) / 100 AS revenue, count(DISTINCT transaction_id) AS num_transactions
FROM completed_sales WHERE sale_date IS NOT NULL
GROUP BY ROLLUP (channel_id, year(sale_date), month(sale_date))
"""

REVENUE_PIVOT_BY_CHANNEL_SQL = """
SELECT year(sale_date) AS year, month(sale_date) AS month,
       CAST(sum(revenue_cents) FILTER (WHERE channel_id = 'shopify') AS DOUBLE) / 100 AS shopify_revenue,
       CAST(sum(revenue_cents) FILTER (WHERE channel_id = 'pos') AS DOUBLE) / 100 AS pos_revenue,
       CAST(sum(revenue_cents) AS DOUBLE) / 100 AS total_revenue
FROM completed_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

REVENUE_FOR_DATE_RANGE_SQL = f"""
SELECT sale_date, channel_id, count(DISTINCT transaction_id) AS num_transactions,
       CAST(sum(quantity) AS BIGINT) AS units, {EUROS} AS revenue
FROM completed_sales WHERE sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
GROUP BY 1, 2 ORDER BY 1, 2
"""

REFUND_RATE_BY_MONTH_SQL = """
WITH cur AS (SELECT * FROM online_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1),
k AS (SELECT {online_time} AS ts, status FROM cur WHERE source = 'shopify')
SELECT year(ts) AS year, month(ts) AS month, count(*) AS orders,
       count(*) FILTER (WHERE status = 'refunded') AS refunded, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / count(*) AS refund_rate,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS cancel_rate
FROM k WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def reference_sql() -> dict[str, str]:
    from omnisales.sqlcheck import mean_sql, sale_time_sql

    return {
        "store_daily_totals": STORE_DAILY_TOTALS_SQL,
        "channel_share_by_month": CHANNEL_SHARE_BY_MONTH_SQL,
        "anonymous_share_by_store": ANONYMOUS_SHARE_BY_STORE_SQL,
        "hourly_weekday_profile": HOURLY_WEEKDAY_PROFILE_SQL,
        "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
        "true_average_order_value": TRUE_AVERAGE_ORDER_VALUE_SQL.replace(
            "{mean}", mean_sql("sum(revenue_cents)", "count(DISTINCT transaction_id)")
        ),
        "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
        "revenue_rollup": REVENUE_ROLLUP_SQL,
        "revenue_pivot_by_channel": REVENUE_PIVOT_BY_CHANNEL_SQL,
        "revenue_for_date_range": REVENUE_FOR_DATE_RANGE_SQL,
        "refund_rate_by_month": REFUND_RATE_BY_MONTH_SQL.replace("{online_time}", sale_time_sql("order_date")),
    }
