"""What customers spend before and after they join or leave the loyalty programme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnisales.functions import money
from omnisales.operators.after_sales import utc_date
from omnisales.operators.star import completed_sales
from omnisales.session import checkpoint

WINDOW_DAYS = 90


def loyalty_switches(changes: DataFrame) -> DataFrame:
    """Changes that turn a customer's membership on or off; unreadable flags and the first known one don't count."""
    flag = F.lower(F.trim("loyalty_member"))
    flags = changes.where(flag.isin("true", "false")).dropDuplicates(["change_id"]).withColumn("joined", flag == "true")
    before = F.lag("joined").over(Window.partitionBy("customer_id").orderBy("changed_at", "change_id"))
    return flags.withColumn("_before", before).where("joined != _before").select(
        "change_id", "customer_id", utc_date(F.col("changed_at")).alias("switched_on"), "joined"
    )


def loyalty_switch_effect(changes: DataFrame, fact: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per switch: revenue and purchases in the ``days`` before it, and in as many from its day on.

    Switches too close to the first or last completed sale to be watched for the
    whole time are left out; those without sales have zeros. A customer's lines
    are combined per transaction and day before they meet the switches.
    """
    sales = completed_sales(fact).where(F.col("sale_date").isNotNull())
    sold = checkpoint(sales.groupBy("customer_id", "transaction_id", "sale_date").agg(money.sum_money("revenue").alias("_cents")))
    first, last = (sold.select(edge("sale_date")).scalar() for edge in (F.min, F.max))
    switched = F.col("switched_on")
    watched = loyalty_switches(changes).where((F.date_sub(switched, days) >= first) & (F.date_add(switched, days - 1) <= last))
    near = F.col("sale_date").between(F.date_sub(switched, days), F.date_add(switched, days - 1))
    both = watched.alias("w").join(sold.alias("s"), (F.col("w.customer_id") == F.col("s.customer_id")) & near, "left")
    earlier, later = F.col("sale_date") < switched, F.col("sale_date") >= switched

    def revenue(when: Column) -> Column:
        return money.from_cents(F.coalesce(F.sum(F.when(when, F.col("_cents"))), F.lit(0)))

    return both.groupBy("change_id", "w.customer_id", "switched_on", "joined").agg(
        revenue(earlier).alias("revenue_before"), revenue(later).alias("revenue_after"),
        F.countDistinct(F.when(earlier, F.col("transaction_id"))).alias("purchases_before"),
        F.countDistinct(F.when(later, F.col("transaction_id"))).alias("purchases_after"),
    )


LOYALTY_SWITCH_EFFECT_SQL = """
WITH flag AS (
  SELECT DISTINCT change_id, customer_id, changed_at, lower(trim(loyalty_member)) = 'true' AS joined
  FROM customer_changes WHERE lower(trim(loyalty_member)) IN ('true', 'false')
),
step AS (SELECT *, lag(joined) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS before FROM flag),
switch AS (
  SELECT change_id, customer_id, CAST(timezone('UTC', changed_at) AS DATE) AS d, joined FROM step WHERE joined != before
),
period AS (SELECT min(sale_date) AS first, max(sale_date) AS last FROM completed_sales)
SELECT w.change_id, w.customer_id, w.d AS switched_on, w.joined,
       CAST(coalesce(sum(s.revenue_cents) FILTER (WHERE s.sale_date < w.d), 0) AS DOUBLE) / 100 AS revenue_before,
       CAST(coalesce(sum(s.revenue_cents) FILTER (WHERE s.sale_date >= w.d), 0) AS DOUBLE) / 100 AS revenue_after,
       count(DISTINCT s.transaction_id) FILTER (WHERE s.sale_date < w.d) AS purchases_before,
       count(DISTINCT s.transaction_id) FILTER (WHERE s.sale_date >= w.d) AS purchases_after
FROM switch w JOIN period p ON w.d - 90 >= p.first AND w.d + 89 <= p.last
LEFT JOIN completed_sales s ON s.customer_id = w.customer_id AND s.sale_date BETWEEN w.d - 90 AND w.d + 89
GROUP BY 1, 2, 3, 4
"""


def reference_sql() -> dict[str, str]:
    return {"loyalty_switch_effect": LOYALTY_SWITCH_EFFECT_SQL}
