"""Daily and monthly revenue series per channel.

The daily series has one row per channel and calendar day from the first to
the last completed sale date over both channels, with zero on days without
sales. It is built from a per-day aggregate (partial aggregation on the map
side) and a calendar spine, so its size is bounded by the calendar span, not
by the number of sales. Windows over it are partitioned by channel and see at
most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import ONLINE, STORE, completed_sales
from omnisales.session import checkpoint


def _dated_completed(fact: DataFrame) -> DataFrame:
    return completed_sales(fact).where(F.col("sale_date").isNotNull())


def calendar_spine(sales: DataFrame) -> DataFrame:
    """Every day from the least to the greatest ``sale_date`` of ``sales``, per channel."""
    bounds = sales.agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("sale_date"))
    return days.select(F.explode(F.array(F.lit(ONLINE), F.lit(STORE))).alias("channel_id"), "sale_date")


def daily_series(fact: DataFrame) -> DataFrame:
    """Per channel and day of the sales period: transactions and revenue cents.

    Days without a sale get 0 transactions and 0 cents. ``_cents`` is null only
    on a day whose sales all carry a null revenue. The per-day table is stored
    once and also gives the period's bounds, so the sales are read once.
    """
    per_day = checkpoint(
        _dated_completed(fact).groupBy("channel_id", "sale_date").agg(
            F.countDistinct("transaction_id").alias("_txns"), money.sum_money("revenue").alias("_cents")
        )
    )
    grid = calendar_spine(per_day).join(per_day, ["channel_id", "sale_date"], "left")
    sold = F.col("_txns").isNotNull()
    return grid.select(
        "channel_id",
        "sale_date",
        F.coalesce("_txns", F.lit(0)).cast("long").alias("num_transactions"),
        F.when(sold, F.col("_cents")).otherwise(F.lit(0)).alias("_cents"),
    )


def _by_channel_day() -> Window:
    return Window.partitionBy("channel_id").orderBy("sale_date")


def daily_revenue_by_channel(fact: DataFrame) -> DataFrame:
    """Completed revenue and transactions per channel for every day of the period."""
    s = daily_series(fact)
    return s.select(
        "channel_id", "sale_date", "num_transactions", money.from_cents("_cents").alias("revenue")
    ).orderBy("channel_id", "sale_date")


def running_revenue(fact: DataFrame) -> DataFrame:
    """Cumulative completed revenue per channel, day by day."""
    s = daily_series(fact)
    upto = _by_channel_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.select(
        "channel_id", "sale_date", money.from_cents("_cents").alias("revenue"),
        money.from_cents(F.sum("_cents").over(upto)).alias("cumulative_revenue"),
    ).orderBy("channel_id", "sale_date")


def moving_average_7day(fact: DataFrame) -> DataFrame:
    """Seven-day trailing mean of daily completed revenue per channel."""
    s = daily_series(fact)
    w = _by_channel_day().rowsBetween(-6, Window.currentRow)
    return s.select(
        "channel_id", "sale_date", money.from_cents("_cents").alias("revenue"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
        (F.sum("_cents").over(w) / F.lit(100.0) / F.count("_cents").over(w)).alias("moving_avg"),
    ).orderBy("channel_id", "sale_date")


def revenue_anomalies(fact: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue departs from the previous ``baseline_days`` by over ``threshold`` deviations.

    Mean and population deviation are computed from exact integer sums of cents
    and squared cents, so they do not depend on the order of addition.
    """
    s = daily_series(fact)
    w = _by_channel_day().rowsBetween(-baseline_days, -1)
    x = F.col("_cents").cast("decimal(20,0)")
    stats = s.select(
        "channel_id", "sale_date", "_cents",
        F.count(F.lit(1)).over(w).alias("_days"),
        F.count("_cents").over(w).alias("_n"),
        F.sum("_cents").over(w).alias("_s"),
        F.sum(x * x).over(w).alias("_s2"),
    ).where(F.col("_days") == baseline_days)
    n = F.col("_n")
    mean = F.col("_s").cast("double") / n / F.lit(100.0)
    spread = (n.cast("decimal(20,0)") * F.col("_s2") - F.col("_s").cast("decimal(20,0)") * F.col("_s")).cast("double")
    std = F.sqrt(spread) / n / F.lit(100.0)
    scored = stats.select(
        "channel_id", "sale_date", money.from_cents("_cents").alias("revenue"),
        mean.alias("baseline_mean"), std.alias("baseline_std"),
    ).withColumn("z", (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where((F.col("baseline_std") > 0) & (F.abs("z") > threshold)).orderBy("channel_id", "sale_date")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Completed revenue cents per channel and month (first day of the month)."""
    return _dated_completed(fact).groupBy("channel_id", cal.month_start("sale_date").alias("_month")).agg(
        money.sum_money("revenue").alias("_cents")
    )


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue per channel beside the previous calendar month's, and the change."""
    m = monthly_revenue(fact)
    w = Window.partitionBy("channel_id").orderBy("_month")
    prev_month = F.lag("_month").over(w)
    prev_cents = F.when(F.add_months(prev_month, 1) == F.col("_month"), F.lag("_cents").over(w))
    out = m.select("channel_id", "_month", "_cents", prev_cents.alias("_prev"))
    revenue = money.from_cents("_cents")
    prev = money.from_cents("_prev")
    return out.select(
        "channel_id", cal.year_of("_month").alias("year"), cal.month_of("_month").alias("month"),
        revenue.alias("revenue"), prev.alias("prev_revenue"),
        F.when(F.col("_prev") != 0, revenue / prev - 1).alias("growth"),
    ).orderBy("channel_id", "year", "month")


def calendar_gaps(fact: DataFrame) -> DataFrame:
    """Runs of consecutive days without a completed sale, inside each channel's sales period."""
    days = _dated_completed(fact).select("channel_id", "sale_date").distinct()
    nxt = F.lead("sale_date").over(_by_channel_day())
    runs = days.withColumn("_next", nxt).where(F.datediff("_next", "sale_date") > 1)
    return runs.select(
        "channel_id",
        F.date_add("sale_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "sale_date") - 1).cast("long").alias("days"),
    ).orderBy("channel_id", "gap_start")


SPINE_SQL = """
bounds AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM completed_sales WHERE sale_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds WHERE lo IS NOT NULL),
grid AS (SELECT c.channel_id, d.sale_date FROM (VALUES ('shopify'), ('pos')) c(channel_id), days d),
per_day AS (SELECT channel_id, sale_date, count(DISTINCT transaction_id) AS txns, sum(revenue_cents) AS cents
            FROM completed_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2),
series AS (SELECT g.channel_id, g.sale_date, coalesce(p.txns, 0) AS num_transactions,
                  CASE WHEN p.txns IS NULL THEN 0 ELSE p.cents END AS cents
           FROM grid g LEFT JOIN per_day p USING (channel_id, sale_date))
"""

DAILY_REVENUE_BY_CHANNEL_SQL = f"""
WITH {SPINE_SQL}
SELECT channel_id, sale_date, CAST(num_transactions AS BIGINT) AS num_transactions,
       CAST(cents AS DOUBLE) / 100 AS revenue FROM series
"""

RUNNING_REVENUE_SQL = f"""
WITH {SPINE_SQL}
SELECT channel_id, sale_date, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(sum(cents) OVER (PARTITION BY channel_id ORDER BY sale_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS cumulative_revenue
FROM series
"""

MOVING_AVERAGE_7DAY_SQL = f"""
WITH {SPINE_SQL}
SELECT channel_id, sale_date, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(count(*) OVER w AS INTEGER) AS days_in_window,
       CAST(sum(cents) OVER w AS DOUBLE) / 100 / count(cents) OVER w AS moving_avg
FROM series
WINDOW w AS (PARTITION BY channel_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

REVENUE_ANOMALIES_SQL = f"""
WITH {SPINE_SQL},
st AS (
  SELECT channel_id, sale_date, cents,
         count(*) OVER w AS days, count(cents) OVER w AS n, sum(cents) OVER w AS s,
         sum(CAST(cents AS HUGEINT) * cents) OVER w AS s2
  FROM series
  WINDOW w AS (PARTITION BY channel_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), sc AS (
  SELECT channel_id, sale_date, CAST(cents AS DOUBLE) / 100 AS revenue,
         CAST(s AS DOUBLE) / n / 100 AS baseline_mean,
         sqrt(CAST(CAST(n AS HUGEINT) * s2 - CAST(s AS HUGEINT) * s AS DOUBLE)) / n / 100 AS baseline_std
  FROM st WHERE days = 28
)
SELECT *, (revenue - baseline_mean) / baseline_std AS z FROM sc
WHERE baseline_std > 0 AND abs((revenue - baseline_mean) / baseline_std) > 3
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (SELECT channel_id, date_trunc('month', sale_date) AS mon, sum(revenue_cents) AS cents
           FROM completed_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT a.channel_id, year(a.mon) AS year, month(a.mon) AS month, CAST(a.cents AS DOUBLE) / 100 AS revenue,
       CAST(b.cents AS DOUBLE) / 100 AS prev_revenue,
       CASE WHEN b.cents <> 0 THEN (CAST(a.cents AS DOUBLE) / 100) / (CAST(b.cents AS DOUBLE) / 100) - 1 END AS growth
FROM m a LEFT JOIN m b ON a.channel_id = b.channel_id AND b.mon = a.mon - INTERVAL 1 MONTH
"""

CALENDAR_GAPS_SQL = """
WITH d AS (SELECT DISTINCT channel_id, sale_date FROM completed_sales WHERE sale_date IS NOT NULL),
n AS (SELECT channel_id, sale_date, lead(sale_date) OVER (PARTITION BY channel_id ORDER BY sale_date) AS nxt FROM d)
SELECT channel_id, CAST(sale_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', sale_date, nxt) - 1 AS BIGINT) AS days
FROM n WHERE date_diff('day', sale_date, nxt) > 1
"""


def reference_sql() -> dict[str, str]:
    return {
        "daily_revenue_by_channel": DAILY_REVENUE_BY_CHANNEL_SQL,
        "running_revenue": RUNNING_REVENUE_SQL,
        "moving_average_7day": MOVING_AVERAGE_7DAY_SQL,
        "revenue_anomalies": REVENUE_ANOMALIES_SQL,
        "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
        "calendar_gaps": CALENDAR_GAPS_SQL,
    }
