"""Approximate dashboards and market-basket analysis over completed sales.

Sketches use Spark's built-in aggregates: HyperLogLog++ for distinct counts
and the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles,
both merged map-side so no task sees more than its partition's rows. Frequent
product sets come from Spark ML's parallel FP-growth, which never lists all
pairs of a basket: it grows conditional trees of frequent items only.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import completed_sales
from omnisales.session import checkpoint

BASKET_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
DISTINCT_RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_SHARE = 0.01
ITEMSET_MIN_SHARE = 0.002
PAIR_MIN_SHARE = 0.0005
PAIR_MIN_BASKETS = 2


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per channel and month."""
    sales = completed_sales(fact).where(F.col("sale_date").isNotNull())
    g = sales.groupBy("channel_id", cal.year_of("sale_date").alias("year"), cal.month_of("sale_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )
    return g


def transaction_values(fact: DataFrame) -> DataFrame:
    """Per channel and completed transaction: its value in cents (0 if all revenue is null)."""
    return completed_sales(fact).groupBy("channel_id", "transaction_id").agg(
        F.coalesce(money.sum_money("revenue"), F.lit(0)).alias("_cents")
    )


def approx_basket_quantiles(fact: DataFrame, quantiles=BASKET_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of completed transaction value per channel (rank error 1/accuracy)."""
    g = transaction_values(fact).groupBy("channel_id").agg(
        F.percentile_approx("_cents", list(quantiles), accuracy).alias("_q")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    z = g.select("channel_id", F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("value"))).alias("z"))
    return z.select("channel_id", F.col("z.quantile").alias("quantile"), money.from_cents("z.value").alias("value"))


def approx_heavy_hitter_products(fact: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products on at least ``share`` of completed sale lines, with their line counts.

    Counting is a plain grouped count: partial aggregation combines even the
    hottest product map-side, and the per-product counts are exact, which is
    within any error bound. The total is a scalar read from the small
    per-product table.
    """
    lines = completed_sales(fact).where(F.col("product_id").isNotNull())
    per_product = checkpoint(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("estimated_lines")))
    total = per_product.agg(F.sum("estimated_lines")).first()[0] or 0
    return per_product.where(F.col("estimated_lines") >= F.lit(share * total))


def baskets(fact: DataFrame) -> DataFrame:
    """Per completed transaction id: the set of its distinct non-null products."""
    return completed_sales(fact).groupBy("transaction_id").agg(F.collect_set("product_id").alias("items"))


def _frequent_sets(basket_sets: DataFrame, min_count: int) -> DataFrame:
    """FP-growth over non-empty baskets; every set in at least ``min_count`` baskets."""
    non_empty = basket_sets.where(F.size("items") > 0).select("items")
    n = non_empty.count()
    if n == 0:
        return non_empty.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    support = max(min_count - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(non_empty)
    return model.freqItemsets.where(F.col("freq") >= min_count)


def frequent_itemsets(fact: DataFrame, min_share: float = ITEMSET_MIN_SHARE) -> DataFrame:
    """Every product set in at least ``min_share`` of completed baskets, of any size."""
    b = checkpoint(baskets(fact))
    n = b.count()
    min_count = max(1, math.ceil(min_share * n - 1e-9))
    sets = _frequent_sets(b, min_count)
    return sets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("baskets"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("share"),
    )


def product_co_purchase_pairs(
    fact: DataFrame, min_share: float = PAIR_MIN_SHARE, min_baskets: int = PAIR_MIN_BASKETS
) -> DataFrame:
    """Product pairs bought together in at least max(min_baskets, ceil(min_share * N)) baskets,
    with support counts, confidences and lift."""
    b = checkpoint(baskets(fact))
    n = b.count()
    min_count = max(min_baskets, math.ceil(min_share * n - 1e-9))
    sets = checkpoint(_frequent_sets(b, min_count))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("_p"), F.col("freq").alias("_c"))
    pairs = sets.where(F.size("items") == 2).select(
        F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"), F.col("freq").alias("together")
    )
    a = singles.select(F.col("_p").alias("product_a"), F.col("_c").alias("count_a"))
    bb = singles.select(F.col("_p").alias("product_b"), F.col("_c").alias("count_b"))
    j = pairs.join(a, "product_a").join(bb, "product_b")
    return j.select(
        "product_a", "product_b",
        F.col("together").cast("long").alias("together"),
        F.col("count_a").cast("long").alias("count_a"),
        F.col("count_b").cast("long").alias("count_b"),
        (F.col("together") / F.col("count_a")).alias("confidence_a_b"),
        (F.col("together") / F.col("count_b")).alias("confidence_b_a"),
        (F.col("together") * F.lit(float(n)) / (F.col("count_a") * F.col("count_b"))).alias("lift"),
    )


def store_basket_affinity_by_location(fact: DataFrame) -> DataFrame:
    """Every product pair bought together in a store, with the baskets behind it and its lift.

    Pairs are formed inside each basket and counted before they are shuffled, so
    neither a large store nor a popular product gathers in one task. Sales
    without a store are left out.
    """
    sold = fact.where((F.col("channel_id") == "pos") & F.col("product_id").isNotNull() & F.col("location").isNotNull())
    baskets_by_store = checkpoint(
        sold.groupBy(F.col("location").alias("store_location"), "transaction_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )
    stores = baskets_by_store.groupBy("store_location").agg(F.count(F.lit(1)).alias("num_baskets"))
    singles = checkpoint(
        baskets_by_store.select("store_location", F.explode("items").alias("_p"))
        .groupBy("store_location", "_p").agg(F.count(F.lit(1)).alias("_c")).join(stores, "store_location")
    )
    firsts = baskets_by_store.select("store_location", "items", F.posexplode("items").alias("_i", "product_a"))
    rest = F.slice("items", F.col("_i") + 2, F.size("items"))
    pairs = firsts.select("store_location", "product_a", F.explode(rest).alias("product_b")).groupBy(
        "store_location", "product_a", "product_b"
    ).agg(F.count(F.lit(1)).alias("together"))
    a = singles.select("store_location", F.col("_p").alias("product_a"), F.col("_c").alias("count_a"), "num_baskets")
    b = singles.select("store_location", F.col("_p").alias("product_b"), F.col("_c").alias("count_b"))
    return pairs.join(a, ["store_location", "product_a"]).join(b, ["store_location", "product_b"]).select(
        "store_location", "product_a", "product_b", "together", "count_a", "count_b", "num_baskets",
        (F.col("together") * F.col("num_baskets") / (F.col("count_a") * F.col("count_b"))).alias("lift"),
    )


BASKETS_SQL = """
b AS (SELECT transaction_id, list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) AS items
      FROM completed_sales GROUP BY transaction_id),
n AS (SELECT count(*) AS n FROM b),
bp AS (SELECT DISTINCT transaction_id, product_id FROM completed_sales WHERE product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS c FROM bp GROUP BY 1)
"""

PRODUCT_CO_PURCHASE_PAIRS_SQL = f"""
WITH {BASKETS_SQL},
pair AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
         FROM bp a JOIN bp b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.together, sa.c AS count_a, sb.c AS count_b,
       CAST(p.together AS DOUBLE) / sa.c AS confidence_a_b, CAST(p.together AS DOUBLE) / sb.c AS confidence_b_a,
       CAST(p.together AS DOUBLE) * n.n / (sa.c * sb.c) AS lift
FROM pair p JOIN single sa ON sa.product_id = p.product_a JOIN single sb ON sb.product_id = p.product_b, n
WHERE p.together >= greatest(2, ceil(0.0005 * n.n))
"""

STORE_BASKET_AFFINITY_BY_LOCATION_SQL = """
WITH bp AS (SELECT DISTINCT location, transaction_id, product_id FROM fact_sales WHERE channel_id = 'pos' AND product_id IS NOT NULL),
n AS (SELECT location, count(DISTINCT transaction_id) AS n FROM bp GROUP BY 1),
single AS (SELECT location, product_id, count(*) AS c FROM bp GROUP BY 1, 2),
pair AS (SELECT a.location, a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
         FROM bp a JOIN bp b ON a.location = b.location AND a.transaction_id = b.transaction_id AND a.product_id < b.product_id
         GROUP BY 1, 2, 3)
SELECT p.location AS store_location, p.product_a, p.product_b, p.together, sa.c AS count_a, sb.c AS count_b, n.n AS num_baskets,
       CAST(p.together * n.n AS DOUBLE) / (sa.c * sb.c) AS lift
FROM pair p JOIN single sa ON sa.location = p.location AND sa.product_id = p.product_a
JOIN single sb ON sb.location = p.location AND sb.product_id = p.product_b JOIN n ON n.location = p.location
"""


def reference_sql() -> dict[str, str]:
    return {
        "product_co_purchase_pairs": PRODUCT_CO_PURCHASE_PAIRS_SQL,
        "store_basket_affinity_by_location": STORE_BASKET_AFFINITY_BY_LOCATION_SQL,
    }
