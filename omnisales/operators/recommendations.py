"""Products to recommend: what customers who shop through the same channels buy most.

A product's appeal is the share of a channel's buyers who bought it, and a customer
sees the channels in the proportion of their own purchases. That proportion is kept
in steps of five percent, so there are 21 rankings of the catalog instead of one per
customer. A customer with ``n`` products needs no more than the first ``n`` plus ten
entries of a ranking, which keeps the work in proportion to the purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnisales.operators.customers import buyers
from omnisales.operators.star import ONLINE
from omnisales.session import checkpoint

TOP = 10
STEPS = 20
# Purchases that every customer is taken to have made in equal parts online and in store beforehand.
PRIOR = 0.6


def product_purchases(fact: DataFrame) -> DataFrame:
    """Per identified customer and product bought: purchases online and in all."""
    online = (F.col("channel_id") == ONLINE).cast("long")
    bought = buyers(fact).where(F.col("product_id").isNotNull())
    return bought.groupBy("customer_id", "product_id").agg(F.sum(online).alias("online"), F.count(F.lit(1)).alias("all"))


def rankings(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """The catalog in order of appeal for every ``step``, from only stores (0) to only online (20)."""
    appeal = purchases.groupBy("product_id").agg(F.count_if(F.col("online") > 0).alias("_online"), F.count_if(F.col("all") > F.col("online")).alias("_store"))
    catalog = checkpoint(products.select("product_id").where("product_id is not null").distinct().join(appeal, "product_id", "left").fillna(0))
    totals = catalog.agg(F.sum("_online"), F.sum("_store")).first()
    online, store = ((F.col(c) / F.lit(max(n or 0, 1))) for c, n in zip(("_online", "_store"), totals))
    steps = catalog.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))
    score = (F.col("step") * online + (STEPS - F.col("step")) * store) / STEPS
    order = Window.partitionBy("step").orderBy(F.desc("score"), "product_id")
    return steps.withColumn("score", score).select("step", "product_id", "score", F.row_number().over(order).alias("place"))


def recommend(purchases: DataFrame, products: DataFrame, top: int = TOP) -> DataFrame:
    """Per customer of ``purchases``: the first ``top`` catalog products that the customer has not bought.

    ``rank`` runs from 1; customers who have bought nearly all of the catalog get fewer rows.
    """
    ranked = checkpoint(rankings(purchases, products))
    share = (F.sum("online") + PRIOR / 2) / (F.sum("all") + PRIOR)
    customers = purchases.groupBy("customer_id").agg(F.round(share * STEPS).cast("int").alias("step"), F.count(F.lit(1)).cast("int").alias("_bought"))
    offers = customers.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("_bought") + top))).join(ranked, ["step", "place"])
    unbought = offers.join(purchases.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return unbought.withColumn("rank", rank).where(F.col("rank") <= top).select("customer_id", "rank", "product_id", "score")


def held_out_recall(purchases: DataFrame, products: DataFrame, top: int = TOP) -> dict[str, float]:
    """Share of a fifth of all purchases, hidden from learning, that is then recommended; the same for bestsellers."""
    hidden: Column = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(5)) == 0
    known, wanted = purchases.where(~hidden), purchases.where(hidden).select("customer_id", "product_id")
    wanted = checkpoint(wanted.join(known.select("customer_id").distinct(), "customer_id", "left_semi"))
    count = max(wanted.count(), 1)
    # Without a difference between channels, all customers share the ranking of bestsellers.
    alike = known.withColumn("online", F.lit(1)).withColumn("all", F.lit(2))
    found = {"recall": known, "bestseller_recall": alike}
    return {name: recommend(rows, products, top).join(wanted, ["customer_id", "product_id"]).count() / count for name, rows in found.items()}
