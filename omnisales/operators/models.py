"""Learned models over the sales data: refund risk, customer clusters and a revenue forecast.

Features are built with DataFrame aggregations (per order, per customer, per
day) and fed to Spark ML estimators, which train on the executors; nothing
is collected to the driver but model coefficients and one evaluation metric.
Feature tables are checkpointed once, because fitting the indexers, encoder,
scaler and estimator and then scoring each read them again; without it every
pass would redo the version merge, the line aggregates and their joins.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators import timeseries
from omnisales.operators.customers import buyers
from omnisales.operators.star import ONLINE, STORE
from omnisales.operators.upserts import latest_versions
from omnisales.session import checkpoint

log = logging.getLogger(__name__)

TRAIN_BEFORE = _dt.datetime(2025, 7, 1)
DEFAULT_CLUSTERS = 4
FORECAST_DAYS = 28


# ----------------------------------------------------------------- refund risk


def refund_features(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Current online orders with a readable sale time, their label and model inputs.

    Inputs never use status or arrival times: sale hour and weekday, stated
    basket total and item count, the number of lines and distinct products
    with their value, the shipping city and the buyer's loyalty flag.
    """
    current = latest_versions(orders)
    ts = cal.sale_time("order_date")
    kept = current.where((F.col("source") == ONLINE) & ts.isNotNull()).select(
        "order_id", "customer_id", "total_amount", "num_items", "shipping_city", "status", ts.alias("sale_time")
    )
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("product_id").alias("product_count"),
        F.coalesce(money.sum_money("line_total"), F.lit(0)).alias("_line_cents"),
    )
    loyalty = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.lower(F.trim("loyalty_member")) == "true").alias("_loyal")
    )
    j = kept.join(lines, "order_id", "left").join(loyalty, "customer_id", "left")
    n_lines = F.coalesce("line_count", F.lit(0)).cast("double")
    line_cents = F.coalesce("_line_cents", F.lit(0))
    return j.select(
        "order_id",
        "sale_time",
        (F.col("status") == "refunded").cast("int").alias("label"),
        F.hour("sale_time").cast("string").alias("hour_text"),
        cal.day_of_week(F.to_date("sale_time")).cast("string").alias("weekday_text"),
        F.coalesce("shipping_city", F.lit("(none)")).alias("city_text"),
        n_lines.alias("lines"),
        (n_lines >= 3).cast("double").alias("three_or_more"),
        F.coalesce("product_count", F.lit(0)).cast("double").alias("products"),
        F.log1p(F.greatest(money.from_cents(line_cents), F.lit(0.0))).alias("log_line_value"),
        F.log1p(F.greatest(F.coalesce("total_amount", F.lit(0.0)), F.lit(0.0))).alias("log_total"),
        F.coalesce(F.col("num_items"), F.lit(0)).cast("double").alias("stated_items"),
        F.coalesce(F.col("_loyal").cast("double"), F.lit(0.5)).alias("loyal"),
    )


def _refund_pipeline() -> Pipeline:
    cats = ["hour_text", "weekday_text", "city_text"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    numeric = ["lines", "three_or_more", "products", "log_line_value", "log_total", "stated_items", "loyal"]
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def refund_risk_model(
    orders: DataFrame, items: DataFrame, customers: DataFrame, train_before: _dt.datetime = TRAIN_BEFORE
) -> tuple[DataFrame, float]:
    """Train on orders sold before ``train_before``; score every kept order.

    Returns the scores (order_id, label, refund_probability) and the area under
    the ROC curve on the orders sold from ``train_before`` on.
    """
    feats = checkpoint(refund_features(orders, items, customers))
    train = feats.where(F.col("sale_time") < F.lit(train_before))
    model = _refund_pipeline().fit(train)
    scored = model.transform(feats).select(
        "order_id", "label", "sale_time", vector_to_array("probability")[1].alias("refund_probability")
    )
    holdout = scored.where(F.col("sale_time") >= F.lit(train_before))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="refund_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(holdout)
    log.info("refund risk model: holdout area under ROC %.4f", auc)
    return scored.select("order_id", F.col("label").cast("int").alias("label"), "refund_probability"), auc


# ------------------------------------------------------------ customer clusters


def customer_features(fact: DataFrame) -> DataFrame:
    """Per identified buyer with dated sales: recency, frequency, basket value and online share."""
    dated = buyers(fact).where(F.col("sale_date").isNotNull())
    per_txn = dated.groupBy("customer_id", "transaction_id", "channel_id").agg(
        F.coalesce(money.sum_money("revenue"), F.lit(0)).alias("_cents"), F.max("sale_date").alias("_day")
    )
    g = per_txn.groupBy("customer_id").agg(
        F.max("_day").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        (F.sum("_cents") / F.count(F.lit(1)) / F.lit(100.0)).alias("avg_basket_value"),
        F.avg((F.col("channel_id") == ONLINE).cast("double")).alias("online_share"),
    )
    last_day = dated.agg(F.max("sale_date").alias("_as_of"))
    return g.join(F.broadcast(last_day), how="inner").select(
        "customer_id",
        F.datediff("_as_of", "_last").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        "avg_basket_value",
        "online_share",
    )


def customer_clusters(fact: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 42) -> DataFrame:
    """K-means groups of buyers on standardized recency, frequency, basket value and channel mix."""
    feats = checkpoint(customer_features(fact))
    cols = ["recency_days", "frequency", "avg_basket_value", "online_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_id", F.col("cluster").cast("int").alias("cluster"), *cols)


# ------------------------------------------------------------------- forecast


def daily_revenue_forecast(fact: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Completed revenue per channel for each of the ``days`` days after the last sale day.

    A seasonal-naive model: a future day's forecast is the mean revenue of the
    same weekday in the zero-filled daily series, with a band of two standard deviations. The series has one row per
    channel and day, so the model's input is bounded by the calendar span.
    """
    series = timeseries.daily_series(fact).fillna(0, ["_cents"])
    bounds = series.agg(F.max("sale_date").alias("_last"))
    profile = series.groupBy("channel_id", F.dayofweek("sale_date").alias("_dow")).agg(
        (F.avg("_cents") / F.lit(100.0)).alias("forecast_revenue"),
        (F.stddev_pop("_cents") / F.lit(100.0)).alias("_sd"),
        F.count(F.lit(1)).alias("history_days"),
    )
    future = bounds.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days))).alias("sale_date"))
    grid = future.select(F.explode(F.array(F.lit(ONLINE), F.lit(STORE))).alias("channel_id"), "sale_date")
    out = grid.join(profile, (grid["channel_id"] == profile["channel_id"]) & (F.dayofweek(grid["sale_date"]) == profile["_dow"]))
    return out.select(
        grid["channel_id"], "sale_date",
        F.round("forecast_revenue", 2).alias("forecast_revenue"),
        F.round(F.greatest(F.col("forecast_revenue") - 2 * F.col("_sd"), F.lit(0.0)), 2).alias("lower"),
        F.round(F.col("forecast_revenue") + 2 * F.col("_sd"), 2).alias("upper"),
        F.col("history_days").cast("int").alias("history_days"),
    ).orderBy("channel_id", "sale_date")

