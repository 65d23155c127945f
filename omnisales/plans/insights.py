"""Sketch dashboards, market-basket analysis and identity resolution over a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from omnisales.operators import (
    baskets, customer_records, demand, identities, journeys, ledger, loyalty, models, name_matches, next_purchases,
    overlap, recommendations, sequences,
)
from omnisales.plans.warehouse import open_namespace
from omnisales.session import checkpoint
from omnisales.sources.catalog import replace_table
from omnisales.sources.raw import RawTables


METRICS_TABLE = "sales_models.metrics"
LEDGER_TABLE = "sales_ledger.entries"
UNMATCHED_TABLE = "sales_ledger.unmatched_returns"
SUMMARIES_TABLE = "customer_summaries.by_channel_month"
METRICS_SCHEMA = "model string, metric string, value double, measured_at timestamp"


def record_metric(spark: SparkSession, model: str, metric: str, value: float) -> None:
    """Add one measurement of a model to the stored table of metrics."""
    root = open_namespace(spark, METRICS_TABLE.split(".")[0])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {METRICS_TABLE} ({METRICS_SCHEMA}) USING parquet LOCATION '{root}/metrics'")
    row = (model, metric, value, _dt.datetime.now(_dt.timezone.utc))
    spark.createDataFrame([row], METRICS_SCHEMA).coalesce(1).write.insertInto(METRICS_TABLE)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.approx_distinct_customers_by_month(RawTables(spark, data_dir).fact)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.approx_basket_quantiles(RawTables(spark, data_dir).fact)


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.approx_heavy_hitter_products(RawTables(spark, data_dir).fact)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(RawTables(spark, data_dir).fact)


def product_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_co_purchase_pairs(RawTables(spark, data_dir).fact)


def store_basket_affinity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.store_basket_affinity_by_location(RawTables(spark, data_dir).fact)


def merge_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_records.merge_customer_records(RawTables(spark, data_dir).customer_changes)


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.resolve_customer_identities(RawTables(spark, data_dir).customers)


def fuzzy_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_matches.fuzzy_customer_matches(RawTables(spark, data_dir).customers)


def shopping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.shopping_trips(RawTables(spark, data_dir).fact)


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.repurchase_survival(RawTables(spark, data_dir).fact)


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.purchase_sequences(RawTables(spark, data_dir).fact)


def demand_breaks_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_breaks_by_product(RawTables(spark, data_dir).fact)


def customer_overlap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of the customers of each channel and month, and compare any two from the stored ones."""
    root = open_namespace(spark, SUMMARIES_TABLE.split(".")[0])
    replace_table(overlap.customer_summaries(RawTables(spark, data_dir).fact), SUMMARIES_TABLE, root)
    return overlap.shared_customers(spark.table(SUMMARIES_TABLE))


def net_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger by day, and the returns that match no online sale beside it."""
    t = RawTables(spark, data_dir)
    entries, unmatched = ledger.net_sales_ledger(t.online_orders, t.pos_transactions, t.order_items, t.order_returns)
    root = open_namespace(spark, LEDGER_TABLE.split(".")[0])
    replace_table(entries, LEDGER_TABLE, root, partition_by="booked_on")
    replace_table(unmatched, UNMATCHED_TABLE, root)
    return spark.table(LEDGER_TABLE).select(ledger.LEDGER_COLUMNS)


def loyalty_switch_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return loyalty.loyalty_switch_effect(t.customer_changes, t.fact)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought products for every identified customer; held-out recall goes to the table of metrics."""
    t = RawTables(spark, data_dir)
    purchases = checkpoint(recommendations.product_purchases(t.fact))
    for metric, value in recommendations.held_out_recall(purchases, t.products).items():
        record_metric(spark, "product_recommendations", metric, value)
    return recommendations.recommend(purchases, t.products)


def next_month_buyers(spark: SparkSession, data_dir: str, month: _dt.date = _dt.date(2025, 12, 1)) -> DataFrame:
    """The chance that each known customer buys in ``month``; the area under the ROC curve goes to the table of metrics."""
    scores, area = next_purchases.next_month_buyers(RawTables(spark, data_dir).fact, month)
    if area is not None:
        record_metric(spark, "next_month_buyers", "area_under_roc", area)
    return scores


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund probability of every current online order; the holdout AUC goes to the table of metrics."""
    t = RawTables(spark, data_dir)
    scores, auc = models.refund_risk_model(t.online_orders, t.order_items, t.customers)
    record_metric(spark, "refund_risk_model", "holdout_area_under_roc", auc)
    return scores


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_clusters(RawTables(spark, data_dir).fact)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_revenue_forecast(RawTables(spark, data_dir).fact)
