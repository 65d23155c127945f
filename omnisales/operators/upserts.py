"""Current-state header tables: merging delivered rows by key.

Online orders arrive in versions (a refund resends the order days later), so
the current table keeps, per ``order_id``, the version with the greatest
``received_at``. The choice is a ``max`` over a struct led by ``received_at``:
one hash aggregate with a map-side partial step, deterministic whatever the
order in which batches or rows arrive, and idempotent when a batch repeats.

Store transactions are corrected by the till feed: a resent transaction
replaces every earlier row of its id with the feed record from the greatest
file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnisales.sources.till_feed import file_received_at

ORDER_COLUMNS = [
    "order_id", "source", "customer_id", "order_date", "status",
    "total_amount", "num_items", "shipping_city", "received_at",
]
POS_COLUMNS = [
    "transaction_id", "source", "customer_id", "transaction_date", "payment_method",
    "total_amount", "num_items", "store_location", "received_at",
]


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: its row with the greatest ``received_at``."""
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "received_at")]
    g = orders.groupBy("order_id").agg(F.max(F.struct("received_at", *rest)).alias("_v"))
    return g.select("order_id", *[F.col(f"_v.{c}").alias(c) for c in rest], F.col("_v.received_at").alias("received_at")).select(
        *ORDER_COLUMNS
    )


def merge_online_orders(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-state table after merging ``batch`` into ``current``.

    An older version in the batch never replaces a newer stored one, and
    merging the same batch twice changes nothing.
    """
    rows = batch.select(*ORDER_COLUMNS)
    if current is not None:
        rows = current.select(*ORDER_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def feed_records_with_arrival(records: DataFrame) -> DataFrame:
    """Parsed till feed records stamped with their file's export date as ``received_at``."""
    return records.withColumn("received_at", file_received_at(F.col("file_name")))


def merge_store_transactions(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Store transactions after applying the till feed.

    ``feed`` holds parsed records with ``file_name`` and ``line_no``. Table
    rows are made distinct; each id present in the feed is replaced by its
    feed record with the greatest (file_name, line_no). Feed records without a
    transaction id carry no key and are left out.

    The table is shuffled and sorted once, by id: equal rows then follow each
    other, and the join with the feed needs the same order.
    """
    rest = [c for c in POS_COLUMNS if c != "transaction_id"]
    stamped = feed_records_with_arrival(feed).where(F.col("transaction_id").isNotNull())
    newest = stamped.groupBy("transaction_id").agg(
        F.max(F.struct("file_name", "line_no", *rest)).alias("_v")
    ).select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in rest])
    copies = Window.partitionBy(*POS_COLUMNS).orderBy("transaction_id")
    rows = table.select(*POS_COLUMNS).repartition("transaction_id").withColumn("_copy", F.row_number().over(copies))
    unique = rows.where(F.col("_copy") == 1).select(*POS_COLUMNS)
    kept = unique.join(newest.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(newest.select(*POS_COLUMNS))


UPSERT_ONLINE_ORDERS_SQL = """
SELECT * FROM online_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
"""


def reference_sql() -> dict[str, str]:
    return {"upsert_online_orders": UPSERT_ONLINE_ORDERS_SQL}
