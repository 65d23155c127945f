"""The star schema: four dimensions and the unified sales fact.

Online orders and store transactions are conformed into one fact row per sale
line. Quirks of the source model are kept on purpose and documented here:

* Keys are never enforced: repeated header or line rows multiply fact rows, and
  an id used by both channels pairs with its lines in both.
* Refunded and cancelled online lines stay in the fact with positive revenue;
  store sales are always ``completed``. Reports filter, they never negate.
* The date dimension holds only dates seen in the header tables (all rows,
  whatever their source, status or lines), so it has gaps, and unreadable sale
  times give one row with a null date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnisales.functions import calendar as cal
from omnisales.session import task_count

# The two sales channels: (channel_id, channel_name, channel_type).
CHANNELS = [
    ("shopify", "Online (Shopify)", "online"),
    ("pos", "In-Store (POS)", "instore"),
]
ONLINE, STORE = "shopify", "pos"

FACT_COLUMNS = [
    "transaction_id", "channel_id", "customer_id", "product_id", "sale_date", "sale_hour",
    "quantity", "unit_price", "revenue", "transaction_status", "location",
]

CHANNEL_SCHEMA = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("channel_type", T.StringType()),
])


def _loaded_at(loaded_at: _dt.datetime | None) -> Column:
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")


def loyalty_flag(text: Column) -> Column:
    """Exported loyalty text to boolean: trimmed, any case; other text is null."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def dim_customers(customers: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Customers with a non-null id; repeated ids and rows all stay."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "email",
        "city",
        loyalty_flag(F.col("loyalty_member")).alias("is_loyalty_member"),
        _loaded_at(loaded_at).alias("loaded_at"),
    )


def dim_products(products: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Every product row, null and repeated ids included."""
    return products.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        F.col("price").cast("double").alias("unit_price"),
        "channel",
        _loaded_at(loaded_at).alias("loaded_at"),
    )


def calendar_columns(d: Column) -> list[Column]:
    """The seven calendar attributes of the date dimension for a date column."""
    return [
        cal.year_of(d).alias("year"),
        cal.month_of(d).alias("month"),
        cal.month_name(d).alias("month_name"),
        cal.week_number(d).alias("week_number"),
        cal.day_of_week(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        cal.is_weekend(d).alias("is_weekend"),
    ]


def header_dates(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Distinct sale dates of every header row of both tables (null included)."""
    a = orders.select(cal.sale_date(cal.sale_time("order_date")).alias("sale_date"))
    b = pos.select(cal.sale_date(cal.sale_time("transaction_date")).alias("sale_date"))
    return a.unionByName(b).distinct()


def dim_date(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """One row per date seen in either header table, ordered by date."""
    d = header_dates(orders, pos)
    return d.select("sale_date", *calendar_columns(F.col("sale_date"))).orderBy("sale_date")


def dim_channels(spark: SparkSession) -> DataFrame:
    """The two-row channel dimension."""
    return spark.createDataFrame(CHANNELS, CHANNEL_SCHEMA)


def conformed_headers(orders: DataFrame, pos: DataFrame, *also: str) -> DataFrame:
    """Both header tables in one shape, filtered to their expected source tag.

    The source test is exact: ``Shopify``, `` shopify`` or null are not online
    orders, and ``POS`` is not a store sale. Columns named in ``also`` stay.
    """
    online = orders.where(F.col("source") == ONLINE).select(
        F.col("order_id").alias("transaction_id"),
        F.lit(ONLINE).alias("channel_id"),
        "customer_id",
        cal.sale_time("order_date").alias("sale_ts"),
        F.col("status").alias("transaction_status"),
        F.col("shipping_city").alias("location"),
        *also,
    )
    store = pos.where(F.col("source") == STORE).select(
        "transaction_id",
        F.lit(STORE).alias("channel_id"),
        "customer_id",
        cal.sale_time("transaction_date").alias("sale_ts"),
        F.lit("completed").alias("transaction_status"),
        F.col("store_location").alias("location"),
        *also,
    )
    return online.unionByName(store)


def conform_lines(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Pair conformed headers with their lines: one fact row per pair.

    Headers of both channels are stacked first, so the line table is scanned and
    shuffled once for the single header-line join. The join is inner: headers
    without lines and lines without a header drop out. Stored tables are dealt
    to more tasks the more lines there are, as each task sorts its share.
    """
    lines = items.select(
        F.col("order_id").alias("transaction_id"),
        "product_id",
        "quantity",
        "unit_price",
        F.col("line_total").alias("revenue"),
    )
    if not (headers.isStreaming or items.isStreaming):
        tasks = task_count(items)
        headers, lines = (side.repartition(tasks, "transaction_id") for side in (headers, lines))
    joined = headers.join(lines, "transaction_id")
    return joined.select(
        "transaction_id",
        "channel_id",
        "customer_id",
        "product_id",
        cal.sale_date("sale_ts").alias("sale_date"),
        cal.sale_hour("sale_ts").alias("sale_hour"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("revenue").cast("double").alias("revenue"),
        "transaction_status",
        "location",
    )


def fact_sales(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """The unified fact: every header of both channels joined to its lines."""
    return conform_lines(conformed_headers(orders, pos), items)


def completed_sales(fact: DataFrame) -> DataFrame:
    """Fact rows with status exactly ``completed``."""
    return fact.where(F.col("transaction_status") == "completed")


def identified(sales: DataFrame) -> DataFrame:
    """Sales of identified buyers: customer id neither null nor ``ANONYMOUS``."""
    return sales.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != "ANONYMOUS"))
