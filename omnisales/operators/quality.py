"""Data-quality checks over the raw tables as they land.

Raw exports are dirty: repeated rows, ids that point nowhere, unreadable sale
times, stated totals that do not reconcile with the lines. These checks list
the offending rows or keys so that a load can be reviewed before the star is
rebuilt. Each is a set of aggregations and joins:

* line tables are pre-aggregated per key before they meet another table, so a
  hot product or order is combined map-side and every join is many-to-one;
* id lists are made distinct before anti-joins, so a repeated id costs nothing;
* the catalog and customer sides are never hinted for broadcast: adaptive
  execution broadcasts them when their measured size is small and falls back
  to a shuffled join (splitting skewed partitions) when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.functions import money
from omnisales.operators.star import ONLINE, STORE
from omnisales.session import checkpoint, task_count

ONLINE_STATUSES = ("completed", "refunded", "cancelled")
PAYMENT_METHODS = ("card", "cash", "contactless")
LATE_AFTER_HOURS = 48

LINE_COLUMNS = ["item_id", "order_id", "product_id", "product_name", "category", "quantity", "unit_price", "line_total"]


def _rules(*pairs: tuple[Column, str]) -> Column:
    """An array of the names of the rules whose condition holds (nulls removed)."""
    hits = F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs])
    return F.filter(hits, lambda x: x.isNotNull())


def validate_raw_headers(orders: DataFrame, pos: DataFrame, customers: DataFrame) -> DataFrame:
    """Every rule each distinct header row breaks, one row per (row, rule).

    Rows are first made distinct with their repeat count (``repeat_row``), and
    customer ids are checked against the distinct known ids with a left join.
    The known ids are stored first, so that the join can split a hot id such
    as ``ANONYMOUS``.
    """
    known = checkpoint(customers.select(F.col("customer_id").alias("_known")).where(F.col("_known").isNotNull()).distinct())

    def check(df: DataFrame, table: str, id_col: str, time_col: str, source: str, extra: list[tuple[Column, str]]):
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        j = counted.join(known, counted["customer_id"] == known["_known"], "left")
        cid = F.col("customer_id")
        rules = _rules(
            ((F.col("source") != source) | F.col("source").isNull(), "bad_source"),
            (cal.sale_time(time_col).isNull(), "bad_sale_time"),
            *extra,
            (cid.isNull(), "null_customer"),
            (cid.isNotNull() & (cid != "ANONYMOUS") & F.col("_known").isNull(), "unknown_customer"),
            (
                F.col("total_amount").isNull() | (F.col("total_amount") < 0)
                | F.col("num_items").isNull() | (F.col("num_items") < 1),
                "bad_amount",
            ),
            (F.col("_copies") > 1, "repeat_row"),
        )
        return j.select(
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("record_id"),
            "received_at",
            F.explode(rules).alias("rule"),
        )

    status = F.col("status")
    pay = F.col("payment_method")
    online = check(orders, "online_orders", "order_id", "order_date", ONLINE, [
        (status.isNull() | ~status.isin(*ONLINE_STATUSES), "bad_status"),
    ])
    store = check(pos, "pos_transactions", "transaction_id", "transaction_date", STORE, [
        (pay.isNull() | ~pay.isin(*PAYMENT_METHODS), "bad_payment"),
    ])
    return online.unionByName(store)


def header_ids(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Distinct ids of both header tables, whatever their source or status."""
    a = orders.select(F.col("order_id").alias("_id"))
    b = pos.select(F.col("transaction_id").alias("_id"))
    return a.unionByName(b).distinct()


def orphan_lines(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """Sale lines whose order id is no online order id and no store transaction id."""
    ids = header_ids(orders, pos)
    return items.join(ids, items["order_id"] == ids["_id"], "left_anti").select(*LINE_COLUMNS)


def unknown_product_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id missing from the catalog: line count, units and line value."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.sum("quantity").alias("units"),
        money.sum_money("line_total").alias("_cents"),
    )
    catalog = products.select("product_id").distinct()
    missing = per_product.join(catalog, "product_id", "left_anti")
    return missing.select("product_id", "num_lines", "units", money.from_cents("_cents").alias("line_value"))


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids on two or more raw rows, with their distinct versions."""

    def dupes(df: DataFrame, table: str, key: str) -> DataFrame:
        versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        g = versions.groupBy(key).agg(F.sum("_n").alias("num_rows"), F.count(F.lit(1)).alias("num_versions"))
        return g.where(F.col("num_rows") >= 2).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "num_rows", "num_versions"
        )

    return dupes(customers, "customers", "customer_id").unionByName(dupes(products, "products", "product_id"))


def shared_transaction_ids(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """Ids used by an online order and a store transaction, with row and line counts."""
    on = orders.groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("online_rows"))
    st = pos.groupBy(F.col("transaction_id").alias("id")).agg(F.count(F.lit(1)).alias("store_rows"))
    lines = items.groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("_lines"))
    both = on.join(st, "id").join(lines, "id", "left")
    return both.select("id", "online_rows", "store_rows", F.coalesce("_lines", F.lit(0)).alias("num_lines"))


def headers_without_lines(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct header ids of either table that no sale line refers to.

    All three tables are grouped by id at once, which needs no join and keeps three flags per id.
    """

    def seen(df: DataFrame, column: str, place: str) -> DataFrame:
        return df.select(F.col(column).alias("id"), *(F.lit(place == p).alias(p) for p in (ONLINE, STORE, "line")))

    lines = seen(items.where(F.col("order_id").isNotNull()), "order_id", "line")
    ids = seen(orders, "order_id", ONLINE).unionByName(seen(pos, "transaction_id", STORE)).unionByName(lines)
    unsold = ids.groupBy("id").agg(*(F.bool_or(p).alias(p) for p in (ONLINE, STORE, "line"))).where("not line")
    channels = F.array_compact(F.array(*(F.when(F.col(p), F.lit(p)) for p in (ONLINE, STORE))))
    return unsold.select(F.explode(channels).alias("channel"), "id")


def line_totals(items: DataFrame) -> DataFrame:
    """Per order id of the lines: line count and exact sum of line totals in cents."""
    return items.groupBy(F.col("order_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_lines"), money.sum_money("line_total").alias("_line_cents")
    )


def header_line_reconciliation(orders: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """Stated basket total and item count of each distinct header beside its lines."""
    on = orders.select(
        F.lit(ONLINE).alias("channel"), F.col("order_id").alias("id"),
        F.col("total_amount").alias("stated_total"), F.col("num_items").alias("stated_items"),
    )
    st = pos.select(
        F.lit(STORE).alias("channel"), F.col("transaction_id").alias("id"),
        F.col("total_amount").alias("stated_total"), F.col("num_items").alias("stated_items"),
    )
    headers = on.unionByName(st).distinct()
    j = headers.join(line_totals(items), "id", "left")
    diff = money.to_cents("stated_total") - F.col("_line_cents")
    return j.select(
        "channel", "id", "stated_total", "stated_items",
        F.coalesce("_lines", F.lit(0)).alias("line_count"),
        money.from_cents("_line_cents").alias("lines_total"),
        money.from_cents(diff).alias("total_diff"),
    )


def header_arrivals(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Distinct header rows of both tables as (channel, id, sale_time, received_at)."""
    return header_arrivals_of(orders, pos).distinct()


def header_arrivals_of(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Header rows of both tables as (channel, id, sale_time, received_at), repeats kept."""
    on = orders.select(
        F.lit(ONLINE).alias("channel"), F.col("order_id").alias("id"),
        cal.sale_time("order_date").alias("sale_time"), "received_at",
    )
    st = pos.select(
        F.lit(STORE).alias("channel"), F.col("transaction_id").alias("id"),
        cal.sale_time("transaction_date").alias("sale_time"), "received_at",
    )
    return on.unionByName(st)


def arrival_delay_seconds(sale_time: Column, received_at: Column) -> Column:
    """Whole seconds from a zoneless sale time, read as UTC, to the arrival instant."""
    return F.unix_seconds(received_at) - F.unix_seconds(cal.as_utc_instant(sale_time))


def is_late(sale_time: Column, received_at: Column, hours: int = LATE_AFTER_HOURS) -> Column:
    """True when the arrival is more than ``hours`` after the sale time (read as UTC)."""
    limit = cal.as_utc_instant(sale_time) + F.make_dt_interval(F.lit(0), F.lit(hours))
    return received_at > limit


def late_arrivals(orders: DataFrame, pos: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Distinct header rows received more than ``hours`` after their sale time; without one, none is late."""
    late = header_arrivals(orders, pos).where(is_late(F.col("sale_time"), F.col("received_at"), hours))
    return late.select(
        "channel", "id", "sale_time", "received_at",
        arrival_delay_seconds(F.col("sale_time"), F.col("received_at")).alias("delay_seconds"),
    )


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """One row per non-null customer id; its other columns come from one of its rows.

    The least row (by name, email, city, flag) is kept, so the choice is
    deterministic and the aggregate combines map-side.
    """
    g = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(F.struct("name", "email", "city", "loyalty_member")).alias("_row")
    )
    return g.select("customer_id", "_row.name", "_row.email", "_row.city", "_row.loyalty_member")


def dedupe_order_items(items: DataFrame) -> DataFrame:
    """Sale lines with exact repeat rows removed.

    Few lines repeat, so they are dealt to enough tasks before any are compared.
    """
    return items.select(*LINE_COLUMNS).repartition(task_count(items), *LINE_COLUMNS).distinct()


def price_mismatch_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines charged at a price equal to none of their product's catalog prices.

    The catalog is reduced to one row per product id (its set of prices and
    their range) and stored before the join, so the join is many-to-one and can
    split a popular product.
    """
    prices = checkpoint(
        products.where(F.col("price").isNotNull()).groupBy("product_id").agg(
            F.collect_set(F.col("price").cast("double")).alias("_prices"),
            F.min(F.col("price").cast("double")).alias("min_catalog_price"),
            F.max(F.col("price").cast("double")).alias("max_catalog_price"),
        )
    )
    lines = items.where(F.col("unit_price").isNotNull()).select("item_id", "order_id", "product_id", "unit_price")
    j = lines.join(prices, "product_id")
    return j.where(~F.array_contains("_prices", F.col("unit_price"))).select(
        "item_id", "order_id", "product_id", "unit_price", "min_catalog_price", "max_catalog_price"
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Per online order: versions received and the move from first to current status."""
    g = orders.groupBy("order_id").agg(
        F.countDistinct("received_at").alias("versions"),
        F.min(F.struct("received_at", "status")).alias("_first"),
        F.max(F.struct("received_at", "status")).alias("_last"),
    )
    first, last = F.col("_first.status"), F.col("_last.status")
    return g.select(
        "order_id", "versions",
        first.alias("first_status"), last.alias("current_status"),
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_last.received_at").alias("last_received_at"),
        (~first.eqNullSafe(last)).alias("changed"),
    )


VALIDATE_RAW_HEADERS_SQL = """
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
o AS (SELECT *, count(*) AS copies FROM online_orders GROUP BY ALL),
p AS (SELECT *, count(*) AS copies FROM pos_transactions GROUP BY ALL),
orules AS (
  SELECT 'online_orders' AS table_name, order_id AS record_id, received_at, unnest([
    CASE WHEN source IS NULL OR source <> 'shopify' THEN 'bad_source' END,
    CASE WHEN {online_time} IS NULL THEN 'bad_sale_time' END,
    CASE WHEN status IS NULL OR status NOT IN ('completed', 'refunded', 'cancelled') THEN 'bad_status' END,
    CASE WHEN o.customer_id IS NULL THEN 'null_customer' END,
    CASE WHEN o.customer_id IS NOT NULL AND o.customer_id <> 'ANONYMOUS' AND k.customer_id IS NULL THEN 'unknown_customer' END,
    CASE WHEN total_amount IS NULL OR total_amount < 0 OR num_items IS NULL OR num_items < 1 THEN 'bad_amount' END,
    CASE WHEN copies > 1 THEN 'repeat_row' END]) AS rule
  FROM o LEFT JOIN known k ON o.customer_id = k.customer_id
),
prules AS (
  SELECT 'pos_transactions' AS table_name, transaction_id AS record_id, received_at, unnest([
    CASE WHEN source IS NULL OR source <> 'pos' THEN 'bad_source' END,
    CASE WHEN {store_time} IS NULL THEN 'bad_sale_time' END,
    CASE WHEN payment_method IS NULL OR payment_method NOT IN ('card', 'cash', 'contactless') THEN 'bad_payment' END,
    CASE WHEN p.customer_id IS NULL THEN 'null_customer' END,
    CASE WHEN p.customer_id IS NOT NULL AND p.customer_id <> 'ANONYMOUS' AND k.customer_id IS NULL THEN 'unknown_customer' END,
    CASE WHEN total_amount IS NULL OR total_amount < 0 OR num_items IS NULL OR num_items < 1 THEN 'bad_amount' END,
    CASE WHEN copies > 1 THEN 'repeat_row' END]) AS rule
  FROM p LEFT JOIN known k ON p.customer_id = k.customer_id
)
SELECT * FROM orules WHERE rule IS NOT NULL
UNION ALL
SELECT * FROM prules WHERE rule IS NOT NULL
"""

ORPHAN_LINES_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM online_orders o WHERE o.order_id = i.order_id)
  AND NOT EXISTS (SELECT 1 FROM pos_transactions p WHERE p.transaction_id = i.order_id)
"""

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT product_id, count(*) AS num_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(round(line_total * 100) AS BIGINT)) AS DOUBLE) / 100 AS line_value
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
GROUP BY product_id
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, CAST(sum(n) AS BIGINT) AS num_rows, count(*) AS num_versions
FROM (SELECT customer_id, n FROM (SELECT *, count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY ALL))
GROUP BY customer_id HAVING sum(n) >= 2
UNION ALL
SELECT 'products', product_id, CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT product_id, n FROM (SELECT *, count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY ALL))
GROUP BY product_id HAVING sum(n) >= 2
"""

SHARED_TRANSACTION_IDS_SQL = """
WITH o AS (SELECT order_id AS id, count(*) AS online_rows FROM online_orders GROUP BY 1),
p AS (SELECT transaction_id AS id, count(*) AS store_rows FROM pos_transactions GROUP BY 1),
l AS (SELECT order_id AS id, count(*) AS n FROM order_items GROUP BY 1)
SELECT o.id, o.online_rows, p.store_rows, coalesce(l.n, 0) AS num_lines
FROM o JOIN p USING (id) LEFT JOIN l USING (id)
"""

HEADERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT 'shopify' AS channel, order_id AS id FROM online_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL
SELECT DISTINCT 'pos', transaction_id FROM pos_transactions p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = p.transaction_id)
"""

HEADER_LINE_RECONCILIATION_SQL = """
WITH h AS (
  SELECT DISTINCT 'shopify' AS channel, order_id AS id, total_amount AS stated_total, num_items AS stated_items FROM online_orders
  UNION
  SELECT DISTINCT 'pos', transaction_id, total_amount, num_items FROM pos_transactions
), l AS (
  SELECT order_id AS id, count(*) AS n, sum(CAST(round(line_total * 100) AS BIGINT)) AS cents FROM order_items GROUP BY 1
)
SELECT h.channel, h.id, h.stated_total, h.stated_items, coalesce(l.n, 0) AS line_count,
       CAST(l.cents AS DOUBLE) / 100 AS lines_total,
       CAST(CAST(round(h.stated_total * 100) AS BIGINT) - l.cents AS DOUBLE) / 100 AS total_diff
FROM h LEFT JOIN l USING (id)
"""

LATE_ARRIVALS_SQL = """
WITH h AS (
  SELECT DISTINCT 'shopify' AS channel, order_id AS id, {online_time} AS sale_time, received_at FROM online_orders
  UNION
  SELECT DISTINCT 'pos', transaction_id, {store_time}, received_at FROM pos_transactions
)
SELECT channel, id, sale_time, received_at,
       CAST(epoch(received_at) AS BIGINT) - CAST(epoch(sale_time) AS BIGINT) AS delay_seconds
FROM h
WHERE sale_time IS NOT NULL AND received_at > timezone('UTC', sale_time) + INTERVAL 48 HOUR
"""

DEDUPE_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

PRICE_MISMATCH_LINES_SQL = """
WITH p AS (SELECT product_id, list(DISTINCT CAST(price AS DOUBLE)) AS prices,
                  min(CAST(price AS DOUBLE)) AS min_catalog_price, max(CAST(price AS DOUBLE)) AS max_catalog_price
           FROM products WHERE price IS NOT NULL GROUP BY product_id)
SELECT i.item_id, i.order_id, i.product_id, i.unit_price, p.min_catalog_price, p.max_catalog_price
FROM order_items i JOIN p USING (product_id)
WHERE i.unit_price IS NOT NULL AND NOT list_contains(p.prices, i.unit_price)
"""

ORDER_STATUS_HISTORY_SQL = """
SELECT order_id, count(DISTINCT received_at) AS versions,
       arg_min(status, received_at) AS first_status, arg_max(status, received_at) AS current_status,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_min(status, received_at) IS DISTINCT FROM arg_max(status, received_at) AS changed
FROM online_orders GROUP BY order_id
"""


def reference_sql() -> dict[str, str]:
    from omnisales.sqlcheck import sale_time_sql

    def times(sql: str) -> str:
        return sql.replace("{online_time}", sale_time_sql("order_date")).replace(
            "{store_time}", sale_time_sql("transaction_date")
        )

    return {
        "validate_raw_headers": times(VALIDATE_RAW_HEADERS_SQL),
        "orphan_lines": ORPHAN_LINES_SQL,
        "unknown_product_lines": UNKNOWN_PRODUCT_LINES_SQL,
        "duplicate_dimension_keys": DUPLICATE_DIMENSION_KEYS_SQL,
        "shared_transaction_ids": SHARED_TRANSACTION_IDS_SQL,
        "headers_without_lines": HEADERS_WITHOUT_LINES_SQL,
        "header_line_reconciliation": HEADER_LINE_RECONCILIATION_SQL,
        "late_arrivals": times(LATE_ARRIVALS_SQL),
        "dedupe_order_items": DEDUPE_ORDER_ITEMS_SQL,
        "price_mismatch_lines": PRICE_MISMATCH_LINES_SQL,
        "order_status_history": ORDER_STATUS_HISTORY_SQL,
    }
