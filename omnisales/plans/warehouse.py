"""Warehouse jobs: raw CSV loads, till feed, upserts, star rebuilds and exports.

Stored tables are Parquet folders under the shared work folder (the session's
``spark.checkpoint.dir``), registered in the session catalog. Every replacement
writes a fresh folder and then re-points the table name, so a failed write
leaves the earlier table readable, and a rebuild never keeps stale partitions.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnisales.functions import money
from omnisales.operators import breakdowns, catalog_history, customer_records, reports, star, upserts
from omnisales.operators.quality import dedupe_order_items
from omnisales.plans.report_views import REPORT_VIEWS
from omnisales.plans.star import read_stored_fact
from omnisales.session import checkpoint, shared_root, work_path
from omnisales.sources.catalog import create_namespace, replace_table, replace_view, write_parquet
from omnisales.sources.raw import RawTables
from omnisales.sources.till_feed import parse_till_feed

WAREHOUSE_NAMESPACE = "sales_dwh"
RAW_NAMESPACE = "sales_raw"

DIMENSIONS = ("dim_customers", "dim_products", "dim_date", "dim_channels")


def open_namespace(spark: SparkSession, name: str) -> str:
    """Create ``name`` under the shared folder if absent; returns its folder."""
    root = f"{shared_root(spark)}/omnisales/{name}"
    create_namespace(spark, name, root)
    return root


# ---------------------------------------------------------------- star rebuild


def publish_reports(spark: SparkSession, namespace: str) -> None:
    """Publish the four report views over the stored star tables of ``namespace``."""
    for name, query in REPORT_VIEWS.items():
        replace_view(spark, f"{namespace}.{name}", query.replace("{db}", namespace))


def store_star(
    spark: SparkSession,
    orders: DataFrame,
    pos: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    namespace: str = WAREHOUSE_NAMESPACE,
    loaded_at: _dt.datetime | None = None,
) -> None:
    """Idempotent full refresh: store the four dimensions and the date-partitioned fact,
    and publish the four report views."""
    root = open_namespace(spark, namespace)
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    built = {
        "dim_customers": star.dim_customers(customers, stamp),
        "dim_products": star.dim_products(products, stamp),
        "dim_date": star.dim_date(orders, pos),
        "dim_channels": star.dim_channels(spark),
    }
    for name, df in built.items():
        replace_table(df, f"{namespace}.{name}", root)
    replace_table(star.fact_sales(orders, pos, items), f"{namespace}.fact_sales", root, partition_by="sale_date")
    publish_reports(spark, namespace)


def count_star(spark: SparkSession, namespace: str = WAREHOUSE_NAMESPACE) -> DataFrame:
    """Name, kind and number of rows of every star table and report view."""
    kinds = {name: "table" for name in (*DIMENSIONS, "fact_sales")} | {name: "view" for name in REPORT_VIEWS}
    counts = [
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "num_rows"
        )
        for name, kind in kinds.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the star, publish its report views for good, and read rows and revenue through them."""
    t = RawTables(spark, data_dir)
    store_star(spark, t.online_orders, t.pos_transactions, t.order_items, t.customers, t.products)
    totals = [
        spark.table(f"{WAREHOUSE_NAMESPACE}.{name}").agg(
            F.count(F.lit(1)).alias("num_rows"), money.from_cents(money.sum_money("total_revenue")).alias("total_revenue")
        ).select(F.lit(name).alias("view_name"), "num_rows", "total_revenue")
        for name in REPORT_VIEWS
    ]
    return reduce(DataFrame.unionByName, totals)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full star refresh from the raw tables of a data folder."""
    t = RawTables(spark, data_dir)
    store_star(spark, t.online_orders, t.pos_transactions, t.order_items, t.customers, t.products)
    return count_star(spark)


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product dimension with history, and read it."""
    name = f"{WAREHOUSE_NAMESPACE}.dim_products_history"
    history = catalog_history.dim_products_history(RawTables(spark, data_dir).product_versions, _dt.datetime.now(_dt.timezone.utc))
    replace_table(history, name, open_namespace(spark, WAREHOUSE_NAMESPACE))
    return spark.table(name)


def store_erased(spark: SparkSession, tables: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Store the four tables of :func:`customer_records.erase_customers` as they are after erasure.

    Personal data of erased customers is never written here. When stored tables
    are erased again, the folders of their earlier versions are left, and whoever
    keeps the storage has to remove them.
    """
    after, counts = customer_records.erase_customers(tables)
    root = open_namespace(spark, namespace)
    rows = []
    for name, table in after.items():
        done = counts[name].first()  # before the table is replaced, as it may be its own source
        replace_table(table, f"{namespace}.{name}", root)
        rows.append((name, done.rows_removed, done.rows_anonymized, spark.table(f"{namespace}.{name}").count()))
    return spark.createDataFrame(rows, "table_name string, rows_removed long, rows_anonymized long, rows_left long")


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out customers' deletion requests on stored copies of the raw tables."""
    t = RawTables(spark, data_dir)
    names = ("customer_changes", "customers", "online_orders", "pos_transactions")
    return store_erased(spark, {name: getattr(t, name) for name in names}, "sales_private")


# ------------------------------------------------------------- partition reads


def revenue_for_date_range(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date = breakdowns.DEFAULT_RANGE[0],
    end: _dt.date = breakdowns.DEFAULT_RANGE[1],
) -> DataFrame:
    """Store the fact partitioned by sale date, then read only the range's partitions."""
    t = RawTables(spark, data_dir)
    path = work_path(spark, "fact_sales")
    write_parquet(t.fact, path, partition_by="sale_date")
    return breakdowns.revenue_for_date_range(read_stored_fact(spark, path), start, end)


def refresh_fact_partitions(
    spark: SparkSession, fact_path: str, orders: DataFrame, pos: DataFrame, items: DataFrame, cutoff: _dt.datetime
) -> DataFrame:
    """Rewrite only the stored fact partitions touched by header rows received after ``cutoff``.

    Affected dates are the sale dates (null included) of header rows with
    ``received_at > cutoff``. Their partitions are rebuilt from all header
    rows and written with dynamic partition overwrite, so the files of every
    other date stay as they are. The set of affected dates is bounded by the
    number of calendar days, so it is broadcast to the fact build.
    """
    from omnisales.functions import calendar as cal

    late_on = orders.where(F.col("received_at") > F.lit(cutoff)).select(
        cal.sale_date(cal.sale_time("order_date")).alias("sale_date")
    )
    late_st = pos.where(F.col("received_at") > F.lit(cutoff)).select(
        cal.sale_date(cal.sale_time("transaction_date")).alias("sale_date")
    )
    affected = late_on.unionByName(late_st).distinct()
    rebuilt = star.fact_sales(orders, pos, items)
    touched = rebuilt.join(F.broadcast(affected), rebuilt["sale_date"].eqNullSafe(affected["sale_date"]), "left_semi")
    (
        touched.hint("rebalance", "sale_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_date")
        .parquet(fact_path)
    )
    return read_stored_fact(spark, fact_path)


# ------------------------------------------------------------------ till feed


def load_till_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the till feed; store rejected lines in a quarantine table, return the valid records."""
    t = RawTables(spark, data_dir)
    records, quarantine = parse_till_feed(t.till_feed_lines)
    root = open_namespace(spark, RAW_NAMESPACE)
    replace_table(quarantine, f"{RAW_NAMESPACE}.till_feed_quarantine", root)
    return records


def upsert_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered online order rows of a data folder into a new current-state table."""
    t = RawTables(spark, data_dir)
    return merge_into_table(spark, t.online_orders, f"{RAW_NAMESPACE}.current_online_orders", fresh=True)


def merge_into_table(spark: SparkSession, batch: DataFrame, name: str, fresh: bool = False) -> DataFrame:
    """Merge one batch of online order rows into the stored current-state table ``name``.

    With ``fresh`` the batch starts a new table; otherwise it merges into the
    stored one if it exists. Returns the stored table after the merge.
    """
    namespace = name.split(".")[0]
    root = open_namespace(spark, namespace)
    current = None if fresh or not spark.catalog.tableExists(name) else spark.table(name)
    replace_table(upserts.merge_online_orders(current, batch), name, root)
    return spark.table(name)


def upsert_pos_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the valid till feed records to the store transactions and store the result."""
    t = RawTables(spark, data_dir)
    records, _ = parse_till_feed(t.till_feed_lines)
    root = open_namespace(spark, RAW_NAMESPACE)
    name = f"{RAW_NAMESPACE}.current_pos_transactions"
    replace_table(upserts.merge_store_transactions(t.pos_transactions, records), name, root)
    return spark.table(name)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till feed, header upserts, star rebuild on current versions, then the load checks.

    Returns one row per channel of the rebuilt fact: rows and revenue over all
    statuses with the first and last sale date.
    """
    t = RawTables(spark, data_dir)
    root = open_namespace(spark, RAW_NAMESPACE)
    records, quarantine = parse_till_feed(t.till_feed_lines)
    replace_table(quarantine, f"{RAW_NAMESPACE}.till_feed_quarantine", root)
    replace_table(upserts.latest_versions(t.online_orders), f"{RAW_NAMESPACE}.current_online_orders", root)
    replace_table(
        upserts.merge_store_transactions(t.pos_transactions, records), f"{RAW_NAMESPACE}.current_pos_transactions", root
    )
    replace_table(dedupe_order_items(t.order_items), f"{RAW_NAMESPACE}.current_order_items", root)
    store_star(
        spark,
        spark.table(f"{RAW_NAMESPACE}.current_online_orders"),
        spark.table(f"{RAW_NAMESPACE}.current_pos_transactions"),
        spark.table(f"{RAW_NAMESPACE}.current_order_items"),
        t.customers,
        t.products,
    )
    fact = spark.table(f"{WAREHOUSE_NAMESPACE}.fact_sales")
    totals = checkpoint(reports.check_channel_totals(fact))
    counted = reports.check_row_count(fact).first()[0]
    if counted != (totals.agg(F.sum("rows")).first()[0] or 0):
        raise ValueError(f"the fact has {counted} rows, but its channels don't add up to that")
    first_day, last_day = reports.check_date_range(fact).first()
    if counted and (first_day is None or last_day is None):
        raise ValueError("no row of the fact has a sale date")
    dates = fact.groupBy("channel_id").agg(F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))
    return totals.join(dates, "channel_id").select("channel_id", "rows", "revenue", "first_sale", "last_sale")


# ----------------------------------------------------------------- CSV exports

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as CSV with a header; returns the rows written.

    An empty input writes nothing. The rows are computed once, for the count and the file.
    """
    rows = checkpoint(df)
    n = rows.count()
    if n:
        rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return n


REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("written", T.BooleanType()),
])


def export_reports(spark: SparkSession, report_frames: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each non-empty report under ``folder/<report>`` and list what was written."""
    rows = []
    for name, df in report_frames.items():
        n = csv_sink(df, f"{folder.rstrip('/')}/{name}")
        rows.append((name, n, n > 0))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def report_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = RawTables(spark, data_dir)
    return {
        "v_revenue_by_channel": reports.v_revenue_by_channel(t.fact, star.dim_channels(spark)),
        "v_top_products": reports.v_top_products(t.fact, star.dim_products(t.products)),
        "v_sales_by_weekday": reports.v_sales_by_weekday(t.fact),
        "v_customer_segments": reports.v_customer_segments(t.fact, star.dim_customers(t.customers)),
    }


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four report views of a data folder as CSV under the shared work folder."""
    return export_reports(spark, report_frames(spark, data_dir), work_path(spark, "exports"))


# ------------------------------------------------------------- raw CSV loads

RAW_SCHEMAS = {
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("loyalty_member", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("channel", T.StringType()),
    ]),
    "online_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("num_items", T.LongType()),
        T.StructField("shipping_city", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "pos_transactions": T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("num_items", T.LongType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "order_items": T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("line_total", T.DoubleType()),
    ]),
}

# Stands for quoted empty text while a file is read, so that it stays apart from an empty field, which is null.
EMPTY_TEXT = "\u0001"

RAW_CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
    "multiLine": "false",
    "emptyValue": EMPTY_TEXT,
}

# Columns that exports may leave out; they are null then.
OPTIONAL_COLUMNS = frozenset({"received_at"})


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file's header line (only the first line is read)."""
    return spark.read.options(header="true", quote='"', escape='"', encoding="UTF-8").csv(path).columns


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a declared schema, binding columns by header name in any order.

    A value that does not fit its declared type fails the read.
    """
    header = csv_header(spark, path)
    by_name = {f.name: f for f in schema.fields}
    unknown = [c for c in header if c not in by_name]
    missing = [f.name for f in schema.fields if f.name not in header and f.name not in OPTIONAL_COLUMNS]
    if unknown or missing:
        raise ValueError(f"{path}: header does not match the schema (unknown {unknown}, missing {missing})")
    file_schema = T.StructType([by_name[c] for c in header])
    df = spark.read.schema(file_schema).options(**RAW_CSV_READ_OPTIONS).csv(path)

    def column(field: T.StructField) -> Column:
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(field.name)
        text = field.dataType == T.StringType()
        return F.when(value == EMPTY_TEXT, "").otherwise(value).alias(field.name) if text else value

    return df.select(*map(column, schema.fields))


LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("num_rows", T.LongType()),
])


def load_raw_layer(spark: SparkSession, directory: str, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Truncate-and-load ``raw_<table>.csv`` files of ``directory`` into ``namespace``.

    A present file (a single CSV file or a folder of part files) fully replaces
    its table; a missing file is skipped and its earlier table, if any, stays.
    Returns (table_name, status, num_rows) with the stored row count afterwards.
    """
    root = open_namespace(spark, namespace)
    rows = []
    for table, schema in RAW_SCHEMAS.items():
        path = os.path.join(directory, f"raw_{table}.csv")
        name = f"{namespace}.{table}"
        try:
            df = csv_scan(spark, path, schema)
            status = "loaded"
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            df, status = None, "missing"
        if df is not None:
            replace_table(df, name, root)
        n = spark.table(name).count() if spark.catalog.tableExists(name) else None
        rows.append((table, status, n))
    return spark.createDataFrame(rows, LOAD_SCHEMA)


# ------------------------------------------------------------ schema inference

INFERRED_ORDER = ("bigint", "double", "boolean", "timestamp")
BIGINT_PATTERN = r"^[+-]?\d+$"
DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

INFER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("inferred_type", T.StringType()),
])


def _fits(v, kind: str):
    if kind == "bigint":
        return v.rlike(BIGINT_PATTERN) & v.try_cast("long").isNotNull()
    if kind == "double":
        return v.rlike(DOUBLE_PATTERN)
    if kind == "boolean":
        return F.lower(v).isin("true", "false")
    return v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull()


def infer_csv_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Infer each column's type of a CSV export from its values, in one aggregation pass.

    Every value is read as text (empty fields are null). A column's type is the
    first of bigint, double, boolean, timestamp that every non-null value fits,
    else string; an all-null column is string.
    """
    text = spark.read.options(header="true", quote='"', escape='"', encoding="UTF-8").csv(path)
    cols = text.columns
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs.append(F.count(v).alias(f"n{i}"))
        for kind in INFERRED_ORDER:
            aggs.append(F.count(F.when(_fits(v, kind), 1)).alias(f"{kind}{i}"))
    stats = text.agg(*aggs)
    per_col = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        kind = F.lit("string")
        for k in reversed(INFERRED_ORDER):
            kind = F.when((n > 0) & (F.col(f"{k}{i}") == n), F.lit(k)).otherwise(kind)
        per_col.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), kind.alias("inferred_type")))
    exploded = stats.select(F.explode(F.array(*per_col)).alias("c"))
    return exploded.select(
        F.lit(table_name).alias("table_name"), "c.column_name", F.col("c.position").cast("int").alias("position"), "c.inferred_type"
    )


def csv_infer_schema(spark: SparkSession, directory: str) -> DataFrame:
    """Inferred column types of every ``raw_<table>.csv`` export in ``directory``."""
    out = None
    for table in RAW_SCHEMAS:
        path = os.path.join(directory, f"raw_{table}.csv")
        df = infer_csv_schema(spark, path, table)
        out = df if out is None else out.unionByName(df)
    return out

