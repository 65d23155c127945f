"""A profile of every column of a table, to see dirt before it reaches the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(data_type: T.DataType) -> str:
    return "text" if isinstance(data_type, T.StringType) else "number" if isinstance(data_type, T.NumericType) else "other"


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct values, untidy texts, lengths, range and most frequent value.

    Equal values are counted before they are shuffled, so a value on most rows is
    as light as any other. Text is compared exactly; it is untidy if it is empty
    or has a blank at either end. What a column's type has no use for is null.
    """
    fields = [(name, f.name, _kind(f.dataType)) for f in table.schema.fields]
    columns = table.sparkSession.createDataFrame(fields, "table_name string, column_name string, _kind string")
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("_value")) for c in table.columns)))
    values = table.select(cells.alias("_cell")).groupBy("_cell.column_name", "_cell._value").agg(F.count(F.lit(1)).alias("_n"))
    value, n = F.col("_value"), F.col("_n")
    untidy = (value == "") | value.startswith(" ") | value.endswith(" ")
    found = values.groupBy("column_name").agg(
        F.sum(n).alias("_rows"), F.sum(F.when(value.isNull(), n)).alias("_nulls"), F.count(value).alias("_distinct"),
        F.sum(F.when(untidy, n)).alias("_untidy"), F.min(F.length(value)).alias("_shortest"), F.max(F.length(value)).alias("_longest"),
        F.min(value.try_cast("double")).alias("_least"), F.max(value.try_cast("double")).alias("_most"),
        F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value")))).alias("_top"),
    )
    text, number = F.col("_kind") == "text", F.col("_kind") == "number"
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return columns.join(found, "column_name", "left").select(
        "table_name", "column_name", count("_rows").alias("num_rows"), count("_nulls").alias("num_nulls"), count("_distinct").alias("num_distinct"),
        F.when(text, count("_untidy")).alias("num_untidy"),
        F.when(text, F.col("_shortest").cast("long")).alias("min_length"), F.when(text, F.col("_longest").cast("long")).alias("max_length"),
        F.when(number, F.col("_least")).alias("min_value"), F.when(number, F.col("_most")).alias("max_value"),
        F.when(text, F.col("_top.value")).alias("top_value"), F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_count"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables together."""
    return reduce(DataFrame.unionByName, (profile_table(name, table) for name, table in tables.items()))


PROFILE_RAW_TABLES_SQL = """
WITH cell AS (
  SELECT 'customers' AS t, c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT INCLUDE NULLS (v FOR c IN (*))
  UNION ALL SELECT 'products', c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM products) UNPIVOT INCLUDE NULLS (v FOR c IN (*))
  UNION ALL SELECT 'online_orders', c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM online_orders) UNPIVOT INCLUDE NULLS (v FOR c IN (*))
  UNION ALL SELECT 'pos_transactions', c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_transactions) UNPIVOT INCLUDE NULLS (v FOR c IN (*))
  UNION ALL SELECT 'order_items', c, v FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (v FOR c IN (*))
),
kind AS (
  SELECT *, c IN ('price', 'total_amount', 'num_items', 'quantity', 'unit_price', 'line_total') AS number, c != 'received_at' AND NOT number AS text FROM cell
),
top AS (
  SELECT t, c, v, count(*) AS n FROM cell WHERE v IS NOT NULL GROUP BY t, c, v
  QUALIFY row_number() OVER (PARTITION BY t, c ORDER BY count(*) DESC, v) = 1
)
SELECT k.t AS table_name, k.c AS column_name, count(*) AS num_rows, count(*) - count(k.v) AS num_nulls, count(DISTINCT k.v) AS num_distinct,
       CASE WHEN text THEN count(*) FILTER (k.v = '' OR k.v LIKE ' %' OR k.v LIKE '% ') END AS num_untidy,
       CASE WHEN text THEN min(length(k.v)) END AS min_length, CASE WHEN text THEN max(length(k.v)) END AS max_length,
       CASE WHEN number THEN min(TRY_CAST(k.v AS DOUBLE)) END AS min_value, CASE WHEN number THEN max(TRY_CAST(k.v AS DOUBLE)) END AS max_value,
       CASE WHEN text THEN any_value(top.v) END AS top_value, coalesce(any_value(top.n), 0) AS top_count
FROM kind k LEFT JOIN top ON top.t = k.t AND top.c = k.c GROUP BY k.t, k.c, text, number
"""


def reference_sql() -> dict[str, str]:
    return {"profile_raw_tables": PROFILE_RAW_TABLES_SQL}
