"""Till export files, landed one row per text line, parsed into store transactions.

Each ``file_name`` is one CSV file whose first line names the eight store
transaction columns in some order. Parsing is a column expression per line:
the file's header is joined onto its data lines (one header row per file, so
the join is many-to-one), fields are split with a regular expression that
respects double quotes, and every field is bound to its column by the header
name. Nothing is collected: a feed of any size parses in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = (
    "transaction_id", "source", "customer_id", "transaction_date",
    "payment_method", "total_amount", "num_items", "store_location",
)

# One CSV field after a comma: a double-quoted field with
# doubled quotes inside, or a run of characters other than commas.
FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
WHOLE_PATTERN = r"^[+-]?\d+$"
BYTE_ORDER_MARK = "\ufeff"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BYTE_ORDER_MARK}", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The fields of a CSV line: quotes removed from quoted fields, doubled quotes made single."""
    # With a comma before the line, every field follows one, so an empty first field counts too.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def parse_till_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into valid typed records and quarantined lines.

    Returns ``(records, quarantine)``. Records hold the eight columns bound by
    header name (sale time stays text; empty fields are null) plus
    ``file_name`` and ``line_no``. Quarantined lines keep ``file_name``,
    ``line_no``, the raw ``line`` and a ``reason``: ``field_count`` when the
    line does not have exactly eight fields, ``bad_number`` when
    ``total_amount`` is not a decimal number or ``num_items`` not a whole one.
    Blank lines are skipped.
    """
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("_text"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("_text")).alias("_header")
    )
    data = cleaned.where((F.col("line_no") > 1) & (F.col("_text") != ""))
    fields = data.join(headers, "file_name").select(
        "file_name", "line_no", "line", "_header", split_fields(F.col("_text")).alias("_fields")
    )

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), name).cast("int")
        v = F.when(pos > 0, F.try_element_at(F.col("_fields"), F.when(pos > 0, pos).otherwise(1)))
        return F.when(v != "", v)

    typed = fields.select(
        "file_name", "line_no", "line",
        F.size("_fields").alias("_n"),
        *[field(c).alias(c) for c in FEED_COLUMNS],
    )
    amount_ok = F.col("total_amount").isNull() | F.col("total_amount").rlike(DECIMAL_PATTERN)
    items_ok = F.col("num_items").isNull() | (
        F.col("num_items").rlike(WHOLE_PATTERN) & F.col("num_items").try_cast("long").isNotNull()
    )
    reason = (
        F.when(F.col("_n") != len(FEED_COLUMNS), F.lit("field_count"))
        .when(~(amount_ok & items_ok), F.lit("bad_number"))
    )
    checked = typed.withColumn("_reason", reason)
    records = checked.where(F.col("_reason").isNull()).select(
        "transaction_id", "source", "customer_id", "transaction_date", "payment_method",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("num_items").cast("long").alias("num_items"),
        "store_location", "file_name", "line_no",
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    return records, quarantine


def file_received_at(file_name: Column) -> Column:
    """Midnight UTC of the export date, the third element of ``till/store_NN/yyyy-MM-dd/...``."""
    d = F.to_date(F.element_at(F.split(file_name, "/"), 3), "yyyy-MM-dd")
    return F.make_timestamp_ltz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
