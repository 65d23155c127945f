"""Customer records from a change feed: one record per person, and deletion on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnisales.operators.identities import normalized_email, resolve_customer_identities
from omnisales.session import checkpoint

ANONYMOUS = "ANONYMOUS"
PERSONAL = ["name", "email", "city", "loyalty_member"]


def erased_customers(changes: DataFrame) -> DataFrame:
    """Ids of customers whose last change asks for deletion."""
    last = changes.groupBy("customer_id").agg(F.max(F.struct("changed_at", "change_id", "change_type")).alias("_last"))
    return last.where((F.col("_last.change_type") == "erase") & (F.col("customer_id") != ANONYMOUS)).select("customer_id")


def merge_customer_records(changes: DataFrame) -> DataFrame:
    """One record per person: ids that ever shared an email, with the latest details given under any of them."""
    records = checkpoint(
        changes.where((F.col("change_type") == "upsert") & F.col("customer_id").isNotNull()).join(
            erased_customers(changes), "customer_id", "left_anti"
        )
    )
    email = normalized_email(F.col("email"))
    groups = resolve_customer_identities(records.select("customer_id", F.when(email != "", email).alias("email")))
    # One row per id before the join, so that an id with many changes is as light as any other.
    latest = records.groupBy("customer_id").agg(F.max(F.struct("changed_at", "change_id", "customer_id", *PERSONAL)).alias("_last"))
    people = latest.join(groups, "customer_id").groupBy("entity_id").agg(
        F.max("_last").alias("_last"), F.array_sort(F.collect_set("customer_id")).alias("merged_ids")
    )
    return people.select("_last.customer_id", *(f"_last.{c}" for c in PERSONAL), F.col("_last.changed_at").alias("updated_at"), "merged_ids")


def erase_customers(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Carry out deletion requests on ``customer_changes``, ``customers``, ``online_orders`` and ``pos_transactions``.

    Returns the tables after erasure, and per table one row with the numbers of
    rows removed and made anonymous. Sales keep everything but their buyer; a
    request itself stays, without personal data, so that a rerun finds the same
    ids and changes nothing.
    """
    requests = checkpoint(erased_customers(tables["customer_changes"]).withColumn("_erased", F.lit(True)))
    after, counts = {}, {}
    for name, table in tables.items():
        marked = table.join(requests, "customer_id", "left")
        erased = F.col("_erased").isNotNull()
        sales = name in ("online_orders", "pos_transactions")
        if name == "customer_changes":
            gone = erased & ~F.col("change_type").eqNullSafe("erase")
            changed = {c: F.when(~erased, F.col(c)) for c in PERSONAL}
        else:
            gone = F.lit(False) if sales else erased
            changed = {"customer_id": F.when(erased, ANONYMOUS).otherwise(F.col("customer_id"))} if sales else {}
        after[name] = marked.where(~gone).withColumns(changed).select(table.columns)
        counts[name] = marked.agg(
            F.count_if(gone).alias("rows_removed"), F.count_if(erased & F.lit(sales)).alias("rows_anonymized")
        )
    return after, counts


MERGE_CUSTOMER_RECORDS_SQL = """
WITH RECURSIVE last AS (
  SELECT * FROM customer_changes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
record AS (
  SELECT DISTINCT * FROM customer_changes
  WHERE change_type = 'upsert' AND customer_id NOT IN (SELECT customer_id FROM last WHERE change_type = 'erase')
),
address AS (SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM record WHERE trim(email) != ''),
linked AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM address a JOIN address b USING (email) WHERE a.customer_id != b.customer_id),
reach AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM record
  UNION
  SELECT r.a, l.b FROM reach r JOIN linked l ON r.b = l.a
),
grouped AS (SELECT a AS customer_id, min(b) AS entity FROM reach GROUP BY 1),
ids AS (SELECT entity, list(customer_id ORDER BY customer_id) AS merged_ids FROM grouped GROUP BY 1)
SELECT r.customer_id, r.name, r.email, r.city, r.loyalty_member, timezone('UTC', r.changed_at) AS updated_at, ids.merged_ids
FROM record r JOIN grouped g ON g.customer_id = r.customer_id JOIN ids ON ids.entity = g.entity
QUALIFY row_number() OVER (PARTITION BY g.entity ORDER BY r.changed_at DESC, r.change_id DESC) = 1
"""


def reference_sql() -> dict[str, str]:
    return {"merge_customer_records": MERGE_CUSTOMER_RECORDS_SQL}
