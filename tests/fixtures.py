"""A hand-made set of raw tables aimed at the model's quirks (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from omnisales.plans.warehouse import RAW_SCHEMAS

CUSTOMERS = [
    ("C001", "Ada Stone", "ada.stone@email.com", "Paris", "True"),
    ("C002", "Zoé Marsh", "zoé.marsh@email.com", "Lyon", "False"),
    ("C003", "Kim Vale", "kim.vale@email.com", "Lille", None),
    (None, "No Key", "no.key@email.com", "Nantes", "True"),
]
PRODUCTS = [
    ("P001", "Tea", "Drinks", 9.5, "both"),
    ("P002", "Cocoa Bar", "Snacks", 5.0, "both"),
    ("P003", "Flask", "Lifestyle", 22.0, "online"),
    ("P004", "Tea", "Drinks", 10.75, "instore"),
    ("P005", "Soup", "Food", 6.5, "instore"),
]
R = dt.datetime(2025, 8, 1, 0, 0, 0)
ORDERS = [
    ("SHP-0001", "shopify", "C001", "2025-06-01 08:05:00", "completed", 99.0, 4, "Paris", R),
    ("SHP-0002", "shopify", "C002", "2025-06-02 22:59:00", "refunded", 22.0, 1, "Lyon", R),
    ("SHP-0003", "shopify", "C002", "2025-07-05 12:00:00", "completed", 22.0, 1, "Lyon", R),
    ("SHP-0004", "shopify", "C001", "2025-07-01 09:30:00", "cancelled", 5.0, 1, "Paris", R),
    ("SHP-0005", "other", "C001", "2025-01-01 10:00:00", "completed", 9.5, 1, "Paris", R),
    ("SHP-0006", "shopify", "C001", "2025-07-04 11:00:00", "completed", 5.0, 1, "Paris", R),
]
POS = [
    ("POS-0001", "pos", "ANONYMOUS", "2025-06-01 09:00:00", "cash", 15.75, 2, "Lyon", R),
    ("POS-0002", "pos", "C003", "2025-06-02 21:15:00", "card", 10.0, 1, "Paris - Nord", R),
    ("POS-0003", "pos", "C999", "2025-06-07 13:45:00", "contactless", 10.75, 1, "Paris - Centre", R),
]
ITEMS = [
    ("ITEM-00001", "SHP-0001", "P001", "Tea", "Drinks", 2, 9.5, 19.0),
    ("ITEM-00002", "SHP-0001", "P002", "Cocoa Bar", "Snacks", 1, 5.0, 5.0),
    ("ITEM-00003", "SHP-0002", "P003", "Flask", "Lifestyle", 1, 22.0, 22.0),
    ("ITEM-00004", "SHP-0003", "P003", "Flask", "Lifestyle", 1, 22.0, 22.0),
    ("ITEM-00005", "SHP-0004", "P002", "Cocoa Bar", "Snacks", 1, 5.0, 5.0),
    ("ITEM-00006", "SHP-0005", "P001", "Tea", "Drinks", 1, 9.5, 9.5),
    ("ITEM-00007", "POS-0001", "P004", "Tea", "Drinks", 1, 10.75, 10.75),
    ("ITEM-00008", "POS-0001", "P002", "Cocoa Bar", "Snacks", 1, 5.0, 5.0),
    ("ITEM-00009", "POS-0002", "P999", "Mystery", "Food", 2, 5.0, 10.0),
    ("ITEM-00010", "POS-0003", "P004", "Tea", "Drinks", 1, 10.75, 10.75),
    ("ITEM-00011", "POS-9999", "P001", "Tea", "Drinks", 1, 9.5, 9.5),
]


class Tables:
    """The fixture as DataFrames, shaped like the raw tables."""

    def __init__(self, spark: SparkSession, **overrides):
        rows = {"customers": CUSTOMERS, "products": PRODUCTS, "online_orders": ORDERS,
                "pos_transactions": POS, "order_items": ITEMS}
        rows.update(overrides)
        self.frames = {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}

    def __getattr__(self, name: str) -> DataFrame:
        return self.frames[name]

    def write(self, folder: str) -> str:
        for name, df in self.frames.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder
