"""Till feed parsing against Python's csv module on lines built for the test (all invented)."""

from __future__ import annotations

import csv
import re

from omnisales.sources.till_feed import FEED_COLUMNS, parse_till_feed

HEADER = ",".join(FEED_COLUMNS)
SHUFFLED = "total_amount,transaction_id,store_location,source,customer_id,num_items,payment_method,transaction_date"
FILES = {
    "till/store_01/2025-12-11/pos_0000001.csv": [
        "\ufeff" + HEADER + "\r",
        'POS-1,pos,C1,2025-01-02 10:00:00,card,12.5,2,"Brivalle, Galerie Ouest"\r',
        'POS-2,pos,ANONYMOUS,2025-01-02 11:00:00,cash,3,1,"Montcreux ""Le Dépôt"""\r',
        "\r",
        "POS-3,pos,C2,2025-01-02 12:00:00,card,14.95\r",
        "POS-4,pos,C3,2025-01-02 13:00:00,card,abc,2,Velcourt\r",
        "POS-5,pos,C3,2025-01-02 13:00:00,card,9.99,2.5,Velcourt\r",
        "POS-6,pos,,2025-01-02 14:00:00,,,,Velcourt\r",
    ],
    "till/store_02/2025-12-12/pos_0000002.csv": [
        SHUFFLED,
        "7.5,POS-7,Aubermont,pos,C4,1,contactless,2025-02-03 09:00:00",
        "1,2,3",
        "",
        "-4.25,POS-8,Aubermont,POS,C5,+3,card,2025-02-03 10:00:00",
    ],
}

DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
WHOLE = re.compile(r"^[+-]?\d+$")


def brute_force():
    good, bad = [], []
    for name, lines in FILES.items():
        header = None
        for no, raw in enumerate(lines, start=1):
            text = raw[:-1] if raw.endswith("\r") else raw
            if no == 1:
                header = next(csv.reader([text.lstrip("\ufeff")]))
                continue
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != 8:
                bad.append((name, no, raw, "field_count"))
                continue
            rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            amount, items = rec["total_amount"], rec["num_items"]
            if (amount is not None and not DECIMAL.match(amount)) or (items is not None and not WHOLE.match(items)):
                bad.append((name, no, raw, "bad_number"))
                continue
            good.append((
                rec["transaction_id"], rec["source"], rec["customer_id"], rec["transaction_date"],
                rec["payment_method"], None if amount is None else float(amount),
                None if items is None else int(items), rec["store_location"], name, no,
            ))
    return sorted(good, key=str), sorted(bad, key=str)


def test_parse_matches_csv_module(spark):
    rows = [(name, no, line) for name, lines in FILES.items() for no, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    records, quarantine = parse_till_feed(lines)
    good, bad = brute_force()
    assert sorted((tuple(r) for r in records.collect()), key=str) == good
    assert sorted((tuple(r) for r in quarantine.collect()), key=str) == bad
    assert records.columns == [*FEED_COLUMNS, "file_name", "line_no"]


def test_feed_of_test_data_splits_every_data_line(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/till_feed_lines.parquet")
    records, quarantine = parse_till_feed(feed)
    data_lines = feed.where("line_no > 1").where("regexp_replace(line, '\\r$', '') != ''").count()
    assert records.count() + quarantine.count() == data_lines
