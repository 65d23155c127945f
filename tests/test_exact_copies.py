"""Nothing is lost or changed on the way: streams landing out of order, CSV round trips, odd feed lines."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from omnisales.functions import calendar as cal
from omnisales.plans import warehouse
from omnisales.sources.till_feed import FEED_COLUMNS, parse_till_feed

UTC = dt.timezone.utc


def order(i: int, day: int) -> tuple:
    return (f"SHP-{i}", "shopify", "C001", "2024-01-01 10:00:00", "completed", 1.0, 1, "Rome", dt.datetime(2024, 1, day, tzinfo=UTC))


def test_csv_round_trip_keeps_blanks_quotes_and_empty_text(spark, scratch):
    rows = [(" C1 ", 'A "b", c', "", None, "é"), (None, "  ", "x", "y", "True")]
    schema = warehouse.RAW_SCHEMAS["customers"]
    warehouse.csv_sink(spark.createDataFrame(rows, schema), f"{scratch}/raw_customers.csv")
    assert sorted(map(tuple, warehouse.csv_scan(spark, f"{scratch}/raw_customers.csv", schema).collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("header", [list(FEED_COLUMNS), list(FEED_COLUMNS[::-1])])
def test_till_lines_with_empty_fields_match_the_csv_module(spark, header):
    lines = [",pos,C1,,card,1.5,2,\"Rome, \"\"East\"\"\"", "T1,pos,,,,1,1,Rome", "T2,pos,C1,,card,2,2,"]
    if header[0] != "transaction_id":
        lines = [",1,1,card,,C1,pos,T1", "Rome,,,card,,C1,pos,", '"a,b",2,2.5,,,,,']
    feed = [("till/store_01/2025-01-01/a.csv", i + 1, line) for i, line in enumerate([",".join(header), *lines])]
    records, quarantine = parse_till_feed(spark.createDataFrame(feed, "file_name string, line_no long, line string"))
    assert quarantine.count() == 0
    for row in records.collect():
        fields = dict(zip(header, next(csv.reader([lines[row.line_no - 2]]))))
        for name in ("transaction_id", "source", "customer_id", "payment_method", "store_location"):
            assert row[name] == (fields[name] or None)


def test_second_sixty_is_no_sale_time(spark):
    row = spark.createDataFrame([("2024-01-01 10:00:60", "2024-01-01 10:00:59")], "a string, b string").select(cal.sale_time("a"), cal.sale_time("b")).first()
    assert row[0] is None and row[1] is not None


def test_sale_times_are_read_strictly_and_in_no_time_zone(spark):
    good = ["0001-01-01 00:00:00", "2024-02-29 23:59:59", "2024-03-10 02:30:00", "2024-11-03 01:30:00", "9999-12-31 23:59:59"]
    kept = {f"{around}{text}{end}": text for text in good for around, end in (("", ""), ("  ", " "), ("", "\n"))}
    bad = [None, "", "2023-02-29 10:00:00", "2024-13-01 10:00:00", "2024-01-01 24:00:00", "2024-01-01 10:60:00", "2024-01-01", "2024-1-01 10:00:00",
           "2024-01-01T10:00:00", "2024-01-01 10:00:00.5", "2024-01-01 10:00:00Z", "\t2024-01-01 10:00:00", "x2024-01-01 10:00:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # skips 2024-03-10 02:30 and has 2024-11-03 01:30 twice
    try:
        times = spark.createDataFrame([(text,) for text in [*kept, *bad]], "text string").select("text", cal.sale_time("text").alias("time"))
        read = times.selectExpr("text", "CAST(time AS string) time").collect()
        instants = times.where("time IS NOT NULL").select("text", F.unix_seconds(cal.as_utc_instant("time")).alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.text: r.time for r in read} == kept | dict.fromkeys(bad)
    assert {r.text: r["at"] for r in instants} == {
        text: int((dt.datetime.fromisoformat(time) - dt.datetime(1970, 1, 1)).total_seconds()) for text, time in kept.items()}
