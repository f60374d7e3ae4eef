"""Hand-built rows that exercise every dirty-data rule of the core marts.

Values are made up for the test.  Ids are text here, as in a raw CSV export,
so sort and join behaviour on text keys is covered too.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.functions import parsing
from ordermart.operators import silver

ORDERS = [
    ("1", "1", "2023-12-05 10:00:00", "100.50", "USD"),
    ("2", "2", "2023-12-05 11:00:00", "999", "USD"),
    ("3", "3", "2022-12-06 09:00:00", "40", "USD"),
    ("4", "3", "2023-12-05 12:00:00", "20", "EUR"),
    ("5", "9", "2023-12-06 08:00:00", "7", "USD"),
    ("6", None, "2023-12-06 09:00:00", "5", "USD"),
    ("7", "01", "2023-12-07 09:00:00", "3", "USD"),
    ("8", "1", "2023-12-31T23:30:00-05:00", "abc", "USD"),
    ("9", "1", "12/31/2023", "11", "USD"),
    ("10", "3", "2021-01-01 00:00:00", "60", "USD"),
    ("11", "1", "2023-12-05 13:00:00", "1", "USD"),
]
ITEMS = [
    ("1", "1", "1", "2", "1"), ("2", "1", "2", "3", "5"), ("3", "2", "1", "50", "5"),
    ("4", "3", "1", "4", "6"), ("5", "4", "10", "3", "6"), ("6", "5", "1", "70", "1"),
    ("7", "6", "1", "80", "1"), ("8", "7", "1", "90", "1"), ("9", "8", "99", "1", "7"),
    ("10", "9", "2", "5", "1"), ("11", "10", "2", "6", "6"), ("12", "404", "1", "60", "1"),
]
PRODUCTS = [("1", "Anvil"), ("2", "Bolt"), ("10", "Crate")]
ORDER_STATUS = [("1", "Placed"), ("2", "Canceled"), ("3", "Complete")]
ITEM_STATUS = [("1", "Placed"), ("2", "Packaged"), ("3", "Ready to ship"), ("4", "Shipped"),
               ("5", "Canceled"), ("6", "Complete")]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def tables(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    t = {
        "order_header": spark.createDataFrame(
            ORDERS, "order_id string, status string, order_date string, order_amount string, "
                    "currency string"),
        "order_item": spark.createDataFrame(
            ITEMS, "order_item_id string, order_id string, product_id string, quantity string, "
                   "status string"),
        "product": spark.createDataFrame(PRODUCTS, "product_id string, product_name string"),
        "order_status_lookup": spark.createDataFrame(
            ORDER_STATUS, "order_status_lookup_id string, order_status string"),
        "order_item_status_lookup": spark.createDataFrame(
            ITEM_STATUS, "order_item_status_lookup_id string, order_item_status string"),
    }
    yield t
    spark.conf.set("spark.sql.ansi.enabled", old)


def _silver(t, sort=True):
    return silver.order_item_silver(t["order_item"], t["order_header"], t["product"],
                                    t["order_status_lookup"], t["order_item_status_lookup"], sort)


def test_silver_rows(tables):
    rows = {r.order_item_id: r for r in _silver(tables).collect()}
    assert len(rows) == 12
    assert {k for k, r in rows.items() if r.order_status is None} == {"6", "7", "8", "12"}
    assert {k for k, r in rows.items() if r.product_name is None} == {"9"}
    assert {k for k, r in rows.items() if r.order_item_status is None} == {"9"}
    assert {k for k, r in rows.items() if r.order_date is None} == {"10", "12"}
    r9 = rows["9"]
    assert (r9.order_date, r9.order_year, r9.order_month, r9.order_week) == ("2024-01-01", 2023, 12, 52)
    assert rows["11"].order_week == 53


def test_silver_sort_orphans_first(tables):
    ids = [r.order_item_id for r in _silver(tables).collect()]
    assert ids[0] == "12"


@pytest.mark.parametrize("text,code", [
    ("03", 3), (" 3 ", 3), ("3.0", 3), ("2.7", 2), ("-1", -1), ("9", 9), ("x", None),
    ("2e0", None), ("2.", None), (None, None), ("99999999999", None),
])
def test_status_code(spark, text, code):
    got = spark.createDataFrame([(text,)], "s string").select(
        parsing.status_code("s").alias("c")).first().c
    assert got == code


@pytest.mark.parametrize("text,value", [
    ("123.45", 123.45), (" 12 ", 12.0), ("1e2", 100.0), ("-3.5", -3.5), (".5", 0.5),
    ("1,234", None), ("abc", None), ("USD 12", None), ("1.2.3", None), ("12,99", None),
    ("N/A", None), ("", None), (None, None),
])
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(
        parsing.parse_number("s").alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("text,instant", [
    ("2024-05-10 16:35:34", dt.datetime(2024, 5, 10, 16, 35, 34)),
    (" 2022-01-08 12:47:23 ", dt.datetime(2022, 1, 8, 12, 47, 23)),
    ("2022-01-08T14:19:00Z", dt.datetime(2022, 1, 8, 14, 19)),
    ("2022-01-08T14:19:00", dt.datetime(2022, 1, 8, 14, 19)),
    ("2022-01-04T20:03:38+01:00", dt.datetime(2022, 1, 4, 19, 3, 38)),
    ("2023-12-31T23:30:00-05:00", dt.datetime(2024, 1, 1, 4, 30)),
    ("2022-01-06", dt.datetime(2022, 1, 6)),
    ("2023-02-30 10:00:00", None), ("01/02/2022", None), ("TBD", None), ("n/a", None),
    ("yesterday", None), ("2022-01-06 10:00", None), (None, None),
])
def test_order_instant_in_any_session_zone(spark, text, instant):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = spark.createDataFrame([(text,)], "s string").select(
                F.unix_seconds(parsing.order_instant("s")).alias("secs"),
                parsing.utc_day_text(parsing.order_instant("s")).alias("day")).first()
            if instant is None:
                assert r.secs is None and r.day is None
            else:
                want = instant.replace(tzinfo=dt.timezone.utc)
                assert r.secs == int(want.timestamp())
                assert r.day == want.date().isoformat()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_week_fields(spark):
    df = spark.createDataFrame([("2022-01-01",), ("2024-12-30",), ("2021-01-01",)], "s string")
    d = parsing.written_date("s")
    got = [tuple(r) for r in df.select(parsing.iso_week_year(d), parsing.iso_week(d),
                                       parsing.week_start(d).cast("string"), F.col("s")).collect()]
    assert got == [(2021, 52, "2021-12-27", "2022-01-01"), (2025, 1, "2024-12-30", "2024-12-30"),
                   (2020, 53, "2020-12-28", "2021-01-01")]
