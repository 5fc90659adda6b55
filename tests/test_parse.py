"""Lenient readers of text values, on made-up literal values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.functions.parse import read_date, read_money, read_number, read_timestamp

TIMES = [
    ("2023-01-05 10:20:30", dt.datetime(2023, 1, 5, 10, 20, 30)),
    ("2023-1-5 3:04:05", dt.datetime(2023, 1, 5, 3, 4, 5)),
    ("2023-01-05T10:20:30.123456", dt.datetime(2023, 1, 5, 10, 20, 30, 123456)),
    ("2023-01-05 10:20:30.1234567", dt.datetime(2023, 1, 5, 10, 20, 30, 123456)),
    ("2023-01-05", dt.datetime(2023, 1, 5)),
    ("  2023-01-05 10:20:30 ", dt.datetime(2023, 1, 5, 10, 20, 30)),
    ("2021-12-31 00:00:00", dt.datetime(2021, 12, 31)),
    ("2023-02-30 00:00:00", None),
    ("2022-13-01", None),
    ("2023-01-05 25:00:00", None),
    ("2023-01-05 23:59:60", None),
    ("2023-01-05 10:20", None),
    ("31/12/2022 10:00", None),
    ("nope", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_timestamp_reader(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "v string")
    got = [r[0] for r in df.select(read_timestamp("v")).collect()]
    assert got == [want for _, want in TIMES]


def test_timestamp_reader_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = spark.createDataFrame([("2021-12-31 00:00:00",)], "v string") \
                      .select(F.unix_micros(read_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2021, 12, 31, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_strict_mode_fails_on_unreadable(spark):
    df = spark.createDataFrame([("2023-01-05",), ("nope",)], "v string")
    with pytest.raises(Exception, match="unreadable time text"):
        df.select(read_timestamp("v", strict=True)).collect()
    ok = spark.createDataFrame([("2023-01-05",), (None,)], "v string")
    assert ok.select(read_timestamp("v", strict=True)).count() == 2


def test_money_number_date(spark):
    df = spark.createDataFrame([(" 12.5 ", "467.4", "2024-02-29"), ("-3", "-1.5e3", "2023-02-30"), ("1.234", "abc", "2024-2-1"),
                                ("12,00", ".5", None), (None, "+7.", "")], "m string, x string, d string")
    rows = df.select(read_money("m"), read_number("x"), read_date("d")).collect()
    assert [float(r[0]) if r[0] is not None else None for r in rows] == [12.5, -3.0, None, None, None]
    assert [r[1] for r in rows] == [467.4, -1500.0, None, 0.5, 7.0]
    assert [r[2] for r in rows] == [dt.date(2024, 2, 29), None, None, None, None]
