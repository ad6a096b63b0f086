"""Scalar rules of the cleaning functions, one edge case per row.

The dirty cell texts below are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from packline.functions import (
    fixed_decimals,
    grouped_decimals,
    local_date_of_instant,
    lot_key_without_zeros,
    parse_recorded_at,
    parse_trays,
    positive_or_null,
    round_tenths,
    safe_percent,
    strip_whitespace,
    trays_parse_failed,
    week_start,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("3/2/2024 8:05:00", datetime(2024, 2, 3, 8, 5, 0)),
    ("15/01/2024 07:30:00", datetime(2024, 1, 15, 7, 30, 0)),
    ("31/12/2024 23:59:59", datetime(2024, 12, 31, 23, 59, 59)),
    ("29/2/2024 0:00:00", datetime(2024, 2, 29, 0, 0, 0)),
    ("", None),
    (None, None),
    ("sin fecha", None),
    ("31/4/2024 10:00:00", None),
    ("29/2/2023 10:00:00", None),
    ("02/13/2024 10:00:00", None),
    ("3/2/2024 8:05", None),
    ("2024-02-08 16:31:04", None),
    ("  5/2/2024 11:46:51", None),
    ("5/2/2024 11:46:51 ", None),
    ("5/2/2024 24:00:00", None),
    ("5/2/2024 10:60:00", None),
    ("5/2/2024 10:00:60", None),
    ("5/2/24 10:00:00", None),
])
def test_parse_recorded_at(spark, text, expected):
    assert one(spark, parse_recorded_at("v"), text) == expected


@pytest.mark.parametrize("text, expected, failed", [
    ("50", 50.0, False), (" 12 ", 12.0, False), ("1e2", 100.0, False), (".5", 0.5, False),
    ("12.", 12.0, False), ("-12", -12.0, False), ("+3", 3.0, False), ("12.5", 12.5, False),
    ("\t7\n", 7.0, False), ("1E-1", 0.1, False),
    ("", 0.0, True), ("n/a", 0.0, True), ("NaN", 0.0, True), ("inf", 0.0, True),
    ("Infinity", 0.0, True), ("1e999", 0.0, True), ("-1e999", 0.0, True), ("12d", 0.0, True),
    ("0x1p3", 0.0, True), ("12,5", 0.0, True), ("12 bandejas", 0.0, True), (None, 0.0, True),
    ("1 2", 0.0, True), ("--1", 0.0, True),
])
def test_parse_trays(spark, text, expected, failed):
    assert one(spark, parse_trays("v"), text) == expected
    assert one(spark, trays_parse_failed("v"), text) is failed


@pytest.mark.parametrize("text, expected", [
    (" 007 ", "007"), ("\t12\t", "12"), ("  9 ", "9"), ("　x ", "x"),
    ("\u001c5\u001f", "5"), ("a b", "a b"), ("", ""), ("​7", "​7"), ("Sur ", "Sur"),
])
def test_strip_whitespace(spark, text, expected):
    assert one(spark, strip_whitespace("v"), text) == expected


@pytest.mark.parametrize("value, expected", [
    (0.04, None), (0.05, None), (0.15, 0.2), (0.25, 0.2), (0.35, 0.4), (-0.3, None), (1.04, 1.0),
    (0.0, None), (2.5, 2.5),
])
def test_series_rounding(spark, value, expected):
    got = one(spark, positive_or_null(round_tenths("v")), value, "v double")
    assert got == expected


@pytest.mark.parametrize("num, den, expected", [
    (0.75, 1.5, 50.0), (1.04, 0.0, 0.0), (-0.1, 0.5, -20.0), (0.15, 0.0, 0.0), (0.0, 0.0, 0.0),
    (3.0, 1.0, 300.0),
])
def test_safe_percent(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n double, d double")
    assert math.isclose(df.select(safe_percent("n", "d").alias("r")).first()["r"], expected)


def test_local_date_of_instant_any_session_zone(spark):
    instant = datetime(2024, 1, 16, 3, 0, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    for zone in ["UTC", "Asia/Tokyo", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = df.select(local_date_of_instant("t", "America/Lima").alias("d")).first()["d"]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == date(2024, 1, 15)


@pytest.mark.parametrize("value, expected", [("007", "7"), ("000", "0"), ("0", "0"), ("10", "10")])
def test_lot_key_without_zeros(spark, value, expected):
    assert one(spark, lot_key_without_zeros("v"), value) == expected


@pytest.mark.parametrize("day, monday", [
    (date(2024, 6, 10), date(2024, 6, 10)), (date(2024, 6, 16), date(2024, 6, 10)),
    (date(2024, 6, 14), date(2024, 6, 10)), (date(2024, 1, 1), date(2024, 1, 1)),
])
def test_week_start(spark, day, monday):
    assert one(spark, week_start("v"), day, "v date") == monday


def test_display_formats_round_half_even(spark):
    df = spark.createDataFrame([(1234.5, 0.125, -1.5)], "a double, b double, c double")
    row = df.select(
        grouped_decimals("a", 2).alias("a2"), grouped_decimals("a", 0).alias("a0"),
        fixed_decimals("a", 2).alias("f2"), fixed_decimals("b", 2, " t").alias("b2"),
        fixed_decimals("c", 0).alias("c0"),
    ).first()
    assert row["a2"] == "1,234.50"
    assert row["a0"] == "1,234"
    assert row["f2"] == "1234.50"
    assert row["b2"] == "0.12 t"
    assert row["c0"] == "-2"


def test_local_today_is_a_date(spark):
    from packline.functions import local_today
    got = spark.range(1).select(local_today("America/Lima").alias("d")).first()["d"]
    assert isinstance(got, date)


def test_projection_helpers(spark):
    from packline.operators.projection import ensure_columns, project, select_existing
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    assert select_existing(df, ["z", "y", "x"]).columns == ["y", "x"]
    assert project(df, {"y": "b", "x": "a"}).columns == ["b", "a"]
    filled = ensure_columns(df, ["x", "crew"], "S/D").first()
    assert filled["crew"] == "S/D" and filled["x"] == "a"


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin", "UTC"])
def test_parse_recorded_at_ignores_session_zone(spark, zone):
    texts = ["10/3/2024 2:30:00", "31/3/2024 2:15:00", "3/11/2024 1:30:00", "31/4/2024 10:00:00", "15/1/2024 8:05:00"]
    expected = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 31, 2, 15), datetime(2024, 11, 3, 1, 30),
                None, datetime(2024, 1, 15, 8, 5)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "v string")
        got = [r["r"] for r in df.select(parse_recorded_at("v").alias("r")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_date_spellings_cover_every_parseable_form(spark):
    from packline.plans.records import _date_spellings
    got = _date_spellings(date(2024, 6, 9), date(2024, 6, 10))
    assert got == sorted(["9/6/2024", "09/6/2024", "9/06/2024", "09/06/2024", "10/6/2024", "10/06/2024"])
    assert _date_spellings(date(2024, 1, 1), date(2024, 12, 31)) is None
    assert _date_spellings(date(2024, 6, 10), date(2024, 6, 9)) is None
    texts = ["9/6/2024 8:00:00", "09/06/2024 23:59:59", "10/6/2024 0:00:00", " 9/6/2024 8:00:00",
             "9/6/2024  8:00:00", "11/6/2024 8:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    parsed = [r["d"] for r in df.select(F.to_date(parse_recorded_at("v")).alias("d")).collect()]
    spelled = set(got)
    for text, day in zip(texts, parsed):
        if day is not None and date(2024, 6, 9) <= day <= date(2024, 6, 10):
            assert text.split(" ")[0] in spelled
