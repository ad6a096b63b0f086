"""Known answers over the twelve-row golden export (day 2024-01-15, 10 kg per tray)."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from packline.plans import daily, records, trend, yields
from tests.golden import golden_tables

DAY = date(2024, 1, 15)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def current(tables):
    return records.current_records(tables).cache()


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_clean_keeps_every_row(tables):
    df = records.clean_records(tables)
    assert df.count() == 12
    assert df.where("recorded_at IS NOT NULL").count() == 11


def test_daily_kpis(current):
    rows = daily.daily_kpis(current, DAY).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["trays"] == 184 and close(r["tonnes"], 1.84) and close(r["carts"], 3.68)
    assert r["lots"] == 4 and r["crews"] == 4


def test_activity_timeline_order(current):
    rows = daily.activity_timeline(current, DAY).collect()
    assert len(rows) == 7
    assert rows[0]["recorded_at"] == datetime(2024, 1, 15, 7, 30)
    assert rows[-1]["recorded_at"] == datetime(2024, 1, 15, 23, 59, 59)
    assert [r["recorded_at"] for r in rows] == sorted(r["recorded_at"] for r in rows)


def test_lot_summary(current):
    rows = [r.asDict() for r in daily.lot_summary(current, DAY).collect()]
    assert [r["lot"] for r in rows] == ["", "007", "10", "9"]
    expected = {"": (0.3, 15, 150, 0.15), "007": (1.5, 75, 750, 0.75),
                "10": (2.08, 104, 1040, 1.04), "9": (-0.2, -10, -100, -0.1)}
    for r in rows:
        c, t, kg, tn = expected[r["lot"]]
        assert close(r["carts"], c) and close(r["trays"], t) and close(r["kg"], kg) and close(r["tonnes"], tn)


def test_crew_summary_keeps_trailing_space_apart(current):
    rows = {r["crew"]: r for r in daily.crew_summary(current, DAY).collect()}
    assert list(rows) == ["", "Norte", "Sur", "Sur "]
    assert close(rows["Sur "]["trays"], 4) and close(rows["Sur"]["trays"], 100)
    assert close(rows["Norte"]["tonnes"], 0.65)


def test_crew_product_series(current):
    got = {(r["crew"], r["product"]): r["tonnes"] for r in daily.crew_product_series(current, DAY).collect()}
    assert len(got) == 8
    assert got[("", "Aleta")] is None and got[("", "Filete")] == 0.2
    assert got[("Norte", "Aleta")] == 0.2 and got[("Norte", "Filete")] == 0.4
    assert got[("Sur", "Aleta")] is None and got[("Sur", "Filete")] == 1.0
    assert got[("Sur ", "Aleta")] is None and got[("Sur ", "Filete")] is None


def test_lot_product_crosstab(current):
    rows = daily.lot_product_crosstab(current, DAY).collect()
    assert [r[0] for r in rows] == ["", "007", "10", "9"]
    by_lot = {r[0]: r for r in rows}
    assert close(by_lot["007"]["Aleta"], 0.25) and close(by_lot["007"]["Filete"], 0.5)
    assert close(by_lot["9"]["Aleta"], 0.0) and close(by_lot["9"]["Filete"], -0.1)


def test_lot_detail(current):
    rows = [tuple(r) for r in daily.lot_detail(current, DAY).collect()]
    assert [r[:4] for r in rows] == [
        ("", "Filete", "", ""), ("007", "Aleta", "A", "G"), ("007", "Filete", "A", "M"),
        ("10", "Filete", "B", "M"), ("9", "Aleta", "A", "G"), ("9", "Filete", "A", "M"),
    ]
    assert [round(r[4], 9) for r in rows] == [0.15, 0.25, 0.5, 1.04, 0.0, -0.1]


def test_lot_yield(current, tables):
    rows = {r["lot"]: r for r in yields.lot_yield(current, tables.discharge, DAY).collect()}
    assert list(rows) == ["", "007", "10", "9"]
    assert close(rows["007"]["yield_pct"], 50.0) and close(rows["9"]["yield_pct"], -20.0)
    assert rows["10"]["yield_pct"] == 0.0 and rows[""]["discharge_t"] == 0.0
    assert "99" not in rows


def test_daily_trend_gaps_and_crews(current):
    rows = trend.daily_trend(current, date(2024, 1, 8), DAY).collect()
    assert [(r["work_date"], round(r["tonnes"], 9)) for r in rows] == [
        (date(2024, 1, 8), 0.3), (DAY, 1.84)]
    assert trend.daily_trend(current, date(2024, 1, 8), DAY, crews=[]).count() == 0
    only = trend.daily_trend(current, date(2024, 1, 8), DAY, crews=["Sur "]).collect()
    assert [(r["work_date"], round(r["tonnes"], 9)) for r in only] == [(DAY, 0.04)]
    assert trend.daily_trend(current, DAY, date(2024, 1, 8)).count() == 0


def test_listing_and_counts(current):
    assert daily.record_listing(current, DAY).count() == 7
    assert daily.record_listing(current, DAY, all_history=True).count() == 12
    counts = {r["scope"]: r["records"] for r in daily.record_count(current, DAY).collect()}
    assert counts == {"day": 7, "all": 12}


def test_crew_values_include_invalid_date_rows(current):
    assert [r["crew"] for r in daily.crew_values(current).collect()] == ["", "Este", "Norte", "Sur", "Sur "]


def test_empty_day_gives_zero_rows_with_schema(current):
    empty = date(2023, 1, 1)
    for fn in (daily.daily_kpis, daily.lot_summary, daily.crew_product_series, daily.lot_detail):
        df = fn(current, empty)
        assert df.count() == 0
        assert len(df.columns) >= 2
    assert {r["scope"]: r["records"] for r in daily.record_count(current, empty).collect()} == {"day": 0, "all": 12}


def test_missing_optional_column_becomes_placeholder(spark):
    header = ["Marca temporal", "Producto", "Calibre", "Calidad", "N° de Coche", "Lote", "Bandejas"]
    tables = golden_tables(spark, header)
    no_crew = tables.responses.drop("crew").selectExpr("*", "CAST(NULL AS STRING) AS crew")
    tables = type(tables)(no_crew, tables.exports, tables.discharge, tables.requests)
    crews = {r["crew"] for r in records.clean_records(tables).collect()}
    assert crews == {"S/D"}


def test_column_widths(current):
    rows = [tuple(r) for r in daily.listing_column_widths(current, DAY).collect()]
    assert rows[0] == (1, "Marca temporal", 21)
    assert rows[7] == (8, "Lote", 6)
    empty = [tuple(r) for r in daily.listing_column_widths(current, date(2023, 1, 1)).collect()]
    assert [w for _, _, w in empty] == [len(h) + 2 for _, h, _ in empty]


def test_rows_of_an_unregistered_export_are_kept(spark):
    from pyspark.sql import functions as F
    tables = golden_tables(spark)
    orphan = (tables.responses.limit(1)
              .withColumn("row_no", F.col("row_no") + 100)
              .withColumn("export_id", F.lit(99).cast("long")))
    with_orphan = type(tables)(tables.responses.unionByName(orphan), tables.exports,
                               tables.discharge, tables.requests)
    assert records.clean_records(with_orphan).count() == 13
    assert records.current_records(with_orphan).where("export_id = 99").count() == 1
