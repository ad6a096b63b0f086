"""Hot keys: one sheet row copied many times, one lot holding a third of all rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

from packline.plans import daily, history, quality, records
from packline.schema import EXPORTS_SCHEMA, KNOWN_HEADERS, RESPONSES_SCHEMA
from packline.sources.tables import Tables

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _skewed(spark, n=3000):
    """Invented rows: rows 0..n-1; every third row is lot '0', and row_no 2 is copied 600 times."""
    exports = spark.createDataFrame(
        [(e, f"e{e}", "s", T0 + timedelta(days=e), KNOWN_HEADERS) for e in range(1, 7)], EXPORTS_SCHEMA)
    rows = []
    for i in range(n):
        lot = "0" if i % 3 == 0 else str(1 + i % 7)
        rows.append((10 + i, 1 + i % 6, f"{1 + i % 28}/2/2024 8:00:00", f"C{i % 5}", "Tubo", "S", "A", "1",
                     lot, str(1 + i % 9), None, T0 + timedelta(days=6, seconds=i)))
    for k in range(600):
        rows.append((2, 1 + k % 6, "14/2/2024 9:00:00", "C1", "Tubo", "S", "A", "1", "0", str(k), None,
                     T0 + timedelta(days=7, seconds=k)))
    empty = spark.createDataFrame([], "x int")
    return Tables(spark.createDataFrame(rows, RESPONSES_SCHEMA).repartition(8), exports, empty, empty)


def test_hot_row_keeps_the_latest_version(spark):
    tables = _skewed(spark)
    current = records.current_records(tables)
    hot = current.where("row_no = 2").collect()
    # The copies of export 6 (the latest) are k = 5, 11, ..., 599; the last loaded wins.
    latest_k = max(k for k in range(600) if 1 + k % 6 == 6)
    assert len(hot) == 1 and hot[0]["trays"] == float(latest_k)
    assert current.count() == 3001


def test_hot_lot_totals_are_exact(spark):
    tables = _skewed(spark)
    current = records.current_records(tables)
    lot0 = {r["work_date"]: r["trays"] for r in history.lot_daily_tonnes(current).where("lot = '0'").collect()}
    expected = {}
    for i in range(0, 3000, 3):
        d = date(2024, 2, 1 + i % 28)
        expected[d] = expected.get(d, 0.0) + float(1 + i % 9)
    expected[date(2024, 2, 14)] += float(max(k for k in range(600) if 1 + k % 6 == 6))
    assert lot0 == expected
    kpi = daily.daily_kpis(current, date(2024, 2, 14)).first()
    assert math.isclose(kpi["tonnes"], sum(r["tonnes"] for r in daily.lot_summary(current, date(2024, 2, 14)).collect()))


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    tables = _skewed(spark)
    plan = records.current_records(tables)._jdf.queryExecution().executedPlan().toString()
    # The plan prints top-down: a second, partial group limit sits below the shuffle on row_no.
    assert plan.count("WindowGroupLimit") == 2
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange hashpartitioning(row_no")
    repeated = quality.repeated_sheet_rows(tables)
    text = repeated._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in text
    assert repeated.where("row_no = 2").first()["copies"] == 600
