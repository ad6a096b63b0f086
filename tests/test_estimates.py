"""Reports without an exact SQL statement, checked against brute force on small inputs."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest

from packline import entrypoints as ep
from packline.plans import daily, history, quality, records, trend
from packline.schema import EXPORTS_SCHEMA, KNOWN_HEADERS, RESPONSES_SCHEMA
from packline.sources.tables import Tables
from tests.golden import golden_tables

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _tables(spark, rows):
    """rows: (row_no, recorded_at text, crew, product, lot, trays text); invented for the tests."""
    data = [(no, 1, t, crew, prod, "S", "A", "1", lot, tr, None, T0) for no, t, crew, prod, lot, tr in rows]
    exports = spark.createDataFrame([(1, "a", "s", T0, KNOWN_HEADERS)], EXPORTS_SCHEMA)
    empty = spark.createDataFrame([], "x int")
    return Tables(spark.createDataFrame(data, RESPONSES_SCHEMA), exports, empty, empty)


@pytest.fixture(scope="module")
def sf001(spark, data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_daily_distinct_within_five_percent(spark, sf001):
    approx = {r["work_date"]: r for r in ep.approx_daily_distinct(spark, sf001).collect()}
    exact = {r["work_date"]: r for r in daily.kpis_by_day(ep.current_records(spark, sf001)).collect()}
    assert approx.keys() == exact.keys()
    for d, e in exact.items():
        a = approx[d]
        assert abs(a["lots_approx"] - e["lots"]) <= 0.05 * e["lots"]
        assert abs(a["crews_approx"] - e["crews"]) <= 0.05 * e["crews"]
    counts = {r["work_date"]: r["count"] for r in
              records.dated(ep.current_records(spark, sf001)).groupBy("work_date").count().collect()}
    assert {d: r["records"] for d, r in approx.items()} == counts


def test_approx_tray_quantiles_rank_bounds(spark, sf001):
    got = {r["product"]: r for r in ep.approx_tray_quantiles(spark, sf001).collect()}
    values = {}
    for r in ep.current_records(spark, sf001).select("product", "trays").collect():
        values.setdefault(r["product"], []).append(r["trays"])
    assert got.keys() == values.keys()
    for product, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[product]["records"] == n
        for q, col in ((0.5, "trays_p50"), (0.9, "trays_p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[product][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (product, q)


def test_tonnes_forecast_is_the_weekday_mean_of_the_last_four_weeks(spark):
    start = date(2024, 5, 1)
    rows = []
    for i in range(60):
        d = start + timedelta(days=i)
        if d.weekday() == 6 and i % 2:
            continue
        rows.append((2 + i, f"{d.day}/{d.month}/{d.year} 8:00:00", "A", "Tubo", "1", str(10 + (i * 7) % 23)))
    rows.append((500, "sin fecha", "A", "Tubo", "1", "999"))
    current = records.current_records(_tables(spark, rows))
    got = trend.tonnes_forecast(current).collect()
    by_day = {}
    for _, text, _, _, _, tr in rows[:-1]:
        d, m, y = (int(x) for x in text.split(" ")[0].split("/"))
        by_day[date(y, m, d)] = by_day.get(date(y, m, d), 0.0) + float(tr) * 10 / 1000
    last = max(by_day)
    window = [d for d in by_day if last - timedelta(days=27) <= d <= last]
    assert [r["forecast_date"] for r in got] == [last + timedelta(days=k) for k in range(1, 8)]
    for r in got:
        same = [by_day[d] for d in window if d.weekday() == r["forecast_date"].weekday()]
        assert math.isclose(r["tonnes_forecast"], sum(same) / 4, abs_tol=1e-9)
        assert r["basis_days"] == len(same)


def test_a_far_date_does_not_move_the_forecast(spark, data_dir):
    rows = [(2, "3/6/2024 8:00:00", "A", "Tubo", "1", "100"), (3, "3/6/2042 8:00:00", "A", "Tubo", "1", "100")]
    current = records.current_records(_tables(spark, rows))
    got = trend.tonnes_forecast(current, as_of=date(2024, 6, 5)).collect()
    assert got[0]["forecast_date"] == date(2024, 6, 4) and got[6]["tonnes_forecast"] == 0.25
    assert ep.tonnes_forecast(spark, f"{data_dir}/sf0.001").count() == 7


def test_tray_typo_candidates(spark):
    rows = [(2 + i, "15/1/2024 8:00:00", "A", "Tubo", "1", str(30 + i % 11)) for i in range(40)]
    rows += [(100, "15/1/2024 9:00:00", "B", "Tubo", "2", "3636"),
             (101, "15/1/2024 9:05:00", "B", "Tubo", "2", "400"),
             (102, "15/1/2024 9:10:00", "B", "Tubo", "2", "36"),
             (103, "15/1/2024 9:15:00", "B", "Tubo", "2", "12,5"),
             (104, "15/1/2024 9:20:00", "B", "Tubo", "2", "4444"),
             (105, "15/1/2024 9:25:00", "B", "Tubo", "2", "1e30")]
    current = records.current_records(_tables(spark, rows))
    got = {r["row_no"]: (r["suspect_kind"], r["suggested_trays"])
           for r in quality.tray_typo_candidates(current).collect()}
    assert got == {100: ("doubled_digits", 36.0), 101: ("extra_zero", 40.0), 104: ("doubled_digits", 44.0)}


def test_crew_product_crosstab_golden(spark):
    current = records.current_records(golden_tables(spark))
    rows = daily.crew_product_crosstab(current, date(2024, 1, 15)).collect()
    assert rows[0].__fields__ == ["crew", "Aleta", "Filete"]
    got = {r[0]: (round(r[1], 9), round(r[2], 9)) for r in rows}
    assert list(got) == ["", "Norte", "Sur", "Sur "]
    assert got == {"": (0.0, 0.15), "Norte": (0.25, 0.4), "Sur": (0.0, 1.0), "Sur ": (0.0, 0.04)}


def test_crosstab_with_awkward_product_names(spark):
    rows = [(2, "15/1/2024 8:00:00", "A", "", "1", "10"), (3, "15/1/2024 8:00:00", "A", "F.x", "1", "20"),
            (4, "15/1/2024 8:00:00", "A", "filete", "1", "30"), (5, "15/1/2024 8:00:00", "B", "Filete", "1", "40")]
    current = records.current_records(_tables(spark, rows))
    out = daily.crew_product_crosstab(current, date(2024, 1, 15))
    assert out.columns == ["crew", "", "F.x", "Filete", "filete (2)"]
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in out.collect()]
    assert got == [("A", 0.1, 0.2, 0.0, 0.3), ("B", 0.0, 0.0, 0.4, 0.0)]
    series = {(r["crew"], r["product"]): r["tonnes"] for r in daily.crew_product_series(current, date(2024, 1, 15)).collect()}
    assert len(series) == 8 and series[("A", "")] == 0.1 and series[("B", "Filete")] == 0.4


def test_lot_production_runs_brute_force(spark):
    days = [1, 2, 3, 5, 6, 9]
    rows = [(2 + i, f"{d}/3/2024 8:00:00", "A", "Tubo", "7", "10") for i, d in enumerate(days)]
    rows += [(50, "2/3/2024 9:00:00", "A", "Tubo", "8", "5")]
    current = records.current_records(_tables(spark, rows))
    got = sorted((r["lot"], r["run_start"].day, r["run_end"].day, r["days"], round(r["tonnes"], 9))
                 for r in history.lot_production_runs(current).collect())
    assert got == [("7", 1, 3, 3, 0.3), ("7", 5, 6, 2, 0.2), ("7", 9, 9, 1, 0.1), ("8", 2, 2, 1, 0.05)]
