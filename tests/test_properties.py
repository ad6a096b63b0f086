"""Properties that must hold for any input: totals agree, partitioning does not matter.

Rows are generated from made-up, deliberately dirty cell values.
"""

from __future__ import annotations

import math
from datetime import date

import pytest
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from packline.plans import daily, history, records, trend
from packline.schema import EXPORTS_SCHEMA, KNOWN_HEADERS, RESPONSES_SCHEMA
from packline.sources.tables import Tables

from datetime import datetime, timezone

T0 = datetime(2024, 1, 20, tzinfo=timezone.utc)

cells = st.one_of(st.none(), st.sampled_from(["", " ", "A", "a ", "Sur", "Sur ", "007", "7", "0", "\t9"]))
times = st.one_of(st.none(), st.sampled_from(["15/1/2024 8:00:00", "15/1/2024 23:59:59", "16/1/2024 0:00:00",
                                              "31/2/2024 8:00:00", "sin fecha", "8/1/2024 12:00:00"]))
trays = st.one_of(st.none(), st.sampled_from(["10", "-3", "12.5", "n/a", "1e2", "", "NaN", "4"]))
row = st.tuples(st.integers(2, 30), times, cells, cells, cells, cells, trays)


def _tables(spark, rows):
    data = [(no, 1 + i % 2, t, crew, prod, "S", "A", "1", lot, tr, None, T0)
            for i, (no, t, crew, prod, lot, _, tr) in enumerate(rows)]
    responses = spark.createDataFrame(data, RESPONSES_SCHEMA)
    exports = spark.createDataFrame([(1, "a", "s", T0, KNOWN_HEADERS), (2, "b", "s", T0, KNOWN_HEADERS)],
                                    EXPORTS_SCHEMA)
    empty = spark.createDataFrame([], "x int")
    return Tables(responses, exports, empty, empty)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_totals_agree_and_cleaning_keeps_rows(spark, rows):
    tables = _tables(spark, rows)
    assert records.clean_records(tables).count() == len(rows)
    current = records.current_records(tables)
    day = date(2024, 1, 15)
    kpi = daily.daily_kpis(current, day).collect()
    total = kpi[0]["tonnes"] if kpi else 0.0
    for part in (daily.lot_summary(current, day), daily.crew_summary(current, day)):
        assert math.isclose(sum(r["tonnes"] for r in part.collect()), total, abs_tol=1e-9)
    assert math.isclose(sum(r["tonnes"] for r in daily.lot_detail(current, day).collect()), total, abs_tol=1e-9)
    one = trend.daily_trend(current, day, day).collect()
    assert math.isclose(one[0]["tonnes"] if one else 0.0, total, abs_tol=1e-9)
    assert current.select("row_no").distinct().count() == current.count()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25), st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    tables = _tables(spark, rows)
    shuffled = Tables(tables.responses.repartition(parts), tables.exports, tables.discharge, tables.requests)
    a = sorted(map(tuple, history.lot_daily_tonnes(records.current_records(tables)).collect()), key=str)
    b = sorted(map(tuple, history.lot_daily_tonnes(records.current_records(shuffled)).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("kg", [0.1, 10.0, 12.5])
def test_weights_scale_with_kg_per_tray(spark, kg):
    tables = _tables(spark, [(2, "15/1/2024 8:00:00", "A", "Tubo", "1", None, "10"),
                             (3, "15/1/2024 9:00:00", "B", "Tubo", "1", None, "5")])
    current = records.current_records(tables, kg)
    row = daily.daily_kpis(current, date(2024, 1, 15), kg).first()
    assert math.isclose(row["tonnes"], 15 * kg / 1000)


def test_kg_per_tray_below_minimum_is_refused(spark):
    with pytest.raises(ValueError):
        records.current_records(_tables(spark, [(2, None, None, None, None, None, None)]), 0.05)
