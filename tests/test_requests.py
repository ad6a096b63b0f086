"""Resolution of stored report requests, on small invented requests over the golden export."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest

from packline.plans import records, requests
from packline.schema import REQUESTS_SCHEMA
from tests.golden import golden_tables


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def at(y, m, d, h=12):
    return datetime(y, m, d, h, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def current(spark):
    return records.current_records(golden_tables(spark)).cache()


def test_resolve_fills_today_in_plant_zone_and_default_range(spark, current):
    reqs = _requests(spark, [
        (1, at(2024, 1, 16, 3), "daily", None, None, None, None, 10.0, False),
        (2, at(2024, 1, 16, 6), "trend", None, None, None, [], 12.5, False),
        (3, at(2024, 1, 20), "trend", date(2024, 1, 15), date(2024, 1, 20), date(2024, 1, 10), ["Sur "], 10.0, False),
        (4, at(2024, 1, 20), "listing", date(2023, 5, 1), None, None, None, 10.0, True),
    ])
    got = {r["request_id"]: r for r in requests.resolve_requests(reqs, current).collect()}
    assert got[1]["day"] == date(2024, 1, 15) and got[1]["has_rows"] is True
    assert got[1]["start_date"] == date(2024, 1, 8) and got[1]["end_date"] == date(2024, 1, 15)
    assert got[2]["day"] == date(2024, 1, 16) and got[2]["all_crews"] is False and got[2]["crews"] == []
    assert got[3]["start_date"] == date(2024, 1, 20) and got[3]["end_date"] == date(2024, 1, 10)
    assert got[4]["has_rows"] is False and got[4]["all_crews"] is True


def test_trend_requests_respect_crew_choices(spark, current):
    reqs = _requests(spark, [
        (1, at(2024, 1, 20), "trend", date(2024, 1, 15), date(2024, 1, 8), date(2024, 1, 15), None, 10.0, False),
        (2, at(2024, 1, 20), "trend", date(2024, 1, 15), date(2024, 1, 8), date(2024, 1, 15), [], 10.0, False),
        (3, at(2024, 1, 20), "trend", date(2024, 1, 15), date(2024, 1, 8), date(2024, 1, 15), ["Sur "], 10.0, False),
        (4, at(2024, 1, 20), "trend", date(2024, 1, 15), date(2024, 1, 8), date(2024, 1, 15),
         ["Sur", "Sur", "Norte"], 20.0, False),
        (5, at(2024, 1, 20), "trend", date(2024, 1, 15), date(2024, 1, 20), date(2024, 1, 10), None, 10.0, False),
        (6, at(2024, 1, 20), "trend", date(2024, 1, 15), date(1990, 1, 1), date(2090, 1, 1), ["Sur"], 10.0, False),
    ])
    got = {}
    for r in requests.requested_trends(reqs, current).collect():
        got.setdefault(r["request_id"], {})[r["work_date"]] = round(r["tonnes"], 9)
    assert got[1] == {date(2024, 1, 8): 0.3, date(2024, 1, 15): 1.84}
    assert 2 not in got and 5 not in got
    assert got[3] == {date(2024, 1, 15): 0.04}
    # Sur 100 + 0 (n/a), Norte 50 + 25 - 10 on the 15th; Sur 30 on the 8th; 20 kg per tray.
    assert got[4] == {date(2024, 1, 8): 0.6, date(2024, 1, 15): 3.3}
    assert got[6] == {date(2024, 1, 7): 0.7, date(2024, 1, 8): 0.3, date(2024, 1, 15): 1.0}


def test_daily_yield_and_listing_requests(spark, current):
    tables = golden_tables(spark)
    reqs = _requests(spark, [
        (1, at(2024, 1, 20), "daily", date(2024, 1, 15), None, None, None, 12.5, False),
        (2, at(2024, 1, 20), "daily", date(2023, 1, 1), None, None, None, 10.0, False),
        (3, at(2024, 1, 20), "yield", date(2024, 1, 15), None, None, None, 10.0, False),
        (4, at(2024, 1, 20), "listing", date(2024, 1, 15), None, None, None, 10.0, False),
        (5, at(2024, 1, 20), "listing", date(2023, 1, 1), None, None, None, 10.0, True),
        (6, at(2024, 1, 20), "listing", date(2023, 1, 1), None, None, None, 10.0, False),
    ])
    kpis = {r["request_id"]: r for r in requests.requested_daily_kpis(reqs, current).collect()}
    assert list(kpis) == [1] and math.isclose(kpis[1]["tonnes"], 184 * 12.5 / 1000)
    ylds = {r["lot"]: r for r in requests.requested_yields(reqs, current, tables.discharge).collect()}
    assert math.isclose(ylds["007"]["yield_pct"], 50.0) and ylds["10"]["yield_pct"] == 0.0
    counts = {r["request_id"]: r["records"] for r in requests.requested_listing_counts(reqs, current).collect()}
    assert counts == {4: 7, 5: 12, 6: 0}
