"""Daily reports are redone for the days that exports change, and for no others."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timedelta, timezone

import pytest

from packline import entrypoints as ep
from packline.plans import daily, jobs, restatement
from packline.schema import EXPORTS_SCHEMA, KNOWN_HEADERS, RECORD_COLUMNS, RESPONSES_SCHEMA
from tests.test_plans import plan_text

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _row(row_no, export_id, when, trays, lot="3", minutes=0):
    return (row_no, export_id, when and f"{when}/1/2024 8:00:00", "C", "Aleta", "S", "A", "1", lot, trays, None,
            T0 + timedelta(days=export_id, minutes=minutes))


# Invented sheet rows: corrected, moved to another day, dated late, and loaded twice.
ROWS = [
    _row(2, 1, 15, "10"), _row(3, 1, 15, "20"), _row(4, 1, 16, "5"), _row(5, 1, None, "7"), _row(6, 1, 17, "1e300"),
    _row(2, 2, 15, "12"), _row(4, 2, 15, "5"), _row(7, 2, 18, "0.1"), _row(7, 2, 18, "0.3", minutes=5),
    _row(3, 3, 15, "20"), _row(5, 3, 18, "7"), _row(6, 3, 17, "2"), _row(7, 3, None, "1"),
]
LOG = {
    (1, 15): (2, 0, 0, 0.0, 0.3), (1, 16): (1, 0, 0, 0.0, 0.05), (1, 17): (1, 0, 0, 0.0, 1e298),
    (2, 15): (1, 0, 1, 0.3, 0.37), (2, 16): (0, 1, 0, 0.05, 0.0), (2, 18): (1, 0, 0, 0.0, 0.003),
    (3, 17): (0, 0, 1, 1e298, 0.02), (3, 18): (1, 1, 0, 0.003, 0.07),
}


def _apply(spark, root, *ids):
    rows = spark.createDataFrame([r for r in ROWS if r[1] in ids], RESPONSES_SCHEMA)
    exports = spark.createDataFrame([(i, f"{i}.csv", "s", T0 + timedelta(days=i), KNOWN_HEADERS) for i in ids], EXPORTS_SCHEMA)
    return restatement.restate_reports(spark, rows, exports, root)


def _log(spark, root):
    rows = restatement.read_log(spark, root).collect()
    log = {(r["export_id"], r["work_date"].day): tuple(r)[2:] for r in rows}
    assert len(log) == len(rows)
    return log


def _tables(spark, root):
    tables = {name: sorted(map(str, restatement.read_report(spark, root, name).collect()))
              for name in ("kpis", "lot_summary", "crew_product_series", "lot_detail")}
    current = restatement.read_records_by_date(spark, root)
    assert sorted(map(str, current.collect())) == sorted(
        map(str, jobs.read_current_table(spark, f"{root}/records").select(*RECORD_COLUMNS).collect()))
    return tables | {"records": sorted(map(str, current.collect()))}


def _files(folder):
    return {name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    assert _apply(spark, root, 1, 2, 3) == 3
    return root


def test_log_of_changed_days(spark, whole):
    log = _log(spark, whole)
    assert log.keys() == LOG.keys()
    for key, expected in LOG.items():
        assert log[key][:3] == expected[:3] and log[key][3:] == pytest.approx(expected[3:]), key


def test_exports_one_by_one_give_the_same_and_leave_other_days_alone(spark, whole, tmp_path):
    root = str(tmp_path)
    _apply(spark, root, 1)
    before = {day: _files(f"{root}/by_date/work_date=2024-01-{day}") for day in (15, 16, 17)}
    assert _apply(spark, root, 1, 2) == 1
    after = {day: _files(f"{root}/by_date/work_date=2024-01-{day}") for day in (15, 16, 17)}
    assert before[17] == after[17] and before[15] != after[15] and before[16] != after[16]
    assert _apply(spark, root, 1, 2, 3) == 1
    kept = _files(root)
    assert _apply(spark, root, 1, 2, 3) == 0 and _files(root) == kept
    assert _tables(spark, root) == _tables(spark, whole)
    assert {k: pytest.approx(v) for k, v in _log(spark, root).items()} == _log(spark, whole)


def test_a_stopped_run_is_finished_by_the_next(spark, whole, tmp_path, monkeypatch):
    root, right, calls = str(tmp_path), jobs.daily_report_tables, []

    def stop(*args, **kwargs):
        # The first call only asks for column types; the second comes after the records were replaced.
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return right(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "daily_report_tables", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            _apply(spark, root, 1, 2)
    _apply(spark, root, 1, 2, 3)
    assert _tables(spark, root) == _tables(spark, whole)
    assert {k: pytest.approx(v) for k, v in _log(spark, root).items()} == _log(spark, whole)


DAY_REPORTS = [
    "daily_kpis", "activity_timeline", "crew_product_series", "lot_product_series", "lot_summary", "crew_summary",
    "lot_detail", "record_listing", "day_lot_values", "listing_column_widths", "kpi_display", "summary_display",
    "listing_display", "lot_yield", "yield_display", "daily_trend", "crew_trend_by_day", "trend_display",
]


def test_reports_read_only_their_days_from_the_kept_records(spark, data_dir, tmp_path):
    folder, kept = f"{data_dir}/sf0.001", str(tmp_path / "kept")
    assert ep.restate_daily_reports(spark, folder, kept=kept).count() > 0
    for name in DAY_REPORTS:
        run = getattr(ep, name)
        got = run(spark, folder, kept=kept)
        text = plan_text(got)
        assert re.search(r"PartitionFilters: \[[^]]*work_date#\d+ >?= 2024-06", text), name
        assert sorted(map(str, got.collect())) == sorted(map(str, run(spark, folder).collect())), name


def test_kept_folder_without_exports(spark, tmp_path):
    root = str(tmp_path)
    assert restatement.read_log(spark, root).count() == 0
    assert daily.daily_kpis(restatement.read_records_by_date(spark, root), date(2024, 1, 15)).count() == 0
    assert _apply(spark, root, 9) == 0
