"""Rows and exports that arrive one after another end equal to loading them at once."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from packline.plans import jobs, records
from packline.functions.parsing import parse_recorded_at
from packline.schema import EXPORTS_SCHEMA, KNOWN_HEADERS, RECORD_COLUMNS, RESPONSES_SCHEMA
from packline.sources.exports import read_export_files
from packline.sources.tables import Tables
from packline.streaming import ingest

T0 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _row(row_no, export_id, trays, minutes=0, when="15/1/2024 8:00:00"):
    return (row_no, export_id, when, "C", "Aleta", "S", "A", "1", "3", trays, None, T0 + timedelta(minutes=minutes))


def _exports(spark, *ids):
    return spark.createDataFrame([(i, f"{i}.csv", "s", T0 + timedelta(days=i), KNOWN_HEADERS) for i in ids], EXPORTS_SCHEMA)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), RESPONSES_SCHEMA)


def _sorted(df):
    return sorted(map(tuple, df.select(*RECORD_COLUMNS).collect()), key=str)


def _current(spark, responses, exports):
    empty = spark.createDataFrame([], "x int")
    return _sorted(records.current_records(Tables(responses, exports, empty, empty)))


def test_merge_takes_rows_that_an_applied_export_gains(spark, tmp_path):
    first, second = _row(2, 1, "10"), _row(3, 1, "20", minutes=5)
    paths = str(tmp_path / "current"), str(tmp_path / "applied")
    exports = _exports(spark, 1)
    assert jobs.merge_exports(spark, _rows(spark, first), exports, *paths) == 1
    assert jobs.merge_exports(spark, _rows(spark, first, second), exports, *paths) == 1
    assert jobs.merge_exports(spark, _rows(spark, first, second), exports, *paths) == 0
    assert _sorted(jobs.read_current_table(spark, paths[0])) == _current(spark, _rows(spark, first, second), exports)


def test_ingest_keeps_other_exports_on_shared_dates(spark, tmp_path):
    rows = [_row(2, 1, "10"), _row(3, 2, "20"), _row(4, 1, "5", when="sin fecha"), _row(5, 2, "6", when="")]
    out = str(tmp_path / "records")
    for k in (1, 2, 2):
        jobs.ingest_responses(spark, _rows(spark, *[r for r in rows if r[1] == k]), _exports(spark, k), out)
    whole = jobs.ingest_responses(spark, _rows(spark, *rows), _exports(spark, 1, 2), str(tmp_path / "whole"))
    assert _sorted(jobs.read_records_table(spark, out)) == _sorted(whole)
    assert whole.count() == 4


@pytest.mark.parametrize("more_rows", [True, False])
def test_stream_keeps_rows_until_their_export_is_registered(spark, tmp_path, more_rows):
    landing, table, progress = (str(tmp_path / x) for x in ("landing", "current", "progress"))
    rows = [_row(2, 1, "10"), _row(3, 2, "20")]
    _rows(spark, *rows).coalesce(1).write.parquet(landing)
    known = [1]

    def run():
        ingest.start_current_records_stream(
            spark, ingest.response_stream(spark, landing), lambda: _exports(spark, *known), table, progress
        ).awaitTermination()

    run()
    assert [r[0] for r in _sorted(jobs.read_current_table(spark, table))] == [2]
    known.append(2)
    if more_rows:
        rows.append(_row(4, 1, "30"))
        _rows(spark, rows[-1]).coalesce(1).write.mode("append").parquet(landing)
    run()
    assert _sorted(jobs.read_current_table(spark, table)) == _current(spark, _rows(spark, *rows), _exports(spark, 1, 2))


def test_export_registered_while_a_batch_is_applied_costs_no_stored_rows(spark, tmp_path, monkeypatch):
    landing, table, progress = (str(tmp_path / x) for x in ("landing", "current", "progress"))
    registered, versions = tmp_path / "registered", ingest.with_versions
    known = F.udf(lambda export_id: export_id == 1 or registered.exists(), "boolean").asNondeterministic()
    rows = [_row(2, 1, "10"), _row(12, 1, "20"), _row(3, 1, "30"), _row(13, 2, "40")]

    def run(*landed):
        _rows(spark, *landed).coalesce(1).write.mode("append").parquet(landing)
        ingest.start_current_records_stream(
            spark, ingest.response_stream(spark, landing), _exports(spark, 1, 2).where(known("export_id")),
            table, progress, block_rows=10).awaitTermination()

    run(*rows[:2])
    monkeypatch.setattr(ingest, "with_versions", lambda *args: registered.touch() or versions(*args))
    run(*rows[2:])
    assert [r[0] for r in _sorted(jobs.read_current_table(spark, table))] == [12, 2, 3]
    run(_row(4, 1, "50"))
    assert _sorted(jobs.read_current_table(spark, table)) == _current(
        spark, _rows(spark, *rows, _row(4, 1, "50")), _exports(spark, 1, 2))


def test_export_files_with_spaces_and_accents_in_their_names(spark, tmp_path):
    name = "Respuestas de formulario 2 ñandú +1.csv"
    (tmp_path / name).write_text(",".join(KNOWN_HEADERS) + "\n" + ",".join("1" for _ in KNOWN_HEADERS) + "\n")
    registry = spark.createDataFrame([(1, name, "s", T0, KNOWN_HEADERS)], EXPORTS_SCHEMA)
    assert [(r.row_no, r.export_id) for r in read_export_files(spark, str(tmp_path), registry).collect()] == [(2, 1)]


def test_undated_history_gives_empty_reports(spark, tmp_path):
    responses, exports = _rows(spark, _row(2, 1, "10", when="sin fecha")), _exports(spark, 1)
    empty = spark.createDataFrame([], "x int")
    current = records.current_records(Tables(responses, exports, empty, empty))
    report = jobs.daily_report_batch(spark, current, str(tmp_path / "report"))
    assert report.count() == 0 and report.columns[0] == "work_date"
    assert ingest.read_kpi_table(spark, str(tmp_path / "none")).count() == 0
    assert ingest.read_lot_day_table(spark, str(tmp_path / "none")).count() == 0


def test_time_text_that_ends_in_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("1/6/2024 10:00:00\n",), ("1/6/2024 10:00:00",)], "t string")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert [r[0] is None for r in df.select(parse_recorded_at("t")).collect()] == [True, False]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
