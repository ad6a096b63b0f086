"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from packline.plans import daily, history, quality, records
from packline.plans.jobs import read_current_table
from packline.schema import EXPORTS_SCHEMA, RESPONSES_SCHEMA, RECORD_COLUMNS
from packline.sources.tables import Tables
from packline.streaming import (
    read_kpi_table,
    read_lot_day_table,
    response_stream,
    start_current_records_stream,
    start_daily_kpis_stream,
    start_late_rows_stream,
    start_lot_tonnes_stream,
)

H = ["Marca temporal", "Cuadrilla", "Producto", "Calibre", "Calidad", "N° de Coche", "Lote", "Bandejas"]
T1 = datetime(2024, 1, 20, tzinfo=timezone.utc)
T2 = datetime(2024, 2, 20, tzinfo=timezone.utc)


def _arrivals():
    """Invented rows in three arrival waves.

    Wave 2 edits row 3 (moving it from 16 to 17 January, so 16 January loses
    its only record) and loads a file twice; wave 3 re-sends an older
    version of row 3 that must not win.
    """
    def row(no, export, text, crew, lot, trays, at):
        return (no, export, text, crew, "Tubo", "S", "A", "1", lot, trays, None, at)

    wave1 = [row(2, 1, "15/1/2024 8:00:00", "A", "1", "10", T1),
             row(3, 1, "16/1/2024 8:00:00", "B", "2", "20", T1 + timedelta(minutes=1))]
    wave2 = [row(3, 2, "17/1/2024 8:00:00", "B", "2", "25", T2),
             row(4, 2, "17/1/2024 9:00:00", "C", "3", "30", T2),
             row(4, 2, "17/1/2024 9:00:00", "C", "3", "30", T2),
             row(5, 2, "sin fecha", "C", "3", "7", T2)]
    wave3 = [row(3, 1, "16/1/2024 8:00:00", "B", "2", "20", T1 + timedelta(minutes=1)),
             row(6, 2, "1/1/2024 8:00:00", "A", "1", "5", T2 + timedelta(hours=1))]
    return [wave1, wave2, wave3]


@pytest.fixture()
def setup(spark, tmp_path):
    exports = spark.createDataFrame([(1, "e1", "s", T1, H), (2, "e2", "s", T2, H)], EXPORTS_SCHEMA)
    waves = [spark.createDataFrame(w, RESPONSES_SCHEMA) for w in _arrivals()]
    landing = str(tmp_path / "landing")
    return exports, waves, landing, tmp_path


def _land(wave, landing):
    wave.coalesce(1).write.mode("append").parquet(landing)


def _batch_tables(spark, exports, waves):
    allrows = waves[0].unionByName(waves[1]).unionByName(waves[2])
    empty = spark.createDataFrame([], "x int")
    return Tables(allrows, exports, empty, empty)


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=str)


def test_current_records_stream_survives_restarts(spark, setup):
    exports, waves, landing, tmp = setup
    table, ckpt = str(tmp / "current"), str(tmp / "ckpt")
    for wave in waves:
        _land(wave, landing)
        start_current_records_stream(spark, response_stream(spark, landing), exports, table, ckpt).awaitTermination()
    expected = records.current_records(_batch_tables(spark, exports, waves))
    assert _rows(read_current_table(spark, table)) == _rows(expected, RECORD_COLUMNS)
    # A restart with nothing new changes nothing.
    start_current_records_stream(spark, response_stream(spark, landing), exports, table, ckpt).awaitTermination()
    assert _rows(read_current_table(spark, table)) == _rows(expected, RECORD_COLUMNS)


def test_daily_kpis_and_lot_tonnes_streams(spark, setup):
    exports, waves, landing, tmp = setup
    state_k, state_l = str(tmp / "kpis"), str(tmp / "lots")
    for wave in waves:
        _land(wave, landing)
        start_daily_kpis_stream(spark, response_stream(spark, landing), exports, state_k,
                                str(tmp / "ck1")).awaitTermination()
        start_lot_tonnes_stream(spark, response_stream(spark, landing), exports, state_l,
                                str(tmp / "ck2")).awaitTermination()
    current = records.current_records(_batch_tables(spark, exports, waves))
    expected_k = daily.kpis_by_day(current)
    assert _rows(read_kpi_table(spark, state_k)) == _rows(expected_k)
    assert _rows(read_lot_day_table(spark, state_l)) == _rows(history.lot_daily_tonnes(current))
    days = {r["work_date"] for r in read_kpi_table(spark, state_k).collect()}
    assert datetime(2024, 1, 16).date() not in days


def test_replayed_batch_still_recomputes_days_it_moved_rows_out_of(spark, setup):
    exports, waves, landing, tmp = setup
    state = str(tmp / "kpis")
    _land(waves[0], landing)
    start_daily_kpis_stream(spark, response_stream(spark, landing), exports, state, str(tmp / "a")).awaitTermination()
    _land(waves[1], landing)
    start_daily_kpis_stream(spark, response_stream(spark, landing), exports, state, str(tmp / "a")).awaitTermination()
    # Same files again through a fresh checkpoint: every batch is applied a second time.
    start_daily_kpis_stream(spark, response_stream(spark, landing), exports, state, str(tmp / "b")).awaitTermination()
    current = records.current_records(_batch_tables(spark, exports, waves[:2] + [waves[0].limit(0)]))
    assert _rows(read_kpi_table(spark, state)) == _rows(daily.kpis_by_day(current))


def _passes(spark, waves, landing, run):
    """How often each row of the second wave is read while it is applied."""
    _land(waves[0], landing)
    run(response_stream(spark, landing))
    _land(waves[1], landing)
    seen = spark.sparkContext.accumulator(0)

    def count(row_no):
        seen.add(1)
        return row_no

    run(response_stream(spark, landing).withColumn("row_no", F.udf(count, "long").asNondeterministic()("row_no")))
    return seen.value / waves[1].count()


def test_current_records_stream_reads_a_batch_twice(spark, setup):
    exports, waves, landing, tmp = setup
    assert _passes(spark, waves, landing, lambda stream: start_current_records_stream(
        spark, stream, exports, str(tmp / "current"), str(tmp / "ck")).awaitTermination()) == 2


def test_day_table_streams_read_a_batch_three_times(spark, setup):
    exports, waves, landing, tmp = setup
    assert _passes(spark, waves, landing, lambda stream: start_lot_tonnes_stream(
        spark, stream, exports, str(tmp / "lots"), str(tmp / "ck")).awaitTermination()) == 3


def test_rows_without_numbers_or_exports_change_no_other_rows(spark, setup):
    exports, waves, landing, tmp = setup
    odd = [(None, 1, "15/1/2024 8:00:00", *[None] * 8, T1), (7, None, None, *[None] * 8, T1)]
    for wave in (waves[0], spark.createDataFrame(odd, RESPONSES_SCHEMA), waves[0].limit(0)):
        _land(wave, landing)
        start_current_records_stream(spark, response_stream(spark, landing), exports, str(tmp / "current"),
                                     str(tmp / "ck")).awaitTermination()
    assert [r[0] for r in _rows(read_current_table(spark, str(tmp / "current")))] == [2, 3, None]


def test_late_rows_stream_emits_each_row_once(spark, setup):
    exports, waves, landing, tmp = setup
    out, ckpt = str(tmp / "late"), str(tmp / "ck")
    for wave in waves:
        _land(wave, landing)
        start_late_rows_stream(response_stream(spark, landing), out, ckpt).awaitTermination()
    start_late_rows_stream(response_stream(spark, landing), out, ckpt).awaitTermination()
    got = _rows(spark.read.parquet(out).select("row_no", "export_id", "recorded_at", "ingested_at", "delay_hours"))
    allrows = _batch_tables(spark, exports, waves).responses
    assert got == _rows(quality.late_rows(allrows))
    assert len(got) == 7
