"""Readers and writers: export files by header, listing round trip, idempotent jobs."""

from __future__ import annotations

import csv
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from packline.plans import jobs, records
from packline.schema import EXPORTS_SCHEMA, KNOWN_HEADERS, RECORD_COLUMNS
from packline.sources.exports import MissingColumnError, header_check, read_export_files
from tests.golden import golden_tables


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_export_files_are_read_by_header_name(spark, tmp_path):
    # Two invented export files: the second swaps Lote and Bandejas, lacks
    # Cuadrilla and carries an extra column with a line break inside quotes.
    a = ["Marca temporal", "Cuadrilla", "Producto", "Calibre", "Calidad", "N° de Coche", "Lote", "Bandejas"]
    b = ["Marca temporal", "Producto", "Calibre", "Calidad", "N° de Coche", "Bandejas", "Lote", "Observaciones"]
    _write_csv(tmp_path / "a.csv", a, [["15/1/2024 8:05:00", "Norte", "Filete", "M", "A", "1", " 007 ", "50"],
                                       ["15/1/2024 9:05:00", "Sur ", "Aleta", "G", "B", "2", "10", "12.5"]])
    _write_csv(tmp_path / "b.csv", b, [["16/1/2024 8:05:00", "Filete", "M", "A", "3", "40", "9", "nota\nlarga"]])
    registry = spark.createDataFrame(
        [(1, "a.csv", "s", datetime(2024, 1, 20, tzinfo=timezone.utc), a),
         (2, "b.csv", "s", datetime(2024, 1, 21, tzinfo=timezone.utc), b)], EXPORTS_SCHEMA)
    raw = read_export_files(spark, str(tmp_path), registry)
    got = sorted((r["export_id"], r["row_no"], r["crew"], r["lot"], r["trays"]) for r in raw.collect())
    assert got == [(1, 2, "Norte", " 007 ", "50"), (1, 3, "Sur ", "10", "12.5"), (2, 2, None, "9", "40")]


def test_missing_required_column_is_named(spark, tmp_path):
    header = ["Marca temporal", "Cuadrilla", "Producto", "Bandejas"]
    registry = spark.createDataFrame(
        [(7, "c.csv", "s", datetime(2024, 1, 20, tzinfo=timezone.utc), header)], EXPORTS_SCHEMA)
    checked = header_check(registry).first()
    assert checked["missing_required"] == ["Lote"] and checked["status"] == "error"
    assert checked["missing_optional"] == ["Calibre", "Calidad", "N° de Coche"] and checked["extra"] == []
    _write_csv(tmp_path / "c.csv", header, [["15/1/2024 8:05:00", "Norte", "Filete", "5"]])
    with pytest.raises(MissingColumnError, match="Lote"):
        read_export_files(spark, str(tmp_path), registry)
    tables = golden_tables(spark, header)
    out = str(tmp_path / "ingest")
    with pytest.raises(MissingColumnError, match="export 1 lacks Lote"):
        jobs.ingest_responses(spark, tables.responses, tables.exports, out)
    assert not os.path.exists(out)


def test_export_listing_job_checks_its_files(spark, tmp_path):
    current = records.current_records(golden_tables(spark))
    back = jobs.export_listing(spark, current, str(tmp_path / "x"), date(2024, 1, 15))
    assert back.count() == 7
    crews = sorted(r["crew"] for r in back.collect())
    assert crews == ["", "Norte", "Norte", "Norte", "Sur", "Sur", "Sur "]
    widths = spark.read.parquet(str(tmp_path / "x" / "widths")).orderBy("position").collect()
    assert [w["column_name"] for w in widths][0] == "Marca temporal" and len(widths) == 9


def test_ingest_twice_gives_the_same_table(spark, tmp_path):
    tables = golden_tables(spark)
    out = str(tmp_path / "ingest")
    first = sorted(map(tuple, jobs.ingest_responses(spark, tables.responses, tables.exports, out).collect()), key=str)
    second = sorted(map(tuple, jobs.ingest_responses(spark, tables.responses, tables.exports, out).collect()), key=str)
    assert first == second and len(first) == 12
    dirs = sorted(p.name for p in (tmp_path / "ingest").iterdir() if p.name.startswith("work_date="))
    assert "work_date=__HIVE_DEFAULT_PARTITION__" in dirs


def _versioned_tables(spark):
    """Invented sheet with an edit between two exports and a file loaded twice."""
    from packline.schema import RESPONSES_SCHEMA
    from packline.sources.tables import Tables
    t1 = datetime(2024, 1, 20, tzinfo=timezone.utc)
    t2 = datetime(2024, 2, 20, tzinfo=timezone.utc)
    h = ["Marca temporal", "Cuadrilla", "Producto", "Calibre", "Calidad", "N° de Coche", "Lote", "Bandejas"]
    exports = spark.createDataFrame([(1, "e1.csv", "s", t1, h), (2, "e2.csv", "s", t2, h)], EXPORTS_SCHEMA)
    rows = [
        (2, 1, "15/1/2024 8:00:00", "A", "Tubo", "S", "A", "1", "1", "10", None, t1),
        (3, 1, "16/1/2024 8:00:00", "B", "Tubo", "S", "A", "1", "2", "20", None, t1),
        (3, 1, "16/1/2024 8:00:00", "B", "Tubo", "S", "A", "1", "2", "20", None, t1),
        (3, 2, "17/1/2024 8:00:00", "B", "Tubo", "S", "A", "1", "2", "25", None, t2),
        (4, 2, "18/1/2024 8:00:00", "C", "Aleta", "S", "A", "1", "3", "30", None, t2),
        (250001, 2, "19/1/2024 8:00:00", "C", "Aleta", "S", "A", "1", "3", "5", None, t2),
    ]
    responses = spark.createDataFrame(rows, RESPONSES_SCHEMA)
    empty = spark.createDataFrame([], "x int")
    return Tables(responses, exports, empty, empty)


def _sorted_records(df):
    return sorted(map(tuple, df.select(*RECORD_COLUMNS).collect()), key=str)


def test_merge_in_increments_equals_current_records(spark, tmp_path):
    tables = _versioned_tables(spark)
    table, manifest = str(tmp_path / "cur"), str(tmp_path / "applied")
    cut = datetime(2024, 2, 1, tzinfo=timezone.utc)
    assert jobs.merge_exports(spark, tables.responses, tables.exports, table, manifest, cut) == 1
    mid = _sorted_records(jobs.read_current_table(spark, table))
    assert mid == _sorted_records(records.sheet_as_of(tables, cut))
    assert jobs.merge_exports(spark, tables.responses, tables.exports, table, manifest) == 1
    assert jobs.merge_exports(spark, tables.responses, tables.exports, table, manifest) == 0
    final = _sorted_records(jobs.read_current_table(spark, table))
    assert final == _sorted_records(records.current_records(tables))
    row3 = [r for r in final if r[0] == 3][0]
    assert row3[3] == date(2024, 1, 17) and row3[10] == 25.0
    # Re-applying every export from scratch over the same table changes nothing.
    jobs.upsert_current(
        spark,
        jobs.with_versions(
            tables.responses.join(
                tables.exports.select("export_id", "exported_at", "header").transform(
                    lambda e: e.select("export_id", "exported_at", *[
                        F.array_contains("header", h).alias(f"has_{c}") for h, c in
                        [("Cuadrilla", "crew"), ("Producto", "product"), ("Calibre", "size_grade"),
                         ("Calidad", "quality"), ("N° de Coche", "cart_no")]])),
                "export_id"),
            10.0),
        table)
    assert _sorted_records(jobs.read_current_table(spark, table)) == final


def test_sheet_as_of_after_every_export_is_current(spark):
    tables = _versioned_tables(spark)
    late = datetime(2030, 1, 1, tzinfo=timezone.utc)
    assert _sorted_records(records.sheet_as_of(tables, late)) == _sorted_records(records.current_records(tables))


def test_sheet_row_numbers_follow_file_lines_when_files_share_a_task(spark, tmp_path):
    # Invented files; small maxPartitionBytes packs several files into one task.
    registry = []
    for e in range(1, 5):
        rows = [[f"1/1/2024 8:00:{i % 60:02d}", "C", "Tubo", "S", "A", "1", "7",
                 f"{e}.{i}" if i % 7 else "multi\nline"] for i in range(300 * e)]
        _write_csv(tmp_path / f"f{e}.csv", KNOWN_HEADERS, rows)
        registry.append((e, f"f{e}.csv", "s", datetime(2024, 1, e, tzinfo=timezone.utc), KNOWN_HEADERS))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        raw = read_export_files(spark, str(tmp_path), spark.createDataFrame(registry, EXPORTS_SCHEMA))
        got = raw.select("export_id", "row_no", "trays").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3000
    for r in got:
        i = r["row_no"] - 2
        assert r["trays"] == (f"{r['export_id']}.{i}" if i % 7 else "multi\nline")


def test_export_files_through_the_ingest_job(spark, tmp_path):
    # Invented export files: the second lacks Cuadrilla, swaps Lote and
    # Bandejas and carries an extra column.
    a = ["Marca temporal", "Cuadrilla", "Producto", "Calibre", "Calidad", "N° de Coche", "Lote", "Bandejas"]
    b = ["Marca temporal", "Producto", "Calibre", "Calidad", "N° de Coche", "Bandejas", "Lote", "Correo electrónico"]
    _write_csv(tmp_path / "a.csv", a, [["15/1/2024 8:05:00", "Norte", "Filete", "M", "A", " 1 ", " 007 ", "50"],
                                       ["sin fecha", "", "Aleta", "G", "B", "2", "10", "n/a"]])
    _write_csv(tmp_path / "b.csv", b, [["16/1/2024 8:05:00", "Filete", "M", "A", "3", "40", "9", "x@example.org"]])
    registry = spark.createDataFrame(
        [(1, "a.csv", "s", datetime(2024, 1, 20, tzinfo=timezone.utc), a),
         (2, "b.csv", "s", datetime(2024, 1, 21, tzinfo=timezone.utc), b)], EXPORTS_SCHEMA)
    raw = read_export_files(spark, str(tmp_path), registry)
    out = str(tmp_path / "table")
    written = jobs.ingest_responses(spark, raw, registry, out)
    got = sorted((r["export_id"], r["row_no"], r["work_date"], r["crew"], r["cart_no"], r["lot"], r["trays"])
                 for r in written.collect())
    assert got == [
        (1, 2, date(2024, 1, 15), "Norte", "1", "007", 50.0),
        (1, 3, None, "", "2", "10", 0.0),
        (2, 2, date(2024, 1, 16), "S/D", "3", "9", 40.0),
    ]
    assert written.columns == RECORD_COLUMNS
    parts = sorted(p.name for p in (tmp_path / "table").iterdir() if p.name.startswith("work_date="))
    assert parts == ["work_date=2024-01-15", "work_date=2024-01-16", "work_date=__HIVE_DEFAULT_PARTITION__"]
