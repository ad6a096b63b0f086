"""Export files are loaded by their own headers, whatever is typed in their cells."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F
from packline.plans import jobs
from packline.schema import CREW_HEADER, KNOWN_HEADERS

# Invented rows in the order of KNOWN_HEADERS.
ROWS = [
    ["15/1/2024 8:00:00", "Norte, 2", 'Filete "A"', "M", "A", " 1 ", "007", "50"],
    ["15/1/2024 9:00:00", "two\nlines", "", " ", "B", "", "\t9", "12.5"],
    ["sin fecha", "Sur ", "ñ, \"\n\"", "M", "", "3", "", "n/a"],
    ["", "", "", "", "", "", "", ""],
]


def _write(folder, name, header, rows, encoding="utf-8", end="\n"):
    with open(folder / name, "w", newline="", encoding=encoding) as out:
        csv.writer(out, lineterminator=end).writerows([header, *rows])


def _records(df):
    return sorted([tuple(r)[1:] for r in df.collect()], key=str)


@pytest.fixture
def plain(spark, tmp_path):
    (tmp_path / "plain").mkdir()
    _write(tmp_path / "plain", "one.csv", KNOWN_HEADERS, ROWS)
    return _records(jobs.load_export_files(spark, str(tmp_path / "plain"), str(tmp_path / "loaded-plain")))


def test_columns_are_matched_by_each_files_header(spark, tmp_path, plain):
    assert len(plain) == len(ROWS)
    assert [r[2:9] for r in plain if r[8] == 12.5] == [("two\nlines", "", " ", "B", "", "9", 12.5)]
    folder = tmp_path / "files"
    folder.mkdir()
    turned = [*reversed(KNOWN_HEADERS)]
    _write(folder, "Respuestas de formulario 1.csv", turned, [r[::-1] for r in ROWS])
    _write(folder, "with mark [2] {a,b} *+%20 ñ.csv", KNOWN_HEADERS, ROWS, "utf-8-sig", "\r\n")
    _write(folder, "extra.csv", ["Obser\nvaciones", *KNOWN_HEADERS, "Lote"], [["a,\nb", *r, "second lot"] for r in ROWS])
    _write(folder, "no crew.csv", [h for h in KNOWN_HEADERS if h != CREW_HEADER], [[r[0], *r[2:]] for r in ROWS])
    _write(folder, "no lot.csv", KNOWN_HEADERS[:6] + KNOWN_HEADERS[7:], [r[:6] + r[7:] for r in ROWS])
    _write(folder, "header only.csv", KNOWN_HEADERS, [])
    (folder / "empty.csv").touch()
    _write(folder, ".hidden.csv", KNOWN_HEADERS, ROWS)
    out = str(tmp_path / "loaded")
    loaded = jobs.load_export_files(spark, str(folder), out)
    refused = {r["file_name"]: r["missing_required"] for r in spark.read.parquet(f"{out}/refused_files").collect()}
    assert refused == {"no lot.csv": ["Lote"], "empty.csv": ["Marca temporal", "Lote", "Bandejas"]}
    files = {r["file_name"] for r in loaded.select("file_name").distinct().collect()}
    assert files == {"Respuestas de formulario 1.csv", "with mark [2] {a,b} *+%20 ñ.csv", "extra.csv", "no crew.csv"}
    for name in files - {"no crew.csv"}:
        assert _records(loaded.where(F.col("file_name") == name)) == plain, name
    without_crew = _records(loaded.where("file_name = 'no crew.csv'"))
    assert without_crew == sorted([(*r[:2], "S/D", *r[3:]) for r in plain], key=str)


def test_folder_without_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert jobs.load_export_files(spark, str(tmp_path / "files"), str(tmp_path / "out")).count() == 0
