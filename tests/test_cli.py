"""The command-line runner lists every report and runs one."""

from __future__ import annotations

from packline.__main__ import available, main
from tests.test_plans import REPORT_NAMES


def test_runner_lists_every_report():
    names = set(available())
    assert set(REPORT_NAMES) <= names
    assert {"ingest_responses", "merge_sheet_edits", "daily_report_batch", "export_listing"} <= names


def test_runner_writes_a_report(spark, data_dir, tmp_path):
    out = str(tmp_path / "lot_summary")
    main(["lot_summary", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).columns == ["lot", "carts", "trays", "kg", "tonnes"]
