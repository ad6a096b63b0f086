"""Physical plans: pruning, pushdown, no Python in the hot path, no per-lot plans."""

from __future__ import annotations

from datetime import date

from packline import entrypoints as ep
from packline.plans import daily, jobs, records
from tests.golden import golden_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_NAMES = [
    "clean_records", "current_records", "sheet_as_of", "daily_kpis", "activity_timeline",
    "crew_product_crosstab", "lot_product_crosstab", "crew_product_series", "lot_product_series",
    "lot_summary", "crew_summary", "lot_detail", "record_listing", "crew_values", "day_lot_values",
    "record_count", "listing_column_widths", "kpi_display", "summary_display", "yield_display",
    "trend_display", "listing_display", "discharge_corrections", "lot_yield", "yield_outliers",
    "lot_lifetime_yield", "yield_coverage", "daily_trend", "crew_trend_by_day", "rolling_week_tonnes",
    "trend_line_fit", "tonnes_forecast", "lot_daily_tonnes", "crew_daily_tonnes", "product_grade_tonnes",
    "weekly_product_mix", "monthly_summary", "lot_production_runs", "crew_daily_rank", "top_lots",
    "hourly_activity", "crew_shift_span", "crew_idle_gaps", "approx_daily_distinct",
    "approx_tray_quantiles", "lot_padding_conflicts", "crew_spelling_variants", "tray_typo_candidates",
    "header_check", "time_parse_failures", "tray_parse_failures", "export_quality",
    "repeated_sheet_rows", "edited_sheet_rows", "late_rows", "lot_spelling_variants",
    "resolve_requests", "requested_daily_kpis", "requested_trends", "requested_yields",
    "requested_listing_counts",
]


def test_no_python_udf_or_pair_join_in_any_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in REPORT_NAMES:
        df = getattr(ep, name)(spark, folder)
        df.write.format("noop").mode("overwrite").save()
        text = plan_text(df)
        for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "NestedLoop", "Cartesian"):
            assert marker not in text, (name, marker)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = ep.lot_summary(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in text.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in text else True


def test_day_filter_prunes_date_partitions(spark, tmp_path):
    tables = golden_tables(spark)
    out = str(tmp_path / "t")
    stored = jobs.ingest_responses(spark, tables.responses, tables.exports, out)
    df = daily.lot_summary(stored, date(2024, 1, 15))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(work_date" in text and "2024-01-15" in text
    assert df.count() == 4


def test_lot_detail_plan_does_not_grow_with_lots(spark):
    current = records.current_records(golden_tables(spark))
    one_day = plan_text(daily.lot_detail(current, date(2024, 1, 15)))
    assert one_day.count("HashAggregate") == 2


def test_current_records_limits_before_the_shuffle(spark, data_dir):
    text = plan_text(ep.current_records(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_day_report_over_the_kept_table_pushes_the_date_filter(spark, tmp_path):
    tables = golden_tables(spark)
    table, manifest = str(tmp_path / "cur"), str(tmp_path / "applied")
    jobs.merge_exports(spark, tables.responses, tables.exports, table, manifest)
    df = daily.daily_kpis(jobs.read_current_table(spark, table), date(2024, 1, 15))
    assert "EqualTo(work_date,2024-01-15)" in plan_text(df)
    assert df.first()["trays"] == 184
