"""Every report with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from packline import entrypoints as ep
from packline.plans import (
    answers,
    corrections,
    daily,
    display,
    history,
    jobs,
    misreadings,
    quality,
    records,
    requests,
    restatement,
    trend,
    yields,
)
from tests.oracle import assert_same, duck

REPORTS = {
    "clean_records": (ep.clean_records, records.CLEAN_RECORDS_SQL),
    "current_records": (ep.current_records, records.CURRENT_RECORDS_SQL),
    "sheet_as_of": (ep.sheet_as_of, records.SHEET_AS_OF_SQL),
    "load_discharge": (ep.load_discharge, yields.LOAD_DISCHARGE_SQL),
    "discharge_rejects": (ep.discharge_rejects, yields.DISCHARGE_REJECTS_SQL),
    "discharge_corrections": (ep.discharge_corrections, yields.DISCHARGE_CORRECTIONS_SQL),
    "daily_kpis": (ep.daily_kpis, daily.DAILY_KPIS_SQL),
    "activity_timeline": (ep.activity_timeline, daily.ACTIVITY_TIMELINE_SQL),
    "crew_product_series": (ep.crew_product_series, daily.CREW_PRODUCT_SERIES_SQL),
    "lot_product_series": (ep.lot_product_series, daily.LOT_PRODUCT_SERIES_SQL),
    "lot_summary": (ep.lot_summary, daily.LOT_SUMMARY_SQL),
    "crew_summary": (ep.crew_summary, daily.CREW_SUMMARY_SQL),
    "lot_detail": (ep.lot_detail, daily.LOT_DETAIL_SQL),
    "lot_yield": (ep.lot_yield, yields.LOT_YIELD_SQL),
    "daily_trend": (ep.daily_trend, trend.DAILY_TREND_SQL),
    "record_listing": (ep.record_listing, daily.RECORD_LISTING_SQL),
    "crew_values": (ep.crew_values, daily.CREW_VALUES_SQL),
    "day_lot_values": (ep.day_lot_values, daily.DAY_LOT_VALUES_SQL),
    "record_count": (ep.record_count, daily.RECORD_COUNT_SQL),
    "kpi_display": (ep.kpi_display, display.KPI_DISPLAY_SQL),
    "summary_display": (ep.summary_display, display.SUMMARY_DISPLAY_SQL),
    "yield_display": (ep.yield_display, display.YIELD_DISPLAY_SQL),
    "trend_display": (ep.trend_display, display.TREND_DISPLAY_SQL),
    "listing_display": (ep.listing_display, display.LISTING_DISPLAY_SQL),
    "header_check": (ep.header_check, quality.HEADER_CHECK_SQL),
    "time_parse_failures": (ep.time_parse_failures, quality.TIME_PARSE_FAILURES_SQL),
    "tray_parse_failures": (ep.tray_parse_failures, quality.TRAY_PARSE_FAILURES_SQL),
    "export_quality": (ep.export_quality, quality.EXPORT_QUALITY_SQL),
    "repeated_sheet_rows": (ep.repeated_sheet_rows, quality.REPEATED_SHEET_ROWS_SQL),
    "edited_sheet_rows": (ep.edited_sheet_rows, quality.EDITED_SHEET_ROWS_SQL),
    "late_rows": (ep.late_rows, quality.LATE_ROWS_SQL),
    "lot_spelling_variants": (ep.lot_spelling_variants, quality.LOT_SPELLING_VARIANTS_SQL),
    "lot_padding_conflicts": (ep.lot_padding_conflicts, quality.LOT_PADDING_CONFLICTS_SQL),
    "crew_spelling_variants": (ep.crew_spelling_variants, quality.CREW_SPELLING_VARIANTS_SQL),
    "lot_daily_tonnes": (ep.lot_daily_tonnes, history.LOT_DAILY_TONNES_SQL),
    "crew_daily_tonnes": (ep.crew_daily_tonnes, history.CREW_DAILY_TONNES_SQL),
    "product_grade_tonnes": (ep.product_grade_tonnes, history.PRODUCT_GRADE_TONNES_SQL),
    "lot_lifetime_yield": (ep.lot_lifetime_yield, yields.LOT_LIFETIME_YIELD_SQL),
    "crew_trend_by_day": (ep.crew_trend_by_day, trend.CREW_TREND_BY_DAY_SQL),
    "weekly_product_mix": (ep.weekly_product_mix, history.WEEKLY_PRODUCT_MIX_SQL),
    "monthly_summary": (ep.monthly_summary, history.MONTHLY_SUMMARY_SQL),
    "rolling_week_tonnes": (ep.rolling_week_tonnes, trend.ROLLING_WEEK_TONNES_SQL),
    "lot_production_runs": (ep.lot_production_runs, history.LOT_PRODUCTION_RUNS_SQL),
    "crew_daily_rank": (ep.crew_daily_rank, history.CREW_DAILY_RANK_SQL),
    "top_lots": (ep.top_lots, history.TOP_LOTS_SQL),
    "hourly_activity": (ep.hourly_activity, history.HOURLY_ACTIVITY_SQL),
    "crew_shift_span": (ep.crew_shift_span, history.CREW_SHIFT_SPAN_SQL),
    "crew_idle_gaps": (ep.crew_idle_gaps, history.CREW_IDLE_GAPS_SQL),
    "yield_coverage": (ep.yield_coverage, yields.YIELD_COVERAGE_SQL),
    "yield_outliers": (ep.yield_outliers, yields.YIELD_OUTLIERS_SQL),
    "resolve_requests": (ep.resolve_requests, requests.RESOLVE_REQUESTS_SQL),
    "requested_daily_kpis": (ep.requested_daily_kpis, requests.REQUESTED_DAILY_KPIS_SQL),
    "requested_trends": (ep.requested_trends, requests.REQUESTED_TRENDS_SQL),
    "requested_yields": (ep.requested_yields, requests.REQUESTED_YIELDS_SQL),
    "requested_listing_counts": (ep.requested_listing_counts, requests.REQUESTED_LISTING_COUNTS_SQL),
    "trend_line_fit": (ep.trend_line_fit, trend.TREND_LINE_FIT_SQL),
}

JOBS = {
    "ingest_responses": (ep.ingest_responses, records.CLEAN_RECORDS_SQL),
    "merge_sheet_edits": (ep.merge_sheet_edits, records.CURRENT_RECORDS_SQL),
    "daily_report_batch": (ep.daily_report_batch, jobs.DAILY_REPORT_BATCH_SQL),
    "lot_yield_batch": (ep.lot_yield_batch, yields.LOT_YIELD_BATCH_SQL),
    "export_listing": (ep.export_listing, daily.RECORD_LISTING_SQL),
    "recovered_times": (ep.recovered_times, corrections.RECOVERED_TIMES_SQL),
    "standardise_names": (ep.standardise_names, corrections.STANDARD_NAMES_SQL),
    "assign_missing_lots": (ep.assign_missing_lots, corrections.MISSING_LOTS_SQL),
    "answer_requests": (ep.answer_requests, answers.ANSWERS_SQL),
    "restate_daily_reports": (ep.restate_daily_reports, restatement.RESTATED_DAYS_SQL),
    "sheet_history": (ep.sheet_history, restatement.SHEET_HISTORY_SQL),
    "misread_dates": (ep.misread_dates, misreadings.MISREAD_DATES_SQL),
    "corrected_daily_tonnes": (ep.corrected_daily_tonnes, misreadings.CORRECTED_DAILY_TONNES_SQL),
    "load_reconciliation": (ep.load_reconciliation, corrections.LOAD_RECONCILIATION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, folder, con, name):
    run, sql = REPORTS[name]
    assert_same(run(spark, folder), con, sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_output_matches_sql(spark, folder, con, name):
    run, sql = JOBS[name]
    assert_same(run(spark, folder), con, sql)


@pytest.mark.parametrize("name", ["activity_timeline", "lot_summary", "crew_summary", "lot_detail",
                                  "crew_values", "day_lot_values", "daily_trend", "lot_yield"])
def test_sorted_reports_keep_their_order(spark, folder, con, name):
    run, sql = REPORTS[name]
    df = run(spark, folder)
    if name == "activity_timeline":
        times = [r["recorded_at"] for r in df.collect()]
        assert times == sorted(times)
    else:
        assert_same(df, con, sql, ordered=True)
