"""Every report and job over a folder of input tables, with its standard parameters.

Each function takes a SparkSession and the folder holding form_responses,
response_exports, lot_discharge and report_requests (one Parquet dataset
each) and returns a DataFrame.  Reports are lazy; jobs write their tables
below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from packline.schema import DEFAULT_KG_PER_TRAY, LISTING_COLUMNS, PLANT_TIME_ZONE
from packline.session import materialize, new_output_dir, stored
from packline.sources import discharge
from packline.sources.sinks import write_partitioned
from packline.sources.tables import Tables, load_tables

SHEET_CUTOFF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _tables(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return records.current_records(_tables(spark, folder))


def _report(report):
    """A report on one day or a range of dates, over a folder of input tables.

    It takes the report's own parameters and kept, a folder kept by restate_daily_reports,
    whose records by date are then read instead of the whole history.
    """
    named = inspect.signature(report).parameters.values()
    options = [p.replace(kind=p.KEYWORD_ONLY) for p in named if p.name not in ("records", "entries")]

    def run(spark: SparkSession, folder: str, *, kept: str | None = None, **chosen) -> DataFrame:
        values = {p.name: p.default for p in options} | chosen
        if kept:
            current = restatement.read_records_by_date(spark, kept)
        elif values.get("all_history"):
            current = _current(spark, folder)
        else:
            # Only sheet rows with a version dated in the range are versioned (see records.current_raw).
            days = (values["day"],) * 2 if "day" in values else (values["start"], values["end"])
            current = records.current_records(_tables(spark, folder), days=days)
        entries = [_tables(spark, folder).discharge] if any(p.name == "entries" for p in named) else []
        return report(current, *entries, **values)

    first = [inspect.Parameter(name, inspect.Parameter.POSITIONAL_OR_KEYWORD) for name in ("spark", "folder")]
    run.__signature__ = inspect.Signature([*first, *options, inspect.Parameter("kept", inspect.Parameter.KEYWORD_ONLY, default=None)])
    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


# records
def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.clean_records(_tables(spark, folder))


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def sheet_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return records.sheet_as_of(_tables(spark, folder), SHEET_CUTOFF)


# daily report
daily_kpis = _report(daily.daily_kpis)
activity_timeline = _report(daily.activity_timeline)
crew_product_crosstab = _report(daily.crew_product_crosstab)
lot_product_crosstab = _report(daily.lot_product_crosstab)
crew_product_series = _report(daily.crew_product_series)
lot_product_series = _report(daily.lot_product_series)
lot_summary = _report(daily.lot_summary)
crew_summary = _report(daily.crew_summary)
lot_detail = _report(daily.lot_detail)
record_listing = _report(daily.record_listing)
day_lot_values = _report(daily.day_lot_values)
listing_column_widths = _report(daily.listing_column_widths)


def crew_values(spark: SparkSession, folder: str) -> DataFrame:
    return daily.crew_values(_current(spark, folder))


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    return daily.record_count(_current(spark, folder))


# display
kpi_display = _report(display.kpi_display)
summary_display = _report(display.summary_display)
yield_display = _report(display.yield_display)
trend_display = _report(display.trend_display)
listing_display = _report(display.listing_display)


# discharge and yield
def _discharge_job(spark: SparkSession, folder: str) -> str:
    out = new_output_dir(spark, "discharge")
    discharge.write_discharge(_tables(spark, folder).discharge, f"{out}/accepted", f"{out}/rejected")
    return out


def load_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every entry, write the accepted table and the quarantine; return the accepted."""
    out = _discharge_job(spark, folder)
    return spark.read.parquet(f"{out}/accepted").select("entry_id", "lot", "work_date", "discharge_t")


def discharge_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every entry, write the accepted table and the quarantine; return the quarantine."""
    out = _discharge_job(spark, folder)
    return spark.read.parquet(f"{out}/rejected").select(
        "entry_id", "lot", "work_date", "discharge_t", "reason"
    )


def discharge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return discharge.discharge_corrections(_tables(spark, folder).discharge)


def _with_discharge(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = _tables(spark, folder)
        return fn(records.current_records(t), t.discharge)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


lot_yield = _report(yields.lot_yield)
yield_outliers = _with_discharge(yields.yield_outliers)
lot_lifetime_yield = _with_discharge(yields.lot_lifetime_yield)
yield_coverage = _with_discharge(yields.yield_coverage)


# trend
daily_trend = _report(trend.daily_trend)
crew_trend_by_day = _report(trend.crew_trend_by_day)
trend_line_fit = _report(trend.trend_line_fit)


def rolling_week_tonnes(spark: SparkSession, folder: str) -> DataFrame:
    return trend.rolling_week_tonnes(_current(spark, folder))


def tonnes_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The week after the last production date up to the latest export."""
    t = _tables(spark, folder)
    micros = t.exports.agg(F.unix_micros(F.max("exported_at"))).first()[0]
    as_of = None if micros is None else datetime.fromtimestamp(micros / 1e6, ZoneInfo(PLANT_TIME_ZONE)).date()
    return trend.tonnes_forecast(records.current_records(t), as_of=as_of)


# history
def _on_current(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_current(spark, folder))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


lot_daily_tonnes = _on_current(history.lot_daily_tonnes)
crew_daily_tonnes = _on_current(history.crew_daily_tonnes)
product_grade_tonnes = _on_current(history.product_grade_tonnes)
weekly_product_mix = _on_current(history.weekly_product_mix)
monthly_summary = _on_current(history.monthly_summary)
lot_production_runs = _on_current(history.lot_production_runs)
crew_daily_rank = _on_current(history.crew_daily_rank)
top_lots = _on_current(history.top_lots)
hourly_activity = _on_current(history.hourly_activity)
crew_shift_span = _on_current(history.crew_shift_span)
crew_idle_gaps = _on_current(history.crew_idle_gaps)
approx_daily_distinct = _on_current(history.approx_daily_distinct)
approx_tray_quantiles = _on_current(history.approx_tray_quantiles)
lot_padding_conflicts = _on_current(quality.lot_padding_conflicts)
crew_spelling_variants = _on_current(quality.crew_spelling_variants)
tray_typo_candidates = _on_current(quality.tray_typo_candidates)


# data quality over raw rows
def header_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.header_check(_tables(spark, folder).exports)


def time_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.time_parse_failures(_tables(spark, folder))


def tray_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.tray_parse_failures(_tables(spark, folder))


def export_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_quality(_tables(spark, folder))


def repeated_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_sheet_rows(_tables(spark, folder))


def edited_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.edited_sheet_rows(_tables(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows(_tables(spark, folder).responses)


def lot_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lot_spelling_variants(_tables(spark, folder).responses)


# report requests
def resolve_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.resolve_requests(t.requests, records.current_records(t))


def requested_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.requested_daily_kpis(t.requests, records.current_records(t))


def requested_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.requested_trends(t.requests, records.current_records(t))


def requested_yields(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.requested_yields(t.requests, records.current_records(t), t.discharge)


def requested_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.requested_listing_counts(t.requests, records.current_records(t))


def _answer(spark: SparkSession, folder: str, asked: DataFrame | None, kept: str | None) -> DataFrame:
    t = _tables(spark, folder)
    current = restatement.read_records_by_date(spark, kept) if kept else materialize(
        records.current_records(t).select(*LISTING_COLUMNS))
    return answers.answer_requests(spark, t.requests if asked is None else asked, current, t.discharge, new_output_dir(spark, "answers"))


def answer_requests(spark: SparkSession, folder: str, *, kept: str | None = None) -> DataFrame:
    """Write the full report of every stored request; return what each one covered."""
    return _answer(spark, folder, None, kept)


def answer_request(spark: SparkSession, folder: str, *, report: str = "daily", day: date | None = None,
                   start: date | None = None, end: date | None = None, crews: Sequence[str] | None = None,
                   kg_per_tray: float = DEFAULT_KG_PER_TRAY, all_history: bool = False,
                   kept: str | None = None) -> DataFrame:
    """The same for one request made now; without a day it is today's in the plant's zone."""
    return _answer(spark, folder, answers.single_request(spark, report, day, start, end, crews, kg_per_tray, all_history), kept)


# jobs that write tables
def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.ingest_responses(spark, t.responses, t.exports, new_output_dir(spark, "ingest"))


def merge_sheet_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the exports in two increments (up to mid-year, then the rest), then once more."""
    t = _tables(spark, folder)
    out = new_output_dir(spark, "current")
    table, manifest = f"{out}/records", f"{out}/applied_exports"
    jobs.merge_exports(spark, t.responses, t.exports, table, manifest, exported_until=SHEET_CUTOFF)
    jobs.merge_exports(spark, t.responses, t.exports, table, manifest)
    jobs.merge_exports(spark, t.responses, t.exports, table, manifest)
    return jobs.read_current_table(spark, table)


def daily_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.daily_report_batch(spark, _current(spark, folder), new_output_dir(spark, "daily"))


def restate_daily_reports(spark: SparkSession, folder: str, *, kept: str | None = None) -> DataFrame:
    """Apply new exports to the kept tables and redo the reports of changed days; return the whole log.

    kept is the folder of the kept tables, a new one by default.
    """
    t, root = _tables(spark, folder), kept or new_output_dir(spark, "restated")
    restatement.restate_reports(spark, t.responses, t.exports, root)
    return restatement.read_log(spark, root)


def sheet_history(spark: SparkSession, folder: str, *, kept: str | None = None) -> DataFrame:
    """Apply new exports to the kept tables; return every state of each sheet row and when it held."""
    t, root = _tables(spark, folder), kept or new_output_dir(spark, "restated")
    restatement.restate_reports(spark, t.responses, t.exports, root)
    return restatement.read_history(spark, root)


def load_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of export files (CSV with the form's headers) instead of stored tables."""
    return jobs.load_export_files(spark, folder, new_output_dir(spark, "loaded-files"))


def lot_yield_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return jobs.lot_yield_job(spark, records.current_records(t), t.discharge,
                              new_output_dir(spark, "yield"))


def export_listing(spark: SparkSession, folder: str) -> DataFrame:
    current = records.current_records(_tables(spark, folder), days=(daily.DAY, daily.DAY))
    return jobs.export_listing(spark, current, new_output_dir(spark, "listing"))


# jobs that write corrected records and return what they propose
def recovered_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current records with recovered times filled in; return the recovered times."""
    out = new_output_dir(spark, "recovered")
    rows = corrections.records_with_recovered_times(_tables(spark, folder))
    write_partitioned(rows, out, "work_date")
    return corrections.recovered_times(spark.read.schema(rows.schema).parquet(out))


def standardise_names(spark: SparkSession, folder: str) -> DataFrame:
    """Write current records and daily tonnes under standard names; return every spelling's standard."""
    current, out = stored(_current(spark, folder), "current"), new_output_dir(spark, "names")
    names = materialize(corrections.standard_names(current))
    write_partitioned(corrections.under_standard_names(current, names), f"{out}/records", "work_date")
    renamed = jobs.read_records_table(spark, f"{out}/records")
    history.crew_daily_tonnes(renamed).write.parquet(f"{out}/crew_daily_tonnes")
    history.product_grade_tonnes(renamed).write.parquet(f"{out}/product_grade_tonnes")
    return names


def assign_missing_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Write lot yields that count the proposed lots; return the proposals."""
    t, out = _tables(spark, folder), new_output_dir(spark, "lots")
    corrections.with_proposed_lots(records.current_records(t)).write.parquet(f"{out}/records")
    proposed = spark.read.parquet(f"{out}/records")  # keeps the typed lot beside the proposed one
    counted = proposed.withColumn("lot", F.coalesce("proposed_lot", "lot"))
    yields.lot_yield_batch(counted, t.discharge).write.parquet(f"{out}/lot_yield")
    return corrections.missing_lots_of(proposed)


def load_reconciliation(spark: SparkSession, folder: str, *, kept: str | None = None) -> DataFrame:
    """What became of every loaded row, per export.

    Also writes the current records that the kept table lacks (missing_rows).  Without a folder
    of kept tables, one is made from the exports first.
    """
    t, out = _tables(spark, folder), new_output_dir(spark, "reconciliation")
    if kept is None:
        kept = f"{out}/kept"
        jobs.merge_exports(spark, t.responses, t.exports, f"{kept}/records", f"{kept}/applied")
    table = jobs.read_current_table(spark, f"{kept}/records")
    corrections.rows_missing_from(table, t).write.parquet(f"{out}/missing_rows")
    return corrections.load_reconciliation(t)


def misread_dates(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder).select("row_no", "recorded_at", "work_date")
    return misreadings.misread_dates(materialize(current))


def corrected_daily_tonnes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corrected records beside what was typed; return each day's tonnes as reported and corrected."""
    out = new_output_dir(spark, "corrected")
    misreadings.corrected_records(_tables(spark, folder)).write.parquet(f"{out}/records")
    return misreadings.daily_corrections(spark.read.parquet(f"{out}/records"))
