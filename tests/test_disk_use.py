"""Jobs over the whole history shuffle it once and leave no copies of it behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from packline import entrypoints as ep
from packline import streaming
from packline.operators.cleaning import with_export_meta
from packline.plans import answers, corrections, jobs, misreadings, records, restatement
from tests.golden import golden_tables


def copies(spark) -> int:
    """How many results lie in the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(name.startswith("rdd-") for name in os.listdir(folder))


def test_merge_copies_only_the_list_of_exports(spark, tmp_path):
    tables, before = golden_tables(spark), copies(spark)
    jobs.merge_exports(spark, tables.responses, tables.exports, str(tmp_path / "table"), str(tmp_path / "applied"))
    assert copies(spark) - before == 1


def _run_stream(spark, tmp_path, start) -> int:
    """Copies left by a stream that reads the golden rows in one batch."""
    tables = golden_tables(spark)
    tables.responses.coalesce(1).write.parquet(str(tmp_path / "landing"))
    before = copies(spark)
    start(spark, streaming.response_stream(spark, str(tmp_path / "landing")), tables.exports,
          str(tmp_path / "state"), str(tmp_path / "progress")).awaitTermination()
    return copies(spark) - before


def test_current_records_stream_copies_no_rows(spark, tmp_path):
    assert _run_stream(spark, tmp_path, streaming.start_current_records_stream) == 0


def test_restatement_copies_only_exports_and_days(spark, tmp_path):
    tables, before = golden_tables(spark), copies(spark)
    restatement.restate_reports(spark, tables.responses, tables.exports, str(tmp_path / "kept"))
    assert copies(spark) - before == 2


def test_changes_of_sheet_rows_are_found_in_one_shuffle(spark):
    tables = golden_tables(spark)
    rows = jobs.with_versions(with_export_meta(tables.responses, tables.exports), 10.0)
    changes = restatement.sheet_changes(rows.where("false"), rows)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("start", [streaming.start_daily_kpis_stream, streaming.start_lot_tonnes_stream])
def test_day_table_streams_copy_only_the_days_totals(spark, tmp_path, start):
    assert _run_stream(spark, tmp_path, start) == 1


def test_daily_figures_stream_reads_changed_days_once(spark, tmp_path, monkeypatch):
    plans, copy = [], streaming.ingest.materialize
    monkeypatch.setattr(streaming.ingest, "materialize", lambda rows: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or copy(rows))
    _run_stream(spark, tmp_path, streaming.start_daily_kpis_stream)
    assert [plan.count("Relation [") for plan in plans] == [1]


REPORTS = [
    "daily_kpis",
    "crew_product_crosstab",
    "lot_product_crosstab",
    "activity_timeline",
    "lot_detail",
    "crew_trend_by_day",
    "daily_trend",
    "trend_display",
    "lot_product_series",
    "crew_product_series",
    "kpi_display",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_few_days_do_not_shuffle_the_history(spark, data_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a history of any size
    try:
        plan = getattr(ep, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_reconciliation_shuffles_no_texts(spark, data_dir):
    plan = ep.load_reconciliation(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "recorded_at" not in plan


@pytest.mark.parametrize("name", ["misread_dates", "tray_typo_candidates", "recovered_times"])
def test_records_that_serve_several_steps_are_ranked_once(spark, data_dir, name):
    plan = getattr(ep, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan


def test_corrected_tonnes_rank_records_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corrections, "current_raw", None)  # the second ranking came from there
    assert ep.corrected_daily_tonnes(spark, f"{data_dir}/sf0.001").count() > 0


@pytest.mark.parametrize("name, module, step", [("standardise_names", corrections, "standard_names"), ("answer_requests", answers, "answer_requests")])
def test_jobs_pass_ranked_records_to_their_steps(spark, data_dir, monkeypatch, name, module, step):
    plans, run = [], getattr(module, step)

    def noted(*args):
        plans.extend(a._jdf.queryExecution().executedPlan().toString() for a in args if isinstance(a, DataFrame))
        return run(*args)

    monkeypatch.setattr(module, step, noted)
    getattr(ep, name)(spark, f"{data_dir}/sf0.001")
    assert plans and not any("WindowGroupLimit" in plan for plan in plans)


@pytest.mark.parametrize("name, module", [("standardise_names", ep), ("corrected_daily_tonnes", misreadings)])
def test_jobs_keep_records_in_tables_instead_of_checkpoints(spark, data_dir, monkeypatch, name, module):
    copied, copy = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda rows: copied.append(rows.columns) or copy(rows))
    getattr(ep, name)(spark, f"{data_dir}/sf0.001")
    assert copied and not any("trays" in columns for columns in copied)


def test_merge_shuffles_texts_once(spark, tmp_path, monkeypatch):
    tables, seen, rank = golden_tables(spark), [], jobs.latest_versions
    monkeypatch.setattr(jobs, "latest_versions", lambda rows, **how: seen.append(rows) or rank(rows, **how))
    jobs.merge_exports(spark, tables.responses, tables.exports, str(tmp_path / "table"), str(tmp_path / "applied"))
    assert seen[0].where("crew = source.crew or lot = source.lot").isEmpty()


def test_listing_of_the_whole_history_is_not_shuffled(spark, data_dir, monkeypatch):
    shuffled, write = [], answers.write_partitioned
    monkeypatch.setattr(answers, "write_partitioned", lambda rows, *where: shuffled.append(rows) or write(rows, *where))
    ep.answer_request(spark, f"{data_dir}/sf0.001", report="listing", all_history=True)
    assert len(shuffled) == 1 and shuffled[0].isEmpty()


RANKING = [
    "misread_dates",
    "corrected_daily_tonnes",
    "recovered_times",
    "standardise_names",
    "export_listing",
]


@pytest.mark.parametrize("name", RANKING)
def test_only_repeated_or_chosen_rows_are_ranked(spark, data_dir, monkeypatch, name):
    ranked, rank = [], records.latest_versions
    monkeypatch.setattr(records, "latest_versions", lambda rows: ranked.append(rows) or rank(rows))
    getattr(ep, name)(spark, f"{data_dir}/sf0.001")
    history = spark.read.parquet(f"{data_dir}/sf0.001/form_responses.parquet").count()
    assert ranked and all(rows.count() < history / 4 for rows in ranked)
