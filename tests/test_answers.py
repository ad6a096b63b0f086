"""Requests made without being stored, shared reports and the command line's options."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from packline.__main__ import chosen_options, main
from packline.functions.timefn import local_today
from packline.plans import answers, daily, records
from packline.schema import PLANT_TIME_ZONE
from tests.golden import golden_tables

DAY = date(2024, 1, 15)


def _answer(spark, tmp_path, name, *requests):
    tables = golden_tables(spark)
    asked = requests[0]
    for k, request in enumerate(requests[1:], 2):
        asked = asked.union(request.withColumn("request_id", request["request_id"] * k))
    out = str(tmp_path / name)
    rows = answers.answer_requests(spark, asked, records.current_records(tables), tables.discharge, out).collect()
    return {r["request_id"]: (r["outcome"], r["records"], round(r["tonnes"], 6)) for r in rows}, out


def test_one_request_of_each_kind(spark, tmp_path):
    ask = lambda *args, **kwargs: answers.single_request(spark, *args, **kwargs)
    got, out = _answer(
        spark, tmp_path, "all",
        ask("daily", DAY, kg_per_tray=5.0), ask("yield", DAY), ask("trend", DAY), ask("trend", DAY, crews=["Sur", "Sur", "Oeste"]),
        ask("trend", DAY, crews=[]), ask("listing", DAY), ask("listing", DAY), ask("listing", all_history=True), ask("daily"),
        ask("trend", start=DAY, end=date(2024, 1, 1)))
    assert got == {
        1: ("ok", 7, 0.92), 2: ("ok", 7, 1.84), 3: ("ok", 8, 2.14), 4: ("ok", 3, 1.3), 5: ("no_crews", 0, 0.0), 6: ("ok", 7, 1.84),
        7: ("ok", 7, 1.84), 8: ("ok", 12, 3.365), 9: ("no_data", 0, 0.0), 10: ("no_data", 0, 0.0)}
    listings = spark.read.parquet(f"{out}/listings")
    assert {r["scope"]: r["count"] for r in listings.groupBy("scope").count().collect()} == {"2024-01-15": 7, "all": 12}
    current = records.current_records(golden_tables(spark))
    for name, report in (("lot_summary", daily.lot_summary), ("crew_summary", daily.crew_summary), ("lot_detail", daily.lot_detail)):
        expected = report(current, DAY, 5.0)
        written = spark.read.parquet(f"{out}/{name}").select(*expected.columns)
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
    assert spark.read.parquet(f"{out}/lot_yield").count() == 4
    assert spark.read.parquet(f"{out}/trends").where("request_id = 3").count() == 2


def test_requests_without_records(spark, tmp_path):
    tables = golden_tables(spark)
    asked = answers.single_request(spark, "trend", DAY)
    got = answers.answer_requests(spark, asked, records.current_records(tables).where("false"), tables.discharge, str(tmp_path / "none"))
    assert [tuple(r)[2:] for r in got.collect()] == [("no_data", 0, 0.0)]
    with pytest.raises(ValueError, match="report must be one of"):
        answers.single_request(spark, "weekly")
    with pytest.raises(ValueError, match="kg_per_tray"):
        answers.single_request(spark, "daily", kg_per_tray=0)


def test_today_in_the_plants_zone(spark):
    now = lambda: datetime.now(ZoneInfo(PLANT_TIME_ZONE)).date()
    before, got, after = now(), spark.range(1).select(local_today(PLANT_TIME_ZONE)).first()[0], now()
    assert before <= got <= after
    zones = [spark.range(1).select(local_today(zone)).first()[0] for zone in ("Pacific/Kiritimati", "Etc/GMT+12")]
    assert (zones[0] - zones[1]).days >= 1  # these two zones never share a date


def test_lot_detail_of_one_lot_and_empty_slices(spark):
    current = records.current_records(golden_tables(spark))
    rows = daily.lot_detail(current, DAY, lot="007").collect()
    assert [(r["lot"], r["product"], r["tonnes"]) for r in rows] == [("007", "Aleta", 0.25), ("007", "Filete", 0.5)]
    assert records.has_rows(records.on_day(current, DAY)) and not records.has_rows(records.on_day(current, date(2024, 1, 14)))


def test_options_of_the_command_line(spark, data_dir, tmp_path, capsys):
    today = date(2024, 6, 20)
    assert chosen_options("daily_kpis", {"day": None}, today) == {"day": today}
    assert chosen_options("daily_trend", {"crews": ["Sur"]}, today) == {"start": date(2024, 6, 13), "end": today, "crews": ["Sur"]}
    assert chosen_options("crew_values", {}, today) == {}
    with pytest.raises(ValueError, match="crew_values takes no day"):
        chosen_options("crew_values", {"day": today}, today)
    with pytest.raises(SystemExit):
        main(["daily_kpis", data_dir, "--lot", "7"])
    assert "daily_kpis takes no lot" in capsys.readouterr().err
    out = str(tmp_path / "kpis")
    main(["daily_kpis", f"{data_dir}/sf0.001", "--day", "2024-06-14", "--kg-per-tray", "5", "--output", out])
    row = spark.read.parquet(out).first()
    assert row["tonnes"] == row["trays"] * 5 / 1000
    main(["answer_request", f"{data_dir}/sf0.001", "--report", "listing", "--all-history", "--output", str(tmp_path / "answer")])
    assert spark.read.parquet(str(tmp_path / "answer")).first()["records"] == 6300
