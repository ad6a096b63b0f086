"""Run one report or job from the command line.

    python -m packline daily_kpis /data/plant
    python -m packline lot_summary /data/plant --day 2024-06-14 --kg-per-tray 9.5
    python -m packline daily_trend /data/plant --start 2024-06-01 --end 2024-06-30 --crew Norte --crew Sur
    python -m packline restate_daily_reports /data/plant --kept /warehouse/plant
    python -m packline crew_summary /data/plant --kept /warehouse/plant --output /warehouse/crews
    python -m packline load_export_files /data/exports

The folder holds form_responses, response_exports, lot_discharge and report_requests (for
load_export_files, the export files).  Reports take the options that apply to them.  Without
--day a report is today's in the plant's zone, without a range the week up to that day.
Without --output the first rows are printed; with it the result is written as Parquet to a
folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from packline import entrypoints
from packline.plans.answers import REPORTS
from packline.schema import PLANT_TIME_ZONE, TREND_DAYS_BACK


def available() -> list[str]:
    return sorted(
        name for name, fn in vars(entrypoints).items()
        if callable(fn) and not name.startswith("_") and fn.__module__ == entrypoints.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def chosen_options(report: str, given: dict, today: date) -> dict:
    """The report's parameters from the options given, with today and its week as defaults.

    Raises ValueError for an option that the report does not take.
    """
    takes = list(inspect.signature(getattr(entrypoints, report)).parameters)[2:]
    given = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(set(given) - set(takes)):
        raise ValueError(f"{report} takes no {', '.join(unknown)}")
    day = given.get("day") or given.get("end") or today
    defaults = {"day": day, "start": day - timedelta(days=TREND_DAYS_BACK), "end": day}
    if report == "answer_request":  # fills its own parameters, as for stored requests
        defaults = {}
    return {name: value for name, value in defaults.items() if name in takes} | given


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="packline", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=available(), metavar="report", help="a report or job; see the entry points")
    parser.add_argument("folder")
    options = [
        parser.add_argument("--day", type=date.fromisoformat, help="production day, as 2024-06-14"),
        parser.add_argument("--start", type=date.fromisoformat, help="first date of a range"),
        parser.add_argument("--end", type=date.fromisoformat, help="last date of a range"),
        parser.add_argument("--crew", action="append", dest="crews", help="a crew of the trend; repeat for more"),
        parser.add_argument("--lot", help="a single lot of the lot detail"),
        parser.add_argument("--kg-per-tray", type=float, help="kilograms that a tray holds"),
        parser.add_argument("--all-history", action="store_true", default=None, help="the whole history instead of a day"),
        parser.add_argument("--report", choices=REPORTS, help="what answer_request writes"),
        parser.add_argument("--kept", help="folder of tables kept by restate_daily_reports"),
    ]
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    try:
        today = datetime.now(ZoneInfo(PLANT_TIME_ZONE)).date()
        chosen = chosen_options(args.name, {o.dest: getattr(args, o.dest) for o in options}, today)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"packline-{args.name}").getOrCreate()
    result = getattr(entrypoints, args.name)(spark, args.folder, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
