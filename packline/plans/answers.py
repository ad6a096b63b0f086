"""Answering report requests in full: every report written, and what each one covered.

All requests are served from one pass over the records, which keeps a tray total and a record
count for each day, lot, crew, product and grade.  Requests for the same thing share one
report: the day's tables are written once for each day and tray weight, a listing once for
each day or for the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.functions import carts, safe_percent, tonnes_of
from packline.plans import daily
from packline.plans.records import SQL_WITH_CURRENT
from packline.plans.requests import SQL_RESOLVED, resolve_parameters
from packline.schema import (
    DEFAULT_KG_PER_TRAY,
    LISTING_COLUMNS,
    PLANT_TIME_ZONE,
    REQUESTS_SCHEMA,
    TRAYS_PER_CART,
    check_kg_per_tray,
)
from packline.session import materialize
from packline.sources.discharge import load_discharge
from packline.sources.sinks import write_partitioned

REPORTS = ["daily", "yield", "trend", "listing"]
WHOLE_HISTORY = "all"


def single_request(spark: SparkSession, report: str, day: date | None = None, start: date | None = None,
                   end: date | None = None, crews: Sequence[str] | None = None,
                   kg_per_tray: float = DEFAULT_KG_PER_TRAY, all_history: bool = False) -> DataFrame:
    """A request made now, with the parameters that stored requests have.

    Without a day it is today's in the plant's zone, without a range the week up to the day,
    without crews all of them; an empty list of crews chooses none.
    """
    if report not in REPORTS:
        raise ValueError(f"report must be one of {', '.join(REPORTS)}, got {report!r}")
    row = (1, None, report, day, start, end, None if crews is None else list(crews), check_kg_per_tray(kg_per_tray), all_history)
    return spark.createDataFrame([row], REQUESTS_SCHEMA).withColumn("requested_at", F.current_timestamp())


def _totals(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(F.sum("records").alias("records"), F.sum("trays").alias("trays"))


def _trend_days(wanted: DataFrame, cells: DataFrame) -> DataFrame:
    """Records and trays of every date in each trend request's range, of its chosen crews."""
    by_crew = materialize(_totals(cells.where("work_date is not null"), "work_date", "crew"))
    by_day = _totals(by_crew, "work_date")
    # Ranges are clipped to the dates with records before they are spread over their days.
    first, last = by_day.agg(F.min("work_date"), F.max("work_date")).first()
    start, end = F.greatest("start_date", F.lit(first).cast("date")), F.least("end_date", F.lit(last).cast("date"))
    dates = wanted.where((start <= end) & F.lit(first is not None)).select(
        "request_id", "kg_per_tray", "crews", F.explode(F.sequence(start, end)).alias("work_date"))
    columns = ["request_id", "work_date", "kg_per_tray", "records", "trays"]
    everyone = dates.where("crews is null").join(by_day, "work_date").select(*columns)
    chosen = dates.where("crews is not null").withColumn("crew", F.explode(F.array_distinct("crews"))).join(
        by_crew, ["work_date", "crew"])
    return everyone.union(_totals(chosen, "request_id", "work_date", "kg_per_tray").select(*columns))


def answer_requests(spark: SparkSession, requests: DataFrame, records: DataFrame, entries: DataFrame, out_dir: str,
                    tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Write every requested report below out_dir; return each request's outcome and scope.

    Tables: lot_summary, crew_summary, lot_detail and lot_yield (keyed by work_date and
    kg_per_tray), trends (by request_id), listings (partitioned by scope: a date or 'all') and
    answers (the result).  outcome is no_crews for a trend without a crew, no_data where no
    record is in scope, else ok; records and tonnes are those in scope.
    """
    asked = materialize(resolve_parameters(requests, tz))
    cells = materialize(records.groupBy("work_date", "crew", *daily.DETAIL_KEYS).agg(
        F.count(F.lit(1)).alias("records"), F.sum("trays").alias("trays")))

    def of(report: str) -> DataFrame:
        return asked.where(F.col("report") == report)

    def write(table: DataFrame, name: str) -> None:
        table.write.parquet(f"{out_dir}/{name}")

    weight = tonnes_of("trays", F.col("kg_per_tray"))
    days = of("daily").select(F.col("day").alias("work_date"), "kg_per_tray").distinct()
    for key in ("lot", "crew"):
        write(_totals(cells, "work_date", key).join(days, "work_date").select(
            "work_date", "kg_per_tray", key, carts("trays", TRAYS_PER_CART).alias("carts"), "trays",
            (F.col("trays") * F.col("kg_per_tray")).alias("kg"), weight.alias("tonnes")), f"{key}_summary")
    write(_totals(cells, "work_date", *daily.DETAIL_KEYS).join(days, "work_date").select(
        "work_date", "kg_per_tray", *daily.DETAIL_KEYS, weight.alias("tonnes")), "lot_detail")

    yield_days = of("yield").select(F.col("day").alias("work_date"), "kg_per_tray").distinct()
    accepted = load_discharge(entries).select("work_date", "lot", "discharge_t")
    write(_totals(cells, "work_date", "lot").join(yield_days, "work_date").join(accepted, ["work_date", "lot"], "left").select(
        "work_date", "kg_per_tray", "lot", F.coalesce("discharge_t", F.lit(0.0)).alias("discharge_t"), weight.alias("packed_t"),
    ).withColumn("yield_pct", safe_percent("packed_t", "discharge_t")), "lot_yield")

    trend_days = materialize(_trend_days(of("trend"), cells))
    write(trend_days.select("request_id", "work_date", weight.alias("tonnes")), "trends")

    scope = F.when(F.col("all_history"), WHOLE_HISTORY).otherwise(F.col("day").cast("string"))
    listings = materialize(of("listing").select(scope.alias("scope")).distinct())
    one_day = listings.where(F.col("scope") != WHOLE_HISTORY).select(F.col("scope").cast("date").alias("work_date"), "scope")
    write_partitioned(records.select(*LISTING_COLUMNS).join(F.broadcast(one_day), "work_date").select(
        *LISTING_COLUMNS, "scope"), f"{out_dir}/listings", "scope")
    if not listings.where(F.col("scope") == WHOLE_HISTORY).isEmpty():
        # One partition, so the records are written by the tasks that read them.
        records.select(*LISTING_COLUMNS, F.lit(WHOLE_HISTORY).alias("scope")).write.mode("append").partitionBy(
            "scope").parquet(f"{out_dir}/listings")

    by_scope = _totals(cells, "work_date").withColumn("scope", F.explode(F.array(
        F.col("work_date").cast("string"), F.lit(WHOLE_HISTORY))))
    by_scope = _totals(by_scope.where("scope is not null"), "scope")
    scope = F.when((F.col("report") == "listing") & F.col("all_history"), WHOLE_HISTORY).otherwise(F.col("day").cast("string"))
    covered = asked.where(F.col("report").isin("daily", "yield", "listing")).withColumn("scope", scope).join(by_scope, "scope").select(
        "request_id", "records", "trays").union(_totals(trend_days, "request_id"))
    count = F.coalesce("records", F.lit(0)).cast("long")
    no_crews = (F.col("report") == "trend") & (F.size("crews") == 0)
    write(asked.join(covered, "request_id", "left").select(
        "request_id", "report",
        F.when(F.coalesce(no_crews, F.lit(False)), "no_crews").when(count == 0, "no_data").otherwise("ok").alias("outcome"),
        count.alias("records"), F.coalesce(weight, F.lit(0.0)).alias("tonnes")), "answers")
    return spark.read.parquet(f"{out_dir}/answers")


# DuckDB SQL stating each request's outcome and scope, for the tests.
ANSWERS_SQL = SQL_WITH_CURRENT + f""", {SQL_RESOLVED},
scopes AS (
    SELECT r.request_id, count(*) AS records, sum(c.trays) AS trays
    FROM resolved r JOIN current_records c ON
        CASE r.report WHEN 'trend' THEN c.work_date BETWEEN r.start_date AND r.end_date
                                        AND (r.crews IS NULL OR list_contains(r.crews, c.crew))
                      WHEN 'listing' THEN r.all_history OR c.work_date = r.day
                      WHEN 'daily' THEN c.work_date = r.day WHEN 'yield' THEN c.work_date = r.day ELSE false END
    GROUP BY r.request_id)
SELECT r.request_id, r.report,
       CASE WHEN r.report = 'trend' AND len(r.crews) = 0 THEN 'no_crews'
            WHEN s.records IS NULL THEN 'no_data' ELSE 'ok' END AS outcome,
       coalesce(s.records, 0) AS records, coalesce(s.trays * r.kg_per_tray / 1000.0, 0.0) AS tonnes
FROM resolved r LEFT JOIN scopes s USING (request_id)
"""
