"""Answering stored report requests in bulk.

Users pick a report and its parameters; the requests table keeps every
choice.  Instead of running one report per request, each function answers
all requests of a kind with one plan: requests are resolved to concrete
parameters, then joined to per-day aggregates computed once over the
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import carts, local_date_of_instant, safe_percent, tonnes_of
from packline.plans.records import SQL_WITH_CURRENT, dated
from packline.plans.yields import SQL_ACCEPTED_DISCHARGE
from packline.schema import PLANT_TIME_ZONE, TRAYS_PER_CART, TREND_DAYS_BACK
from packline.session import materialize
from packline.sources.discharge import load_discharge


def resolve_parameters(requests: DataFrame, tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Concrete parameters of every request: today's date in the plant's zone, default range."""
    day = F.coalesce(F.col("day"), local_date_of_instant("requested_at", tz))
    return requests.select(
        "request_id",
        "report",
        day.alias("day"),
        F.coalesce(F.col("start_date"), F.date_sub(day, TREND_DAYS_BACK)).alias("start_date"),
        F.coalesce(F.col("end_date"), day).alias("end_date"),
        F.col("crews").isNull().alias("all_crews"),
        "crews",
        "kg_per_tray",
        "all_history",
    )


def _production_days(records: DataFrame) -> DataFrame:
    return dated(records).select(F.col("work_date").alias("day")).distinct()


def resolve_requests(requests: DataFrame, records: DataFrame, tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Every request with its resolved parameters and whether its day has records."""
    days = _production_days(records).withColumn("has_rows", F.lit(True))
    return (
        resolve_parameters(requests, tz)
        .join(days, "day", "left")
        .withColumn("has_rows", F.coalesce(F.col("has_rows"), F.lit(False)))
        .select(
            "request_id", "report", "day", "start_date", "end_date", "all_crews", "crews",
            "kg_per_tray", "all_history", "has_rows",
        )
    )


def requested_daily_kpis(requests: DataFrame, records: DataFrame,
                         tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Headline figures of each daily-report request's day, with its own kg per tray."""
    per_day = (
        dated(records)
        .groupBy(F.col("work_date").alias("day"))
        .agg(
            F.sum("trays").alias("trays"),
            F.count_distinct("lot").alias("lots"),
            F.count_distinct("crew").alias("crews"),
        )
    )
    wanted = resolve_parameters(requests, tz).where(F.col("report") == "daily").select(
        "request_id", "day", "kg_per_tray"
    )
    return wanted.join(per_day, "day").select(
        "request_id",
        F.col("day").alias("work_date"),
        "trays",
        tonnes_of("trays", F.col("kg_per_tray")).alias("tonnes"),
        "lots",
        "crews",
        carts("trays", TRAYS_PER_CART).alias("carts"),
    )


def requested_trends(requests: DataFrame, records: DataFrame, tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Daily tonnes over each trend request's range for its chosen crews.

    Each request is expanded to its dates (and, with a crew choice, to its
    distinct crews) and equi-joined to per-(day, crew) tray totals, so no
    request rescans the records.  Ranges that end before they start are empty.
    """
    per_crew_day = materialize(
        dated(records).groupBy("work_date", "crew").agg(F.sum("trays").alias("trays"))
    )
    per_day = per_crew_day.groupBy("work_date").agg(F.sum("trays").alias("trays"))
    # Ranges are clipped to the production span before they are expanded, so
    # a request over decades costs no more than one over the history.  The
    # span is two scalars read from the materialized totals.
    span = per_day.agg(F.min("work_date").alias("first"), F.max("work_date").alias("last")).first()
    wanted = resolve_parameters(requests, tz).where(F.col("report") == "trend")
    if span["first"] is None:
        wanted = wanted.where(F.lit(False))
    start = F.greatest(F.col("start_date"), F.lit(span["first"]))
    end = F.least(F.col("end_date"), F.lit(span["last"]))
    dates = wanted.where(end >= start).select(
        "request_id", "all_crews", "crews", "kg_per_tray",
        F.explode(F.sequence(start, end)).alias("work_date"),
    )
    all_crews = dates.where(F.col("all_crews")).join(per_day, "work_date").select(
        "request_id", "work_date", "kg_per_tray", "trays"
    )
    chosen = (
        dates.where(~F.col("all_crews"))
        .select("request_id", "work_date", "kg_per_tray",
                F.explode(F.array_distinct("crews")).alias("crew"))
        .join(per_crew_day, ["work_date", "crew"])
        .groupBy("request_id", "work_date", "kg_per_tray")
        .agg(F.sum("trays").alias("trays"))
    )
    return all_crews.unionByName(chosen).select(
        "request_id", "work_date", tonnes_of("trays", F.col("kg_per_tray")).alias("tonnes")
    )


def requested_yields(requests: DataFrame, records: DataFrame, entries: DataFrame,
                     tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Per-lot yield of each yield request's day, packed tonnes at its own kg per tray."""
    lot_days = dated(records).groupBy(F.col("work_date").alias("day"), "lot").agg(
        F.sum("trays").alias("trays")
    )
    accepted = load_discharge(entries).select(F.col("work_date").alias("day"), "lot", "discharge_t")
    wanted = resolve_parameters(requests, tz).where(F.col("report") == "yield").select(
        "request_id", "day", "kg_per_tray"
    )
    return (
        wanted.join(lot_days, "day")
        .join(accepted, ["day", "lot"], "left")
        .withColumn("packed_t", tonnes_of("trays", F.col("kg_per_tray")))
        .withColumn("discharge_t", F.coalesce(F.col("discharge_t"), F.lit(0.0)))
        .select(
            "request_id", "lot", "discharge_t", "packed_t",
            safe_percent("packed_t", "discharge_t").alias("yield_pct"),
        )
    )


def requested_listing_counts(requests: DataFrame, records: DataFrame,
                             tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Records each listing request shows: its day's, or all of them for the whole history."""
    by_day = materialize(records.groupBy("work_date").agg(F.count(F.lit(1)).alias("records")))
    per_day = by_day.where(F.col("work_date").isNotNull()).select(
        F.col("work_date").cast("string").alias("scope"), "records"
    )
    total = by_day.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records")).select(
        F.lit("all").alias("scope"), "records"
    )
    wanted = resolve_parameters(requests, tz).where(F.col("report") == "listing").select(
        "request_id", "day", "all_history",
        F.when(F.col("all_history"), F.lit("all")).otherwise(F.col("day").cast("string")).alias("scope"),
    )
    return wanted.join(per_day.unionByName(total), "scope", "left").select(
        "request_id", "day", "all_history",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
    )


# DuckDB SQL stating each result, for the tests.  The plant's zone is UTC-5 all year.
SQL_RESOLVED = """
resolved AS (
    SELECT request_id, report, d AS day, coalesce(start_date, d - 7) AS start_date,
           coalesce(end_date, d) AS end_date, crews IS NULL AS all_crews, crews, kg_per_tray, all_history
    FROM (SELECT *, coalesce(day, CAST(CAST(requested_at AS TIMESTAMP) - INTERVAL 5 HOUR AS DATE)) AS d
          FROM report_requests))
"""

RESOLVE_REQUESTS_SQL = SQL_WITH_CURRENT + f""", {SQL_RESOLVED}
SELECT r.*, r.day IN (SELECT work_date FROM current_records WHERE work_date IS NOT NULL) AS has_rows
FROM resolved r
"""

REQUESTED_DAILY_KPIS_SQL = SQL_WITH_CURRENT + f""", {SQL_RESOLVED}
SELECT r.request_id, k.work_date, k.trays, k.trays * r.kg_per_tray / 1000.0 AS tonnes, k.lots, k.crews,
       k.trays / 50.0 AS carts
FROM resolved r JOIN (SELECT work_date, sum(trays) AS trays, count(DISTINCT lot) AS lots,
                      count(DISTINCT crew) AS crews FROM current_records
                      WHERE work_date IS NOT NULL GROUP BY 1) k ON k.work_date = r.day
WHERE r.report = 'daily'
"""

REQUESTED_TRENDS_SQL = SQL_WITH_CURRENT + f""", {SQL_RESOLVED}
SELECT r.request_id, c.work_date, sum(c.trays) * r.kg_per_tray / 1000.0 AS tonnes
FROM resolved r JOIN current_records c
  ON c.work_date BETWEEN r.start_date AND r.end_date
 AND (r.all_crews OR list_contains(r.crews, c.crew))
WHERE r.report = 'trend'
GROUP BY r.request_id, c.work_date, r.kg_per_tray
"""

REQUESTED_YIELDS_SQL = SQL_WITH_CURRENT + f""", {SQL_RESOLVED}, {SQL_ACCEPTED_DISCHARGE}
SELECT r.request_id, p.lot, coalesce(a.discharge_t, 0.0) AS discharge_t,
       p.trays * r.kg_per_tray / 1000.0 AS packed_t,
       CASE WHEN coalesce(a.discharge_t, 0.0) = 0 THEN 0.0
            ELSE p.trays * r.kg_per_tray / 1000.0 / a.discharge_t * 100.0 END AS yield_pct
FROM resolved r
JOIN (SELECT work_date, lot, sum(trays) AS trays FROM current_records
      WHERE work_date IS NOT NULL GROUP BY 1, 2) p ON p.work_date = r.day
LEFT JOIN accepted a ON a.lot = p.lot AND a.work_date = r.day
WHERE r.report = 'yield'
"""

REQUESTED_LISTING_COUNTS_SQL = SQL_WITH_CURRENT + f""", {SQL_RESOLVED}
SELECT r.request_id, r.day, r.all_history,
       CASE WHEN r.all_history THEN (SELECT count(*) FROM current_records)
            ELSE (SELECT count(*) FROM current_records c WHERE c.work_date = r.day) END AS records
FROM resolved r WHERE r.report = 'listing'
"""
