"""Production over time: the daily trend and what is derived from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import tonnes_of
from packline.plans.records import SQL_WITH_CURRENT, between_days, dated
from packline.schema import DEFAULT_KG_PER_TRAY, TREND_DAYS_BACK
from packline.session import materialize

START = date(2024, 6, 7)
END = date(2024, 6, 14)


def for_crews(records: DataFrame, crews: Sequence[str] | None) -> DataFrame:
    """Keep the chosen crews (exact text); None keeps all, an empty choice keeps none."""
    if crews is None:
        return records
    chosen = list(dict.fromkeys(crews))
    if not chosen:
        return records.where(F.lit(False))
    return records.where(F.col("crew").isin(chosen))


def daily_trend(records: DataFrame, start: date = START, end: date = END,
                crews: Sequence[str] | None = None,
                kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Tonnes per date in [start, end] for the chosen crews; dates without records are absent."""
    scope = for_crews(between_days(records, start, end), crews)
    return (
        scope.groupBy("work_date")
        .agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes"))
        .orderBy("work_date")
    )


def crew_trend_by_day(records: DataFrame, start: date = START, end: date = END,
                      kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Tonnes per (date, crew) in [start, end]; summed over crews it gives daily_trend."""
    return (
        between_days(records, start, end)
        .groupBy("work_date", "crew")
        .agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes"))
    )


def rolling_week_tonnes(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                        days_back: int = TREND_DAYS_BACK) -> DataFrame:
    """For each production date d: its tonnes and the tonnes of dates d - days_back .. d.

    Each date's tray total is sent to the days_back + 1 dates whose window
    holds it and summed there: a fixed fan-out and one grouping, with no
    global ordering and no single-partition window.
    """
    daily = dated(records).groupBy("work_date").agg(F.sum("trays").alias("trays"))
    spread = daily.select(
        F.explode(F.sequence(F.col("work_date"), F.date_add("work_date", days_back))).alias("work_date"),
        F.col("trays").alias("window_trays"),
    )
    windowed = spread.groupBy("work_date").agg(F.sum("window_trays").alias("window_trays"))
    return daily.join(windowed, "work_date").select(
        "work_date",
        tonnes_of("trays", kg_per_tray).alias("tonnes"),
        tonnes_of("window_trays", kg_per_tray).alias("tonnes_8d"),
    )


def trend_line_fit(records: DataFrame, start: date = date(2024, 1, 1), end: date = date(2024, 12, 31),
                   kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Least-squares line through (days since start, daily tonnes) over a date range.

    One row: n_days points, slope and intercept (null with fewer than two points).
    """
    points = daily_trend(records, start, end, None, kg_per_tray).select(
        F.datediff("work_date", F.lit(start)).cast("double").alias("x"),
        F.col("tonnes").alias("y"),
    )
    fit = points.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    enough = F.col("n_days") >= 2
    return fit.select(
        F.col("n_days").cast("long").alias("n_days"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
    )


def tonnes_forecast(records: DataFrame, horizon_days: int = 7, weeks_back: int = 4,
                    kg_per_tray: float = DEFAULT_KG_PER_TRAY, as_of: date | None = None) -> DataFrame:
    """Forecast daily tonnes for the days after the last production date.

    Records dated after as_of are left out: one mistyped year would move the forecast there.

    Each forecast day takes the mean tonnes of the same weekday over the last
    weeks_back weeks of history (a seasonal-naive forecast: plant output
    follows the weekly shift pattern), with the number of days it is based on.
    Weekdays without production in that window forecast 0.
    """
    history = dated(records) if as_of is None else records.where(F.col("work_date") <= F.lit(as_of))
    daily = materialize(
        history.groupBy("work_date").agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes"))
    )
    last = daily.agg(F.max("work_date").alias("last_date"))
    horizon = last.where(F.col("last_date").isNotNull()).select(
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days)))
        .alias("forecast_date"),
    )
    # The last production date is one scalar; reading it lets the history
    # filter be a plain date range that Spark pushes into the scan.
    last_date = last.first()["last_date"]
    if last_date is None:
        recent = daily.where(F.lit(False))
    else:
        recent = daily.where(
            F.col("work_date").between(F.date_sub(F.lit(last_date), 7 * weeks_back - 1), F.lit(last_date))
        )
    by_weekday = recent.groupBy(F.dayofweek("work_date").alias("weekday")).agg(
        F.sum("tonnes").alias("sum_t"), F.count(F.lit(1)).alias("basis_days")
    )
    return (
        horizon.withColumn("weekday", F.dayofweek("forecast_date"))
        .join(by_weekday, "weekday", "left")
        .select(
            "forecast_date",
            F.date_format("forecast_date", "EEEE").alias("weekday_name"),
            (F.coalesce(F.col("sum_t"), F.lit(0.0)) / F.lit(float(weeks_back))).alias("tonnes_forecast"),
            F.coalesce(F.col("basis_days"), F.lit(0)).cast("long").alias("basis_days"),
        )
        .orderBy("forecast_date")
    )


# DuckDB SQL stating each result, for the tests; start = 2024-06-07, end = 2024-06-14, kg_per_tray = 10.
DAILY_TREND_SQL = SQL_WITH_CURRENT + """
SELECT work_date, sum(trays) * 10.0 / 1000.0 AS tonnes FROM current_records
WHERE work_date BETWEEN DATE '2024-06-07' AND DATE '2024-06-14' GROUP BY work_date ORDER BY work_date
"""

CREW_TREND_BY_DAY_SQL = SQL_WITH_CURRENT + """
SELECT work_date, crew, sum(trays) * 10.0 / 1000.0 AS tonnes FROM current_records
WHERE work_date BETWEEN DATE '2024-06-07' AND DATE '2024-06-14' GROUP BY work_date, crew
"""

ROLLING_WEEK_TONNES_SQL = SQL_WITH_CURRENT + """,
d AS (SELECT work_date, sum(trays) AS trays FROM current_records WHERE work_date IS NOT NULL GROUP BY 1)
SELECT a.work_date, a.trays * 10.0 / 1000.0 AS tonnes,
       (SELECT sum(b.trays) FROM d b WHERE b.work_date BETWEEN a.work_date - 7 AND a.work_date)
       * 10.0 / 1000.0 AS tonnes_8d
FROM d a
"""

TREND_LINE_FIT_SQL = SQL_WITH_CURRENT + """,
p AS (SELECT CAST(work_date - DATE '2024-01-01' AS DOUBLE) AS x, sum(trays) * 10.0 / 1000.0 AS y
      FROM current_records WHERE work_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      GROUP BY work_date)
SELECT count(*) AS n_days,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM p
"""
