"""Analyses over the whole production history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import carts, minutes_between, tonnes_of, week_start
from packline.plans.records import SQL_WITH_CURRENT, dated
from packline.schema import DEFAULT_KG_PER_TRAY, TRAYS_PER_CART


def _daily_tonnes(records: DataFrame, key: str, kg_per_tray: float) -> DataFrame:
    return (
        dated(records)
        .groupBy(key, "work_date")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("trays").alias("trays"))
        .select(key, "work_date", "records", "trays", tonnes_of("trays", kg_per_tray).alias("tonnes"))
    )


def lot_daily_tonnes(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Records, trays and tonnes of every lot on every dated day."""
    return _daily_tonnes(records, "lot", kg_per_tray)


def crew_daily_tonnes(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Records, trays and tonnes of every crew on every dated day."""
    return _daily_tonnes(records, "crew", kg_per_tray)


def product_grade_tonnes(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Tonnes per (date, product, quality, size grade) over the history."""
    return (
        dated(records)
        .groupBy("work_date", "product", "quality", "size_grade")
        .agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes"))
    )


def weekly_product_mix(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Tonnes per (Monday-started week, product) and the product's share of the week.

    The share's denominator is a window over the already aggregated
    (week, product) rows, which are few per week.
    """
    weekly = (
        dated(records)
        .groupBy(week_start("work_date").alias("week_start"), "product")
        .agg(F.sum("trays").alias("trays"))
    )
    # Tray counts add up exactly where tonnes may miss 0 by a rounding error.
    week_total = F.sum("trays").over(Window.partitionBy("week_start"))
    return weekly.select(
        "week_start", "product", tonnes_of("trays", kg_per_tray).alias("tonnes"),
        F.when(week_total != 0, F.col("trays") / week_total).alias("share"),
    )


def monthly_summary(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Per month: trays, tonnes, carts, working days and distinct lots and crews."""
    return (
        dated(records)
        .groupBy(F.trunc("work_date", "month").alias("month"))
        .agg(
            F.sum("trays").alias("trays"),
            F.count_distinct("work_date").alias("days"),
            F.count_distinct("lot").alias("lots"),
            F.count_distinct("crew").alias("crews"),
        )
        .select(
            "month", "trays", tonnes_of("trays", kg_per_tray).alias("tonnes"),
            carts("trays", TRAYS_PER_CART).alias("carts"), "days", "lots", "crews",
        )
    )


def lot_production_runs(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Maximal runs of consecutive calendar days on which each lot was packed.

    Rows are first reduced to one per (lot, day); within a lot, a date minus
    its position in date order is constant along a run.
    """
    per_day = dated(records).groupBy("lot", "work_date").agg(F.sum("trays").alias("trays"))
    in_lot = Window.partitionBy("lot").orderBy("work_date")
    runs = per_day.withColumn(
        "run", F.date_sub("work_date", F.row_number().over(in_lot))
    )
    return (
        runs.groupBy("lot", "run")
        .agg(
            F.min("work_date").alias("run_start"),
            F.max("work_date").alias("run_end"),
            F.sum("trays").alias("trays"),
        )
        .select(
            "lot", "run_start", "run_end",
            (F.datediff("run_end", "run_start") + F.lit(1)).cast("int").alias("days"),
            tonnes_of("trays", kg_per_tray).alias("tonnes"),
        )
    )


def crew_daily_rank(records: DataFrame, top: int = 3,
                    kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """The crews ranked 1..top by tonnes on each day; ties share a rank."""
    per_crew = dated(records).groupBy("work_date", "crew").agg(
        tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes")
    )
    by_day = Window.partitionBy("work_date").orderBy(F.col("tonnes").desc())
    return (
        per_crew.withColumn("rank", F.rank().over(by_day).cast("int"))
        .where(F.col("rank") <= top)
    )


def top_lots(records: DataFrame, top: int = 10, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """The lots with the most tonnes over the whole history (null dates included).

    Ranked by tonnes descending, then lot ascending; each task keeps its own
    top rows before the final merge.
    """
    per_lot = records.groupBy("lot").agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes"))
    best = per_lot.orderBy(F.col("tonnes").desc(), F.col("lot").asc()).limit(top)
    ranked = Window.orderBy(F.col("tonnes").desc(), F.col("lot").asc())
    return best.select(F.row_number().over(ranked).cast("int").alias("position"), "lot", "tonnes")


def hourly_activity(records: DataFrame) -> DataFrame:
    """Records and trays per (date, hour of the recorded wall-clock time)."""
    return (
        records.where(F.col("recorded_at").isNotNull())
        .groupBy("work_date", F.hour("recorded_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("trays").alias("trays"))
    )


def crew_shift_span(records: DataFrame) -> DataFrame:
    """First and last record time of each crew on each day, record count and span."""
    return (
        records.where(F.col("recorded_at").isNotNull())
        .groupBy("work_date", "crew")
        .agg(
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
            F.count(F.lit(1)).alias("records"),
        )
        .withColumn("span_minutes", minutes_between("first_at", "last_at"))
    )


def crew_idle_gaps(records: DataFrame, min_gap_minutes: float = 60.0) -> DataFrame:
    """Pauses longer than min_gap_minutes between a crew's consecutive record times in a day.

    Times are reduced to distinct values per (day, crew) first, so records
    sharing a time form no gap and a crew-day holds at most one row per second.
    """
    times = (
        records.where(F.col("recorded_at").isNotNull())
        .select("work_date", "crew", "recorded_at").distinct()
    )
    in_shift = Window.partitionBy("work_date", "crew").orderBy("recorded_at")
    return (
        times.withColumn("gap_start", F.lag("recorded_at").over(in_shift))
        .where(F.col("gap_start").isNotNull())
        .select("work_date", "crew", "gap_start", F.col("recorded_at").alias("gap_end"))
        .withColumn("gap_minutes", minutes_between("gap_start", "gap_end"))
        .where(F.col("gap_minutes") > F.lit(float(min_gap_minutes)))
    )


def approx_daily_distinct(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per day: exact record count and HyperLogLog estimates of distinct lots and crews.

    Sketches merge before the shuffle, so the cost per day does not depend on
    how many records or distinct values it has.
    """
    return (
        dated(records)
        .groupBy("work_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("lot", relative_sd).alias("lots_approx"),
            F.approx_count_distinct("crew", relative_sd).alias("crews_approx"),
        )
    )


def approx_tray_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: record count and approximate median and 90th percentile of trays.

    percentile_approx keeps a mergeable quantile summary per product, with a
    rank error of at most records / accuracy.
    """
    return (
        records.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx("trays", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "product", "records",
            F.col("q")[0].alias("trays_p50"),
            F.col("q")[1].alias("trays_p90"),
        )
    )


# DuckDB SQL stating each result, for the tests; kg_per_tray = 10.
def _daily_sql(key: str) -> str:
    return SQL_WITH_CURRENT + f"""
SELECT {key}, work_date, count(*) AS records, sum(trays) AS trays, sum(trays) * 10.0 / 1000.0 AS tonnes
FROM current_records WHERE work_date IS NOT NULL GROUP BY {key}, work_date
"""


LOT_DAILY_TONNES_SQL = _daily_sql("lot")
CREW_DAILY_TONNES_SQL = _daily_sql("crew")

PRODUCT_GRADE_TONNES_SQL = SQL_WITH_CURRENT + """
SELECT work_date, product, quality, size_grade, sum(trays) * 10.0 / 1000.0 AS tonnes
FROM current_records WHERE work_date IS NOT NULL GROUP BY work_date, product, quality, size_grade
"""

WEEKLY_PRODUCT_MIX_SQL = SQL_WITH_CURRENT + """,
w AS (SELECT CAST(date_trunc('week', work_date) AS DATE) AS week_start, product,
             sum(trays) AS trays
      FROM current_records WHERE work_date IS NOT NULL GROUP BY 1, 2)
SELECT week_start, product, trays * 10.0 / 1000.0 AS tonnes,
       CASE WHEN sum(trays) OVER (PARTITION BY week_start) <> 0
            THEN trays / sum(trays) OVER (PARTITION BY week_start) END AS share
FROM w
"""

MONTHLY_SUMMARY_SQL = SQL_WITH_CURRENT + """
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, sum(trays) AS trays,
       sum(trays) * 10.0 / 1000.0 AS tonnes, sum(trays) / 50.0 AS carts,
       count(DISTINCT work_date) AS days, count(DISTINCT lot) AS lots, count(DISTINCT crew) AS crews
FROM current_records WHERE work_date IS NOT NULL GROUP BY 1
"""

LOT_PRODUCTION_RUNS_SQL = SQL_WITH_CURRENT + """,
d AS (SELECT lot, work_date, sum(trays) AS trays FROM current_records
      WHERE work_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY lot ORDER BY work_date) AS INTEGER) AS grp
      FROM d)
SELECT lot, min(work_date) AS run_start, max(work_date) AS run_end,
       CAST(max(work_date) - min(work_date) + 1 AS INTEGER) AS days, sum(trays) * 10.0 / 1000.0 AS tonnes
FROM g GROUP BY lot, grp
"""

CREW_DAILY_RANK_SQL = SQL_WITH_CURRENT + """,
c AS (SELECT work_date, crew, sum(trays) * 10.0 / 1000.0 AS tonnes FROM current_records
      WHERE work_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY work_date ORDER BY tonnes DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_LOTS_SQL = SQL_WITH_CURRENT + """,
l AS (SELECT lot, sum(trays) * 10.0 / 1000.0 AS tonnes FROM current_records GROUP BY lot)
SELECT CAST(row_number() OVER (ORDER BY tonnes DESC, lot) AS INTEGER) AS position, lot, tonnes
FROM l ORDER BY tonnes DESC, lot LIMIT 10
"""

HOURLY_ACTIVITY_SQL = SQL_WITH_CURRENT + """
SELECT work_date, CAST(hour(recorded_at) AS INTEGER) AS hour, count(*) AS records, sum(trays) AS trays
FROM current_records WHERE recorded_at IS NOT NULL GROUP BY 1, 2
"""

CREW_SHIFT_SPAN_SQL = SQL_WITH_CURRENT + """
SELECT work_date, crew, min(recorded_at) AS first_at, max(recorded_at) AS last_at, count(*) AS records,
       epoch_us(max(recorded_at) - min(recorded_at)) / 60000000.0 AS span_minutes
FROM current_records WHERE recorded_at IS NOT NULL GROUP BY 1, 2
"""

CREW_IDLE_GAPS_SQL = SQL_WITH_CURRENT + """,
t AS (SELECT DISTINCT work_date, crew, recorded_at FROM current_records WHERE recorded_at IS NOT NULL),
g AS (SELECT work_date, crew, lag(recorded_at) OVER (PARTITION BY work_date, crew ORDER BY recorded_at)
             AS gap_start, recorded_at AS gap_end FROM t)
SELECT work_date, crew, gap_start, gap_end, epoch_us(gap_end - gap_start) / 60000000.0 AS gap_minutes
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 3600000000
"""
