"""The daily production report: figures, tables and chart data of one day.

Every function takes the current records (see plans.records) and returns a
lazy DataFrame.  Day filters sit on work_date; when the records come from a
table partitioned by work_date, Spark reads only that day's files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import carts, tonnes_of
from packline.operators.aggregates import column_widths, crosstab, product_series, summary_by
from packline.operators.projection import select_existing
from packline.plans.records import SQL_WITH_CURRENT, dated, on_day
from packline.schema import DEFAULT_KG_PER_TRAY, LISTING_COLUMNS, LISTING_HEADERS, TRAYS_PER_CART

DAY = date(2024, 6, 14)


def kpis_by_day(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                count_records: bool = False) -> DataFrame:
    """Headline figures of every dated day: trays, tonnes, distinct lots and crews, carts.

    Blank lots and crews count as values; crews are told apart by case and
    spaces.  Counts are exact.  With count_records, also the number of records.
    """
    counted = [F.count(F.lit(1)).alias("records")] if count_records else []
    return (
        dated(records)
        .groupBy("work_date")
        .agg(
            F.sum("trays").alias("trays"),
            F.count_distinct("lot").alias("lots"),
            F.count_distinct("crew").alias("crews"),
            *counted,
        )
        .select(
            "work_date",
            "trays",
            tonnes_of("trays", kg_per_tray).alias("tonnes"),
            "lots",
            "crews",
            carts("trays", TRAYS_PER_CART).alias("carts"),
            *(["records"] if count_records else []),
        )
    )


def daily_kpis(records: DataFrame, day: date = DAY,
               kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Headline figures of one day; zero rows when the day has no records."""
    return kpis_by_day(on_day(records, day), kg_per_tray)


def activity_timeline(records: DataFrame, day: date = DAY,
                      kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """The day's records in time order, for the activity chart by crew and product."""
    return (
        on_day(records, day)
        .select(
            "row_no", "recorded_at", "crew", "product", "lot", "trays",
            (F.col("trays") * F.lit(float(kg_per_tray))).alias("kg"),
            "cart_no",
        )
        .orderBy("recorded_at")
    )


def crew_product_crosstab(records: DataFrame, day: date = DAY,
                          kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Tonnes of the day as a crew x product matrix, one column per product present."""
    return crosstab(on_day(records, day), "crew", kg_per_tray)


def lot_product_crosstab(records: DataFrame, day: date = DAY,
                         kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Tonnes of the day as a lot x product matrix, one column per product present."""
    return crosstab(on_day(records, day), "lot", kg_per_tray)


def crew_product_series(records: DataFrame, day: date = DAY,
                        kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Chart series of the day by crew: every crew x product pair, rounded, non-positive missing."""
    return product_series(on_day(records, day), "crew", kg_per_tray).drop("work_date")


def lot_product_series(records: DataFrame, day: date = DAY,
                       kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Chart series of the day by lot: every lot x product pair, rounded, non-positive missing."""
    return product_series(on_day(records, day), "lot", kg_per_tray).drop("work_date")


def lot_summary(records: DataFrame, day: date = DAY,
                kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Carts, trays, kg and tonnes of each lot on one day, sorted by lot as text."""
    return summary_by(on_day(records, day), "lot", kg_per_tray)


def crew_summary(records: DataFrame, day: date = DAY,
                 kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Carts, trays, kg and tonnes of each crew on one day, sorted by crew."""
    return summary_by(on_day(records, day), "crew", kg_per_tray)


DETAIL_KEYS = ["lot", "product", "quality", "size_grade"]


def lot_detail(records: DataFrame, day: date = DAY, kg_per_tray: float = DEFAULT_KG_PER_TRAY,
               lot: str | None = None) -> DataFrame:
    """Tonnes by lot, product, quality and size grade of one day, in one grouping.

    One aggregate covers every lot, so the plan does not grow with the number
    of lots; pass lot to keep a single one.
    """
    day_rows = on_day(records, day)
    if lot is not None:
        day_rows = day_rows.where(F.col("lot") == F.lit(lot))
    return (
        day_rows.groupBy(*DETAIL_KEYS)
        .agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("tonnes"))
        .orderBy(*DETAIL_KEYS)
    )


def record_listing(records: DataFrame, day: date = DAY, all_history: bool = False) -> DataFrame:
    """The listing's nine columns for one day, or for every record (null times included)."""
    scope = records if all_history else on_day(records, day)
    return select_existing(scope, LISTING_COLUMNS)


def crew_values(records: DataFrame) -> DataFrame:
    """Every crew value of the history, exact, sorted by code point."""
    return records.select("crew").distinct().orderBy("crew")


def day_lot_values(records: DataFrame, day: date = DAY) -> DataFrame:
    """The lots worked on one day, sorted as text."""
    return on_day(records, day).select("lot").distinct().orderBy("lot")


def record_count(records: DataFrame, day: date = DAY) -> DataFrame:
    """Two rows: records of the day ('day') and of the whole history ('all')."""
    counts = records.agg(
        F.count_if(F.col("work_date") == F.lit(day)).alias("day"),
        F.count(F.lit(1)).alias("all"),
    )
    return counts.select(
        F.explode(F.array(
            F.struct(F.lit("day").alias("scope"), F.col("day").alias("records")),
            F.struct(F.lit("all").alias("scope"), F.col("all").alias("records")),
        )).alias("c")
    ).select("c.scope", F.col("c.records").cast("long").alias("records"))


def listing_column_widths(records: DataFrame, day: date = DAY) -> DataFrame:
    """Spreadsheet column widths for the export of one day's listing."""
    return column_widths(record_listing(records, day), LISTING_COLUMNS, LISTING_HEADERS)


# DuckDB SQL stating each result, for the tests; standard parameters day = 2024-06-14, kg_per_tray = 10.
_ON_DAY = "FROM current_records WHERE work_date = DATE '2024-06-14'"

DAILY_KPIS_SQL = SQL_WITH_CURRENT + f"""
SELECT work_date, sum(trays) AS trays, sum(trays) * 10.0 / 1000.0 AS tonnes,
       count(DISTINCT lot) AS lots, count(DISTINCT crew) AS crews, sum(trays) / 50.0 AS carts
{_ON_DAY} GROUP BY work_date
"""

ACTIVITY_TIMELINE_SQL = SQL_WITH_CURRENT + f"""
SELECT row_no, recorded_at, crew, product, lot, trays, trays * 10.0 AS kg, cart_no
{_ON_DAY} ORDER BY recorded_at
"""


def _series_sql(key: str) -> str:
    return SQL_WITH_CURRENT + f"""
, day AS (SELECT * {_ON_DAY}),
pairs AS (SELECT DISTINCT k.{key}, p.product FROM (SELECT DISTINCT {key} FROM day) k,
          (SELECT DISTINCT product FROM day) p),
sums AS (SELECT {key}, product, sum(trays) AS trays FROM day GROUP BY {key}, product)
SELECT pairs.{key}, pairs.product,
       CASE WHEN round_even(coalesce(sums.trays, 0.0) * 10.0 / 1000.0 * 10.0, 0) / 10.0 > 0
            THEN round_even(coalesce(sums.trays, 0.0) * 10.0 / 1000.0 * 10.0, 0) / 10.0 END AS tonnes
FROM pairs LEFT JOIN sums USING ({key}, product)
"""


CREW_PRODUCT_SERIES_SQL = _series_sql("crew")
LOT_PRODUCT_SERIES_SQL = _series_sql("lot")


def _summary_sql(key: str) -> str:
    return SQL_WITH_CURRENT + f"""
SELECT {key}, sum(trays) / 50.0 AS carts, sum(trays) AS trays, sum(trays) * 10.0 AS kg,
       sum(trays) * 10.0 / 1000.0 AS tonnes
{_ON_DAY} GROUP BY {key} ORDER BY {key}
"""


LOT_SUMMARY_SQL = _summary_sql("lot")
CREW_SUMMARY_SQL = _summary_sql("crew")

LOT_DETAIL_SQL = SQL_WITH_CURRENT + f"""
SELECT lot, product, quality, size_grade, sum(trays) * 10.0 / 1000.0 AS tonnes
{_ON_DAY} GROUP BY lot, product, quality, size_grade ORDER BY lot, product, quality, size_grade
"""

RECORD_LISTING_SQL = SQL_WITH_CURRENT + f"""
SELECT recorded_at, work_date, crew, product, size_grade, quality, cart_no, lot, trays {_ON_DAY}
"""

CREW_VALUES_SQL = SQL_WITH_CURRENT + "SELECT DISTINCT crew FROM current_records ORDER BY crew"

DAY_LOT_VALUES_SQL = SQL_WITH_CURRENT + f"SELECT DISTINCT lot {_ON_DAY} ORDER BY lot"

RECORD_COUNT_SQL = SQL_WITH_CURRENT + """
SELECT 'day' AS scope, count(*) FILTER (WHERE work_date = DATE '2024-06-14') AS records
FROM current_records
UNION ALL SELECT 'all', count(*) FROM current_records
"""
