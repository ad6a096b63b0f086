"""Reports rendered as display text; the stored numbers are never changed.

Numbers round halves to even.  Headline figures group thousands with ','
(1,234.50); tables and chart labels do not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import fixed_decimals, grouped_decimals
from packline.plans import daily, trend, yields
from packline.plans.daily import DAILY_KPIS_SQL, LOT_SUMMARY_SQL, RECORD_LISTING_SQL
from packline.plans.trend import DAILY_TREND_SQL
from packline.plans.yields import LOT_YIELD_SQL
from packline.schema import DEFAULT_KG_PER_TRAY

DAY = daily.DAY


def kpi_display(records: DataFrame, day: date = DAY,
                kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """The day's headline figures as text; zero rows on an empty day."""
    return daily.daily_kpis(records, day, kg_per_tray).select(
        F.date_format("work_date", "dd/MM/yyyy").alias("date_text"),
        grouped_decimals("trays", 0).alias("trays_text"),
        grouped_decimals("tonnes", 2).alias("tonnes_text"),
        "lots",
        "crews",
        grouped_decimals("carts", 2).alias("carts_text"),
    )


def summary_display(records: DataFrame, day: date = DAY,
                    kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """The day's lot summary as text, in lot order."""
    return daily.lot_summary(records, day, kg_per_tray).select(
        "lot",
        fixed_decimals("carts", 2).alias("carts_text"),
        fixed_decimals("trays", 0).alias("trays_text"),
        fixed_decimals("kg", 1).alias("kg_text"),
        fixed_decimals("tonnes", 2).alias("tonnes_text"),
    )


def yield_display(records: DataFrame, entries: DataFrame, day: date = DAY,
                  kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """The day's yield table as text: tonnes with three decimals, yield with one."""
    return yields.lot_yield(records, entries, day, kg_per_tray).select(
        "lot",
        fixed_decimals("discharge_t", 3, " t").alias("discharge_text"),
        fixed_decimals("packed_t", 3, " t").alias("packed_text"),
        fixed_decimals("yield_pct", 1, "%").alias("yield_text"),
    )


def trend_display(records: DataFrame, start: date = trend.START, end: date = trend.END,
                  crews=None, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Chart labels of the daily trend: 'dd/MM' and tonnes with one decimal."""
    return trend.daily_trend(records, start, end, crews, kg_per_tray).select(
        "work_date",
        F.date_format("work_date", "dd/MM").alias("date_text"),
        fixed_decimals("tonnes", 1, " t").alias("tonnes_text"),
    )


def listing_display(records: DataFrame, day: date = DAY, all_history: bool = False) -> DataFrame:
    """The record listing as table text: times to the minute, trays as whole numbers."""
    return daily.record_listing(records, day, all_history).select(
        F.date_format("recorded_at", "dd/MM/yyyy HH:mm").alias("recorded_text"),
        F.date_format("work_date", "dd/MM/yyyy").alias("date_text"),
        "crew", "product", "size_grade", "quality", "cart_no", "lot",
        fixed_decimals("trays", 0).alias("trays_text"),
    )


# DuckDB SQL stating each result, for the tests; built on the reports they render.
KPI_DISPLAY_SQL = f"""
SELECT strftime(work_date, '%d/%m/%Y') AS date_text, format('{{:,.0f}}', trays) AS trays_text,
       format('{{:,.2f}}', tonnes) AS tonnes_text, lots, crews, format('{{:,.2f}}', carts) AS carts_text
FROM ({DAILY_KPIS_SQL})
"""

SUMMARY_DISPLAY_SQL = f"""
SELECT lot, format('{{:.2f}}', carts) AS carts_text, format('{{:.0f}}', trays) AS trays_text,
       format('{{:.1f}}', kg) AS kg_text, format('{{:.2f}}', tonnes) AS tonnes_text
FROM ({LOT_SUMMARY_SQL})
"""

YIELD_DISPLAY_SQL = f"""
SELECT lot, format('{{:.3f}} t', discharge_t) AS discharge_text, format('{{:.3f}} t', packed_t) AS packed_text,
       format('{{:.1f}}%', yield_pct) AS yield_text
FROM ({LOT_YIELD_SQL})
"""

TREND_DISPLAY_SQL = f"""
SELECT work_date, strftime(work_date, '%d/%m') AS date_text, format('{{:.1f}} t', tonnes) AS tonnes_text
FROM ({DAILY_TREND_SQL})
"""

LISTING_DISPLAY_SQL = f"""
SELECT strftime(recorded_at, '%d/%m/%Y %H:%M') AS recorded_text, strftime(work_date, '%d/%m/%Y') AS date_text,
       crew, product, size_grade, quality, cart_no, lot, format('{{:.0f}}', trays) AS trays_text
FROM ({RECORD_LISTING_SQL})
"""
