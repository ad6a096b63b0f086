"""Yield: packed tonnes of a lot against the raw material discharged for it.

Discharge comes from typed-in entries validated by sources.discharge; only
accepted (lot, day) pairs count, and a lot without one counts as 0.0
discharged, which gives a yield of 0.0 rather than a division error.
Nothing caps the yield and negative packing is kept, so impossible values
stay visible (see yield_outliers).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import safe_percent, tonnes_of
from packline.plans.records import SQL_WITH_CURRENT, dated, on_day, sql_strip
from packline.schema import DEFAULT_KG_PER_TRAY
from packline.sources.discharge import load_discharge

DAY = date(2024, 6, 14)
PAIR = ["lot", "work_date"]


def _with_yield(df: DataFrame) -> DataFrame:
    return df.withColumn("discharge_t", F.coalesce(F.col("discharge_t"), F.lit(0.0))).withColumn(
        "yield_pct", safe_percent("packed_t", "discharge_t")
    )


def packed_by(records: DataFrame, keys: list[str], kg_per_tray: float) -> DataFrame:
    return records.groupBy(*keys).agg(tonnes_of(F.sum("trays"), kg_per_tray).alias("packed_t"))


def lot_yield(records: DataFrame, entries: DataFrame, day: date = DAY,
              kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Each lot packed on day: its discharge that day, packed tonnes and yield, by lot."""
    packed = packed_by(on_day(records, day), ["lot"], kg_per_tray)
    accepted = load_discharge(entries).where(F.col("work_date") == F.lit(day))
    return (
        _with_yield(packed.join(accepted.select("lot", "discharge_t"), "lot", "left"))
        .select("lot", "discharge_t", "packed_t", "yield_pct")
        .orderBy("lot")
    )


def lot_yield_batch(records: DataFrame, entries: DataFrame,
                    kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Yield of every (lot, day) with production over the whole history."""
    packed = packed_by(dated(records), PAIR, kg_per_tray)
    accepted = load_discharge(entries).select(*PAIR, "discharge_t")
    return _with_yield(packed.join(accepted, PAIR, "left")).select(
        "lot", "work_date", "discharge_t", "packed_t", "yield_pct"
    )


def yield_outliers(records: DataFrame, entries: DataFrame,
                   kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Lot-days with discharge whose yield is above 100 % or at most 0 %."""
    return lot_yield_batch(records, entries, kg_per_tray).where(
        (F.col("discharge_t") > 0) & ((F.col("yield_pct") > 100) | (F.col("yield_pct") <= 0))
    )


def lot_lifetime_yield(records: DataFrame, entries: DataFrame,
                       kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Per lot over all its days: production days, total discharge, packed tonnes, yield."""
    packed = dated(records).groupBy("lot").agg(
        F.count_distinct("work_date").alias("days"),
        tonnes_of(F.sum("trays"), kg_per_tray).alias("packed_t"),
    )
    discharged = load_discharge(entries).groupBy("lot").agg(F.sum("discharge_t").alias("discharge_t"))
    return _with_yield(packed.join(discharged, "lot", "left")).select(
        "lot", "days", "discharge_t", "packed_t", "yield_pct"
    )


def yield_coverage(records: DataFrame, entries: DataFrame,
                   kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Every (lot, day) with production or accepted discharge, and which of the two it has."""
    packed = packed_by(dated(records), PAIR, kg_per_tray).withColumn("_p", F.lit(True))
    accepted = load_discharge(entries).select(*PAIR, "discharge_t").withColumn("_d", F.lit(True))
    both = packed.join(accepted, PAIR, "full_outer")
    return both.select(
        "lot", "work_date",
        F.when(F.col("_p") & F.col("_d"), "matched")
        .when(F.col("_p"), "no_discharge")
        .otherwise("no_production").alias("status"),
        "packed_t", "discharge_t",
    )


# DuckDB SQL stating each result, for the tests; day = 2024-06-14, kg_per_tray = 10.
SQL_ACCEPTED_DISCHARGE = f"""
accepted AS (
    SELECT min(entry_id) AS entry_id, lot, work_date, min(discharge_t) AS discharge_t
    FROM (SELECT entry_id, {sql_strip('lot')} AS lot, work_date, discharge_t FROM lot_discharge)
    GROUP BY lot, work_date
    HAVING count(*) = 1 AND count(discharge_t) = 1 AND min(discharge_t) >= 0)
"""

SQL_YIELD_BATCH = f"""
packed AS (SELECT lot, work_date, sum(trays) * 10.0 / 1000.0 AS packed_t
           FROM current_records WHERE work_date IS NOT NULL GROUP BY lot, work_date),
yb AS (SELECT p.lot, p.work_date, coalesce(a.discharge_t, 0.0) AS discharge_t, p.packed_t,
              CASE WHEN coalesce(a.discharge_t, 0.0) = 0 THEN 0.0
                   ELSE p.packed_t / a.discharge_t * 100.0 END AS yield_pct
       FROM packed p LEFT JOIN accepted a USING (lot, work_date))
"""

LOT_YIELD_SQL = SQL_WITH_CURRENT + f""", {SQL_ACCEPTED_DISCHARGE}
SELECT p.lot, coalesce(a.discharge_t, 0.0) AS discharge_t, p.packed_t,
       CASE WHEN coalesce(a.discharge_t, 0.0) = 0 THEN 0.0
            ELSE p.packed_t / a.discharge_t * 100.0 END AS yield_pct
FROM (SELECT lot, sum(trays) * 10.0 / 1000.0 AS packed_t FROM current_records
      WHERE work_date = DATE '2024-06-14' GROUP BY lot) p
LEFT JOIN (SELECT * FROM accepted WHERE work_date = DATE '2024-06-14') a USING (lot)
ORDER BY p.lot
"""

LOT_YIELD_BATCH_SQL = SQL_WITH_CURRENT + f", {SQL_ACCEPTED_DISCHARGE}, {SQL_YIELD_BATCH} SELECT * FROM yb"

YIELD_OUTLIERS_SQL = SQL_WITH_CURRENT + f""", {SQL_ACCEPTED_DISCHARGE}, {SQL_YIELD_BATCH}
SELECT * FROM yb WHERE discharge_t > 0 AND (yield_pct > 100 OR yield_pct <= 0)
"""

LOT_LIFETIME_YIELD_SQL = SQL_WITH_CURRENT + f""", {SQL_ACCEPTED_DISCHARGE}
SELECT p.lot, p.days, coalesce(d.discharge_t, 0.0) AS discharge_t, p.packed_t,
       CASE WHEN coalesce(d.discharge_t, 0.0) = 0 THEN 0.0
            ELSE p.packed_t / d.discharge_t * 100.0 END AS yield_pct
FROM (SELECT lot, count(DISTINCT work_date) AS days, sum(trays) * 10.0 / 1000.0 AS packed_t
      FROM current_records WHERE work_date IS NOT NULL GROUP BY lot) p
LEFT JOIN (SELECT lot, sum(discharge_t) AS discharge_t FROM accepted GROUP BY lot) d USING (lot)
"""

YIELD_COVERAGE_SQL = SQL_WITH_CURRENT + f""", {SQL_ACCEPTED_DISCHARGE},
packed AS (SELECT lot, work_date, sum(trays) * 10.0 / 1000.0 AS packed_t
           FROM current_records WHERE work_date IS NOT NULL GROUP BY lot, work_date)
SELECT coalesce(p.lot, a.lot) AS lot, coalesce(p.work_date, a.work_date) AS work_date,
       CASE WHEN p.lot IS NOT NULL AND a.lot IS NOT NULL THEN 'matched'
            WHEN p.lot IS NOT NULL THEN 'no_discharge' ELSE 'no_production' END AS status,
       p.packed_t, a.discharge_t
FROM packed p FULL OUTER JOIN accepted a ON p.lot = a.lot AND p.work_date = a.work_date
"""

LOAD_DISCHARGE_SQL = f"WITH {SQL_ACCEPTED_DISCHARGE} SELECT entry_id, lot, work_date, discharge_t FROM accepted"

DISCHARGE_REJECTS_SQL = f"""
WITH e AS (SELECT entry_id, {sql_strip('lot')} AS lot, work_date, discharge_t FROM lot_discharge),
n AS (SELECT lot, work_date, count(*) AS entries FROM e GROUP BY lot, work_date),
r AS (SELECT e.*, CASE WHEN n.entries >= 2 THEN 'repeated' WHEN e.discharge_t IS NULL THEN 'null'
                       WHEN e.discharge_t < 0 THEN 'negative' END AS reason
      FROM e JOIN n USING (lot, work_date))
SELECT entry_id, lot, work_date, discharge_t, reason FROM r WHERE reason IS NOT NULL
"""

DISCHARGE_CORRECTIONS_SQL = f"""
WITH e AS (SELECT entry_id, {sql_strip('lot')} AS lot, work_date, discharge_t, entered_at FROM lot_discharge),
o AS (SELECT *, count(*) OVER (PARTITION BY lot, work_date) AS entries,
             row_number() OVER (PARTITION BY lot, work_date ORDER BY entered_at, entry_id) AS f,
             row_number() OVER (PARTITION BY lot, work_date ORDER BY entered_at DESC, entry_id DESC) AS l
      FROM e)
SELECT a.lot, a.work_date, a.entries, a.entry_id AS first_entry_id, a.discharge_t AS first_t,
       b.entry_id AS latest_entry_id, b.discharge_t AS latest_t, coalesce(b.discharge_t >= 0, false) AS latest_valid
FROM (SELECT * FROM o WHERE f = 1) a JOIN (SELECT * FROM o WHERE l = 1) b USING (lot, work_date)
WHERE a.entries >= 2
"""
