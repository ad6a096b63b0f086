"""What typing errors cost each day: dates typed month first, unreadable times and tray counts.

The form appends its responses, so the sheet's rows follow each other in time.  A date that can
be read both ways but fits its neighbours only month first was typed that way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import strip_whitespace, tonnes_of
from packline.functions.parsing import trays_parse_failed
from packline.operators.cleaning import cleaned_columns
from packline.plans.corrections import RECOVERED_TIMES_SQL, recovered_time
from packline.plans.records import SQL_TRAYS_OK, SQL_WITH_CURRENT, current_raw, sql_strip
from packline.schema import DEFAULT_KG_PER_TRAY
from packline.session import join_side_table, materialize, stored
from packline.sources.tables import Tables

BLOCK_ROWS = 100_000
# Digits, then decimals after a comma, a word of letters, or both ('12,5', '12 bandejas').
COUNT_TEXT = r"^([0-9]+)(?:,([0-9]{1,2}))?\s*(\p{L}*)$"


def misread_dates(records: DataFrame) -> DataFrame:
    """Records whose date lies outside those around it as read, but inside them month first.

    Only dates that read one way (a day above 12, or equal to its month) bound others.  The
    nearest one may be any number of rows away: it is looked for within blocks of sheet rows
    first, then among one pair of dates for each block.
    """
    day = F.col("work_date")
    certain = F.when((F.dayofmonth(day) > 12) | (F.dayofmonth(day) == F.month(day)), day)
    rows = records.where("recorded_at is not null").select(
        "row_no", "recorded_at", "work_date", certain.alias("certain"), F.floor(F.col("row_no") / BLOCK_ROWS).alias("block"))
    blocks = rows.where("certain is not null").groupBy("block").agg(
        F.min_by("certain", "row_no").alias("first"), F.max_by("certain", "row_no").alias("last"))
    # One row for each block that holds records, so that blocks without a certain date get their bounds too.
    blocks = rows.select("block").distinct().join(blocks, "block", "left")
    order = Window.orderBy("block")
    around = materialize(blocks.select(
        "block", F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("later")))
    within = Window.partitionBy("block").orderBy("row_no")
    lower = F.last("certain", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    upper = F.last("certain", ignorenulls=True).over(
        Window.partitionBy("block").orderBy(F.desc("row_no")).rowsBetween(Window.unboundedPreceding, -1))
    rows = join_side_table(rows.withColumns({"lower": lower, "upper": upper}), around, "block").where("certain is null")
    lower, upper = F.coalesce("lower", "earlier"), F.coalesce("upper", "later")
    swapped = F.make_date(F.year(day), F.dayofmonth(day), F.month(day))

    def fits(date: Column) -> Column:
        return F.coalesce(date >= lower, F.lit(True)) & F.coalesce(date <= upper, F.lit(True))

    return rows.where(~fits(day) & fits(swapped)).select(
        "row_no", "recorded_at", F.timestamp_add("DAY", F.datediff(swapped, day), F.col("recorded_at")).alias("corrected_at"))


def count_in_text(text: Column) -> Column:
    """The tray count in a cell that is no plain number, such as '12,5' or '12 bandejas'; else null."""
    text = strip_whitespace(text)
    whole, decimals, word = (F.regexp_extract(text, COUNT_TEXT, k) for k in (1, 2, 3))
    return F.when(text.rlike(COUNT_TEXT) & ((decimals != "") | (word != "")), F.concat(whole, F.lit("."), decimals, F.lit("0")).try_cast("double"))


def corrected_records(tables: Tables, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """All current records with right_date and right_trays beside what was typed and how it was read."""
    typed = [F.col("recorded_at").alias("time_text"), F.col("trays").alias("trays_text")]
    failed = trays_parse_failed("trays")
    records = stored(current_raw(tables).select(
        *cleaned_columns(kg_per_tray), *typed, F.when(failed, count_in_text(F.col("trays"))).alias("recounted"),
        F.to_date(recovered_time()["time"]).alias("recovered")), "typed")
    dates = materialize(misread_dates(records).select("row_no", F.to_date("corrected_at").alias("right_date")))
    return join_side_table(records, dates, "row_no", "left").withColumns({
        "right_date": F.coalesce("right_date", "recovered", "work_date"), "right_trays": F.coalesce("recounted", "trays")}).drop("recovered")


def daily_corrections(corrected: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Per date the tonnes reported and corrected, records moved in and out, and texts recounted."""
    moved = ~F.col("work_date").eqNullSafe(F.col("right_date"))
    zero, one = F.lit(0.0), F.lit(1)

    def part(date: str, reported: Column, right: Column, moved_in: Column, moved_out: Column, recounted: Column) -> Column:
        return F.struct(F.col(date).alias("work_date"), reported.alias("reported"), right.alias("right"), moved_in.alias("moved_in"),
                        moved_out.alias("moved_out"), recounted.alias("recounted"))

    as_read = part("work_date", F.col("trays"), zero, one * 0, moved.cast("int"), one * 0)
    as_right = part("right_date", zero, F.col("right_trays"), moved.cast("int"), one * 0, F.col("recounted").isNotNull().cast("int"))
    days = corrected.select(F.inline(F.array(as_read, as_right))).where("work_date is not null").groupBy("work_date").agg(
        *[F.sum(c).alias(c) for c in ("reported", "right", "moved_in", "moved_out", "recounted")])
    return days.select(
        "work_date", tonnes_of("reported", kg_per_tray).alias("tonnes_reported"), tonnes_of("right", kg_per_tray).alias("tonnes_corrected"),
        "moved_in", "moved_out", "recounted")


# DuckDB SQL stating each result, for the tests; kg_per_tray = 10.
_SQL_MISREAD = """
dated AS (SELECT row_no, recorded_at, work_date AS d,
                 CASE WHEN day(work_date) > 12 OR day(work_date) = month(work_date) THEN work_date END AS certain
          FROM current_records WHERE recorded_at IS NOT NULL),
bounded AS (SELECT *, last_value(certain IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
                   first_value(certain IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS hi,
                   CASE WHEN certain IS NULL THEN make_date(year(d), day(d), month(d)) END AS s
            FROM dated),
misread AS (SELECT row_no, recorded_at, recorded_at + to_days(CAST(s - d AS INTEGER)) AS corrected_at FROM bounded
            WHERE certain IS NULL AND NOT (coalesce(d >= lo, true) AND coalesce(d <= hi, true))
              AND coalesce(s >= lo, true) AND coalesce(s <= hi, true))
"""
MISREAD_DATES_SQL = SQL_WITH_CURRENT + f", {_SQL_MISREAD} SELECT * FROM misread"

CORRECTED_DAILY_TONNES_SQL = SQL_WITH_CURRENT + f""", {_SQL_MISREAD},
recovered AS ({RECOVERED_TIMES_SQL}),
texts AS (SELECT row_no, {sql_strip('trays')} AS x FROM current_raw WHERE NOT {SQL_TRAYS_OK}),
counts AS (SELECT row_no, CAST(replace(regexp_extract(x, '^[0-9]+(,[0-9]+)?'), ',', '.') AS DOUBLE) AS n FROM texts
           WHERE regexp_matches(x, '^[0-9]+(,[0-9]{{1,2}}|(,[0-9]{{1,2}})?\\s*\\p{{L}}+)$')),
r AS (SELECT c.work_date AS d, coalesce(CAST(m.corrected_at AS DATE), v.work_date, c.work_date) AS rd, c.trays, coalesce(n.n, c.trays) AS rt,
             n.n IS NOT NULL AS re
      FROM current_records c LEFT JOIN misread m USING (row_no) LEFT JOIN recovered v USING (row_no) LEFT JOIN counts n USING (row_no)),
days AS (SELECT d AS work_date, trays AS a, 0 AS b, 0 AS i, CAST(d IS DISTINCT FROM rd AS INTEGER) AS o, 0 AS n FROM r
         UNION ALL SELECT rd, 0, rt, CAST(d IS DISTINCT FROM rd AS INTEGER), 0, CAST(re AS INTEGER) FROM r)
SELECT work_date, sum(a) * 10.0 / 1000.0 AS tonnes_reported, sum(b) * 10.0 / 1000.0 AS tonnes_corrected,
       CAST(sum(i) AS BIGINT) AS moved_in, CAST(sum(o) AS BIGINT) AS moved_out, CAST(sum(n) AS BIGINT) AS recounted
FROM days WHERE work_date IS NOT NULL GROUP BY work_date
"""
