"""Corrections proposed for what people typed: times, crew and product names, missing lots.

Each report names the sheet rows it would change and what it proposes; a second
function returns all current records with the proposals filled in.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packline.functions import parse_recorded_at, strip_whitespace
from packline.functions.parsing import RECORDED_AT_FORMAT
from packline.operators.cleaning import cleaned_columns
from packline.operators.versions import latest_versions
from packline.plans.records import SQL_PARSED_TIME, SQL_WITH_CURRENT, current_raw, current_records, sql_strip
from packline.schema import DEFAULT_KG_PER_TRAY, MISSING_COLUMN_VALUE
from packline.session import join_side_table, materialize
from packline.sources.tables import Tables

# Tried in order, so day-first goes before month-first.
TIME_FORMATS = ("d/M/yyyy H:mm:ss", "d/M/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm:ss")
# Letters that count as equal in names: upper and lower case, and vowels with and without accent.
NAME_LETTERS = ascii_uppercase + "ÁÉÍÓÚÜÑ" + "áéíóúü"
FOLDED_LETTERS = ascii_lowercase + "aeiouuñ" + "aeiouu"


# ---------------------------------------------------------------- times

def read_time(text: Column, time_format: str) -> Column:
    """The zone-less time that text spells in time_format, else null.

    A single letter of the format takes one or two digits, repeated letters exactly as
    many; absent seconds are 0.
    """
    pattern, places = "^", {}
    for piece in re.finditer(r"([yMdHms])\1*|.", time_format):
        if piece[1]:
            places[piece[1]] = len(places) + 1
            pattern += r"(\d{1,2})" if len(piece[0]) == 1 else rf"(\d{{{len(piece[0])}}})"
        else:
            pattern += re.escape(piece[0])

    def part(letter: str) -> Column:
        if letter not in places:
            return F.lit(0)
        return F.regexp_extract(text, pattern + r"\z", places[letter]).try_cast("int")

    return F.when((part("m") < 60) & (part("s") < 60),
                  F.try_make_timestamp_ntz(*[part(letter) for letter in "yMdHms"]))


def _recovered(formats: Sequence[str]) -> Column:
    """Time and format of the first format that fits the raw time text, else null."""
    text = strip_whitespace("recorded_at")
    reads = [(read_time(text, f), f) for f in formats]
    return F.coalesce(*[F.when(t.isNotNull(), F.struct(t.alias("time"), F.lit(f).alias("format"))) for t, f in reads])


def recovered_time(formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Time and format that a raw row's time text fits where it misses the standard format, else null."""
    return F.when(parse_recorded_at("recorded_at").isNull(), _recovered(formats))


def records_with_recovered_times(tables: Tables, formats: Sequence[str] = TIME_FORMATS,
                                 kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """All current records, with times read under the further formats where the standard fails.

    recovered_at and time_format say what was read so; they are null for other records.
    """
    rows = current_raw(tables).withColumn("found", recovered_time(formats))
    text = F.coalesce(F.date_format("found.time", RECORDED_AT_FORMAT), "recorded_at")
    return rows.withColumn("recorded_at", text).select(
        *cleaned_columns(kg_per_tray), F.col("found.time").alias("recovered_at"), F.col("found.format").alias("time_format"))


def recovered_times(records: DataFrame) -> DataFrame:
    """Of the records from records_with_recovered_times, those whose time was read under a further format."""
    return records.where("time_format is not null").select(
        "row_no", F.col("recovered_at").alias("recorded_at"), F.to_date("recovered_at").alias("work_date"),
        F.col("time_format").alias("format"))


# ---------------------------------------------------------------- names

def standard_names(records: DataFrame) -> DataFrame:
    """For every spelling of a crew or product, the one spelling to use and its record count.

    Spellings are alike when they differ only in outer whitespace, letter case or accents on
    vowels.  The spelling that most records carry wins, ties go to the first by code point.
    """
    names = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("spelling")) for c in ("crew", "product")])
    spellings = records.select(F.explode(names).alias("name")).groupBy("name").agg(F.count("*").alias("records"))
    bare = strip_whitespace("name.spelling")
    spellings = materialize(spellings.select(
        "name.*", "records", bare.alias("bare"), F.translate(bare, NAME_LETTERS, FOLDED_LETTERS).alias("key")))
    standard = spellings.groupBy("dimension", "key", "bare").agg(F.sum("records").alias("n")).groupBy(
        "dimension", "key").agg(F.min_by("bare", F.struct(-F.col("n"), "bare")).alias("standard"))
    return spellings.join(standard, ["dimension", "key"]).select("dimension", "spelling", "standard", "records")


def under_standard_names(records: DataFrame, names: DataFrame) -> DataFrame:
    """records with crew and product replaced by their standard names (from standard_names)."""
    out = records
    for column in ("crew", "product"):
        side = names.where(F.col("dimension") == column).select(
            F.col("spelling").alias(column), F.col("standard").alias(f"_{column}"))
        out = join_side_table(out, side, column, "left")
    return out.select(*[
        F.coalesce(f"_{c}", c).alias(c) if c in ("crew", "product") else F.col(c) for c in records.columns])


# ---------------------------------------------------------------- lots

def lacks_lot(lot: Column | str = "lot") -> Column:
    """True for a lot that is empty or made of zeros only."""
    return (F.col(lot) if isinstance(lot, str) else lot).rlike(r"^0*\z")


def with_proposed_lots(records: DataFrame) -> DataFrame:
    """Records with a readable time and a column proposed_lot.

    A record without a lot gets that of its crew's nearest earlier record of the day that has
    one.  Unnamed crews get no proposal and are not ordered, since they can hold many records.
    """
    dated = records.where("recorded_at is not null")
    named = ~F.col("crew").isin("", MISSING_COLUMN_VALUE)
    before = Window.partitionBy("work_date", "crew").orderBy("recorded_at", "row_no").rowsBetween(
        Window.unboundedPreceding, -1)
    typed = F.when(~lacks_lot(), F.col("lot"))
    proposed = F.when(lacks_lot(), F.last(typed, ignorenulls=True).over(before))
    return dated.where(named).withColumn("proposed_lot", proposed).unionByName(
        dated.where(~named).withColumn("proposed_lot", F.lit(None).cast("string")))


def missing_lots_of(proposed: DataFrame) -> DataFrame:
    """Of the records from with_proposed_lots, those without a lot: the proposal (or null) and tonnes."""
    return proposed.where(lacks_lot()).select("row_no", "work_date", "crew", "proposed_lot", "tonnes")


# ---------------------------------------------------------------- loaded rows

def load_reconciliation(tables: Tables) -> DataFrame:
    """What became of every loaded row, per export.

    loaded = pending + repeats + replaced + current: rows of exports that are not registered
    wait, repeats are further copies within an export, replaced rows have a version of another
    export, and current ones are the sheet as it stands.
    """
    known = tables.exports.select("export_id", F.lit(True).alias("registered"))
    rows = tables.responses.groupBy("export_id", "row_no").agg(F.count("*").alias("copies")).groupBy("export_id").agg(
        F.sum("copies").alias("loaded"), F.count("*").alias("sheet_rows"))
    # Copies that tie on export and load time are of one export, so their texts need no comparing.
    versions = join_side_table(tables.responses.select("row_no", "export_id", "ingested_at"),
                               tables.exports.select("export_id", "exported_at"), "export_id")
    current = latest_versions(versions, tie_break=()).groupBy("export_id").agg(F.count("*").alias("current"))
    counts = known.join(rows, "export_id", "full").join(current, "export_id", "left").select(
        "export_id", F.coalesce("registered", F.lit(False)).alias("registered"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "sheet_rows", "current")])
    return counts.select(
        "export_id", "registered", "loaded",
        F.when(F.col("registered"), 0).otherwise(F.col("loaded")).cast("long").alias("pending"),
        F.when(F.col("registered"), F.col("loaded") - F.col("sheet_rows")).otherwise(0).alias("repeats"),
        F.when(F.col("registered"), F.col("sheet_rows") - F.col("current")).otherwise(0).alias("replaced"),
        "current")


def rows_missing_from(kept: DataFrame, tables: Tables) -> DataFrame:
    """Current records whose sheet row a kept table of current records lacks.

    Row numbers are compared first, so that only missing rows have their versions ranked.
    """
    missing = materialize(tables.responses.select("row_no").distinct().join(kept.select("row_no"), "row_no", "left_anti"))
    versions = join_side_table(tables.responses, missing, "row_no", "left_semi")
    return current_records(Tables(versions, tables.exports, tables.discharge, tables.requests))


# DuckDB SQL stating each result, for the tests; kg_per_tray = 10.
RECOVERED_TIMES_SQL = SQL_WITH_CURRENT + fr""",
f AS (SELECT row_no, {sql_strip('recorded_at')} AS x FROM current_raw WHERE ({SQL_PARSED_TIME}) IS NULL),
t AS (SELECT row_no,
    CASE WHEN regexp_matches(x, '^\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:[0-5]\d:[0-5]\d$') THEN try_strptime(x, '%d/%m/%Y %H:%M:%S') END AS a,
    CASE WHEN regexp_matches(x, '^\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:[0-5]\d$') THEN try_strptime(x, '%d/%m/%Y %H:%M') END AS b,
    CASE WHEN regexp_matches(x, '^\d{{4}}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d$') THEN try_strptime(x, '%Y-%m-%d %H:%M:%S') END AS c,
    CASE WHEN regexp_matches(x, '^\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:[0-5]\d:[0-5]\d$') THEN try_strptime(x, '%m/%d/%Y %H:%M:%S') END AS d
    FROM f)
SELECT row_no, coalesce(a, b, c, d) AS recorded_at, CAST(coalesce(a, b, c, d) AS DATE) AS work_date,
       CASE WHEN a IS NOT NULL THEN 'd/M/yyyy H:mm:ss' WHEN b IS NOT NULL THEN 'd/M/yyyy H:mm'
            WHEN c IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' ELSE 'M/d/yyyy H:mm:ss' END AS format
FROM t WHERE coalesce(a, b, c, d) IS NOT NULL
"""

STANDARD_NAMES_SQL = SQL_WITH_CURRENT + f""",
v AS (SELECT 'crew' AS dimension, crew AS spelling, count(*) AS records FROM current_records GROUP BY ALL
      UNION ALL SELECT 'product', product, count(*) FROM current_records GROUP BY ALL),
k AS (SELECT *, {sql_strip('spelling')} AS bare,
             translate({sql_strip('spelling')}, '{NAME_LETTERS}', '{FOLDED_LETTERS}') AS key FROM v),
b AS (SELECT dimension, key, bare, sum(records) AS n FROM k GROUP BY ALL),
s AS (SELECT dimension, key, first(bare ORDER BY n DESC, bare) AS standard FROM b GROUP BY ALL)
SELECT dimension, spelling, standard, records FROM k JOIN s USING (dimension, key)
"""

MISSING_LOTS_SQL = SQL_WITH_CURRENT + """,
r AS (SELECT *, regexp_matches(lot, '^0*$') AS lacks FROM current_records WHERE recorded_at IS NOT NULL),
w AS (SELECT *, last_value(CASE WHEN NOT lacks THEN lot END IGNORE NULLS) OVER (
          PARTITION BY crew, work_date ORDER BY recorded_at, row_no) AS earlier FROM r)
SELECT row_no, work_date, crew, CASE WHEN crew NOT IN ('', 'S/D') THEN earlier END AS proposed_lot, tonnes
FROM w WHERE lacks
"""

LOAD_RECONCILIATION_SQL = SQL_WITH_CURRENT + """,
l AS (SELECT export_id, count(*) AS loaded, count(DISTINCT row_no) AS sheet_rows FROM form_responses GROUP BY 1),
c AS (SELECT export_id, count(*) AS current FROM current_raw GROUP BY 1),
a AS (SELECT export_id, e.export_id IS NOT NULL AS registered, coalesce(loaded, 0) AS loaded,
             coalesce(sheet_rows, 0) AS sheet_rows, coalesce(current, 0) AS current
      FROM response_exports e FULL JOIN l USING (export_id) LEFT JOIN c USING (export_id))
SELECT export_id, registered, loaded, CASE WHEN registered THEN 0 ELSE loaded END AS pending,
       CASE WHEN registered THEN loaded - sheet_rows ELSE 0 END AS repeats,
       CASE WHEN registered THEN sheet_rows - current ELSE 0 END AS replaced,
       CASE WHEN registered THEN current ELSE 0 END AS current
FROM a
"""
