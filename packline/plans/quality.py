"""Data-quality reports: what the cleaning rules changed, merged or dropped.

These report on raw rows and their current versions so that the people who
fill in the form can fix the sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import (
    epoch_micros_of_local,
    hours_between,
    lot_key_without_zeros,
    parse_recorded_at,
    parse_trays,
    strip_whitespace,
    trays_parse_failed,
)
from packline.operators.cleaning import export_meta
from packline.operators.versions import first_and_latest
from packline.plans.records import (
    SQL_PARSED_TIME,
    SQL_TRAYS_OK,
    SQL_WITH_CURRENT,
    SQL_RAW_TIE_BREAK,
    SQL_RAW_WITH_META,
    current_raw,
    sql_strip,
)
from packline.schema import PLANT_TIME_ZONE, TEXT_COLUMNS
from packline.session import join_side_table, materialize
from packline.sources.exports import header_check
from packline.sources.tables import Tables

LATE_AFTER_HOURS = 48.0


def time_parse_failures(tables: Tables) -> DataFrame:
    """Current records whose time text cannot be read, with that raw text."""
    return (
        current_raw(tables)
        .where(parse_recorded_at("recorded_at").isNull())
        .select("row_no", "export_id", F.col("recorded_at").alias("recorded_at_text"))
    )


def tray_parse_failures(tables: Tables) -> DataFrame:
    """Current records whose tray text is not a finite number, with that raw text."""
    return (
        current_raw(tables)
        .where(trays_parse_failed("trays"))
        .select("row_no", "export_id", F.col("trays").alias("trays_text"))
    )


def export_quality(tables: Tables) -> DataFrame:
    """Per export file: loaded rows, unreadable times, bad trays, blank lots, negative trays.

    Counted over every loaded row (repeats included) with one partial
    aggregate per export; exports that carried no rows show zeros.
    """
    rows = join_side_table(tables.responses, export_meta(tables.exports), "export_id", "inner")
    cleaned = rows.select(
        "export_id",
        parse_recorded_at("recorded_at").isNull().alias("bad_time"),
        trays_parse_failed("trays").alias("bad_trays"),
        (strip_whitespace(F.coalesce(F.col("lot"), F.lit(""))) == "").alias("blank_lot"),
        (parse_trays("trays") < 0).alias("negative_trays"),
    )
    counts = cleaned.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad_time").alias("bad_time"),
        F.count_if("bad_trays").alias("bad_trays"),
        F.count_if("blank_lot").alias("blank_lot"),
        F.count_if("negative_trays").alias("negative_trays"),
    )
    measures = ["rows", "bad_time", "bad_trays", "blank_lot", "negative_trays"]
    return (
        tables.exports.select("export_id")
        .join(counts, "export_id", "left")
        .select("export_id", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])
    )


def _raw_version(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in TEXT_COLUMNS])


def _copied_rows(responses: DataFrame) -> DataFrame:
    """Responses of sheet rows loaded at least twice, found with one partial count."""
    copied = (
        responses.groupBy("row_no").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2).select("row_no")
    )
    return responses.join(copied, "row_no", "left_semi")


def repeated_sheet_rows(tables: Tables) -> DataFrame:
    """Sheet rows loaded more than once: copies, distinct exports, distinct raw versions.

    The distinct counts expand every row they see, so they run only over the
    rows a cheap count finds loaded twice or more.
    """
    return (
        _copied_rows(tables.responses).groupBy("row_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("export_id").alias("exports"),
            F.count_distinct(_raw_version()).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


def edited_sheet_rows(tables: Tables) -> DataFrame:
    """Sheet rows whose first and latest versions differ in any raw cell.

    Versions are ordered by export time, then load time; the latest is the
    one current_records keeps.  Only rows loaded twice or more can differ, so
    those are found first with a cheap count and only their versions are
    ordered.
    """
    rows = join_side_table(
        _copied_rows(tables.responses), tables.exports.select("export_id", "exported_at"), "export_id", "inner"
    )
    ends = first_and_latest(rows, TEXT_COLUMNS)
    differs = F.lit(False)
    for c in TEXT_COLUMNS:
        differs = differs | ~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}"))
    return ends.where(differs).select(
        "row_no",
        F.col("first.export_id").alias("first_export_id"),
        F.col("last.export_id").alias("last_export_id"),
        F.col("first.trays").alias("first_trays"),
        F.col("last.trays").alias("last_trays"),
        F.col("first.lot").alias("first_lot"),
        F.col("last.lot").alias("last_lot"),
    )


def late_rows(responses: DataFrame, after_hours: float = LATE_AFTER_HOURS,
              tz: str = PLANT_TIME_ZONE) -> DataFrame:
    """Loaded rows that reached the store more than after_hours after being recorded.

    The recorded time is plant wall-clock time in zone tz; rows whose time
    cannot be read are left out.  Works on a batch or a streaming DataFrame.
    """
    recorded = parse_recorded_at("recorded_at")
    delay = hours_between(F.unix_micros("ingested_at"), epoch_micros_of_local(recorded, tz))
    return (
        responses.select(
            "row_no", "export_id", recorded.alias("recorded_at"), "ingested_at",
            delay.alias("delay_hours"),
        )
        .where(F.col("recorded_at").isNotNull() & (F.col("delay_hours") > F.lit(float(after_hours))))
    )


def lot_spelling_variants(responses: DataFrame) -> DataFrame:
    """Cleaned lots typed with two or more raw spellings: the spellings and their rows.

    Spellings are counted per (cleaned lot, raw text) first, so the set of
    spellings is built from distinct values only.
    """
    spellings = (
        responses.where(F.col("lot").isNotNull())
        .groupBy(strip_whitespace("lot").alias("clean_lot"), F.col("lot").alias("raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        spellings.groupBy("clean_lot")
        .agg(F.sort_array(F.collect_list("raw")).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.size("spellings") >= 2)
        .select(F.col("clean_lot").alias("lot"), "spellings", F.col("rows").cast("long").alias("rows"))
    )


def _variants(records: DataFrame, value: str, key_expr: F.Column, key_name: str,
              list_name: str, count_name: str) -> DataFrame:
    per_value = records.groupBy(key_expr.alias(key_name), F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_value.groupBy(key_name)
        .agg(F.sort_array(F.collect_list("v")).alias(list_name), F.sum("n").alias(count_name))
        .where(F.size(list_name) >= 2)
        .select(key_name, list_name, F.col(count_name).cast("long").alias(count_name))
    )


def lot_padding_conflicts(records: DataFrame) -> DataFrame:
    """Digit-only lots that differ only by leading zeros ('7', '007'), kept apart by reports."""
    digits = records.where(F.col("lot").rlike("^[0-9]+$"))
    return _variants(digits, "lot", lot_key_without_zeros("lot"), "lot_key", "lots", "records")


def crew_spelling_variants(records: DataFrame) -> DataFrame:
    """Crew names equal up to outer whitespace and letter case, counted as separate crews."""
    key = F.lower(strip_whitespace("crew"))
    return _variants(records, "crew", key, "crew_key", "variants", "records")


def tray_typo_candidates(records: DataFrame, kg_per_tray: float = 10.0) -> DataFrame:
    """Tray counts that look like typing slips, with the count they probably meant.

    Among whole, positive counts of current records that exceed five times
    their product's median, two shapes are flagged: 'doubled_digits', a digit
    group typed twice (3636 for 36), and 'extra_zero', where dropping one
    trailing zero, or else two, brings the count within twice the median
    (400 for 40).  The median per product comes from a mergeable quantile
    summary; excess_tonnes is what the slip adds to the totals.
    """
    # Counts beyond 1e15 are not whole-number text any more; they stay out
    # rather than overflowing the cast to a whole number.
    # Kept, since both the medians and the flags need them.
    whole = materialize(records.where(
        (F.col("trays") > 0) & (F.col("trays") < F.lit(1e15)) & (F.col("trays") == F.floor("trays"))
    ).select("row_no", "export_id", "work_date", "crew", "product", "lot", "trays"))
    medians = whole.groupBy("product").agg(
        F.percentile_approx("trays", 0.5, 1000).alias("typical_trays")
    )
    trays = F.col("trays")
    typical = F.col("typical_trays")
    text = trays.try_cast("long").cast("string")
    half = F.regexp_extract(text, r"^(\d+)\1$", 1)
    one_zero = F.when(text.endswith("0") & (trays / 10 <= typical * 2), trays / 10)
    two_zeros = F.when(text.endswith("00") & (trays / 100 <= typical * 2), trays / 100)
    outlier = trays > typical * 5
    suggested = (
        F.when(outlier & (half != ""), half.cast("double"))
        .when(outlier, F.coalesce(one_zero, two_zeros))
    )
    kind = F.when(outlier & (half != ""), "doubled_digits").when(suggested.isNotNull(), "extra_zero")
    flagged = join_side_table(whole, medians, "product", "inner").select(
        "row_no", "export_id", "work_date", "crew", "product", "lot", "trays", "typical_trays",
        kind.alias("suspect_kind"), suggested.alias("suggested_trays"),
    )
    return flagged.where(F.col("suspect_kind").isNotNull()).withColumn(
        "excess_tonnes", (F.col("trays") - F.col("suggested_trays")) * F.lit(float(kg_per_tray)) / 1000.0
    )


# DuckDB SQL stating each result, for the tests.
HEADER_CHECK_SQL = """
SELECT export_id,
       list_filter(['Marca temporal', 'Lote', 'Bandejas'], lambda x: NOT list_contains(header, x))
           AS missing_required,
       list_filter(['Cuadrilla', 'Producto', 'Calibre', 'Calidad', 'N° de Coche'],
                   lambda x: NOT list_contains(header, x)) AS missing_optional,
       list_filter(header, lambda x: NOT list_contains(['Marca temporal', 'Cuadrilla', 'Producto',
                   'Calibre', 'Calidad', 'N° de Coche', 'Lote', 'Bandejas'], x)) AS extra,
       CASE WHEN len(list_filter(['Marca temporal', 'Lote', 'Bandejas'],
                 lambda x: NOT list_contains(header, x))) > 0 THEN 'error' ELSE 'ok' END AS status
FROM response_exports
"""

TIME_PARSE_FAILURES_SQL = SQL_WITH_CURRENT + f"""
SELECT row_no, export_id, recorded_at AS recorded_at_text FROM current_raw WHERE ({SQL_PARSED_TIME}) IS NULL
"""

TRAY_PARSE_FAILURES_SQL = SQL_WITH_CURRENT + f"""
SELECT row_no, export_id, trays AS trays_text FROM current_raw WHERE NOT {SQL_TRAYS_OK}
"""

EXPORT_QUALITY_SQL = f"""
WITH c AS (SELECT export_id, {SQL_PARSED_TIME} IS NULL AS bad_time, NOT {SQL_TRAYS_OK} AS bad_trays,
                  {sql_strip("coalesce(lot, '')")} = '' AS blank_lot,
                  (CASE WHEN {SQL_TRAYS_OK} THEN TRY_CAST(trim(trays) AS DOUBLE) ELSE 0 END) < 0
                      AS negative_trays
           FROM ({SQL_RAW_WITH_META})),
n AS (SELECT export_id, count(*) AS rows, count(*) FILTER (WHERE bad_time) AS bad_time,
             count(*) FILTER (WHERE bad_trays) AS bad_trays, count(*) FILTER (WHERE blank_lot) AS blank_lot,
             count(*) FILTER (WHERE negative_trays) AS negative_trays FROM c GROUP BY export_id)
SELECT e.export_id, coalesce(rows, 0) AS rows, coalesce(bad_time, 0) AS bad_time,
       coalesce(bad_trays, 0) AS bad_trays, coalesce(blank_lot, 0) AS blank_lot,
       coalesce(negative_trays, 0) AS negative_trays
FROM response_exports e LEFT JOIN n USING (export_id)
"""

REPEATED_SHEET_ROWS_SQL = """
SELECT row_no, count(*) AS copies, count(DISTINCT export_id) AS exports,
       count(DISTINCT struct_pack(recorded_at, crew, product, size_grade, quality, cart_no, lot, trays))
           AS versions
FROM form_responses GROUP BY row_no HAVING count(*) >= 2
"""

EDITED_SHEET_ROWS_SQL = f"""
WITH v AS (SELECT r.*, e.exported_at FROM form_responses r JOIN response_exports e USING (export_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY exported_at, ingested_at, export_id,
                                recorded_at NULLS FIRST, crew NULLS FIRST, product NULLS FIRST,
                                size_grade NULLS FIRST, quality NULLS FIRST, cart_no NULLS FIRST,
                                lot NULLS FIRST, trays NULLS FIRST) AS f,
             row_number() OVER (PARTITION BY row_no ORDER BY exported_at DESC, ingested_at DESC,
                                export_id DESC, {SQL_RAW_TIE_BREAK}) AS l FROM v),
a AS (SELECT * FROM o WHERE f = 1), b AS (SELECT * FROM o WHERE l = 1)
SELECT a.row_no, a.export_id AS first_export_id, b.export_id AS last_export_id,
       a.trays AS first_trays, b.trays AS last_trays, a.lot AS first_lot, b.lot AS last_lot
FROM a JOIN b USING (row_no)
WHERE a.recorded_at IS DISTINCT FROM b.recorded_at OR a.crew IS DISTINCT FROM b.crew
   OR a.product IS DISTINCT FROM b.product OR a.size_grade IS DISTINCT FROM b.size_grade
   OR a.quality IS DISTINCT FROM b.quality OR a.cart_no IS DISTINCT FROM b.cart_no
   OR a.lot IS DISTINCT FROM b.lot OR a.trays IS DISTINCT FROM b.trays
"""

LATE_ROWS_SQL = f"""
WITH t AS (SELECT row_no, export_id, {SQL_PARSED_TIME} AS recorded_at, ingested_at FROM form_responses)
SELECT row_no, export_id, recorded_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(recorded_at + INTERVAL 5 HOUR)) / 3600000000.0 AS delay_hours
FROM t WHERE recorded_at IS NOT NULL
  AND (epoch_us(ingested_at) - epoch_us(recorded_at + INTERVAL 5 HOUR)) / 3600000000.0 > 48
"""

LOT_SPELLING_VARIANTS_SQL = f"""
SELECT {sql_strip('lot')} AS lot, list_sort(list(DISTINCT lot)) AS spellings, count(*) AS rows
FROM form_responses WHERE lot IS NOT NULL GROUP BY 1 HAVING count(DISTINCT lot) >= 2
"""

LOT_PADDING_CONFLICTS_SQL = SQL_WITH_CURRENT + """
SELECT CASE WHEN ltrim(lot, '0') = '' THEN '0' ELSE ltrim(lot, '0') END AS lot_key,
       list_sort(list(DISTINCT lot)) AS lots, count(*) AS records
FROM current_records WHERE regexp_matches(lot, '^[0-9]+$') GROUP BY 1 HAVING count(DISTINCT lot) >= 2
"""

CREW_SPELLING_VARIANTS_SQL = SQL_WITH_CURRENT + f"""
SELECT lower({sql_strip('crew')}) AS crew_key, list_sort(list(DISTINCT crew)) AS variants, count(*) AS records
FROM current_records GROUP BY 1 HAVING count(DISTINCT crew) >= 2
"""

__all__ = [
    "header_check", "time_parse_failures", "tray_parse_failures", "export_quality",
    "repeated_sheet_rows", "edited_sheet_rows", "late_rows", "lot_spelling_variants",
    "lot_padding_conflicts", "crew_spelling_variants", "tray_typo_candidates",
]
