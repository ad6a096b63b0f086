"""Cleaned records and the sheet's current version of every row.

current_records is the base of every report: the latest exported version of
each sheet row, cleaned.  It keeps rows whose time cannot be read; dated
reports drop them through their date filter.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.functions import parse_recorded_at
from packline.operators.cleaning import clean_rows, export_meta, with_export_meta
from packline.operators.row_sets import join_rows, repeated_rows, row_set
from packline.operators.versions import latest_versions
from packline.schema import DEFAULT_KG_PER_TRAY
from packline.session import join_side_table
from packline.sources.tables import Tables


def clean_records(tables: Tables, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Every loaded response row, typed and cleaned; repeats stay."""
    return clean_rows(with_export_meta(tables.responses, tables.exports), kg_per_tray)


def current_raw(tables: Tables, exported_until: Column | datetime | None = None,
                days: tuple[date, date] | None = None) -> DataFrame:
    """The current version of each sheet row, still as raw text, with export flags.

    exported_until limits the history to exports taken at or before an
    instant, which rebuilds the sheet as it stood then.

    days = (start, end) keeps only sheet rows with some version dated in
    that range.  A row whose current version falls in the range has such a
    version, so filtering the result by date gives the same rows as over the
    whole sheet, while only the candidates' versions are shuffled and ranked.
    The candidates come from a two-column pass over the responses; where they
    are too many to be sent to every task, the whole sheet is rebuilt.

    Most sheet rows have one version only.  Those are taken as they are read,
    so that just the versions of repeated rows are shuffled and ranked.
    """
    meta = export_meta(tables.exports)
    if exported_until is not None:
        cutoff = exported_until if isinstance(exported_until, Column) else F.lit(exported_until)
        meta = meta.where(F.col("exported_at") <= cutoff)
    responses, chosen = tables.responses, None
    if days is not None:
        start, end = days
        in_range = F.to_date(parse_recorded_at("recorded_at")).between(F.lit(start), F.lit(end))
        spellings = _date_spellings(start, end)
        if spellings is not None:
            # A cheap necessary condition first: the text before the first
            # space must spell one of the dates; only those rows are parsed.
            date_text = F.substring_index(F.col("recorded_at"), " ", 1)
            in_range = date_text.isin(spellings) & in_range
        chosen = row_set(responses.where(in_range))
        if chosen is not None:
            responses = join_rows(responses, chosen, "left_semi")

    # Without a cutoff, rows of an unregistered export are kept (their
    # version ranks below any registered one); with a cutoff only exports
    # known to be taken by then count.
    def with_meta(rows: DataFrame) -> DataFrame:
        return join_side_table(rows, meta, "export_id", "left" if exported_until is None else "inner")

    repeated = repeated_rows(responses) if chosen is None else None
    if repeated is None:
        return latest_versions(with_meta(responses))
    ranked = join_rows(responses, repeated, "left_semi").unionByName(responses.where("row_no is null"))
    once = join_rows(responses.where("row_no is not null"), repeated, "left_anti")
    return latest_versions(with_meta(ranked)).unionByName(with_meta(once))


MAX_SPELLED_DAYS = 62


def _date_spellings(start: date, end: date) -> list[str] | None:
    """Every way the form's day/month/year can spell the dates of a short range.

    Day and month may carry a leading zero or not; longer ranges return None
    and are filtered by parsing alone.
    """
    n = (end - start).days + 1
    if n <= 0 or n > MAX_SPELLED_DAYS:
        return None
    texts = []
    for k in range(n):
        d = start + timedelta(days=k)
        for day in {str(d.day), f"{d.day:02d}"}:
            for month in {str(d.month), f"{d.month:02d}"}:
                texts.append(f"{day}/{month}/{d.year:04d}")
    return sorted(texts)


def current_records(tables: Tables, kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                    days: tuple[date, date] | None = None) -> DataFrame:
    """One cleaned row per sheet row: the version of the latest export, then latest load.

    With days = (start, end) the result holds at least every current record
    dated in that range (see current_raw); reports filter it by date.
    """
    return clean_rows(current_raw(tables, days=days), kg_per_tray)


def sheet_as_of(tables: Tables, cutoff: datetime,
                kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """current_records computed only from exports taken at or before cutoff."""
    return clean_rows(current_raw(tables, cutoff), kg_per_tray)


def on_day(records: DataFrame, day) -> DataFrame:
    """Records of one production day (rows without a readable time never match)."""
    return records.where(F.col("work_date") == F.lit(day))


def between_days(records: DataFrame, start, end) -> DataFrame:
    """Records of a date range, both ends included."""
    return records.where(F.col("work_date").between(F.lit(start), F.lit(end)))


def has_rows(df: DataFrame) -> bool:
    """Whether a slice holds any row (one small job; reports themselves stay lazy)."""
    return not df.isEmpty()


def dated(records: DataFrame) -> DataFrame:
    """Records whose time could be read."""
    return records.where(F.col("work_date").isNotNull())


# DuckDB SQL stating the cleaning rules, over views named after the
# input tables; the tests compare results with it.  Other modules build their SQL on these pieces.
_TIME_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d)$"
_NUM_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WS = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

SQL_PARSED_TIME = (
    f"CASE WHEN regexp_matches(recorded_at, '{_TIME_RE}') "
    f"THEN try_strptime(recorded_at, '%d/%m/%Y %H:%M:%S') END"
)
SQL_TRAYS_VALUE = (
    f"CASE WHEN regexp_matches(trays, '{_NUM_RE}') THEN TRY_CAST(trim(trays) AS DOUBLE) END"
)
SQL_TRAYS_OK = f"coalesce(isfinite({SQL_TRAYS_VALUE}), false)"
SQL_TRAYS = f"CASE WHEN {SQL_TRAYS_OK} THEN {SQL_TRAYS_VALUE} ELSE 0.0 END"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_optional(col: str, header: str) -> str:
    return (f"coalesce({col}, CASE WHEN header IS NULL OR list_contains(header, '{header}') "
            f"THEN '' ELSE 'S/D' END)")


SQL_RAW_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["recorded_at", "crew", "product", "size_grade", "quality", "cart_no", "lot", "trays"]
)

SQL_RAW_WITH_META = """
    SELECT r.*, e.exported_at, e.header
    FROM form_responses r LEFT JOIN response_exports e USING (export_id)
"""

SQL_CLEAN_COLUMNS = f"""
    row_no, export_id,
    {SQL_PARSED_TIME} AS recorded_at,
    CAST({SQL_PARSED_TIME} AS DATE) AS work_date,
    {_sql_optional('crew', 'Cuadrilla')} AS crew,
    {_sql_optional('product', 'Producto')} AS product,
    {_sql_optional('size_grade', 'Calibre')} AS size_grade,
    {_sql_optional('quality', 'Calidad')} AS quality,
    {sql_strip(_sql_optional('cart_no', 'N° de Coche'))} AS cart_no,
    {sql_strip("coalesce(lot, '')")} AS lot,
    {SQL_TRAYS} AS trays,
    {SQL_TRAYS} * 10.0 AS kg,
    {SQL_TRAYS} * 10.0 / 1000.0 AS tonnes
"""

SQL_LATEST_RAW = f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_no ORDER BY exported_at DESC, ingested_at DESC, export_id DESC,
            {SQL_RAW_TIE_BREAK}) AS rn
        FROM ({SQL_RAW_WITH_META})
    ) WHERE rn = 1
"""

# A WITH clause defining current_records; reports append their SELECT.
SQL_WITH_CURRENT = f"""
WITH current_raw AS ({SQL_LATEST_RAW}),
current_records AS (SELECT {SQL_CLEAN_COLUMNS} FROM current_raw)
"""

CLEAN_RECORDS_SQL = f"SELECT {SQL_CLEAN_COLUMNS} FROM ({SQL_RAW_WITH_META})"
CURRENT_RECORDS_SQL = SQL_WITH_CURRENT + "SELECT * FROM current_records"
SHEET_AS_OF_SQL = f"""
WITH cut AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_no ORDER BY exported_at DESC, ingested_at DESC, export_id DESC,
            {SQL_RAW_TIE_BREAK}) AS rn
        FROM ({SQL_RAW_WITH_META}) WHERE exported_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    ) WHERE rn = 1)
SELECT {SQL_CLEAN_COLUMNS} FROM cut
"""
