"""Names, source headers and defaults shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Source column headers of the form export (Spanish, as the form shows them)
# and the canonical names used throughout the library.  The cart header uses
# the degree sign U+00B0.
RECORDED_AT_HEADER = "Marca temporal"
CREW_HEADER = "Cuadrilla"
PRODUCT_HEADER = "Producto"
SIZE_GRADE_HEADER = "Calibre"
QUALITY_HEADER = "Calidad"
CART_HEADER = "N° de Coche"
LOT_HEADER = "Lote"
TRAYS_HEADER = "Bandejas"
WORK_DATE_HEADER = "Fecha_Filtro"

SOURCE_TO_CANONICAL = {
    RECORDED_AT_HEADER: "recorded_at",
    CREW_HEADER: "crew",
    PRODUCT_HEADER: "product",
    SIZE_GRADE_HEADER: "size_grade",
    QUALITY_HEADER: "quality",
    CART_HEADER: "cart_no",
    LOT_HEADER: "lot",
    TRAYS_HEADER: "trays",
}
CANONICAL_TO_SOURCE = {v: k for k, v in SOURCE_TO_CANONICAL.items()}

# Headers without which an export cannot be loaded, in the order errors name them.
REQUIRED_HEADERS = [RECORDED_AT_HEADER, LOT_HEADER, TRAYS_HEADER]
# Headers that may be absent; their column is then filled with MISSING_COLUMN_VALUE.
OPTIONAL_HEADERS = [CREW_HEADER, PRODUCT_HEADER, SIZE_GRADE_HEADER, QUALITY_HEADER, CART_HEADER]
KNOWN_HEADERS = [
    RECORDED_AT_HEADER, CREW_HEADER, PRODUCT_HEADER, SIZE_GRADE_HEADER,
    QUALITY_HEADER, CART_HEADER, LOT_HEADER, TRAYS_HEADER,
]
MISSING_COLUMN_VALUE = "S/D"

# Canonical names of the optional text columns, in OPTIONAL_HEADERS order.
OPTIONAL_COLUMNS = [SOURCE_TO_CANONICAL[h] for h in OPTIONAL_HEADERS]
TEXT_COLUMNS = ["recorded_at", "crew", "product", "size_grade", "quality", "cart_no", "lot", "trays"]

# Parameters of the reports.
DEFAULT_KG_PER_TRAY = 10.0
MIN_KG_PER_TRAY = 0.1
TRAYS_PER_CART = 50
PLANT_TIME_ZONE = "America/Lima"
TREND_DAYS_BACK = 7

# Columns of the cleaned records, in output order.
RECORD_COLUMNS = [
    "row_no", "export_id", "recorded_at", "work_date", "crew", "product",
    "size_grade", "quality", "cart_no", "lot", "trays", "kg", "tonnes",
]
# The record listing's nine columns and the source headers they are exported under.
LISTING_COLUMNS = [
    "recorded_at", "work_date", "crew", "product", "size_grade", "quality",
    "cart_no", "lot", "trays",
]
LISTING_HEADERS = [
    RECORDED_AT_HEADER, WORK_DATE_HEADER, CREW_HEADER, PRODUCT_HEADER,
    SIZE_GRADE_HEADER, QUALITY_HEADER, CART_HEADER, LOT_HEADER, TRAYS_HEADER,
]

# Raw response rows as stored after loading: every form cell is text.
RESPONSES_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("recorded_at", T.StringType()),
    T.StructField("crew", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("size_grade", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("cart_no", T.StringType()),
    T.StructField("lot", T.StringType()),
    T.StructField("trays", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

DISCHARGE_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("lot", T.StringType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("discharge_t", T.DoubleType()),
    T.StructField("entered_at", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("report", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("crews", T.ArrayType(T.StringType())),
    T.StructField("kg_per_tray", T.DoubleType()),
    T.StructField("all_history", T.BooleanType()),
])


def check_kg_per_tray(kg_per_tray: float) -> float:
    """Validate the kilograms-per-tray factor the reports convert with."""
    value = float(kg_per_tray)
    if not value >= MIN_KG_PER_TRAY:
        raise ValueError(f"kg_per_tray must be at least {MIN_KG_PER_TRAY}, got {kg_per_tray!r}")
    return value
