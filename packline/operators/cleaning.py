"""Typing and cleaning of raw form responses.

The rules keep every row: an unreadable time becomes null (the row then drops
out of dated reports but stays in the listing), an unreadable tray count
becomes 0, and lot and cart labels lose their outer whitespace.  Crew,
product, size and quality keep their case and spaces, because the plant's
reports tell 'Sur' and 'Sur ' apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packline.functions import (
    parse_recorded_at,
    parse_trays,
    strip_whitespace,
    text_or_empty,
)
from packline.schema import (
    DEFAULT_KG_PER_TRAY,
    MISSING_COLUMN_VALUE,
    OPTIONAL_COLUMNS,
    OPTIONAL_HEADERS,
    check_kg_per_tray,
)
from packline.session import join_side_table


def has_flag(column: str) -> str:
    return f"has_{column}"


def export_meta(exports: DataFrame) -> DataFrame:
    """Per export: when it was taken and which optional columns its header holds."""
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return exports.select(
        "export_id",
        "exported_at",
        *[
            F.array_contains(header, h).alias(has_flag(c))
            for h, c in zip(OPTIONAL_HEADERS, OPTIONAL_COLUMNS)
        ],
    )


def with_export_meta(responses: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach each row's export time and header flags.

    A left join: a row whose export is missing from the registry is kept,
    with an unknown header (its blanks stay '') and no export time.
    """
    return join_side_table(responses, export_meta(exports), "export_id", "left")


def _optional_text(column: str) -> Column:
    lacks_column = F.col(has_flag(column)) == F.lit(False)
    filler = F.when(lacks_column, F.lit(MISSING_COLUMN_VALUE)).otherwise(F.lit(""))
    return F.coalesce(F.col(column), filler)


def cleaned_columns(kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> list[Column]:
    """The cleaned record columns, computed from raw text plus export flags."""
    kg = check_kg_per_tray(kg_per_tray)
    recorded = parse_recorded_at("recorded_at")
    trays = parse_trays("trays")
    return [
        F.col("row_no"),
        F.col("export_id"),
        recorded.alias("recorded_at"),
        F.to_date(recorded).alias("work_date"),
        _optional_text("crew").alias("crew"),
        _optional_text("product").alias("product"),
        _optional_text("size_grade").alias("size_grade"),
        _optional_text("quality").alias("quality"),
        strip_whitespace(_optional_text("cart_no")).alias("cart_no"),
        strip_whitespace(text_or_empty("lot")).alias("lot"),
        trays.alias("trays"),
        (trays * F.lit(kg)).alias("kg"),
        (trays * F.lit(kg) / F.lit(1000.0)).alias("tonnes"),
    ]


def clean_rows(rows_with_meta: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Clean raw rows that already carry their export's header flags."""
    return rows_with_meta.select(*cleaned_columns(kg_per_tray))
