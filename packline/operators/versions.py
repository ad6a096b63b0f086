"""Choosing the current version of each sheet row.

The sheet is exported again and again; an export repeats rows of earlier
ones, possibly edited, and a file may be loaded twice.  A sheet row's
current version is the one carried by the latest export, and within that
export the latest loaded copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packline.schema import TEXT_COLUMNS

VERSION_ORDER = ("exported_at", "ingested_at", "export_id")
# Copies that tie on export and load time are told apart by their raw cell
# texts (greatest first, a value before a null), so every run keeps the same one.
RAW_TIE_BREAK = tuple(TEXT_COLUMNS)


def latest_versions(rows: DataFrame, key: str | list[str] = "row_no",
                    order: tuple[str, ...] = VERSION_ORDER,
                    tie_break: tuple[str, ...] = RAW_TIE_BREAK) -> DataFrame:
    """Keep the row with the greatest order tuple for each key.

    Written as row_number() = 1 over the key so that Spark places a partial
    group limit before the shuffle: a key repeated in many rows sends one
    row per map task, not all of its copies.
    """
    w = Window.partitionBy(key).orderBy(
        *[F.col(c).desc() for c in order], *[F.col(c).desc_nulls_last() for c in tie_break]
    )
    return rows.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop(
        "_version"
    )


def first_and_latest(rows: DataFrame, value_cols: list[str], key: str = "row_no",
                     order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """Per key, the first and the latest version's values as two structs."""
    ordering = F.struct(*[F.col(c) for c in (*order, *RAW_TIE_BREAK)])
    values = F.struct(*[F.col(c) for c in (*order, *value_cols)])
    return rows.groupBy(key).agg(
        F.min_by(values, ordering).alias("first"),
        F.max_by(values, ordering).alias("last"),
    )
