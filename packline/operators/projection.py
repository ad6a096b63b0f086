"""Column-level reshaping: renaming projections and tolerant column selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns: {existing name: output name}, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[n for n in names if n in present])


def ensure_columns(df: DataFrame, names: Sequence[str], default: str | None) -> DataFrame:
    """Add each missing column as a text constant (null when default is None)."""
    missing = {n: F.lit(default).cast("string") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df
