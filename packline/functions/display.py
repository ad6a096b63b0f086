"""Rendering numbers as display text without changing stored values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_decimals(value: Column | str, decimals: int) -> Column:
    """Fixed decimals, halves to even, thousands grouped with ',' (1,234.50)."""
    return F.format_number(_col(value), decimals)


def fixed_decimals(value: Column | str, decimals: int, suffix: str = "") -> Column:
    """Fixed decimals, halves to even, no thousands separator, optional suffix."""
    text = F.regexp_replace(F.format_number(_col(value), decimals), ",", "")
    return F.concat(text, F.lit(suffix)) if suffix else text
