"""Unit arithmetic and the rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from packline.schema import TRAYS_PER_CART


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tonnes_of(trays: Column | str, kg_per_tray: float | Column) -> Column:
    """Tonnes of a tray total: trays x kg_per_tray / 1000.

    Reports sum trays first and convert once, so the result does not depend
    on how rows are spread over partitions.
    """
    factor = kg_per_tray if isinstance(kg_per_tray, Column) else F.lit(float(kg_per_tray))
    return _col(trays) * factor / F.lit(1000.0)


def carts(trays: Column | str, trays_per_cart: int = TRAYS_PER_CART) -> Column:
    """Cart equivalents of a tray total; fractional, never floored."""
    return _col(trays) / F.lit(float(trays_per_cart))


def round_tenths(value: Column | str) -> Column:
    """Round to one decimal with halves to even, as numpy's round(x, 1) does."""
    return F.rint(_col(value) * F.lit(10.0)) / F.lit(10.0)


def positive_or_null(value: Column | str) -> Column:
    """Values above zero pass; zero, negatives and nulls become null."""
    v = _col(value)
    return F.when(v > 0, v)


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100, with 0.0 wherever that is not a finite number."""
    ratio = F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0)
    finite = ~F.isnan(ratio) & (F.abs(ratio) < F.lit(float("inf")))
    return F.coalesce(F.when(finite, ratio), F.lit(0.0))
