"""Column expressions: parsing of form text, unit arithmetic, time and display."""

from packline.functions.parsing import (
    TRAYS_NUMBER_PATTERN,
    WHITESPACE_CLASS,
    lot_key_without_zeros,
    parse_recorded_at,
    parse_trays,
    strip_whitespace,
    text_or_empty,
    trays_parse_failed,
)
from packline.functions.numeric import carts, positive_or_null, round_tenths, safe_percent, tonnes_of
from packline.functions.timefn import (
    epoch_micros_of_local,
    hours_between,
    local_date_of_instant,
    local_today,
    minutes_between,
    week_start,
)
from packline.functions.display import fixed_decimals, grouped_decimals

__all__ = [
    "TRAYS_NUMBER_PATTERN", "WHITESPACE_CLASS", "lot_key_without_zeros", "parse_recorded_at",
    "parse_trays", "strip_whitespace", "text_or_empty", "trays_parse_failed", "carts",
    "positive_or_null", "round_tenths", "safe_percent", "tonnes_of", "epoch_micros_of_local",
    "hours_between", "local_date_of_instant", "local_today", "minutes_between", "week_start",
    "fixed_decimals", "grouped_decimals",
]
