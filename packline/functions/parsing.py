"""Parsing of the text cells typed into the production form.

Every function returns a Column built from Spark's own expressions, so the
work stays in the JVM and inside whole-stage code generation.  None of them
throws on dirty input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Submission time as the form writes it: day/month/year hour:minute:second,
# day, month and hour with one or two digits, minute and second with two,
# a four-digit year and nothing around it.  Groups: day, month, year, hour,
# minute, second.  Minutes and seconds are limited to 00-59 so that Spark's
# make_timestamp never rolls a 60 over into the next minute.
RECORDED_AT_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d)\z"
RECORDED_AT_FORMAT = "d/M/yyyy H:mm:ss"

# A tray count: an optionally signed decimal number with an optional
# exponent, surrounded by optional whitespace.  Text outside this shape
# (decimal commas, 'n/a', 'NaN', '12d', hex floats) is not a number.
TRAYS_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Whitespace as Python's str.strip() removes it: the Unicode White_Space
# characters plus the ASCII file, group, record and unit separators
# (U+001C to U+001F).  Spark's one-argument trim() removes only the ASCII space.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)
# The same set as a regular-expression character class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_recorded_at(text: Column | str) -> Column:
    """Parse form time text into a zone-less timestamp; anything else is null.

    The date must exist on the calendar (31/4/2024 is null) and the hour must
    be 0-23.  The result does not depend on the session time zone: when the
    session zone has a fixed offset (UTC, for instance) Spark's datetime
    parser reads the validated text directly; otherwise the six fields are
    assembled with make_timestamp_ntz, which no daylight-saving gap can move.
    """
    t = _col(text)
    valid = t.rlike(RECORDED_AT_PATTERN)
    if _session_zone_is_fixed():
        parsed = F.try_to_timestamp(t, F.lit(RECORDED_AT_FORMAT)).cast("timestamp_ntz")
        return F.when(valid, parsed)

    def part(i: int) -> Column:
        return F.regexp_extract(t, RECORDED_AT_PATTERN, i).cast("int")

    return F.when(
        valid, F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6))
    )


def _session_zone_is_fixed() -> bool:
    """Whether the active session's time zone never shifts (no daylight saving).

    Asked of the JVM's zone rules; where no session or JVM gateway is at
    hand the answer is False, which selects the exact parsing path.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        zone = spark.conf.get("spark.sql.session.timeZone")
        jvm = spark.sparkContext._jvm
        return bool(jvm.java.time.ZoneId.of(zone).getRules().isFixedOffset())
    except Exception:
        return False


def parse_trays(text: Column | str) -> Column:
    """Tray count of a cell: the number it holds when finite, else 0.0.

    Negative and fractional counts are kept; blanks, words, decimal commas,
    'NaN', 'inf' and overflowing exponents such as 1e999 become 0.
    """
    value = _trays_value(text)
    return F.coalesce(F.when(_is_finite(value), value), F.lit(0.0))


def trays_parse_failed(text: Column | str) -> Column:
    """True when a tray cell is null, not a number, or not a finite number."""
    value = _trays_value(text)
    return F.coalesce(~_is_finite(value), F.lit(True))


def _trays_value(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t.rlike(TRAYS_NUMBER_PATTERN), t.try_cast("double"))


def _is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def text_or_empty(text: Column | str) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(_col(text).cast("string"), F.lit(""))


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces)."""
    return F.trim(_col(text), F.lit(WHITESPACE_CHARS))


def lot_key_without_zeros(lot: Column | str) -> Column:
    """A lot of ASCII digits with its leading zeros removed ('000' gives '0')."""
    trimmed = F.ltrim(_col(lot), F.lit("0"))
    return F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
