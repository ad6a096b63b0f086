"""Time helpers that give the same answer whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros_of_local(wall_clock: Column | str, tz: str) -> Column:
    """Microseconds since the epoch of a zone-less wall-clock time read in zone tz."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(wall_clock))
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc_wall)


def local_date_of_instant(instant: Column | str, tz: str) -> Column:
    """Calendar date of an instant (timestamp with zone) as seen in zone tz."""
    as_utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), as_utc_ntz))


def local_today(tz: str) -> Column:
    """Today's date in zone tz, fixed once per query."""
    return local_date_of_instant(F.current_timestamp(), tz)


def hours_between(later_micros: Column, earlier_micros: Column) -> Column:
    return (later_micros - earlier_micros) / F.lit(3_600_000_000.0)


def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Minutes from one zone-less timestamp to another, fractional."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(60_000_000.0)


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
