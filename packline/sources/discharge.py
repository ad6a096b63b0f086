"""Discharge entries: tonnes of raw material unloaded for a lot on a day.

Entries are typed in by hand.  A (lot, day) pair is accepted only when it has
exactly one entry and that entry is a number of at least zero; every entry of
a repeated pair is refused, whatever its value, because nobody can tell which
one is right.  Refused entries are kept in a quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packline.functions import strip_whitespace

PAIR = ["lot", "work_date"]


def _stripped(entries: DataFrame) -> DataFrame:
    return entries.select(
        "entry_id", strip_whitespace("lot").alias("lot"), "work_date", "discharge_t"
    )


def _pair_sizes(entries: DataFrame) -> DataFrame:
    # Entries per pair, pre-aggregated before the shuffle so a hot pair costs
    # one row per map task.
    return entries.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("entries"))


def load_discharge(entries: DataFrame) -> DataFrame:
    """Accepted discharge: one row per (lot, work_date) with its single valid entry."""
    clean = _stripped(entries)
    return (
        clean.groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min("entry_id").alias("entry_id"),
            F.min("discharge_t").alias("discharge_t"),
            F.count("discharge_t").alias("valued"),
        )
        .where((F.col("entries") == 1) & (F.col("valued") == 1) & (F.col("discharge_t") >= 0))
        .select("entry_id", "lot", "work_date", "discharge_t")
    )


def discharge_rejects(entries: DataFrame) -> DataFrame:
    """Refused entries with the reason: 'repeated', 'null' or 'negative'."""
    clean = _stripped(entries)
    return (
        clean.join(_pair_sizes(clean), PAIR)
        .withColumn(
            "reason",
            F.when(F.col("entries") >= 2, "repeated")
            .when(F.col("discharge_t").isNull(), "null")
            .when(F.col("discharge_t") < 0, "negative"),
        )
        .where(F.col("reason").isNotNull())
        .select("entry_id", "lot", "work_date", "discharge_t", "reason")
    )


def write_discharge(entries: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Validate every entry and write the accepted table and the quarantine (new folders)."""
    load_discharge(entries).write.mode("errorifexists").parquet(accepted_path)
    discharge_rejects(entries).write.mode("errorifexists").parquet(rejected_path)


def discharge_corrections(entries: DataFrame) -> DataFrame:
    """Repeated (lot, day) pairs with their first and latest typed entry.

    Repeated pairs are refused by load_discharge; most are a later
    correction of a typing slip.  This shows, per pair, how many entries it
    has and the first and the latest (by entry time, then entry id) so that
    someone can confirm the latest and delete the rest.  latest_valid tells
    whether the latest value would be accepted on its own.
    """
    clean = entries.select(
        "entry_id", strip_whitespace("lot").alias("lot"), "work_date", "discharge_t", "entered_at"
    )
    order = F.struct("entered_at", "entry_id")
    value = F.struct("entry_id", "discharge_t", "entered_at")
    return (
        clean.groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min_by(value, order).alias("first"),
            F.max_by(value, order).alias("latest"),
        )
        .where(F.col("entries") >= 2)
        .select(
            "lot", "work_date", "entries",
            F.col("first.entry_id").alias("first_entry_id"),
            F.col("first.discharge_t").alias("first_t"),
            F.col("latest.entry_id").alias("latest_entry_id"),
            F.col("latest.discharge_t").alias("latest_t"),
            F.coalesce(F.col("latest.discharge_t") >= 0, F.lit(False)).alias("latest_valid"),
        )
    )
