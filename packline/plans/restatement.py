"""Daily reports that stay right as exports arrive.

A new export adds sheet rows and corrects earlier ones, also of days whose report is long
published.  restate_reports finds the days that the new exports change, logs what changes
on each, and redoes the reports of those days only.  Below its folder it keeps

* records: the current records by sheet row, for finding what an export replaces;
* by_date: the same records partitioned by work_date, for the day and range reports;
* reports: the daily report's tables, partitioned by month;
* log: one row per export and changed day, with the day's tonnes before and after;
* changes: what every export changed, from which the sheet's history is read.

Changes and log are written before anything is replaced, and an attempt that was stopped is
finished by the next run, so a stop at any point loses no restated day.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packline.operators.cleaning import export_meta
from packline.plans import jobs
from packline.plans.records import SQL_CLEAN_COLUMNS, SQL_RAW_TIE_BREAK, SQL_RAW_WITH_META
from packline.schema import DEFAULT_KG_PER_TRAY, RECORD_COLUMNS
from packline.session import join_side_table, materialize
from packline.sources.sinks import write_partitioned

# What a correction may change; weights follow from the trays.
VALUE_COLUMNS = ["recorded_at", "crew", "product", "size_grade", "quality", "cart_no", "lot", "trays"]
# A record with what decides between versions in front, so that the greatest one is current.
STATE_COLUMNS = ["exported_at", "ingested_at", "export_id", "source", *[c for c in RECORD_COLUMNS if c not in ("row_no", "export_id")]]
LOG_COLUMNS = ["export_id", "work_date", "added", "removed", "corrected", "tonnes_before", "tonnes_after"]
LARGEST_EXACT = 1e18


def sheet_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each change of a sheet row's current record by an incoming export: its state before and after.

    Exports take effect in the order in which they were taken.  Rows carry STATE_COLUMNS; a
    version older than the stored one changes nothing, and of an export's copies of a row only
    the last loaded one counts.  latest marks the change that leads to the row's record after all
    exports.  Everything about a sheet row is found together, in one shuffle.
    """
    columns = ["row_no", F.struct(*STATE_COLUMNS).alias("state")]
    states = stored.select(*columns, F.lit(0).alias("step")).union(incoming.select(*columns, F.lit(1))).repartition("row_no")
    rows, copies = Window.partitionBy("row_no"), Window.partitionBy("row_no", "step", "state.exported_at", "state.export_id")
    order = rows.orderBy("step", "state.exported_at", "state.export_id")
    states = states.withColumn("copy", F.row_number().over(copies.orderBy(F.desc("state")))).where("copy = 1")
    after = states.withColumn("after", F.max("state").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return after.withColumns({"before": F.lag("after").over(order), "newest": F.max("state").over(rows)}).where(
        (F.col("step") == 1) & ~F.col("after").eqNullSafe(F.col("before"))).select(
        "row_no", F.col("state.export_id").alias("export_id"), F.col("state.exported_at").alias("exported_at"), "before", "after",
        F.col("after").eqNullSafe(F.col("newest")).alias("latest"))


def _exact(trays: Column) -> Column:
    """Trays as a decimal, whose sums can be taken back without a trace; 0 for absurdly large counts."""
    return F.when(F.abs(trays) < LARGEST_EXACT, trays.cast("decimal(28,9)")).otherwise(F.lit(0).cast("decimal(28,9)"))


def _large(trays: Column) -> Column:
    return F.when(F.abs(trays) >= LARGEST_EXACT, trays).otherwise(F.lit(0.0))


def restated_days(changes: DataFrame, published: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Per export and date the records it added, removed and corrected, and the tonnes before and after.

    published holds the tray total of every date before the changes (work_date, trays).  Days
    whose records keep all their values are left out, and so are records without a date.
    """
    before, after = F.col("before"), F.col("after")
    same_day = before.isNotNull() & before["work_date"].eqNullSafe(after["work_date"])
    values = [F.struct(*[state[c] for c in VALUE_COLUMNS]) for state in (before, after)]

    def effect(state: Column, added: int, removed: int, corrected: int, sign: int) -> Column:
        return F.struct(
            state["work_date"].alias("work_date"), F.lit(added).alias("added"), F.lit(removed).alias("removed"),
            F.lit(corrected).alias("corrected"), (_exact(state["trays"]) * sign).cast("decimal(28,9)").alias("exact"),
            (_large(state["trays"]) * sign).alias("large"))

    effects = F.when(same_day, F.array(effect(before, 0, 0, 0, -1), effect(after, 0, 0, 1, 1))).otherwise(
        F.array(effect(before, 0, 1, 0, -1), effect(after, 1, 0, 0, 1)))
    days = changes.where(~(same_day & values[0].eqNullSafe(values[1]))).select("export_id", "exported_at", F.inline(effects)).where(
        "work_date is not null").groupBy("export_id", "exported_at", "work_date").agg(
        *[F.sum(c).alias(c) for c in ("added", "removed", "corrected", "exact", "large")])
    days = days.join(published.select("work_date", F.col("trays").alias("base")), "work_date", "left").withColumn(
        "base", F.coalesce("base", F.lit(0.0)))
    until = Window.partitionBy("work_date").orderBy("exported_at", "export_id").rowsBetween(Window.unboundedPreceding, 0)
    exact, large = F.sum("exact").over(until) + _exact(F.col("base")), F.sum("large").over(until) + _large(F.col("base"))
    total = days.select("*", exact.alias("exact_after"), large.alias("large_after"))

    def tonnes(exact: Column, large: Column) -> Column:
        return (exact.cast("double") + large) * F.lit(float(kg_per_tray)) / F.lit(1000.0)

    return total.select(
        "export_id", "work_date", "added", "removed", "corrected",
        tonnes(F.col("exact_after") - F.col("exact"), F.col("large_after") - F.col("large")).alias("tonnes_before"),
        tonnes(F.col("exact_after"), F.col("large_after")).alias("tonnes_after"))


# ---------------------------------------------------------------- tables by date

def _replace_days(rows: DataFrame, days: DataFrame, path: str, unit: str = "work_date") -> None:
    """Put rows in place of all stored rows of the given days.

    Each day also gets a marker row, so that a day without rows any more is replaced too.
    """
    marked = rows.withColumn("is_row", F.lit(True)).unionByName(days.withColumn("is_row", F.lit(False)), allowMissingColumns=True)
    write_partitioned(marked, path, unit)


def _replace_days_in_months(rows: DataFrame, days: DataFrame, path: str) -> None:
    """The same for small tables, which keep a month in one folder: its other days are copied."""
    month = F.date_format("work_date", "yyyy-MM")
    rows, days = rows.withColumn("work_month", month), days.withColumn("work_month", month)
    if jobs._exists(rows.sparkSession, path):
        months = [r["work_month"] for r in days.select("work_month").distinct().collect()]
        stored = _read_days(rows.sparkSession, path, rows.schema).where(F.col("work_month").isin(months))
        rows = rows.unionByName(stored.join(F.broadcast(days.select("work_date")), "work_date", "left_anti"))
    _replace_days(rows, days, path, "work_month")


def _read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not jobs._exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("is_row", T.BooleanType())])
    return spark.read.schema(stored).parquet(path).where("is_row").select(*schema.names)


def read_records_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The current records kept by date; a report on some days reads the files of those days only."""
    return _read_days(spark, f"{root}/by_date", jobs.RECORD_SCHEMA)


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the daily report (see jobs.daily_report_tables) as it stands now."""
    none = spark.createDataFrame([], jobs.RECORD_SCHEMA)
    return _read_days(spark, f"{root}/reports/{name}", jobs.daily_report_tables(none)[name].schema)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """Every restated day: LOG_COLUMNS, one row per export and changed date."""
    if not jobs._exists(spark, f"{root}/started"):
        return spark.createDataFrame([], "export_id long, work_date date, added long, removed long, corrected long, "
                                         "tonnes_before double, tonnes_after double")
    attempts = spark.read.parquet(f"{root}/started").select("attempt").distinct()
    return spark.read.parquet(f"{root}/log").join(attempts, "attempt", "left_semi").select(*LOG_COLUMNS)


HISTORY_COLUMNS = ["row_no", "export_id", "valid_from", "valid_to", "recorded_at", "work_date", *VALUE_COLUMNS[1:]]


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each sheet row with the time over which it held; valid_to is null for the current one.

    A state starts with the export that first showed it and ends where a later one changed any
    value, so the rows valid at a moment are the sheet as it stood then.
    """
    changes = spark.read.parquet(f"{root}/changes").join(
        spark.read.parquet(f"{root}/started").select("attempt").distinct(), "attempt", "left_semi")
    before, after = [F.struct(*[F.col(s)[c] for c in VALUE_COLUMNS]) for s in ("before", "after")]
    new = changes.where(F.col("before").isNull() | ~before.eqNullSafe(after)).select(
        "row_no", "export_id", F.col("exported_at").alias("valid_from"), "after.recorded_at", "after.work_date",
        *[F.col("after")[c].alias(c) for c in VALUE_COLUMNS[1:]])
    until = F.lead("valid_from").over(Window.partitionBy("row_no").orderBy("valid_from", "export_id"))
    return new.withColumn("valid_to", until).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- the job

def restate_reports(spark: SparkSession, responses: DataFrame, exports: DataFrame, root: str,
                    exported_until: datetime | None = None, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> int:
    """Apply the exports with rows not yet applied and redo the reports of the days they change.

    Returns the number of exports applied; applying an export again changes nothing.  An export
    that gains rows later is applied again for those, with log rows of their own.  A folder
    is kept with one kg_per_tray.
    """
    for attempt in _unfinished(spark, root):
        _finish(spark, root, attempt, kg_per_tray)
    pending = jobs.pending_exports(spark, responses, exports, f"{root}/started", exported_until)
    count = pending.count()
    if count == 0:
        return 0
    rows = join_side_table(responses, export_meta(pending), "export_id", "inner")
    incoming = jobs.with_versions(rows, kg_per_tray)
    attempt = uuid.uuid4().hex
    sheet_changes(_stored_versions(spark, root, incoming), incoming).write.parquet(f"{root}/changes/attempt={attempt}")
    log = restated_days(_changes(spark, root, attempt), read_report(spark, root, "kpis"), kg_per_tray)
    log.write.parquet(f"{root}/log/attempt={attempt}")
    pending.select("export_id", "exported_at", F.current_timestamp().alias("applied_at"), "loaded_rows", "loaded_until",
                   F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{root}/started")
    _finish(spark, root, attempt, kg_per_tray)
    return count


def _unfinished(spark: SparkSession, root: str) -> list[str]:
    """Attempts whose changes are written but not all carried out, oldest first."""
    if not jobs._exists(spark, f"{root}/started"):
        return []
    started = spark.read.parquet(f"{root}/started").groupBy("attempt").agg(F.min("applied_at").alias("at"))
    if jobs._exists(spark, f"{root}/finished"):
        started = started.join(spark.read.parquet(f"{root}/finished"), "attempt", "left_anti")
    return [r["attempt"] for r in started.orderBy("at").collect()]


def _stored_versions(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """The stored versions of the sheet rows that incoming holds."""
    schema = jobs._current_table_schema()
    if not jobs._exists(spark, f"{root}/records"):
        return spark.createDataFrame([], schema)
    block = F.floor(F.col("row_no") / F.lit(jobs.DEFAULT_BLOCK_ROWS)).cast("long").alias("row_block")
    stored = spark.read.schema(schema).parquet(f"{root}/records")
    return stored.join(incoming.select(block, "row_no").distinct(), ["row_block", "row_no"], "left_semi")


def _changes(spark: SparkSession, root: str, attempt: str) -> DataFrame:
    return spark.read.parquet(f"{root}/changes/attempt={attempt}")


def _finish(spark: SparkSession, root: str, attempt: str, kg_per_tray: float) -> None:
    """Carry out an attempt's changes; doing so twice gives the same tables."""
    changes = _changes(spark, root, attempt)
    latest = changes.where("latest").select("row_no", "after.*")
    days = materialize(changes.select(F.explode(F.filter(F.array("before", "after"), lambda s: s.isNotNull())).alias("s")).select(
        "s.work_date").distinct())
    jobs.upsert_current(spark, latest, f"{root}/records")
    # One value per changed day, so that only their partitions are read.
    wanted = [r["work_date"] for r in days.collect()]
    touched = F.col("work_date").isin([d for d in wanted if d is not None])
    if None in wanted:
        touched = touched | F.col("work_date").isNull()
    unchanged = read_records_by_date(spark, root).where(touched).join(latest.select("row_no"), "row_no", "left_anti")
    _replace_days(unchanged.select(*RECORD_COLUMNS).union(latest.select(*RECORD_COLUMNS)), days, f"{root}/by_date")
    dated = read_records_by_date(spark, root).where(touched & F.col("work_date").isNotNull())
    dated_days = days.where("work_date is not null")
    for name, table in jobs.daily_report_tables(dated, kg_per_tray).items():
        _replace_days_in_months(table, dated_days, f"{root}/reports/{name}")
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{root}/finished")


# DuckDB SQL stating the log and the history after all exports, for the tests; kg_per_tray = 10.
_STATE = ("{'d': work_date, 't': trays, 'v': {'a': recorded_at, 'b': crew, 'c': product, 'e': size_grade, "
          "'f': quality, 'g': cart_no, 'h': lot, 'i': trays}}")
_SQL_VERSIONS = f"""
WITH versions AS (
    SELECT {SQL_CLEAN_COLUMNS}, exported_at FROM (
        SELECT *, row_number() OVER (PARTITION BY row_no, export_id ORDER BY ingested_at DESC, {SQL_RAW_TIE_BREAK}) AS copy
        FROM ({SQL_RAW_WITH_META}) WHERE exported_at IS NOT NULL) WHERE copy = 1)
"""
SHEET_HISTORY_SQL = _SQL_VERSIONS + f"""
, states AS (SELECT *, {_STATE}.v AS now, lag({_STATE}.v) OVER (PARTITION BY row_no ORDER BY exported_at, export_id) AS past FROM versions)
SELECT row_no, export_id, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY row_no ORDER BY exported_at, export_id) AS valid_to,
       recorded_at, work_date, crew, product, size_grade, quality, cart_no, lot, trays
FROM states WHERE past IS NULL OR now IS DISTINCT FROM past
"""
RESTATED_DAYS_SQL = _SQL_VERSIONS + f"""
, changes AS (
    SELECT export_id, exported_at, {_STATE} AS new,
           lag({_STATE}) OVER (PARTITION BY row_no ORDER BY exported_at, export_id) AS old
    FROM versions),
effects AS (
    SELECT export_id, exported_at, new.d AS work_date, 0 AS added, 0 AS removed, 1 AS corrected, new.t - old.t AS trays
    FROM changes WHERE old IS NOT NULL AND new.d = old.d AND new.v IS DISTINCT FROM old.v
    UNION ALL SELECT export_id, exported_at, new.d, 1, 0, 0, new.t FROM changes WHERE old IS NULL OR new.d IS DISTINCT FROM old.d
    UNION ALL SELECT export_id, exported_at, old.d, 0, 1, 0, -old.t FROM changes
    WHERE old IS NOT NULL AND new.d IS DISTINCT FROM old.d),
days AS (
    SELECT export_id, exported_at, work_date, sum(added) AS added, sum(removed) AS removed, sum(corrected) AS corrected,
           sum(trays) AS trays
    FROM effects WHERE work_date IS NOT NULL GROUP BY ALL),
totals AS (SELECT *, sum(trays) OVER (PARTITION BY work_date ORDER BY exported_at, export_id) AS after FROM days)
SELECT export_id, work_date, CAST(added AS BIGINT) AS added, CAST(removed AS BIGINT) AS removed,
       CAST(corrected AS BIGINT) AS corrected, (after - trays) * 10.0 / 1000.0 AS tonnes_before,
       after * 10.0 / 1000.0 AS tonnes_after
FROM totals
"""
