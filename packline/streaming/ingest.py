"""Streaming ingest of response rows, and tables kept current as rows arrive.

Rows land as Parquet files in a folder; a file-source stream reads them
with a fixed schema, and every micro-batch is applied to tables with plain
DataFrame writes inside foreachBatch:

* the current records table (see plans.jobs.upsert_current) takes each row
  if its version is newer than the stored one; applying a batch twice
  changes nothing, so a batch replayed after a restart is harmless;
* derived per-day tables are recomputed only for the days a batch touches:
  the days of the new versions and of the versions they replace.  Those
  days are written to a log keyed by batch id before the upsert, so a
  replayed batch still knows which days its first attempt moved rows out of.

Stream progress lives in the query's checkpoint folder; all state lives in
the tables themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from packline.functions import tonnes_of
from packline.operators.cleaning import export_meta
from packline.plans import daily
from packline.plans.jobs import (
    DEFAULT_BLOCK_ROWS,
    _exists,
    read_blocks,
    read_current_table,
    row_block,
    upsert_current,
    with_versions,
)
from packline.plans.quality import late_rows
from packline.schema import DEFAULT_KG_PER_TRAY, RESPONSES_SCHEMA
from packline.session import join_side_table, materialize
from packline.sources.sinks import write_partitioned

# The export registry: a table, or a function that reads it anew for every batch.
Exports = DataFrame | Callable[[], DataFrame]


def response_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Response rows as they land in landing_path (Parquet, raw layout), oldest files first."""
    return (
        spark.readStream.schema(RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_path)
    )


def _cleaned_batch(spark: SparkSession, batch: DataFrame, batch_id: int, exports: Exports,
                   pending_path: str, kg_per_tray: float, block_rows: int) -> tuple[DataFrame, list[int]]:
    """The batch's rows, and earlier ones that waited for their export, as cleaned versions.

    Also returns the blocks of the current table that hold them, found in the same pass over
    the batch as the rows that have to wait.

    Rows whose export is not registered yet are kept below pending_path, in one folder per
    batch that holds all rows still waiting after it; a replayed batch reads and writes the
    same folders as its first attempt.
    """
    registry = export_meta(exports() if callable(exports) else exports)
    columns = [field.name for field in RESPONSES_SCHEMA]
    schema = T.StructType([*RESPONSES_SCHEMA, T.StructField("batch_id", T.LongType())])
    rows, waited = batch.select(*columns), False
    if _exists(spark, pending_path):
        waiting = spark.read.schema(schema).parquet(pending_path).where(F.col("batch_id") < batch_id)
        last = waiting.agg(F.max("batch_id")).first()[0]
        if last is not None:
            waited = True
            rows = rows.unionByName(waiting.where(F.col("batch_id") == last).select(*columns))
    rows = join_side_table(rows, registry.withColumn("registered", F.lit(True)), "export_id", "left")
    block, registered = row_block(block_rows), F.col("registered").isNotNull()
    found = rows.select(block.alias("row_block"), registered.alias("registered")).distinct().collect()
    blocks = [r["row_block"] for r in found if r["registered"] and r["row_block"] is not None]
    # Only these blocks are merged, so a row of another one waits even if its export is registered meanwhile.
    ready = registered & (F.col("row_no").isNull() | block.isin(blocks))
    if waited or not all(r["registered"] for r in found):
        # A row without an export number marks that a batch left nothing waiting.
        nothing = spark.createDataFrame([tuple(None for _ in columns)], RESPONSES_SCHEMA)
        unready = rows.where(~ready & F.col("export_id").isNotNull()).select(*columns)
        write_partitioned(unready.unionByName(nothing).withColumn(
            "batch_id", F.lit(batch_id).cast("long")), pending_path, "batch_id")
    return with_versions(rows.where(ready), kg_per_tray), blocks


def _retry_waiting(spark: SparkSession, pending_path: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Apply rows that waited for their export, before a stream starts and without new rows."""
    if _exists(spark, pending_path):
        apply(spark.createDataFrame([], RESPONSES_SCHEMA), 2**62)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_path: str,
           name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(handler).start()


def start_current_records_stream(spark: SparkSession, responses: DataFrame, exports: Exports,
                                 table_path: str, checkpoint_path: str,
                                 kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                                 block_rows: int = DEFAULT_BLOCK_ROWS,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep the current records table up to date from a stream of response rows.

    Rows of an export that is not in exports wait beside the table until it is; pass a
    function that reads the registry to have it looked up for every batch.
    """
    pending = f"{table_path}_waiting"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows, blocks = _cleaned_batch(spark, batch, batch_id, exports, pending, kg_per_tray, block_rows)
        upsert_current(spark, rows, table_path, block_rows, blocks)

    _retry_waiting(spark, pending, apply)
    return _start(responses, apply, checkpoint_path, "current_records", available_now)


_DATES_SCHEMA = T.StructType([T.StructField("work_date", T.DateType())])


def _touched_dates(spark: SparkSession, incoming: DataFrame, table_path: str, log_path: str,
                   batch_id: int, blocks: list[int]) -> list:
    """Days of the incoming versions and of the stored versions they may replace.

    Logged under the batch id before the upsert and merged with any earlier
    log of the same batch, so a replay after a stop recomputes every day the
    first attempt touched.
    """
    dates = incoming.select("work_date")
    if _exists(spark, table_path):
        stored = read_blocks(spark, table_path, blocks).select("row_no", F.col("work_date").alias("stored_date"))
        both = incoming.select("row_no", "work_date").join(stored, "row_no", "left")
        dates = both.select(F.explode(F.array("work_date", "stored_date")).alias("work_date"))
    entry = f"{log_path}/batch_id={batch_id}"
    if _exists(spark, entry):
        dates = dates.unionByName(spark.read.parquet(entry).select("work_date"))
    found = sorted({r["work_date"] for r in dates.where(F.col("work_date").isNotNull()).distinct().collect()})
    # Each attempt adds its own folder, so the log is only ever appended to.
    attempt = f"{entry}/attempt={uuid.uuid4().hex}"
    spark.createDataFrame([(d,) for d in found], _DATES_SCHEMA).write.mode("errorifexists").parquet(attempt)
    return found


def _recompute_days(spark: SparkSession, table_path: str, days: list, out_path: str,
                    aggregate: Callable[[DataFrame], DataFrame], tombstone: Callable[[DataFrame], DataFrame]
                    ) -> None:
    """Rewrite the date partitions of out_path for the given days from the current table.

    A day left without records gets one tombstone row (records = 0) so that
    its partition is replaced too; readers skip tombstones.
    """
    if not days:
        return
    current = read_current_table(spark, table_path).where(F.col("work_date").isin(days))
    fresh = materialize(aggregate(current))
    day_rows = spark.createDataFrame([(d,) for d in days], _DATES_SCHEMA)
    missing = day_rows.join(fresh.select("work_date").distinct(), "work_date", "left_anti")
    write_partitioned(fresh.unionByName(tombstone(missing)), out_path, ["work_date"])


def _kpi_tombstones(days: DataFrame) -> DataFrame:
    return days.select(
        "work_date",
        F.lit(None).cast("double").alias("trays"), F.lit(None).cast("double").alias("tonnes"),
        F.lit(None).cast("long").alias("lots"), F.lit(None).cast("long").alias("crews"),
        F.lit(None).cast("double").alias("carts"), F.lit(0).cast("long").alias("records"),
    )


def _lot_days(records: DataFrame, kg_per_tray: float) -> DataFrame:
    return (
        records.groupBy("lot", "work_date")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("trays").alias("trays"))
        .select("lot", "work_date", "records", "trays", tonnes_of("trays", kg_per_tray).alias("tonnes"))
    )


def _lot_day_tombstones(days: DataFrame) -> DataFrame:
    return days.select(
        F.lit(None).cast("string").alias("lot"), "work_date", F.lit(0).cast("long").alias("records"),
        F.lit(None).cast("double").alias("trays"), F.lit(None).cast("double").alias("tonnes"),
    )


def _start_day_table_stream(spark: SparkSession, responses: DataFrame, exports: Exports,
                            state_path: str, checkpoint_path: str, name: str,
                            aggregate: Callable[[DataFrame], DataFrame],
                            tombstone: Callable[[DataFrame], DataFrame],
                            kg_per_tray: float, block_rows: int, available_now: bool) -> StreamingQuery:
    table_path = f"{state_path}/current_records"
    out_path = f"{state_path}/{name}"
    log_path = f"{state_path}/touched_days"

    def apply(batch: DataFrame, batch_id: int) -> None:
        incoming, blocks = _cleaned_batch(
            spark, batch, batch_id, exports, f"{state_path}/waiting", kg_per_tray, block_rows)
        days = _touched_dates(spark, incoming, table_path, log_path, batch_id, blocks)
        upsert_current(spark, incoming, table_path, block_rows, blocks)
        _recompute_days(spark, table_path, days, out_path, aggregate, tombstone)

    _retry_waiting(spark, f"{state_path}/waiting", apply)
    return _start(responses, apply, checkpoint_path, name, available_now)


def start_daily_kpis_stream(spark: SparkSession, responses: DataFrame, exports: Exports,
                            state_path: str, checkpoint_path: str,
                            kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                            block_rows: int = DEFAULT_BLOCK_ROWS,
                            available_now: bool = True) -> StreamingQuery:
    """Keep daily headline figures current; read them with read_kpi_table(state_path)."""
    return _start_day_table_stream(
        spark, responses, exports, state_path, checkpoint_path, "daily_kpis",
        lambda records: daily.kpis_by_day(records, kg_per_tray, count_records=True), _kpi_tombstones,
        kg_per_tray, block_rows, available_now,
    )


def start_lot_tonnes_stream(spark: SparkSession, responses: DataFrame, exports: Exports,
                            state_path: str, checkpoint_path: str,
                            kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                            block_rows: int = DEFAULT_BLOCK_ROWS,
                            available_now: bool = True) -> StreamingQuery:
    """Keep tonnes per (lot, day) current; read them with read_lot_day_table(state_path)."""
    return _start_day_table_stream(
        spark, responses, exports, state_path, checkpoint_path, "lot_tonnes",
        lambda records: _lot_days(records, kg_per_tray), _lot_day_tombstones,
        kg_per_tray, block_rows, available_now,
    )


def _day_table(spark: SparkSession, path: str, tombstone: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored table, or one without rows while no day has had records."""
    empty = tombstone(spark.createDataFrame([], _DATES_SCHEMA))
    return spark.read.schema(empty.schema).parquet(path) if _exists(spark, path) else empty


def read_kpi_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The daily KPI table kept by start_daily_kpis_stream, without tombstones."""
    return (
        _day_table(spark, f"{state_path}/daily_kpis", _kpi_tombstones)
        .where(F.col("records") > 0)
        .select("work_date", "trays", "tonnes", "lots", "crews", "carts")
    )


def read_lot_day_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The (lot, day) tonnes table kept by start_lot_tonnes_stream, without tombstones."""
    return (
        _day_table(spark, f"{state_path}/lot_tonnes", _lot_day_tombstones)
        .where(F.col("records") > 0)
        .select("lot", "work_date", "records", "trays", "tonnes")
    )


def start_late_rows_stream(responses: DataFrame, out_path: str, checkpoint_path: str,
                           after_hours: float = 48.0, available_now: bool = True) -> StreamingQuery:
    """Append rows that arrive more than after_hours after being recorded to an alert table.

    A stateless filter into Spark's file sink, whose commit log makes every
    flagged row appear exactly once across restarts.
    """
    writer = (
        late_rows(responses, after_hours)
        .writeStream.queryName("late_rows")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
