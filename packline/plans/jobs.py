"""Batch jobs that write tables: ingest, sheet merge, daily reports, yield, export.

Jobs write below a folder given by the caller.  They cut lineage with
reliable checkpoints (in the session's checkpoint folder) where one result
feeds several writes, and replace only the partitions they rewrite.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packline.operators.aggregates import column_widths, product_series, tray_totals
from packline.operators.cleaning import clean_rows, cleaned_columns, export_meta, with_export_meta
from packline.operators.versions import latest_versions
from packline.plans import daily, yields
from packline.plans.records import SQL_CLEAN_COLUMNS, SQL_RAW_WITH_META, SQL_WITH_CURRENT, dated
from packline.schema import DEFAULT_KG_PER_TRAY, LISTING_COLUMNS, LISTING_HEADERS, RECORD_COLUMNS
from packline.session import join_side_table, materialize, shared_dir
from packline.sources.discharge import discharge_rejects, load_discharge
from packline.sources.exports import file_headers, read_files_by_header, refused_files, validate_headers
from packline.sources.sinks import export_listing_files, read_listing_files, write_partitioned

RECORD_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("work_date", T.DateType()),
    *[T.StructField(c, T.StringType()) for c in
      ["crew", "product", "size_grade", "quality", "cart_no", "lot"]],
    T.StructField("trays", T.DoubleType()),
    T.StructField("kg", T.DoubleType()),
    T.StructField("tonnes", T.DoubleType()),
])


def read_records_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned records table written by these jobs, in record column order."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


# ---------------------------------------------------------------- ingest

def ingest_responses(spark: SparkSession, responses: DataFrame, exports: DataFrame, out_path: str,
                     kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Check headers, clean every loaded row and write the table partitioned by work_date.

    Raises MissingColumnError, before anything is written, when an export
    lacks a required column.  Rows with no readable time go to the null
    date partition.  The rows given take the place of all stored rows of their
    exports; rows of other exports on the same dates stay.  Re-running over the
    same exports rewrites the same partitions with the same rows.
    """
    validate_headers(exports)
    rows = clean_rows(with_export_meta(responses, exports), kg_per_tray)
    if _exists(spark, out_path):
        rows = materialize(rows)
        dates, loaded = rows.select("work_date").distinct(), rows.select("export_id").distinct()
        stored = read_records_table(spark, out_path)
        others = stored.join(dates, stored["work_date"].eqNullSafe(dates["work_date"]), "left_semi").join(
            loaded, "export_id", "left_anti")
        # Materialized before the partitions it comes from are replaced.
        rows = materialize(rows.select(*RECORD_COLUMNS).unionByName(others.select(*RECORD_COLUMNS)))
    write_partitioned(rows, out_path, ["work_date"])
    return read_records_table(spark, out_path)


FILE_RECORD_COLUMNS = ["file_name", *RECORD_COLUMNS[2:]]


def load_export_files(spark: SparkSession, folder: str, out_dir: str,
                      kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Clean the rows of all export files in folder and write them; return what was written.

    Tables under out_dir: records (partitioned by work_date, with each row's file_name) and
    refused_files (files without a required column and what they lack).  The other files
    load all the same.  A folder without files gives empty tables.
    """
    headers = materialize(file_headers(spark, folder))
    refused_files(headers).write.parquet(f"{out_dir}/refused_files")
    raw = read_files_by_header(spark, folder, headers).withColumns(
        {"row_no": F.lit(None).cast("long"), "export_id": F.lit(None).cast("long")})
    records = raw.select("file_name", *cleaned_columns(kg_per_tray)).select(*FILE_RECORD_COLUMNS)
    write_partitioned(records, f"{out_dir}/records", "work_date")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/records").select(*FILE_RECORD_COLUMNS)


# ---------------------------------------------------------------- sheet merge

VERSION_COLUMNS = ["exported_at", "ingested_at", "source"]
TEXT_FIELDS = ["recorded_at", "crew", "product", "size_grade", "quality", "cart_no", "lot", "trays"]
UNCHANGED_TEXTS = ["crew", "product", "size_grade", "quality", "cart_no", "lot"]  # by cleaning, in most rows
DEFAULT_BLOCK_ROWS = 100_000
BLOCK_TASKS = 4  # that merge a block together


def _current_table_schema() -> T.StructType:
    return T.StructType([
        *RECORD_SCHEMA.fields,
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StructType([T.StructField(c, T.StringType()) for c in TEXT_FIELDS])),
        T.StructField("row_block", T.LongType()),
    ])


MANIFEST_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("loaded_until", T.TimestampType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current records table kept by merge_exports / the streaming ingest."""
    return read_records_table(spark, table_path)


def row_block(block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """The block of the current table that holds a sheet row."""
    return F.floor(F.col("row_no") / F.lit(block_rows)).cast("long")


def read_blocks(spark: SparkSession, table_path: str, blocks: list[int]) -> DataFrame:
    """The current table's rows in the given blocks, with their versions; other blocks are not read."""
    return spark.read.schema(_current_table_schema()).parquet(table_path).where(F.col("row_block").isin(blocks))


def upsert_current(spark: SparkSession, batch: DataFrame, table_path: str,
                   block_rows: int = DEFAULT_BLOCK_ROWS, blocks: list[int] | None = None) -> None:
    """Upsert cleaned rows carrying version columns into the current table by row_no.

    The table is partitioned by row_block = row_no div block_rows.  Sheet
    rows are numbered in arrival order, so a new export touches the last few
    blocks only; just those are read, merged and rewritten.  A row replaces
    the stored one only when its (exported_at, ingested_at, export_id) is
    greater, so applying the same rows again changes nothing.  Rows are never
    deleted, so a rewritten block never loses its last row.  A caller that knows
    the blocks of the batch's rows passes them, which saves a pass over the batch.

    Rows are shuffled once, by block, both to find the newest versions and to
    write them, and without what their other columns tell.  Blocks are replaced
    when all tasks have ended, so they can be read until then.
    """
    rows = batch.withColumn("row_block", row_block(block_rows))
    if _exists(spark, table_path):
        if blocks is None:
            blocks = [r["row_block"] for r in rows.select("row_block").distinct().collect()]
        rows = rows.unionByName(read_blocks(spark, table_path, blocks).select(*rows.columns))
    same = {c: F.nullif(F.col(c), F.col("source")[c]) for c in UNCHANGED_TEXTS}
    rows = rows.withColumns(same).drop("work_date", "tonnes").withColumn(
        "part", F.pmod("row_no", F.lit(BLOCK_TASKS))).repartition("row_block", "part")
    newest = latest_versions(rows, key=["row_block", "part", "row_no"], tie_break=("source",)).withColumns({
        **{c: F.coalesce(c, F.col("source")[c]) for c in UNCHANGED_TEXTS},
        "work_date": F.to_date("recorded_at"), "tonnes": F.col("kg") / F.lit(1000.0)})
    # Rows are sorted by day inside each block so that readers asking for some
    # days skip the other row groups.
    (
        newest.select(*[field.name for field in _current_table_schema()])
        .sortWithinPartitions("row_block", "work_date", "row_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("row_block")
        .parquet(table_path)
    )


def with_versions(rows_with_meta: DataFrame, kg_per_tray: float) -> DataFrame:
    """Cleaned rows plus what decides between versions: export and load time, raw texts."""
    return rows_with_meta.select(
        *cleaned_columns(kg_per_tray), "exported_at", "ingested_at",
        F.struct(*[F.col(c) for c in TEXT_FIELDS]).alias("source"),
    )


def pending_exports(spark: SparkSession, responses: DataFrame, exports: DataFrame, manifest_path: str,
                    exported_until: datetime | None = None) -> DataFrame:
    """Registered exports with rows that the manifest does not count yet: id, time, header, rows, last load."""
    loaded = responses.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.max("ingested_at").alias("loaded_until"))
    pending = exports.select("export_id", "exported_at", "header").join(loaded, "export_id")
    if exported_until is not None:
        pending = pending.where(F.col("exported_at") <= F.lit(exported_until))
    if _exists(spark, manifest_path):
        applied = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
        same = [pending[c].eqNullSafe(applied[c]) for c in ("export_id", "loaded_rows", "loaded_until")]
        pending = pending.join(applied, same, "left_anti")
    return materialize(pending)


def merge_exports(spark: SparkSession, responses: DataFrame, exports: DataFrame, table_path: str,
                  manifest_path: str, exported_until: datetime | None = None,
                  kg_per_tray: float = DEFAULT_KG_PER_TRAY,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Apply the exports with rows not yet applied (up to exported_until) to the current table.

    Pending exports are applied together: the winner of a sheet row depends
    only on export time and load time, so this equals applying them one by
    one in export-time order.  The manifest records how many rows of each export
    were applied and when the last one was loaded, so an export that has more
    rows by now is applied again.  It is written after the table; a run stopped
    in between re-applies exports harmlessly.  Returns the number of exports applied.
    """
    pending = pending_exports(spark, responses, exports, manifest_path, exported_until)
    count = pending.count()
    if count == 0:
        return 0
    rows = join_side_table(responses, export_meta(pending.select("export_id", "exported_at", "header")), "export_id", "inner")
    upsert_current(spark, with_versions(rows, kg_per_tray), table_path, block_rows)
    (
        pending.select("export_id", "exported_at", F.current_timestamp().alias("applied_at"),
                       "loaded_rows", "loaded_until")
        .write.mode("append").parquet(manifest_path)
    )
    return count


# ---------------------------------------------------------------- daily reports

def _write_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write a per-day table partitioned by month and return it as stored.

    One folder per month keeps files few; a large month is written by several tasks.
    The schema is given on reading, since a table without rows has no files.
    """
    write_partitioned(df.withColumn("work_month", F.date_format("work_date", "yyyy-MM")), path, "work_month")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_report_tables(records: DataFrame, kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> dict[str, DataFrame]:
    """The daily report's six tables by name, each keyed by work_date, for every day of dated records."""
    tables = {"kpis": daily.kpis_by_day(records, kg_per_tray)}
    for key in ("lot", "crew"):
        tables[f"{key}_summary"] = tray_totals(records, ["work_date", key], kg_per_tray).select(
            "work_date", key, "carts", "trays", "kg", "tonnes")
        tables[f"{key}_product_series"] = product_series(records, key, kg_per_tray, by=["work_date"])
    tables["lot_detail"] = records.groupBy("work_date", *daily.DETAIL_KEYS).agg(F.sum("trays").alias("trays")).select(
        "work_date", *daily.DETAIL_KEYS,
        (F.col("trays") * F.lit(float(kg_per_tray)) / F.lit(1000.0)).alias("tonnes"))
    return tables


def daily_report_batch(spark: SparkSession, records: DataFrame, out_dir: str,
                       kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Write the daily report of every dated day; return the KPI table.

    Tables under out_dir: those of daily_report_tables, partitioned by month.  The
    dated records are checkpointed once and shared by all six aggregates.
    """
    base = materialize(dated(records).select(
        "work_date", "lot", "crew", "product", "quality", "size_grade", "trays"))
    stored = {name: _write_by_month(table, f"{out_dir}/{name}")
              for name, table in daily_report_tables(base, kg_per_tray).items()}
    return stored["kpis"].select("work_date", "trays", "tonnes", "lots", "crews", "carts")


# ---------------------------------------------------------------- yield

def lot_yield_job(spark: SparkSession, records: DataFrame, entries: DataFrame, out_dir: str,
                  kg_per_tray: float = DEFAULT_KG_PER_TRAY) -> DataFrame:
    """Validate discharge, write accepted and refused entries, then the yield table.

    Tables under out_dir: discharge (accepted), discharge_rejects and
    lot_yield (partitioned by month).  Returns the yield table.
    """
    load_discharge(entries).write.mode("errorifexists").parquet(f"{out_dir}/discharge")
    discharge_rejects(entries).write.mode("errorifexists").parquet(f"{out_dir}/discharge_rejects")
    accepted_entries = spark.read.parquet(f"{out_dir}/discharge").withColumn(
        "entered_at", F.lit(None).cast("timestamp")
    )
    table = yields.lot_yield_batch(records, accepted_entries, kg_per_tray)
    return _write_by_month(table, f"{out_dir}/lot_yield").select(
        "lot", "work_date", "discharge_t", "packed_t", "yield_pct"
    )


# ---------------------------------------------------------------- listing export

class RoundTripError(RuntimeError):
    """Exported files do not read back to the rows that were written."""


def _fingerprint(df: DataFrame) -> tuple[int, int]:
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*[F.col(c) for c in LISTING_COLUMNS]).cast("decimal(38,0)")),
                   F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def export_listing(spark: SparkSession, records: DataFrame, out_dir: str, day: date = daily.DAY,
                   all_history: bool = False) -> DataFrame:
    """Export the listing of a day (or the whole history) as CSV under the source headers.

    Also writes the column-width profile (out_dir/widths) and checks that
    the files read back to the same rows (count and an order-free hash of
    every row); returns the rows read back.
    """
    shared_dir(spark)
    listing = daily.record_listing(records, day, all_history).checkpoint(eager=True)
    export_listing_files(listing, f"{out_dir}/listing")
    column_widths(listing, LISTING_COLUMNS, LISTING_HEADERS).write.mode("errorifexists").parquet(
        f"{out_dir}/widths"
    )
    back = read_listing_files(spark, f"{out_dir}/listing")
    if _fingerprint(back) != _fingerprint(listing):
        raise RoundTripError(f"listing files under {out_dir} do not read back to the exported rows")
    return back


# DuckDB SQL stating the KPI table of daily_report_batch, for the tests; kg_per_tray = 10.
DAILY_REPORT_BATCH_SQL = SQL_WITH_CURRENT + """
SELECT work_date, sum(trays) AS trays, sum(trays) * 10.0 / 1000.0 AS tonnes,
       count(DISTINCT lot) AS lots, count(DISTINCT crew) AS crews, sum(trays) / 50.0 AS carts
FROM current_records WHERE work_date IS NOT NULL GROUP BY work_date
"""

# DuckDB SQL stating the rows of load_export_files when every export lies in a file of its own.
LOAD_EXPORT_FILES_SQL = f"""
SELECT 'Respuestas de formulario ' || export_id || '.csv' AS file_name, * EXCLUDE (row_no, export_id)
FROM (SELECT {SQL_CLEAN_COLUMNS} FROM ({SQL_RAW_WITH_META})
      WHERE list_has_all(header, ['Marca temporal', 'Lote', 'Bandejas']))
"""
