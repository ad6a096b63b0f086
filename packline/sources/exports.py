"""Export files of the form sheet and the checks on their headers.

Each export is a CSV file whose first line holds the source headers.  Exports
taken at different times may lack an optional column, carry extra columns or
have two columns swapped, so files are read by header name, never by
position.  The export registry (response_exports) records every file's header.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packline.operators.projection import ensure_columns
from packline.session import fits_broadcast
from packline.schema import (
    KNOWN_HEADERS,
    OPTIONAL_COLUMNS,
    OPTIONAL_HEADERS,
    REQUIRED_HEADERS,
    SOURCE_TO_CANONICAL,
    TEXT_COLUMNS,
)


def _absent(header: Column, names: list[str]) -> Column:
    wanted = F.array(*[F.lit(n) for n in names])
    return F.filter(wanted, lambda name: ~F.array_contains(header, name))


def header_check(exports: DataFrame) -> DataFrame:
    """One row per export: missing required and optional headers, extra headers, status.

    Header names are compared exactly.  Lists keep the order of the standard
    header (missing ones) or of the file (extra ones) and are never null.
    """
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    known = F.array(*[F.lit(n) for n in KNOWN_HEADERS])
    return (
        exports
        .select(
            "export_id",
            _absent(header, REQUIRED_HEADERS).alias("missing_required"),
            _absent(header, OPTIONAL_HEADERS).alias("missing_optional"),
            F.filter(header, lambda name: ~F.array_contains(known, name)).alias("extra"),
        )
        .withColumn("status", F.when(F.size("missing_required") > 0, "error").otherwise("ok"))
    )


class MissingColumnError(ValueError):
    """An export lacks a column without which its rows cannot be loaded."""


def validate_headers(exports: DataFrame, max_reported: int = 20) -> None:
    """Raise MissingColumnError naming the missing required column of any export.

    Only the offending exports (at most max_reported) reach the driver.
    """
    bad = (
        header_check(exports)
        .where(F.col("status") == "error")
        .select("export_id", "missing_required")
        .orderBy("export_id")
        .limit(max_reported)
        .collect()
    )
    if bad:
        detail = "; ".join(
            f"export {r['export_id']} lacks {', '.join(r['missing_required'])}" for r in bad
        )
        raise MissingColumnError(f"required column missing: {detail}")


def _plain_name(name: Column) -> Column:
    """A file's own name; Spark names files as URIs, in which spaces and the like are escaped."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_export_files(spark: SparkSession, folder: str, registry: DataFrame) -> DataFrame:
    """Read CSV export files by header name into the raw responses layout.

    registry has one row per file: export_id, file_name (relative to folder)
    and header (the file's source headers in file order).  Files sharing a
    header are read together with an explicit all-text schema in that order;
    the groups are then aligned by canonical name, so swapped columns land
    right and absent optional columns are null.  row_no is the sheet row of
    each line (2 for the first response).  Extra columns are dropped.
    """
    validate_headers(registry)
    shapes = [r["header"] for r in registry.select("header").distinct().collect()]
    base = folder.rstrip("/")
    parts = []
    for header in shapes:
        files = registry.where(F.col("header") == F.array(*[F.lit(h) for h in header]))
        names = [r["file_name"] for r in files.select("file_name").collect()]
        if not names:
            continue
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        raw = (
            spark.read.schema(schema)
            .options(header=True, multiLine=True, escape='"', enforceSchema=True, mode="PERMISSIVE")
            .csv([f"{base}/{n}" for n in names])
        )
        keep = [
            F.col(f"c{i}").alias(SOURCE_TO_CANONICAL[h])
            for i, h in enumerate(header) if h in SOURCE_TO_CANONICAL
        ]
        part = raw.select(
            *keep,
            _plain_name(F.element_at(F.split(F.input_file_name(), "/"), -1)).alias("file_name"),
            F.monotonically_increasing_id().alias("_line"),
        )
        parts.append(part)
    if not parts:
        raise ValueError(f"no export files registered for {folder}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    rows = ensure_columns(rows, list(SOURCE_TO_CANONICAL.values()), None)
    names = registry.select(F.element_at(F.split("file_name", "/"), -1).alias("file_name"), "export_id")
    # A multi-line CSV file is read start to end by one task, so the ids grow
    # along the file; the line number is the distance from the file's first id.
    # One small aggregate per file, no sort of the rows.
    first_line = rows.groupBy("file_name").agg(F.min("_line").alias("_first"))
    return (
        rows.join(first_line, "file_name")
        .join(F.broadcast(names) if fits_broadcast(names) else names, "file_name")
        .select(
            (F.col("_line") - F.col("_first") + F.lit(2)).cast("long").alias("row_no"),
            "export_id", *SOURCE_TO_CANONICAL.values(),
            F.lit(None).cast("string").alias("notes"),
            F.current_timestamp().alias("ingested_at"),
        )
    )


FILE_HEADERS_SCHEMA = "file_name string, header array<string>"


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """file_name and header of every file in a folder, hidden ones left out.

    Only the first line of each file is read here (more where a header cell holds a line break).
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(conf)

    def header(path) -> list[str]:
        stream = fs.open(path)
        try:
            reader, line, text = jvm.org.apache.hadoop.util.LineReader(stream), jvm.org.apache.hadoop.io.Text(), ""
            while reader.readLine(line) > 0:
                text += line.toString() + "\n"
                if text.count('"') % 2 == 0:
                    break
            return next(csv.reader(text.removeprefix("\ufeff").splitlines(keepends=True)), [])
        finally:
            stream.close()

    paths = [s.getPath() for s in fs.listStatus(base) if s.isFile() and not s.getPath().getName().startswith((".", "_"))]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(header, paths))
    return spark.createDataFrame([(p.getName(), h) for p, h in zip(paths, headers)], FILE_HEADERS_SCHEMA)


def refused_files(headers: DataFrame) -> DataFrame:
    """Files that lack a required column, with the columns that they lack."""
    missing = _absent(F.col("header"), REQUIRED_HEADERS)
    return headers.select("file_name", missing.alias("missing_required")).where(F.size("missing_required") > 0)


def read_files_by_header(spark: SparkSession, folder: str, headers: DataFrame) -> DataFrame:
    """The raw rows of all files that have the required columns: file_name, form cells, header flags.

    Each file's columns are matched by its own header, of repeated names the first.  Files with
    the same header are read together; a file with line breaks in its cells is read by one task.
    """
    accepted = headers.join(refused_files(headers), "file_name", "left_anti").collect()
    shapes: dict[tuple[str, ...], list[str]] = {}
    for row in accepted:
        shapes.setdefault(tuple(row["header"]), []).append(row["file_name"])
    flags = [f"has_{c}" for c in OPTIONAL_COLUMNS]
    rows = spark.createDataFrame([], ", ".join(
        ["file_name string", *[f"{c} string" for c in TEXT_COLUMNS], *[f"{f} boolean" for f in flags]]))
    for header, names in shapes.items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        # Names are taken as they are, not as patterns.
        paths = [f"{folder.rstrip('/')}/" + re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in names]
        raw = spark.read.schema(schema).options(header=True, multiLine=True, escape='"').csv(paths)
        cells = {SOURCE_TO_CANONICAL[h]: F.col(f"c{header.index(h)}") for h in header if h in SOURCE_TO_CANONICAL}
        rows = rows.union(raw.select(
            _plain_name(F.col("_metadata.file_name")).alias("file_name"), *[cells.get(c, F.lit(None).cast("string")).alias(c) for c in TEXT_COLUMNS],
            *[F.lit(c in cells).alias(f) for c, f in zip(OPTIONAL_COLUMNS, flags)]))
    return rows
