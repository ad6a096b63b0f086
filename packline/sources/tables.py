"""The stored input tables, one Parquet dataset each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from packline.schema import DISCHARGE_SCHEMA, EXPORTS_SCHEMA, REQUESTS_SCHEMA, RESPONSES_SCHEMA


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the four input tables of a folder."""

    responses: DataFrame
    exports: DataFrame
    discharge: DataFrame
    requests: DataFrame


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read with an explicit schema (no inference); form cells stay text."""
    return spark.read.schema(schema).parquet(path)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Open form_responses, response_exports, lot_discharge and report_requests."""
    base = folder.rstrip("/")
    return Tables(
        responses=_read(spark, f"{base}/form_responses.parquet", RESPONSES_SCHEMA),
        exports=_read(spark, f"{base}/response_exports.parquet", EXPORTS_SCHEMA),
        discharge=_read(spark, f"{base}/lot_discharge.parquet", DISCHARGE_SCHEMA),
        requests=_read(spark, f"{base}/report_requests.parquet", REQUESTS_SCHEMA),
    )
