"""A twelve-row form export with known answers, built in memory.

The rows are invented for the tests; whitespace inside the values matters.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from packline.schema import DISCHARGE_SCHEMA, EXPORTS_SCHEMA, KNOWN_HEADERS, RESPONSES_SCHEMA
from packline.sources.tables import Tables

# recorded_at, crew, product, size_grade, quality, cart_no, lot, trays
GOLDEN_ROWS = [
    ("15/1/2024 8:05:00", "Norte", "Filete", "M", "A", "1", "007", "50"),
    ("15/01/2024 07:30:00", "Norte", "Aleta", "G", "A", " 2 ", " 007 ", "25"),
    ("15/1/2024 9:00:00", "Sur", "Filete", "M", "B", "3", "10", "100"),
    ("15/1/2024 9:10:00", "Sur ", "Filete", "M", "B", "3", "10", "4"),
    ("15/1/2024 10:00:00", "Sur", "Aleta", "G", "A", "4", "9", "n/a"),
    ("15/1/2024 11:00:00", "", "Filete", "", "", "", "", "15"),
    ("15/1/2024 23:59:59", "Norte", "Filete", "M", "A", "5", "9", "-10"),
    ("16/1/2024 0:00:00", "Norte", "Filete", "M", "A", "1", "007", "12.5"),
    ("8/1/2024 12:00:00", "Sur", "Aleta", "G", "B", "2", "5", "30"),
    ("7/1/2024 12:00:00", "Sur", "Aleta", "G", "B", "2", "5", "70"),
    ("31/2/2024 8:00:00", "Este", "Filete", "M", "A", "1", "007", "40"),
    ("3/2/2024 8:00:00", "Norte", "Filete", "M", "A", "1", "11", "12,5"),
]

GOLDEN_DISCHARGE = [("007", 1.5), ("10", 0.0), ("9", 0.5), ("99", 3.0)]

EXPORTED_AT = datetime(2024, 2, 10, 12, 0, tzinfo=timezone.utc)
INGESTED_AT = datetime(2024, 2, 10, 12, 5, tzinfo=timezone.utc)


def golden_tables(spark: SparkSession, header=None) -> Tables:
    header = list(KNOWN_HEADERS if header is None else header)
    responses = spark.createDataFrame(
        [(i + 2, 1, *row, None, INGESTED_AT) for i, row in enumerate(GOLDEN_ROWS)], RESPONSES_SCHEMA
    )
    exports = spark.createDataFrame(
        [(1, "respuestas.csv", "respuestas", EXPORTED_AT, header)], EXPORTS_SCHEMA
    )
    discharge = spark.createDataFrame(
        [(i + 1, lot, datetime(2024, 1, 15).date(), t, INGESTED_AT) for i, (lot, t) in enumerate(GOLDEN_DISCHARGE)],
        DISCHARGE_SCHEMA,
    )
    requests = spark.createDataFrame([], "request_id long")
    return Tables(responses=responses, exports=exports, discharge=discharge, requests=requests)
