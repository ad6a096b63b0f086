"""Structured Streaming jobs over response rows as they are loaded."""

from packline.streaming.ingest import (
    read_kpi_table,
    read_lot_day_table,
    response_stream,
    start_current_records_stream,
    start_daily_kpis_stream,
    start_late_rows_stream,
    start_lot_tonnes_stream,
)

__all__ = [
    "read_kpi_table", "read_lot_day_table", "response_stream", "start_current_records_stream",
    "start_daily_kpis_stream", "start_late_rows_stream", "start_lot_tonnes_stream",
]
