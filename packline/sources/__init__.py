"""Readers and writers: stored tables, export files, discharge entries, listing exports."""

from packline.sources.tables import Tables, load_tables
from packline.sources.exports import header_check, read_export_files, validate_headers
from packline.sources.discharge import (
    discharge_corrections,
    discharge_rejects,
    load_discharge,
    write_discharge,
)

__all__ = [
    "Tables", "load_tables", "header_check", "read_export_files", "validate_headers",
    "discharge_corrections", "discharge_rejects", "load_discharge", "write_discharge",
    
]
