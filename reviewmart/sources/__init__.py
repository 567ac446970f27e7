"""Readers and writers for the raw sources and the warehouse."""

from reviewmart.sources.catalog import Sources, conform, read_parquet_source, read_sources
from reviewmart.sources.files import (
    read_business_json,
    read_checkin_json,
    read_csv_text,
    read_json_lines,
    read_tip_csv,
    write_csv_text,
    write_json_lines,
)

__all__ = [
    "Sources",
    "conform",
    "read_business_json",
    "read_checkin_json",
    "read_csv_text",
    "read_json_lines",
    "read_parquet_source",
    "read_sources",
    "read_tip_csv",
    "write_csv_text",
    "write_json_lines",
]
