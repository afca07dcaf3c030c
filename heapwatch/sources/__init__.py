"""Readers and writers for metric exports and panels."""

from heapwatch.sources.exports import (
    export_path,
    read_export,
    read_export_csv,
    read_exports,
)
from heapwatch.sources.panel_files import read_panel_csv, write_parquet, write_single_csv

__all__ = [
    "export_path",
    "read_export",
    "read_export_csv",
    "read_exports",
    "read_panel_csv",
    "write_parquet",
    "write_single_csv",
]
