"""Readers of the monitor's inputs, each with a declared schema."""

from lakewatch.sources.tables import (
    read_table, scan_bronze_fleet, scan_run_snapshot, table_path,
)

__all__ = ["read_table", "scan_bronze_fleet", "scan_run_snapshot", "table_path"]
