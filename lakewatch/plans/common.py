"""Shared defaults and table loading for the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakewatch.session import use_utc
from lakewatch.sources import read_table

# Reporting instant used when a caller gives none. Production runs pass the
# time of the run; a fixed default keeps reports over stored data repeatable.
DEFAULT_AS_OF = datetime(2026, 10, 1, tzinfo=timezone.utc)
DEFAULT_ENVIRONMENT = "pro"
AUDITED_SERVICE = "bigquery.googleapis.com"

# The same instant as a DuckDB literal, for the SQL statements of the jobs.
AS_OF_SQL = "TIMESTAMPTZ '2026-10-01 00:00:00+00'"
AS_OF_DATE_SQL = "DATE '2026-10-01'"


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables of ``root`` with their declared schemas (UTC session)."""
    use_utc(spark)
    return [read_table(spark, root, name) for name in names]
