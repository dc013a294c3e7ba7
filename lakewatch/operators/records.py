"""The clean layer: each loaded record once, in its latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.operators.registry import bronze_tables

RECORD_KEY = ["project_id", "table_name", "record_id"]


def fed_rows(table_metadata: DataFrame, bronze_rows: DataFrame) -> DataFrame:
    """Loaded rows of the tables that are fed from bronze."""
    return bronze_rows.join(bronze_tables(table_metadata).select("table_name"), "table_name",
                            "left_semi")


def is_usable():
    """A row without a load stamp or payload says nothing about its record."""
    return F.col("_etl_synced").isNotNull() & F.col("payload").isNotNull()


def silver_records(rows: DataFrame) -> DataFrame:
    """The latest usable version of every record.

    Of several payloads with the latest stamp the greatest one counts, so that a
    rebuild gives the same table. Versions are reduced inside each task first.
    """
    return (rows.filter(is_usable()).groupBy(*RECORD_KEY)
            .agg(F.max(F.struct("_etl_synced", "payload")).alias("latest"))
            .select(*RECORD_KEY, F.col("latest._etl_synced").alias("synced_at"), "latest.payload"))


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """The unusable rows with the reason."""
    reason = F.when(F.col("_etl_synced").isNull(), "NO_LOAD_STAMP").otherwise("NO_PAYLOAD")
    return rows.filter(~is_usable()).withColumn("reason", reason)
