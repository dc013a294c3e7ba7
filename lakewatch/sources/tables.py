"""Parquet readers for the warehouse tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema (no inference)."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def scan_bronze_fleet(spark: SparkSession, source: str) -> DataFrame:
    """The load stamp of every loaded record of every company table.

    Only ``(project_id, table_name, _etl_synced)`` are declared, so the Parquet
    reader prunes every payload column. ``source`` is a Parquet file or a folder
    of files (for example partitioned by project and table); tables with no
    rows simply contribute nothing.
    """
    return spark.read.schema(schemas.BRONZE_STAMPS).parquet(source)


def _id_as_text(col: F.Column, dtype: T.DataType) -> F.Column:
    """Text form of a company id stored as text or as a number (no exponent)."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        whole = col == F.floor(col)
        return F.when(whole, col.cast("decimal(38,0)").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def scan_run_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """The ten columns of the loader's run records; empty and typed when unreadable.

    A company id stored as a number is turned into its text form, so a whole
    double 12345678.0 gives ``12345678`` rather than ``1.2345678E7``.
    """
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(source).schema.fields}
        missing = [name for name in schemas.RUN_SNAPSHOT.fieldNames() if name not in stored]
        if missing:
            raise ValueError(f"run records lack columns {missing}")
        # Only the id's stored type varies between loaders.
        kind = stored["company_id"]
        declared = T.StructType([T.StructField(f.name, kind if f.name == "company_id" else f.dataType)
                                 for f in schemas.RUN_SNAPSHOT.fields])
        return spark.read.schema(declared).parquet(source).withColumn(
            "company_id", _id_as_text(F.col("company_id"), kind))
    except Exception as error:
        if not _is_read_failure(error):
            raise
        return spark.createDataFrame([], schemas.RUN_SNAPSHOT)


def _is_read_failure(error: Exception) -> bool:
    name = type(error).__name__
    return name in {"AnalysisException", "ValueError", "Py4JJavaError", "IllegalArgumentException"}
