"""Report exports: comparison CSV and JSON per table pair, and the access-matrix CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.text import distinct_headers

# The nine lines of a pair's comparison CSV: metric name and summary column.
COMPARISON_METRICS = [
    ("fields_left", "left_fields"), ("fields_right", "right_fields"),
    ("fields_common", "common"), ("fields_only_left", "only_left"),
    ("fields_only_right", "only_right"), ("fields_retyped", "retyped"),
    ("rows_left", "left_rows"), ("rows_right", "right_rows"), ("rows_diff", "row_diff"),
]

COMPARISON_JSON_SCHEMA = (
    "pair_id bigint, left_ref string, right_ref string, left_fields bigint, right_fields bigint, "
    "common bigint, only_left bigint, only_right bigint, retyped bigint, "
    "only_left_fields array<string>, only_right_fields array<string>, "
    "type_differences array<struct<field_path:string,left_type:string,right_type:string>>")

MATRIX_FIRST_HEADER = "Dataset"


def export_comparison_csv(summary: DataFrame, path: str) -> None:
    """Write one ``metric,value`` CSV of nine lines per pair, under ``pair_id=<id>/``.

    All lines of a pair are moved to one task, so each pair folder holds a
    single file, in metric order. The pairs are spread over every core (an
    explicit partition count, which adaptive execution does not merge), since
    the cost of this write is creating one file per pair.
    """
    lines = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("metric"),
                               F.col(col).cast("bigint").alias("value"))
                      for i, (name, col) in enumerate(COMPARISON_METRICS)])
    stacked = (summary.select("pair_id", F.explode(lines).alias("line"))
               .select("pair_id", "line.position", "line.metric", "line.value"))
    parallelism = summary.sparkSession.sparkContext.defaultParallelism
    (stacked.repartition(parallelism, "pair_id").sortWithinPartitions("pair_id", "position")
     .drop("position")
     .write.mode("errorifexists").partitionBy("pair_id").option("header", True).csv(path))


def read_comparison_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comparison CSV files read back as (pair_id, metric, value)."""
    return (spark.read.schema("metric string, value bigint, pair_id bigint")
            .option("header", True).csv(path)
            .select("pair_id", "metric", "value"))


def export_comparison_json(documents: DataFrame, path: str) -> None:
    """Write one JSON document (one line) per compared pair."""
    documents.write.mode("errorifexists").json(path)


def read_comparison_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPARISON_JSON_SCHEMA).json(path)


def export_access_matrix(cells: DataFrame, path: str) -> list[str]:
    """Write the access matrix as CSV: ``Dataset`` then principal labels in order.

    ``cells`` is the long form (dataset_id, principal_order, label, mark). Every
    part file carries the header, in which labels that differ only in case are
    numbered. Returns the header.
    """
    order = (cells.select("principal_order", "label").distinct().orderBy("principal_order")
             .collect())
    positions = [row.principal_order for row in order]
    header = distinct_headers([MATRIX_FIRST_HEADER, *(row.label for row in order)])
    wide = (cells.groupBy("dataset_id").pivot("principal_order", positions)
            .agg(F.first("mark")).orderBy("dataset_id"))
    (wide.toDF(*header)
     .write.mode("errorifexists").option("header", True).option("emptyValue", "").csv(path))
    return header


def read_access_matrix(spark: SparkSession, path: str) -> DataFrame:
    """The access-matrix CSV read back; empty cells are empty strings."""
    wide = spark.read.option("header", True).csv(path)
    return wide.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in wide.columns])
