"""Continuously maintained latest load stamp per project and bronze table.

New bronze files arriving in a folder are read as a stream. The aggregate
state lives in the checkpoint, so a restarted query resumes after the last
committed batch and counts no row twice. The result is kept as a versioned
table: micro-batch N writes version N, made of the previous committed version
with the batch's updated keys replaced. A replayed batch rebuilds the same
version from the same predecessor, so the sink is idempotent, and readers
only ever read one committed version, however long the stream has run. Each
version holds one row per (project, table), so rewriting it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakewatch import schemas
from lakewatch.sinks.tables import is_file, latest_version, read_version, version_path

KEYS = ["project_id", "table_name"]
RESULT_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("max_sync", T.TimestampType()), T.StructField("rows", T.LongType())])


def last_sync_updates(stamps: DataFrame) -> DataFrame:
    """Latest stamp and stamped-row count per key; valid on a batch or a stream."""
    return stamps.groupBy(*KEYS).agg(
        F.max("_etl_synced").alias("max_sync"), F.count("_etl_synced").alias("rows"))


def merge_updates(spark: SparkSession, updates: DataFrame, output: str, batch_id: int,
                  keys: list[str] = KEYS, schema: T.StructType = RESULT_SCHEMA) -> None:
    """Write version ``batch_id``: the previous committed version with ``updates`` applied.

    Rows of the previous version whose key (NULL equal to NULL) has an update
    are replaced by it; the others are kept.
    """
    current = updates.select(*schema.fieldNames())
    previous = latest_version(spark, output, below=batch_id)
    if previous is not None:
        old = read_version(spark, output, schema, previous)
        same_key = F.lit(True)
        for key in keys:
            same_key = same_key & old[key].eqNullSafe(current[key])
        current = old.join(current, same_key, "left_anti").unionByName(current)
    current.write.mode("overwrite").parquet(version_path(output, batch_id))


def versioned_sink(output: str, keys: list[str], schema: T.StructType):
    """A ``foreachBatch`` function keeping a stream's updated rows as a versioned table."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its keys and its rows); keep it for both.
        batch.persist()
        try:
            merge_updates(batch.sparkSession, batch, output, batch_id, keys, schema)
        finally:
            batch.unpersist()
    return write_batch


def read_versioned_result(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a stream's result table (empty before the first)."""
    if latest_version(spark, output) is None:
        return spark.createDataFrame([], schema)
    return read_version(spark, output, schema)


def stream_table(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: all files of a folder, or the one file it is.

    Spark streams folders only, so a single file is picked from its folder by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, _, name = source.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def start_last_sync_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over a bronze table: one file, or a folder that files arrive in.

    With ``available_now`` the query processes what is there, in as many
    batches as ``max_files_per_trigger`` asks for, and stops; otherwise it
    keeps running and picks up new files.
    """
    updates = last_sync_updates(
        stream_table(spark, source, schemas.BRONZE_STAMPS, max_files_per_trigger))

    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(versioned_sink(output, KEYS, RESULT_SCHEMA))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_result(spark: SparkSession, output: str) -> DataFrame:
    """The current result: the newest committed version of the maintained table."""
    return read_versioned_result(spark, output, RESULT_SCHEMA)
