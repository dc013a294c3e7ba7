"""Daily audited calls per dataset, maintained over audit records as they are delivered.

The audit export delivers some calls twice and some late, in any order. Each
micro-batch stores the ids of the calls it brings, by day, leaving out those
that an earlier batch stored; readers count them. No call is ever too late, and
a batch that runs again rewrites its own folder, so a restart neither loses nor
doubles a call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakewatch import schemas
from lakewatch.operators import audit
from lakewatch.sinks.tables import path_exists
from lakewatch.streaming.last_sync import stream_table

FILE_CALLS = 5_000_000
CALL_KEY = ["usage_date", "project_id", "dataset_id", "insert_id"]
CALLS_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()), T.StructField("dataset_id", T.StringType()),
    T.StructField("insert_id", T.StringType()), T.StructField("batch", T.LongType()),
    T.StructField("usage_date", T.DateType())])


def audited_calls(audit_log: DataFrame, service: str = audit.AUDITED_SERVICE) -> DataFrame:
    """Day, referenced dataset and id of successful calls; valid on a stream."""
    return (audit_log.filter((F.col("serviceName") == service) & audit.succeeded()
                             & audit.ref_project().isNotNull() & audit.ref_dataset().isNotNull())
            .select(F.to_date("timestamp").alias("usage_date"),
                    audit.ref_project().alias("project_id"),
                    audit.ref_dataset().alias("dataset_id"), "insert_id"))


def store_calls(calls: DataFrame, output: str, batch_id: int) -> None:
    """Write the calls that no earlier batch stored, under the batch's own folder.

    Only the days of the new calls are read for that check. Each day gets one file,
    and one more for every ``FILE_CALLS`` calls of the batch.
    """
    fresh = calls.distinct().persist()
    try:
        _store_fresh(fresh, output, batch_id)
    finally:
        fresh.unpersist()


def _store_fresh(fresh: DataFrame, output: str, batch_id: int) -> None:
    spark, files = fresh.sparkSession, fresh.count() // FILE_CALLS + 1
    if path_exists(spark, output):
        days = fresh.select("usage_date").distinct()
        known = (_stored(spark, output).filter(F.col("batch") < batch_id)
                 .join(days, "usage_date", "left_semi").select(*CALL_KEY))
        same = [fresh[name].eqNullSafe(known[name]) for name in CALL_KEY]
        fresh = fresh.join(known, same, "left_anti")
    spread = fresh.repartition("usage_date", F.pmod(F.xxhash64("insert_id"), F.lit(files)))
    spread.write.mode("overwrite").partitionBy("usage_date").parquet(f"{output}/batch={batch_id}")


def _stored(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(CALLS_SCHEMA).parquet(output)


def start_daily_usage_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream over an audit table: one file, or a folder that files arrive in."""
    log = stream_table(spark, source, schemas.AUDIT_LOG, max_files_per_trigger)
    writer = (audited_calls(log).writeStream
              .foreachBatch(lambda batch, number: store_calls(batch, output, number))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_usage(spark: SparkSession, output: str) -> DataFrame:
    """The current number of distinct calls per day and dataset."""
    calls = (_stored(spark, output) if path_exists(spark, output)
             else spark.createDataFrame([], CALLS_SCHEMA))
    return calls.groupBy("usage_date", "project_id", "dataset_id").agg(
        F.countDistinct("insert_id").alias("calls"))
