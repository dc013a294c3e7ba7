"""The streaming load-stamp aggregate: batch splits, restarts and the batch result agree."""

from __future__ import annotations

import os

import pytest

import datetime as dt

from lakewatch import schemas
from lakewatch.plans import audit, freshness
from lakewatch.streaming import (
    read_daily_usage, read_stream_result, start_daily_usage_stream, start_last_sync_stream,
)
from lakewatch.streaming.last_sync import merge_updates
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


def _split_bronze(spark, root, folder, parts):
    bronze = spark.read.parquet(f"{root}/bronze_rows.parquet")
    # Shuffle the arrival order so batches mix projects and tables.
    bronze.orderBy("record_id").repartition(parts).write.parquet(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_batch(spark, scale):
    root = data_root(scale)
    assert_same(freshness.stream_last_sync(spark, root), duck_for(root),
                freshness.STREAM_LAST_SYNC_SQL)


def test_many_batches_and_restart(spark, tmp_path):
    root = data_root("odd")
    source = str(tmp_path / "bronze")
    _split_bronze(spark, root, source, 6)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    first = start_last_sync_stream(spark, source, out, checkpoint, max_files_per_trigger=2)
    first.awaitTermination()
    # A second run over the same checkpoint finds nothing new and must not recount.
    again = start_last_sync_stream(spark, source, out, checkpoint, max_files_per_trigger=2)
    again.awaitTermination()
    versions = [name for name in os.listdir(out) if name.startswith("version=")]
    assert len(versions) >= 3
    assert_same(read_stream_result(spark, out), duck_for(root), freshness.STREAM_LAST_SYNC_SQL)


def test_replayed_batch_rewrites_its_own_version(spark, tmp_path):
    out = str(tmp_path / "out")
    schema = "project_id string, table_name string, max_sync timestamp, rows bigint"
    first = spark.createDataFrame([("p", "a", None, 0), ("p", "b", None, 1)], schema)
    second = spark.createDataFrame([("p", "b", None, 5), ("q", "c", None, 2)], schema)
    merge_updates(spark, first, out, 0)
    merge_updates(spark, second, out, 1)
    merge_updates(spark, second, out, 1)   # the same batch again after a stop
    got = sorted((r.project_id, r.table_name, r.rows) for r in
                 read_stream_result(spark, out).collect())
    assert got == [("p", "a", 0), ("p", "b", 5), ("q", "c", 2)]


# ---------------------------------------------------------------- daily audited calls

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_usage_stream_matches_batch(spark, scale):
    root = data_root(scale)
    assert_same(audit.stream_daily_usage(spark, root), duck_for(root),
                audit.STREAM_DAILY_USAGE_SQL)


def test_daily_usage_over_many_batches_and_a_restart(spark, tmp_path):
    root = data_root("odd")
    source = str(tmp_path / "audit")
    log = spark.read.parquet(f"{root}/audit_log.parquet")
    # Arrival order unrelated to event time, copies of a call in different files.
    log.repartition(5).write.parquet(source)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for _ in range(2):
        start_daily_usage_stream(spark, source, out, checkpoint,
                                 max_files_per_trigger=2).awaitTermination()
    assert_same(read_daily_usage(spark, out), duck_for(root), audit.STREAM_DAILY_USAGE_SQL)


def _audit_rows(spark, rows):
    """Made-up audit calls for the test: (insert id, event time, dataset)."""
    return spark.createDataFrame(
        [(i, t, t, "bigquery.googleapis.com", ("p", ds), ((ds,),),
          ("jobservice.insert", ("a@x.com",), None, None, "r")) for i, t, ds in rows],
        schemas.AUDIT_LOG)


def test_late_calls_and_repeated_deliveries(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("audit", "out", "checkpoint"))
    day = dt.datetime(2026, 9, 20, 12, tzinfo=dt.timezone.utc)
    first = [("a", day, "d"), ("b", day, "d"), ("a", day, "d")]         # 'a' delivered twice
    _audit_rows(spark, first).coalesce(1).write.parquet(f"{source}/part=1")
    start_daily_usage_stream(spark, source, out, checkpoint).awaitTermination()
    later = [("a", day, "d"),                                          # a third delivery
             ("c", day - dt.timedelta(hours=6), "d"),                  # hours late
             ("old", day - dt.timedelta(days=3), "d"),                 # days late
             ("e", day + dt.timedelta(days=1), "d")]
    _audit_rows(spark, later).coalesce(1).write.parquet(f"{source}/part=2")
    start_daily_usage_stream(spark, source, out, checkpoint).awaitTermination()
    got = sorted((r.usage_date.isoformat(), r.calls) for r in read_daily_usage(spark, out).collect())
    assert got == [("2026-09-17", 1), ("2026-09-20", 3), ("2026-09-21", 1)]


def test_tables_stored_as_folders_are_read_whole(spark, tmp_path):
    root = data_root("sf0.01")
    for name in ("bronze_rows", "audit_log"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(6).write.parquet(
            f"{tmp_path}/{name}.parquet")
    assert_same(freshness.stream_last_sync(spark, str(tmp_path)), duck_for(root),
                freshness.STREAM_LAST_SYNC_SQL)
    assert_same(audit.stream_daily_usage(spark, str(tmp_path)), duck_for(root),
                audit.STREAM_DAILY_USAGE_SQL)
