"""Appends that stopped halfway, and how many files the writers leave; rows made up for the tests."""

from __future__ import annotations

import collections
import glob
from datetime import datetime, timezone

import pytest

from lakewatch.plans import access, audit, reviews
from tests.conftest import data_root

SCHEMA = "day date, run string, value int"


def days(spark, rows):
    return spark.createDataFrame([(datetime(2026, 9, d).date(), run, v) for d, run, v in rows], SCHEMA)


def test_a_half_stored_capture_is_completed(spark, tmp_path):
    root, table = data_root("sf0.001"), str(tmp_path / "db" / "access_snapshot")
    expected = access.run_access_audit(spark, root, target=str(tmp_path / "whole"))
    rows = collections.Counter(map(tuple, expected.collect()))
    access.create_database(spark, str(tmp_path / "db"))
    (expected.limit(len(rows) // 2).write.partitionBy("snapshot_date").parquet(table))
    for _ in range(2):
        got = access.run_access_audit(spark, root, target=str(tmp_path / "db"))
        assert collections.Counter(map(tuple, got.collect())) == rows


def test_new_capture_changes_are_stored_once(spark, tmp_path):
    root = data_root("sf0.001")
    first = reviews.compare_new_capture(spark, root, target=str(tmp_path)).count()
    assert first > 0
    reviews.compare_new_capture(spark, root, target=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "access_history")).count() == first


def test_stream_writes_few_files_a_day(spark, tmp_path):
    audit.stream_daily_usage(spark, data_root("sf0.01"), str(tmp_path / "stream"))
    files = collections.Counter(
        f.rsplit("/", 2)[1] for f in glob.glob(f"{tmp_path}/stream/**/usage_date=*/*.parquet",
                                               recursive=True))
    assert files and max(files.values()) <= 2


@pytest.mark.parametrize("kind", ["NEW_SENSITIVE_ACCESS", "IDLE_SERVICE_ACCOUNT", "ACCESS_ANOMALY"])
def test_alerts_tell_who_did_what(spark, kind):
    from lakewatch import schemas
    from lakewatch.operators import reviews as ops
    as_of = datetime(2026, 10, 1, tzinfo=timezone.utc)

    def grant(day, dataset, who):
        at = datetime(2026, 9, day, 2, tzinfo=timezone.utc)
        return (at.date(), at, "pro", "p1", dataset, who, "USER", "READER", None, None, 1, at)

    def call(number, who, day, hour):
        at = datetime(2026, 9, day, hour, tzinfo=timezone.utc)
        return (f"c{number}", at, at, "bigquery.googleapis.com", ("p1", "sales"), (("sales",),),
                ("jobservice.insert", (who,), (None, None), ((None,), ((None,),)), None))

    snapshot = spark.createDataFrame(
        [grant(28, "finance_mart", "old@x"), grant(29, "finance_mart", "old@x"),
         grant(29, "finance_mart", "new@x"), grant(29, "sales", "other@x")], schemas.ACCESS_SNAPSHOT)
    accounts = spark.createDataFrame([("idle@sa",), ("Busy@sa",), ("never@sa",)],
                                     schemas.SERVICE_ACCOUNTS)
    calls = [call(1, "idle@sa", 1, 9), call(2, "busy@sa", 30, 9)]
    calls += [call(100 + n, "night@x", 29, 3) for n in range(40)]
    calls += [call(200 + n, "night@x", 29, n) for n in range(24)]
    log = spark.createDataFrame(calls, schemas.AUDIT_LOG)
    expected = {"NEW_SENSITIVE_ACCESS": {("finance_mart", "new@x", None)},
                "IDLE_SERVICE_ACCOUNT": {(None, "idle@sa", None), (None, "never@sa", None)},
                "ACCESS_ANOMALY": {("sales", "night@x", 3)}}[kind]
    got = ops.access_alerts(snapshot, accounts, log, as_of).filter(f"alert_type = '{kind}'").collect()
    assert {(r.dataset_id, r.principal_email, r.access_hour) for r in got} == expected
