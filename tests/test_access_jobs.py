"""Access jobs that write tables: agreement with SQL, reruns, dry runs and validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.operators import access as ops
from lakewatch.plans import access
from lakewatch.plans.common import DEFAULT_AS_OF, load
from lakewatch.sinks import exports
from tests.compare import assert_same, spark_rows
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_append_matches_sql(spark, scale, tmp_path):
    root = data_root(scale)
    got = access.append_access_history(spark, root, target=str(tmp_path / "db"))
    assert_same(got, duck_for(root), access.APPEND_ACCESS_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_job_matches_sql_and_reruns(spark, scale, tmp_path):
    root = data_root(scale)
    target = str(tmp_path / "backfill")
    first = access.backfill_access_history(spark, root, target=target)
    assert_same(first, duck_for(root), access.BACKFILL_ACCESS_HISTORY_SQL)
    stored = first.count()
    again = access.backfill_access_history(spark, root, target=target)
    assert again.count() == stored


def test_backfill_replays_to_every_capture(spark):
    """Applying the changes in order, from nothing, gives each capture's role sets."""
    (snapshot,) = load(spark, data_root("sf0.01"), "access_snapshot")
    changes = ops.backfill_access_history(snapshot, DEFAULT_AS_OF).collect()
    state: dict = {}
    by_capture: dict = {}
    for row in sorted(changes, key=lambda r: (r.environment, r.snapshot_timestamp)):
        key = (row.environment, row.source_project_id, row.dataset_id, row.principal_email)
        if row.change_type == "REMOVED":
            state.pop(key, None)
        else:
            state[key] = tuple(row.new_roles)
        by_capture[(row.environment, row.snapshot_timestamp)] = dict(state)
    truth = (snapshot.groupBy("environment", "snapshot_timestamp", *ops.GRANT_KEY)
             .agg(F.array_sort(F.collect_set("role")).alias("roles")).collect())
    expected: dict = {}
    for r in truth:
        expected.setdefault((r.environment, r.snapshot_timestamp), {})[
            (r.environment, r.source_project_id, r.dataset_id, r.principal_email)] = tuple(r.roles)
    for capture, grants in by_capture.items():
        env = capture[0]
        assert {k: v for k, v in grants.items() if k[0] == env} == expected[capture]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_access_audit_matches_sql_and_is_idempotent(spark, scale, tmp_path):
    root = data_root(scale)
    target = str(tmp_path / "db")
    first = access.run_access_audit(spark, root, target=target)
    assert_same(first, duck_for(root), access.RUN_ACCESS_AUDIT_SQL)
    stored = spark.read.schema(schemas.ACCESS_SNAPSHOT).parquet(f"{target}/access_snapshot")
    n = stored.count()
    access.run_access_audit(spark, root, target=target)
    assert spark.read.schema(schemas.ACCESS_SNAPSHOT).parquet(
        f"{target}/access_snapshot").count() == n


def test_audit_records_changes_against_the_stored_captures(spark, tmp_path):
    before, now = (dt.datetime(2026, 9, day, 2, tzinfo=dt.timezone.utc) for day in (29, 30))
    entry = lambda role, user: {"role": role, "user_by_email": user, "group_by_email": None,
                                "special_group": None}
    acl = spark.createDataFrame(
        [("pro", "p", "d", [entry("READER", "kept@x"), entry("OWNER", "changed@x"),
                            entry("READER", "added@x")])], schemas.SCHEMAS["dataset_acl"])
    (catalog,) = load(spark, data_root("sf0.001"), "catalog_tables")
    # The stored date of one row differs from the day of its capture.
    earlier = spark.createDataFrame(
        [(day, before, "pro", "p", "d", user, "USER", "READER", None, None, 0, before)
         for day, user in ((dt.date(2026, 9, 29), "kept@x"), (dt.date(2026, 9, 29), "changed@x"),
                           (dt.date(2026, 9, 28), "removed@x"))], schemas.ACCESS_SNAPSHOT)
    os.makedirs(tmp_path / "db")
    for _ in range(2):
        access.run_access_audit_job(spark, acl, catalog, str(tmp_path / "db"), now, compare=True,
                                    earlier=earlier)
        history = spark.read.schema(schemas.ACCESS_HISTORY).parquet(f"{tmp_path}/db/access_history")
        assert sorted((r.principal_email, r.change_type) for r in history.collect()) == [
            ("added@x", "ADDED"), ("changed@x", "MODIFIED"), ("removed@x", "REMOVED")]


def test_backfill_rerun_with_an_earlier_time_loses_nothing(spark, tmp_path):
    morning, noon, later = (dt.datetime(2026, 9, 30, h, tzinfo=dt.timezone.utc) for h in (2, 12, 14))
    rows = [(dt.date(2026, 9, 30), at, "pro", "p", "d", user, "USER", "READER", None, None, 0, at)
            for at, user in ((morning, "a@x"), (later, "a@x"), (later, "b@x"))]
    spark.createDataFrame(rows, schemas.ACCESS_SNAPSHOT).write.parquet(
        f"{tmp_path}/access_snapshot.parquet")
    run = lambda as_of: sorted(r.principal_email for r in access.backfill_access_history(
        spark, str(tmp_path), as_of, str(tmp_path / "out")).collect())
    assert run(later) == ["a@x", "b@x"]
    assert run(noon) == ["a@x"]
    assert spark.read.parquet(f"{tmp_path}/out/changes").count() == 2


def test_dry_run_writes_nothing(spark, tmp_path):
    acl, catalog = load(spark, data_root("sf0.001"), "dataset_acl", "catalog_tables")
    database = str(tmp_path / "db")
    os.makedirs(database)
    run = access.run_access_audit_job(spark, acl, catalog, database, DEFAULT_AS_OF, dry_run=True)
    assert run.captured_rows > 0 and not run.written
    assert os.listdir(database) == []


def test_missing_database_fails(spark, tmp_path):
    acl, catalog = load(spark, data_root("sf0.001"), "dataset_acl", "catalog_tables")
    with pytest.raises(FileNotFoundError):
        access.run_access_audit_job(spark, acl, catalog, str(tmp_path / "absent"), DEFAULT_AS_OF)


def test_null_in_required_column_is_rejected(spark, tmp_path):
    os.makedirs(tmp_path / "db")
    good = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    row = (dt.date(2026, 10, 1), good, "pro", "p", "d", None, "USER", "READER", None, None, 1, good)
    records = spark.createDataFrame([row], schemas.ACCESS_SNAPSHOT)
    with pytest.raises(Exception, match="required column"):
        access.append_access_snapshot(spark, records, str(tmp_path / "db" / "access_snapshot"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matrix_report_matches_sql_and_csv_header(spark, scale, tmp_path):
    root = data_root(scale)
    target = str(tmp_path / "m")
    cells = access.access_matrix_report(spark, root, target=target)
    assert_same(cells, duck_for(root), access.ACCESS_MATRIX_REPORT_SQL)
    wide = exports.read_access_matrix(spark, f"{target}/matrix_csv")
    labels = [r.label for r in cells.select("principal_order", "label").distinct()
              .orderBy("principal_order").collect()]
    assert wide.columns == ["Dataset"] + labels
    ticks = sum(1 for r in cells.collect() if r.mark == "✓")
    assert sum(1 for row in wide.collect() for v in row[1:] if v == "✓") == ticks


def test_diff_swapping_captures_swaps_added_and_removed(spark):
    (snapshot,) = load(spark, data_root("sf0.01"), "access_snapshot")
    newer, older = ops.capture_times(snapshot, "pro", DEFAULT_AS_OF)
    forward = ops.access_snapshot_diff(snapshot, "pro", DEFAULT_AS_OF)
    # Relabel the two captures so the older one becomes the newer.
    swapped_snapshot = snapshot.filter(F.col("environment") == "pro").withColumn(
        "snapshot_timestamp",
        F.when(F.col("snapshot_timestamp") == F.lit(newer), F.lit(older))
        .when(F.col("snapshot_timestamp") == F.lit(older), F.lit(newer))
        .otherwise(F.col("snapshot_timestamp"))).withColumn(
        "snapshot_date", F.to_date("snapshot_timestamp"))
    backward = ops.access_snapshot_diff(swapped_snapshot, "pro", DEFAULT_AS_OF)
    flip = {"ADDED": "REMOVED", "REMOVED": "ADDED", "MODIFIED": "MODIFIED"}
    fwd = {(r.source_project_id, r.dataset_id, r.principal_email): r.change_type
           for r in forward.collect()}
    bwd = {(r.source_project_id, r.dataset_id, r.principal_email): flip[r.change_type]
           for r in backward.collect()}
    assert fwd == bwd and fwd


def test_equal_captures_give_no_diff(spark):
    (snapshot,) = load(spark, data_root("sf0.01"), "access_snapshot")
    newer, _ = ops.capture_times(snapshot, "pro", DEFAULT_AS_OF)
    latest = snapshot.filter((F.col("environment") == "pro")
                             & (F.col("snapshot_timestamp") == F.lit(newer)))
    later = newer + dt.timedelta(hours=1)
    copy = latest.withColumn("snapshot_timestamp", F.lit(later))
    assert spark_rows(ops.access_snapshot_diff(latest.unionByName(copy), "pro",
                                               later + dt.timedelta(hours=1))) == []
