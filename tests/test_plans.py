"""Plan shape: built-in expressions only, single scans, pushed filters, partition pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakewatch import schemas
from lakewatch.operators import access as access_ops
from lakewatch.operators import audit as audit_ops
from lakewatch.operators import status as status_ops
from lakewatch.plans import access, audit, freshness, status
from lakewatch.plans.common import DEFAULT_AS_OF, load
from tests.compare import spark_rows
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    freshness.freshness_board, freshness.status_cells, freshness.probe_diagnostics,
    audit.dataset_usage, audit.hourly_access_anomalies, audit.daily_operation_rank,
    audit.monthly_usage, audit.policy_change_audit, access.access_snapshot_diff,
    access.unused_grants, status.sync_stats, status.merge_sync_status,
    access.stale_grant_owners, access.principal_reach, access.grant_tenure,
    access.access_change_trend, status.sync_status_drift, status.overdue_status_rows,
    freshness.company_health, freshness.table_freshness_slo, freshness.repeated_run_failures,
    audit.call_failure_rates, audit.table_creation_trend, access.ungranted_callers,
    audit.dataset_daily_usage, status.refresh_blockers])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_root("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_status_refresh_scans_bronze_once(spark):
    root = data_root("sf0.001")
    sync, companies, metadata, catalog = load(spark, root, "sync_status", "companies",
                                              "table_metadata", "catalog_tables")
    bronze = freshness._bronze(spark, root)
    table = status_ops.refreshed_status(sync, companies, metadata, catalog, bronze,
                                        DEFAULT_AS_OF)["table"]
    text = plan_text(table)
    assert text.count("bronze_rows.parquet") == 1
    assert "ReadSchema: struct<project_id:string,table_name:string,_etl_synced:timestamp>" in text


def test_audit_window_is_pushed_to_the_scan(spark):
    (log,) = load(spark, data_root("sf0.001"), "audit_log")
    text = plan_text(audit_ops.audit_window(log, DEFAULT_AS_OF, 30))
    assert "GreaterThanOrEqual(timestamp,2026-09-01 00:00:00.0)" in text
    assert "EqualTo(serviceName,bigquery.googleapis.com)" in text


def test_capture_lookback_prunes_partitions(spark, tmp_path):
    (snapshot,) = load(spark, data_root("sf0.01"), "access_snapshot")
    path = str(tmp_path / "access_snapshot")
    snapshot.write.partitionBy("snapshot_date").parquet(path)
    stored = spark.read.schema(schemas.ACCESS_SNAPSHOT).parquet(path)
    text = plan_text(access_ops.latest_two_grants(stored, "pro", DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(snapshot_date" in text
    assert ">= 2026-09-29" in text
    assert spark_rows(access_ops.latest_two_grants(stored, "pro", DEFAULT_AS_OF)) == \
        spark_rows(access_ops.latest_two_grants(snapshot, "pro", DEFAULT_AS_OF))


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    (log,) = load(spark, data_root("sf0.01"), "audit_log")
    moved = log.repartition(parts)
    for report in (audit_ops.daily_operation_rank, audit_ops.hourly_access_anomalies,
                   audit_ops.monthly_usage, audit_ops.dataset_usage):
        assert spark_rows(report(moved, DEFAULT_AS_OF)) == spark_rows(report(log, DEFAULT_AS_OF))


def test_rank_histogram_is_broadcast(spark):
    (log,) = load(spark, data_root("sf0.001"), "audit_log")
    text = plan_text(audit_ops.daily_operation_rank(log, DEFAULT_AS_OF))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text


def test_capture_copies_collapse_before_the_history_shuffle(spark):
    (snapshot,) = load(spark, data_root("sf0.001"), "access_snapshot")
    text = plan_text(access_ops.backfill_access_history(snapshot, DEFAULT_AS_OF))
    assert "partial_collect_set" in text
    assert "RoundRobinPartitioning" not in text


def test_status_queries_read_tracked_tables_only(spark):
    text = plan_text(status.sync_stats(spark, data_root("sf0.001")))
    assert "In(table_name" in text or "EqualTo(table_name" in text


def test_grid_of_many_tables_is_a_join(spark):
    from lakewatch.operators.registry import expected_grid
    companies = spark.createDataFrame(
        [("pro", n, str(n), "p", True) for n in range(3)],
        "environment string, company_id long, company_name string, company_project_id string, "
        "company_fivetran_status boolean")
    tables = spark.range(20_000).selectExpr(
        "named_struct('name', cast(id as string)) endpoint", "true active")
    assert expected_grid(companies, tables).count() == 60_000
