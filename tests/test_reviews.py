"""Review reports: stale dataset owners, pending status changes and access-change trends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.operators import access, audit, freshness, status
from lakewatch.plans import access as access_jobs
from lakewatch.plans import status as status_jobs
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, tzinfo=UTC)


def ago(**delta) -> dt.datetime:
    return AS_OF - dt.timedelta(**delta)


CASES = [
    (access_jobs.stale_grant_owners, access_jobs.STALE_GRANT_OWNERS_SQL),
    (access_jobs.access_change_trend, access_jobs.ACCESS_CHANGE_TREND_SQL),
    (status_jobs.sync_status_drift, status_jobs.SYNC_STATUS_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


# ---------------------------------------------------------------- stale owners

def _capture(spark, rows):
    """Capture rows: (capture time, environment, dataset, principal, type, role)."""
    return spark.createDataFrame(
        [(t.date(), t, env, "p", ds, who, kind, role, None, None, 1, t)
         for t, env, ds, who, kind, role in rows], schemas.ACCESS_SNAPSHOT)


def _calls(spark, rows):
    """Audit calls: (time, principal, status code, service)."""
    return spark.createDataFrame(
        [(str(i), t, t, service, ("p", "d"), (("d",),),
          ("jobservice.insert", (who,), None if code is None else (code, "x"), None, "r"))
         for i, (t, who, code, service) in enumerate(rows)], schemas.AUDIT_LOG)


def test_stale_owners(spark):
    old, latest = ago(days=2, hours=22), ago(hours=22)
    snap = _capture(spark, [
        (latest, "pro", "d1", "Idle@x.com", "USER", "OWNER"),
        (latest, "pro", "d1", "Idle@x.com", "USER", "OWNER"),       # repeated append
        (latest, "pro", "d1", "busy@x.com", "USER", "OWNER"),
        (latest, "pro", "d2", "quiet@x.com", "USER", "roles/bigquery.dataOwner"),
        (latest, "pro", "d2", "edge@x.com", "USER", "OWNER"),
        (latest, "pro", "d2", "reader@x.com", "USER", "READER"),
        (latest, "pro", "d2", "projectOwners", "SPECIAL", "OWNER"),
        (latest, "pro", "d3", "nullrole@x.com", "USER", None),
        (old, "pro", "d1", "former@x.com", "USER", "OWNER"),         # older capture only
        (old, "dev", "d9", "devowner@x.com", "USER", "OWNER"),       # dev's latest capture
    ])
    calls = _calls(spark, [
        (ago(days=45), "idle@x.com", None, "bigquery.googleapis.com"),
        (ago(days=1), "BUSY@x.com", 7, "bigquery.googleapis.com"),  # a failed call is activity
        (ago(days=1), "quiet@x.com", None, "storage.googleapis.com"),
        (ago(days=30) + dt.timedelta(hours=23), "edge@x.com", None, "bigquery.googleapis.com"),
        (ago(days=120), "devowner@x.com", None, "bigquery.googleapis.com"),
        (ago(days=1), None, None, "bigquery.googleapis.com"),
    ])
    got = {(r.environment, r.dataset_id, r.principal_email): (r.days_inactive, r.status)
           for r in access.stale_grant_owners(snap, calls, AS_OF).collect()}
    assert got == {("pro", "d1", "Idle@x.com"): (45, "IDLE"),
                   ("pro", "d2", "quiet@x.com"): (None, "NO_ACTIVITY"),
                   ("pro", "d2", "edge@x.com"): (30, "IDLE"),
                   ("dev", "d9", "devowner@x.com"): (None, "NO_ACTIVITY")}
    tighter = access.stale_grant_owners(snap, calls, AS_OF, idle_days=31).collect()
    assert {r.principal_email for r in tighter} == {"Idle@x.com", "quiet@x.com",
                                                     "devowner@x.com"}


# ---------------------------------------------------------------- status drift

def test_drift_lists_what_the_refresh_changes(spark):
    old = ago(days=3)
    stamp = ago(hours=2)
    sync = spark.createDataFrame([
        (1, "same", stamp, 2, old),          # already current
        (1, "moved", old, 2, old),           # newer load
        (1, "grown", stamp, 1, old),         # same time, more rows
        (1, "both", None, None, old),        # never measured
        (1, "gone", old, 5, old),            # table emptied: NULL and 0
        (1, "blocked", old, 5, old),         # unreadable: the refresh leaves it
        (1, "untracked", old, 5, old),       # not a tracked table
        (2, "moved", old, 2, old),           # company without a project
    ], schemas.SYNC_STATUS)
    companies = spark.createDataFrame([(1, "pro", "A", "p", True), (2, "pro", "B", "", True)],
                                      schemas.COMPANIES)
    tracked = ["same", "moved", "grown", "both", "gone", "blocked"]
    metadata = spark.createDataFrame([(t, (t,), True, True) for t in tracked],
                                     schemas.TABLE_METADATA)
    catalog = spark.createDataFrame([("p", "bronze", "blocked", "bronze", 0, False)],
                                    schemas.CATALOG_TABLES)
    bronze = spark.createDataFrame(
        [("p", "same", stamp), ("p", "same", stamp), ("p", "moved", stamp), ("p", "moved", None),
         ("p", "moved", stamp), ("p", "grown", stamp), ("p", "grown", stamp),
         ("p", "both", stamp), ("p", "gone", None), ("p", "blocked", stamp)],
        schemas.BRONZE_STAMPS)
    got = {(r.company_id, r.table_name): (r.change, r.new_row_count) for r in
           status.sync_status_drift(sync, companies, metadata, catalog, bronze).collect()}
    assert got == {(1, "moved"): ("LOAD_TIME", 2), (1, "grown"): ("ROW_COUNT", 2),
                   (1, "both"): ("BOTH", 1), (1, "gone"): ("BOTH", 0)}
    # After the refresh writes these values, nothing is left to change.
    refreshed = status.refreshed_status(sync, companies, metadata, catalog, bronze, AS_OF)["table"]
    again = spark.createDataFrame(refreshed.collect(), schemas.SYNC_STATUS)
    assert status.sync_status_drift(again, companies, metadata, catalog, bronze).count() == 0


# ---------------------------------------------------------------- change trend

def test_trend_counts_each_capture_against_the_one_before(spark):
    c1, c2, c3 = ago(days=2, hours=22), ago(days=1, hours=22), ago(hours=22)
    snap = _capture(spark, [
        (c1, "pro", "d", "a@x.com", "USER", "READER"),
        (c1, "pro", "d", "b@x.com", "USER", "READER"),
        (c2, "pro", "d", "a@x.com", "USER", "WRITER"),
        (c2, "pro", "d", "c@x.com", "USER", "READER"),
        (c2, "pro", "d", "c@x.com", "USER", "READER"),
        (c3, "pro", "d", "a@x.com", "USER", "WRITER"),
        (c3, "pro", "d", "c@x.com", "USER", None),
        (c3, "dev", "d", "z@x.com", "USER", "OWNER"),
    ])
    trend = {(r.environment, r.snapshot_timestamp.replace(tzinfo=UTC)):
             (r.added, r.removed, r.modified, r.changes)
             for r in access.access_change_trend(
                 access.backfill_access_history(snap, AS_OF)).collect()}
    # Brute force: each capture diffed with the one before it, one pair at a time.
    expected = {}
    for env, moments in [("pro", [c1, c2, c3]), ("dev", [c3])]:
        for moment in moments:
            diff = access.access_snapshot_diff(
                snap.filter(F.col("snapshot_timestamp") <= F.lit(moment)), env, AS_OF).collect()
            kinds = [r.change_type for r in diff]
            if kinds:
                expected[(env, moment)] = (kinds.count("ADDED"), kinds.count("REMOVED"),
                                           kinds.count("MODIFIED"), len(kinds))
    assert trend == expected
    assert expected[("pro", c2)] == (1, 1, 1, 3)


# ---------------------------------------------------------------- company health

def test_company_health_counts_and_order(spark):
    board = spark.createDataFrame(
        [(1, "A", "e1", "GREEN"), (1, "A", "e2", "RED"), (1, "A", "e3", "MISSING"),
         (2, "B", "e1", "RED"), (2, "B", "e2", "MISSING"), (2, "B", "e3", "MISSING"),
         (3, "C", "e1", "YELLOW"), (3, "C", "e2", "GREEN"), (3, "C", "e3", "GREEN"),
         (4, None, "e1", "GREEN")],
        "company_id bigint, company_name string, endpoint string, status string")
    rows = [tuple(r) for r in freshness.company_health(board).collect()]
    assert rows == [(2, "B", 3, 0, 0, 1, 2), (1, "A", 3, 1, 0, 1, 1),
                    (3, "C", 3, 2, 1, 0, 0), (4, None, 1, 1, 0, 0, 0)]


# ---------------------------------------------------------------- repeated failures

def test_repeated_failures_need_both_runs_failed(spark):
    latest = spark.createDataFrame(
        [(1, "A", "e1", None, "FAILED", "failed"),
         (1, "A", "e2", None, " Failed\t", "FAILED "),   # padded and mixed case
         (1, "A", "e3", None, "FAILED", "SUCCESS"),
         (2, "B", "e1", None, "FAILED", None),
         (2, "B", "e2", None, None, "FAILED"),
         (2, "B", "e3", None, "FAILEDX", "FAILED")],
        "company_id bigint, company_name string, endpoint_name string, max_sync timestamp, "
        "actual_status string, last_status string").withColumn(
        "updated_at", F.lit(None).cast("timestamp"))
    got = [(r.company_id, r.endpoint_name) for r in
           freshness.repeated_run_failures(latest).collect()]
    assert got == [(1, "e1"), (1, "e2")]


# ---------------------------------------------------------------- failure rates

def test_failure_rates_count_code_zero_and_null_principals(spark):
    rows = [
        (ago(days=1), "a@x.com", None, "bigquery.googleapis.com"),
        (ago(days=1), "a@x.com", 0, "bigquery.googleapis.com"),    # code 0 is a failure
        (ago(days=2), "a@x.com", 7, "bigquery.googleapis.com"),
        (ago(days=1), "A@x.com", 5, "bigquery.googleapis.com"),    # other text, other row
        (ago(days=1), None, 5, "bigquery.googleapis.com"),
        (ago(days=1), "ok@x.com", None, "bigquery.googleapis.com"),
        (ago(days=1), "b@x.com", 5, "storage.googleapis.com"),     # other service
        (ago(days=9), "old@x.com", 5, "bigquery.googleapis.com"),  # before the window
    ]
    got = [(r.principal_email, r.calls, r.failed_calls, round(r.failure_rate, 4))
           for r in audit.call_failure_rates(_calls(spark, rows), AS_OF).collect()]
    assert got == [("A@x.com", 1, 1, 1.0), (None, 1, 1, 1.0), ("a@x.com", 3, 2, 0.6667)]


# ---------------------------------------------------------------- overdue status rows

def test_overdue_rows_of_tracked_tables(spark):
    sync = spark.createDataFrame([
        (1, "t", None, None, ago(hours=11, minutes=59)),
        (2, "t", None, None, ago(hours=12)),
        (3, "t", None, None, None),
        (4, "t", None, None, AS_OF + dt.timedelta(hours=1)),   # stamped later than as_of
        (5, "other", None, None, ago(days=9)),                 # table not tracked
    ], schemas.SYNC_STATUS)
    metadata = spark.createDataFrame([("t", ("t",), True, True), ("other", ("o",), True, False)],
                                      schemas.TABLE_METADATA)
    got = [(r.company_id, r.hours_since_update, r.reason) for r in
           status.overdue_status_rows(sync, metadata, AS_OF).collect()]
    assert got == [(2, 12, "OVERDUE"), (3, None, "NEVER_UPDATED")]


# ---------------------------------------------------------------- principal reach

def test_reach_merges_case_variants_and_counts_owned_datasets(spark):
    old, latest = ago(days=2, hours=22), ago(hours=22)
    rows = [(latest, "pro", ds, who, "USER", role) for ds, who, role in [
        ("d1", "Ana@x.com", "OWNER"), ("d1", "ana@x.com", "READER"), ("d2", "ana@x.com", "READER"),
        ("d3", "ana@x.com", None), ("d3", "ana@x.com", "roles/bigquery.dataOwner"),
        ("d1", "bob@x.com", "WRITER")]]
    rows += [(old, "pro", "d9", "bob@x.com", "USER", "OWNER")]  # an older capture only
    snap = _capture(spark, rows)
    got = [(r.principal, r.projects, r.datasets, r.owned_datasets)
           for r in access.principal_reach(snap, AS_OF).collect()]
    assert got == [("ana@x.com", 1, 3, 2), ("bob@x.com", 1, 1, 0)]


# ---------------------------------------------------------------- table creation trend

def test_creation_trend_counts_each_table_once_per_month(spark):
    def ms(moment):
        return int(moment.timestamp() * 1000)
    sep = dt.datetime(2026, 9, 30, 23, 59, tzinfo=UTC)
    oct_ = dt.datetime(2026, 10, 1, 0, 0, tzinfo=UTC)
    first = dt.datetime(2025, 11, 1, 0, 0, tzinfo=UTC)
    catalog = spark.createDataFrame([
        ("p", "d", "t1", "d", ms(sep), True), ("p", "d", "t1", "d", ms(sep), True),  # a copy
        ("p", "d", "t2", "d", ms(oct_), True),                     # later than as_of: kept
        ("p", "d", "t3", "d", ms(first), False),                   # first day of the window
        ("p", "d", "t4", "d", ms(first) - 1, True),                # just before it
        ("p", "d", "t5", "d", None, True)], schemas.CATALOG_TABLES)
    got = [(r.month.isoformat(), r.tables_created) for r in
           audit.table_creation_trend(catalog, AS_OF).collect()]
    assert got == [("2025-11-01", 1), ("2026-09-01", 1), ("2026-10-01", 1)]


# ---------------------------------------------------------------- table freshness

def test_table_freshness_percentiles_and_share(spark):
    cells = spark.createDataFrame(
        [(1, "t", ago(hours=1)), (2, "t", ago(hours=3)), (3, "t", ago(hours=24)),
         (4, "t", None), (5, "t", AS_OF + dt.timedelta(hours=2)),   # a stamp in the future
         (1, "never", None), (2, "never", None)],
        "company_id bigint, table_name string, max_sync timestamp")
    got = {r.table_name: r for r in freshness.table_freshness_slo(cells, AS_OF).collect()}
    t = got["t"]
    assert (t.cells, t.stamped_cells, t.fresh_cells, t.fresh_share) == (5, 4, 3, 0.6)
    # Ages -2, 1, 3, 24 hours: interpolated median 2.0, 90th percentile 24 - 0.3 * 21.
    assert (t.median_age_hours, round(t.p90_age_hours, 6), t.max_age_hours) == (2.0, 17.7, 24.0)
    never = got["never"]
    assert (never.stamped_cells, never.fresh_share, never.median_age_hours) == (0, 0.0, None)
    assert [r.table_name for r in freshness.table_freshness_slo(cells, AS_OF).collect()] == [
        "never", "t"]


# ---------------------------------------------------------------- grant tenure

def test_tenure_restarts_after_a_gap_but_not_after_a_role_change(spark):
    c1, c2, c3 = ago(days=9, hours=22), ago(days=5, hours=22), ago(hours=22)
    snap = _capture(spark, [
        (c1, "pro", "d", "steady@x.com", "USER", "READER"),
        (c2, "pro", "d", "steady@x.com", "USER", "WRITER"),    # role change keeps tenure
        (c3, "pro", "d", "steady@x.com", "USER", "WRITER"),
        (c1, "pro", "d", "back@x.com", "USER", "READER"),      # gone at c2, back at c3
        (c3, "pro", "d", "back@x.com", "USER", "READER"),
        (c3, "pro", "d", "new@x.com", "USER", "OWNER"),
        (c3, "pro", "d", "new@x.com", "USER", "OWNER"),        # repeated append
        (c2, "pro", "d", "gone@x.com", "USER", "READER"),      # not in the latest capture
    ])
    got = [(r.principal_email, r.held_since.replace(tzinfo=UTC), r.days_held, r.roles)
           for r in access.grant_tenure(snap, AS_OF).collect()]
    assert got == [("steady@x.com", c1, 10, ["WRITER"]), ("back@x.com", c3, 1, ["READER"]),
                   ("new@x.com", c3, 1, ["OWNER"])]


# ---------------------------------------------------------------- ungranted callers

def _dataset_calls(spark, rows):
    """Audit calls: (time, principal, project, dataset, status code)."""
    return spark.createDataFrame(
        [(str(i), t, t, "bigquery.googleapis.com", (project, ds), ((ds,),),
          ("jobservice.insert", (who,), None if code is None else (code, "x"), None, "r"))
         for i, (t, who, project, ds, code) in enumerate(rows)], schemas.AUDIT_LOG)


def test_ungranted_callers(spark):
    old, latest = ago(days=2, hours=22), ago(hours=22)
    snap = _capture(spark, [(latest, "pro", "d1", "Ana@x.com", "USER", "READER"),
                            (old, "pro", "d1", "former@x.com", "USER", "READER")])
    calls = _dataset_calls(spark, [
        (ago(days=1), "ana@x.com", "p", "d1", None),        # granted, other case
        (ago(days=1), "former@x.com", "p", "d1", None),     # grant only in an older capture
        (ago(days=2), "former@x.com", "p", "d1", None),
        (ago(days=1), "eve@x.com", "p", "d1", 7),           # failed call
        (ago(days=1), "eve@x.com", "p", "other", None),     # dataset not captured
        (ago(days=1), None, "p", "d1", None),               # no principal
    ])
    got = [(r.principal, r.calls) for r in access.ungranted_callers(snap, calls, AS_OF).collect()]
    assert got == [("former@x.com", 2)]


# ---------------------------------------------------------------- daily usage

def test_daily_usage_counts_calls_and_distinct_callers(spark):
    day = ago(days=3) + dt.timedelta(hours=5)
    calls = _dataset_calls(spark, [
        (day, "a@x.com", "p", "d", None), (day, "a@x.com", "p", "d", None),
        (day, "A@x.com", "p", "d", None), (day, None, "p", "d", None),
        (day, "b@x.com", "p", "d", 5), (day, "b@x.com", "p", None, None),
        (day + dt.timedelta(days=1), "a@x.com", "p", "d", None)])
    got = [(r.usage_date.isoformat(), r.calls, r.callers) for r in
           audit.dataset_daily_usage(calls, AS_OF).collect()]
    assert got == [("2026-09-28", 4, 2), ("2026-09-29", 1, 1)]


# ---------------------------------------------------------------- refresh blockers

def test_refresh_blockers_name_each_reason(spark):
    sync = spark.createDataFrame([(1, "t", None, None, None), (1, "locked", None, None, None),
                                  (2, "t", None, None, None), (3, "t", None, None, None),
                                  (4, "untracked", None, None, None)], schemas.SYNC_STATUS)
    companies = spark.createDataFrame([(1, "pro", "A", "p1", True), (2, "dev", "B", "", True),
                                       (2, "pro", "B", "p2", True), (3, "pro", "C", "p3", False)],
                                      schemas.COMPANIES)
    metadata = spark.createDataFrame([("t", ("t",), True, True), ("locked", ("l",), True, True)],
                                     schemas.TABLE_METADATA)
    catalog = spark.createDataFrame([("p1", "bronze", "locked", "bronze", 0, False),
                                     ("p1", "bronze", "t", "bronze", 0, True)],
                                    schemas.CATALOG_TABLES)
    got = [tuple(r) for r in status.refresh_blockers(sync, companies, metadata, catalog).collect()]
    assert got == [(1, "locked", "p1", "UNREADABLE"), (2, "t", None, "BLANK_PROJECT"),
                   (3, "t", None, "NOT_ACTIVE")]


# ---------------------------------------------------------------- grants against calls

def test_unused_and_ungranted_partition_the_calls(spark):
    from lakewatch.plans.common import load
    root = data_root("sf0.01")
    snap, log = load(spark, root, "access_snapshot", "audit_log")
    latest = access.latest_capture_rows(snap, AS_OF)
    users = {(r.source_project_id, r.dataset_id, r.principal_email.lower()) for r in
             latest.filter(F.col("principal_type") == "USER").collect()}
    granted = {(r.source_project_id, r.dataset_id, r.principal_email.lower())
               for r in latest.collect()}
    datasets = {(p, d) for p, d, _ in granted}
    window = audit.audit_window(log, AS_OF, 30, success_only=True).collect()
    callers = {(r.project_id, r.dataset_id, r.principal_email.lower()) for r in window
               if r.principal_email is not None and (r.project_id, r.dataset_id) in datasets}
    ungranted = {(r.source_project_id, r.dataset_id, r.principal) for r in
                 access.ungranted_callers(snap, log, AS_OF).collect()}
    assert ungranted == callers - granted
    callers_90 = {(r.project_id, r.dataset_id, (r.principal_email or "").lower()) for r in
                  audit.audit_window(log, AS_OF, 90, success_only=True).collect()}
    unused = {(r.source_project_id, r.dataset_id, r.principal_email.lower()) for r in
              access.unused_grants(snap, log, AS_OF).collect()}
    assert unused == users - callers_90
