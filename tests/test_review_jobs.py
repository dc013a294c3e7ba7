"""Access reviews, load outages and record comparison: SQL statements and hand-built cases."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest

from lakewatch.operators import drift as drift_ops
from lakewatch.operators import freshness as freshness_ops
from lakewatch.operators import reviews as ops
from lakewatch.plans import drift, freshness, reviews
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (reviews.compare_new_capture, reviews.COMPARE_NEW_CAPTURE_SQL),
    (reviews.calls_after_revocation, reviews.CALLS_AFTER_REVOCATION_SQL),
    (reviews.overprivileged_grants, reviews.OVERPRIVILEGED_GRANTS_SQL),
    (drift.compare_table_records, drift.COMPARE_TABLE_RECORDS_SQL),
    (freshness.load_outages, freshness.LOAD_OUTAGES_SQL),
]
NOON = datetime(2026, 9, 20, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


def test_outages_across_and_at_the_limit(spark):
    loads = [NOON - timedelta(hours=h) for h in (200, 152, 105, 104, 10)]
    bronze = spark.createDataFrame([("p", "t", x) for x in loads + loads[:2]],
                                   "project_id string, table_name string, _etl_synced timestamp")
    grid = spark.createDataFrame([(1, "a", "p", "t"), (2, "b", "q", "t")],
                                 "company_id long, company_name string, company_project_id string,"
                                 "table_name string")
    found = freshness_ops.load_outages(grid, bronze, NOON).orderBy("last_load").collect()
    assert [(r.company_id, r.outage_hours) for r in found] == [(1, 48), (1, 94)]
    later = freshness_ops.load_outages(grid, bronze, NOON + timedelta(days=3))
    assert [r.outage_hours for r in later.filter("next_load is null").collect()] == [82]


def test_record_differences(spark):
    rows = [("p", "a", 1, "x"), ("p", "a", 1, "x"), ("p", "b", 1, "x"), ("p", "a", 2, None),
            ("p", "b", 2, "x"), ("p", "a", 3, "x"), ("p", "b", 4, "x")]
    bronze = spark.createDataFrame(rows, "project_id string, table_name string, record_id long,"
                                         "payload string")
    pairs = spark.createDataFrame(
        [(1, "p.bronze.a", "p.bronze.b"), (2, "p.bronze.a", "p.bronze.a"),
         (3, "p.silver.a", "p.bronze.b")], "pair_id long, left_ref string, right_ref string")
    found = {tuple(r) for r in drift_ops.compare_table_records(pairs, bronze).collect()}
    assert found == {(1, 2, "CHANGED"), (1, 3, "ONLY_LEFT"), (1, 4, "ONLY_RIGHT"),
                     (3, 1, "ONLY_RIGHT"), (3, 2, "ONLY_RIGHT"), (3, 4, "ONLY_RIGHT")}


def test_revocation_ends_when_the_grant_returns(spark):
    days = [NOON + timedelta(days=n) for n in range(4)]
    rows = [("pro", "p", "d", "U@x", "USER", days[0]), ("pro", "p", "d", "u@x", "USER", days[2])]
    rows += [("pro", "p", "d", "other@x", "USER", day) for day in days]
    captured = spark.createDataFrame(rows, "environment string, source_project_id string,"
                                           "dataset_id string, principal_email string,"
                                           "principal_type string, snapshot_timestamp timestamp")
    found = ops.revoked_grants(captured, days[3]).orderBy("revoked_at").collect()
    utc = [(r.principal_email, r.revoked_at.astimezone(timezone.utc),
            r.restored_at and r.restored_at.astimezone(timezone.utc)) for r in found]
    assert utc == [("u@x", days[1], days[2]), ("u@x", days[3], None)]


def test_alerts_are_stored_once(spark, tmp_path):
    root = data_root("sf0.01")
    first = reviews.access_alerts(spark, root, target=str(tmp_path / "db"))
    count = first.count()
    assert count == first.distinct().count() > 0
    assert {r[0] for r in first.select("alert_type").distinct().collect()} <= {
        "NEW_SENSITIVE_ACCESS", "IDLE_SERVICE_ACCOUNT", "ACCESS_ANOMALY"}
    assert reviews.access_alerts(spark, root, target=str(tmp_path / "db")).count() == count


def test_learned_habits_flag_a_new_dataset_at_night(spark):
    # Invented calls: one reader works by day on one dataset, then at night on another.
    calls = [(NOON - timedelta(days=d, hours=h), "usual") for d in range(1, 40) for h in range(3)]
    calls += [(NOON - timedelta(days=1, hours=9), "secret")] * 1
    calls += [(NOON - timedelta(days=1, hours=9, minutes=m), "secret") for m in range(1, 30)]
    spark.createDataFrame([(str(n), at, dataset) for n, (at, dataset) in enumerate(calls)],
                          "insert_id string, timestamp timestamp, dataset string"
                          ).createOrReplaceTempView("invented_calls")
    log = spark.sql("""
        SELECT insert_id, timestamp, 'bigquery.googleapis.com' AS serviceName,
               struct('p' AS project_id, dataset AS dataset_id) AS referenced_dataset,
               struct('jobs.query' AS methodName, struct('u@x' AS principalEmail)
                      AS authenticationInfo) AS protoPayload FROM invented_calls""")
    found = ops.learned_access_anomalies(log, NOON).collect()
    assert {(str(r.activity_date), r.trait) for r in found} == {
        ("2026-09-19", t) for t in ("dataset", "hour", "volume")}


def invented_log(spark, rows):
    """An audit log of calls made up for a test: id, time, caller, project, dataset, status code."""
    calls = spark.createDataFrame(rows, "insert_id string, timestamp timestamp, who string,"
                                        "project string, dataset string, code long")
    return calls.selectExpr(
        "insert_id", "timestamp", "'bigquery.googleapis.com' AS serviceName",
        "struct(project AS project_id, dataset AS dataset_id) AS referenced_dataset",
        "struct('jobs.query' AS methodName, struct(who AS principalEmail) AS authenticationInfo,"
        "struct(code) AS status) AS protoPayload")


def test_a_long_sitting_is_counted_without_gathering_its_datasets(spark, capsys):
    # Made-up calls: one account never rests and always turns to another dataset.
    start = NOON - timedelta(days=5)
    rows = [(str(n), start + timedelta(minutes=20 * n), "Svc@x" if n % 2 else "svc@x", f"p{n % 3}",
             f"d{n % 100}", 7 if n % 10 == 0 else None) for n in range(300)]
    rows += rows[:50]  # delivered twice
    rows += [("a", start, "svc@x", None, "d1", None), ("b", start, "svc@x", "p9", None, None),
             ("c", start, "u@x", None, None, None),
             ("d", start + timedelta(minutes=30), "u@x", "p1", "d1", None)]
    found = ops.access_sessions(invented_log(spark, rows), NOON)
    sittings = {(r.principal_email, r.calls, r.failed_calls, r.datasets, r.projects)
                for r in found.collect()}
    assert sittings == {("svc@x", 302, 30, 300, 4), ("u@x", 1, 0, 0, 0), ("u@x", 1, 0, 1, 1)}
    found.explain()
    assert "collect_" not in capsys.readouterr().out


def test_habits_are_learned_in_more_tasks_from_more_calls(spark, capsys, monkeypatch):
    # Made-up calls: three a day, then thirty on the last day.
    times = [NOON - timedelta(days=d, hours=h) for d in range(1, 40) for h in range(3)]
    times += [NOON - timedelta(days=1, minutes=m) for m in range(1, 31)]
    log = invented_log(spark, [(str(n), at, "u@x", "p", "d", None) for n, at in enumerate(times)])
    usual = ops.learned_access_anomalies(log, NOON).collect()
    assert [(r.trait, r.calls) for r in usual if r.trait == "volume"] == [("volume", 33)]
    monkeypatch.setattr(ops, "CALLS_PER_TASK", 40)
    spread = ops.learned_access_anomalies(log, NOON)
    assert sorted(spread.collect()) == sorted(usual)
    spread.explain()
    assert re.search(r"hashpartitioning\(principal_email#\d+, day#\d+, 4\)", capsys.readouterr().out)
