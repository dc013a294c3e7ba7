"""Worked examples on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.operators import access, audit, drift, freshness, registry, status

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, tzinfo=UTC)


def ago(**delta) -> dt.datetime:
    return AS_OF - dt.timedelta(**delta)


def run_rows(spark, rows):
    """Run records: (company_id, endpoint, max_sync, rows, duration, status, last_rows,
    last_duration, last_status, updated_at)."""
    return spark.createDataFrame(rows, schemas.RUN_SNAPSHOT)


def companies_df(spark, rows):
    return spark.createDataFrame(rows, schemas.COMPANIES)


# ---------------------------------------------------------------- freshness

def test_status_by_age_and_run_status(spark):
    cases = [(ago(hours=-1), None, "GREEN"), (ago(hours=23, minutes=59), None, "GREEN"),
             (ago(hours=24), None, "YELLOW"), (ago(hours=47, minutes=59), None, "YELLOW"),
             (ago(hours=48), None, "RED"), (ago(days=30), "success", "GREEN"),
             (ago(minutes=1), "FAILED", "RED"), (None, "FAILED", "MISSING"),
             (ago(days=30), " success", "RED")]
    df = spark.createDataFrame([(i, t, s) for i, (t, s, _) in enumerate(cases)],
                               "i int, max_sync timestamp, actual_status string")
    got = {r.i: r.status for r in df.select(
        "i", freshness.status_rule(F.col("max_sync"), F.col("actual_status"), AS_OF)
        .alias("status")).collect()}
    assert [got[i] for i in range(len(cases))] == [c[2] for c in cases]


def test_older_tiers(spark):
    cases = [(ago(hours=47), "GREEN"), (ago(hours=48), "YELLOW"),
             (ago(days=7, hours=23), "YELLOW"), (ago(days=8), "RED"), (None, "MISSING")]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)],
                               "i int, max_sync timestamp")
    tier, shown = freshness.tier_rule(F.col("max_sync"), AS_OF)
    rows = {r.i: (r.tier, r.shown) for r in df.select("i", tier.alias("tier"),
                                                       shown.alias("shown")).collect()}
    assert [rows[i][0] for i in range(len(cases))] == [c[1] for c in cases]
    assert rows[3][1] == "2026-09-23" and rows[0][1] == "09-29 01:00" and rows[4][1] is None


def test_cell_text(spark):
    when = dt.datetime(2024, 4, 16, 20, 30, tzinfo=UTC)
    runs = spark.createDataFrame([
        (1, "a", when, 1150, 8.0, "SUCCESS", 1000, 10.0),
        (2, "b", when, 1000, 10.0, "SUCCESS", 1000, 8.0),
        (3, "c", when, 5, 0.25, "SUCCESS", None, None),
        (4, "d", None, 5, 0.25, "FAILED", None, None),
        (5, "e", when, None, None, "SUCCESS", 7, 1.0),
    ], "company_id int, endpoint_name string, max_sync timestamp, actual_rows bigint, "
       "actual_duration double, actual_status string, last_rows bigint, last_duration double")
    cells = {r.company_id: r.cell_text for r in freshness.status_cells(runs, AS_OF).collect()}
    assert cells[1] == "🟢 04-16 14:30\nΔ:+150 | τ:+2.0s"
    assert cells[2] == "🟢 04-16 14:30\nΔ:+0 | ⚠️-2.0s"
    assert cells[3] == "🟢 04-16 14:30\nR:5 | τ:0.2s"
    assert cells[4] == "❌"
    assert cells[5] == "🟢 04-16 14:30"
    quiet = {r.company_id: r.cell_text for r in freshness.status_cells(
        runs, AS_OF, show_delta=False).collect()}
    assert quiet[1] == "🟢 04-16 14:30\nR:1150 | τ:8.0s"


def test_run_key_cleaning(spark):
    ids = ["7.0", " 7 ", "7.0 ", "7.00", "\t7 ", None]
    runs = run_rows(spark, [(v, " CRM_Orders\t", None, None, None, None, None, None, None, None)
                            for v in ids])
    got = [(r.company_id, r.endpoint_name) for r in freshness.normalize_run_keys(runs).collect()]
    assert [g[0] for g in got] == ["7", "7", "7.0", "7.00", "7", None]
    assert {g[1] for g in got} == {"crm_orders"}


def test_numeric_run_ids_read_as_text(spark, tmp_path):
    path = str(tmp_path / "runs")
    spark.createDataFrame([(12345678.0, "a"), (7.5, "b")],
                          "company_id double, endpoint_name string").select(
        "company_id", "endpoint_name",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RUN_SNAPSHOT.fields[2:]]
    ).write.parquet(path)
    from lakewatch.sources import scan_run_snapshot
    got = sorted(r.company_id for r in scan_run_snapshot(spark, path).collect())
    assert got == ["12345678", "7.5"]
    assert scan_run_snapshot(spark, str(tmp_path / "absent")).count() == 0


def _board_inputs(spark, runs):
    companies = companies_df(spark, [(1, "pro", "Acme", "p1", True), (2, "pro", "Beta", "p2", True),
                                     (3, "pro", "Gone", "p3", False)])
    metadata = spark.createDataFrame([("a", ("a",), True, True)], schemas.TABLE_METADATA)
    bronze = spark.createDataFrame([("p1", "a", ago(hours=47))], schemas.BRONZE_STAMPS)
    return companies, metadata, run_rows(spark, runs), bronze


def test_board_source_and_kpis(spark):
    empty = _board_inputs(spark, [])
    board = freshness.freshness_board(*empty, AS_OF)
    assert {r.source for r in board.collect()} == {"live"} and board.count() == 2
    unlinked = _board_inputs(spark, [("99", "a", ago(hours=1), None, None, "SUCCESS",
                                      None, None, None, ago(hours=1))])
    assert {r.source for r in freshness.freshness_board(*unlinked, AS_OF).collect()} == {"live"}
    linked = _board_inputs(spark, [
        ("1.0", "a", ago(hours=47), None, None, None, None, None, None, ago(hours=1)),
        ("1", "B ", ago(hours=47), None, None, None, None, None, None, ago(hours=1))])
    board = freshness.freshness_board(*linked, AS_OF)
    rows = board.collect()
    assert {r.source for r in rows} == {"snapshot"} and {r.company_id for r in rows} == {1}
    kpis = freshness.coverage_kpis(board, linked[0], linked[1], AS_OF).first()
    assert (kpis.total_cells, kpis.synced_cells, kpis.recent_syncs, kpis.missing_cells) == (
        2, 2, 2, 0)


def test_latest_run_tie_break(spark):
    same = ago(hours=1)
    runs = run_rows(spark, [
        ("1", "a", ago(hours=5), 10, 1.0, "OK", None, None, None, same),
        ("1", "a", ago(hours=2), 30, 1.0, "OK", None, None, None, same),
        ("1", "a", ago(hours=2), 20, 1.0, "OK", None, None, None, same),
        ("1", "a", ago(hours=9), 99, 1.0, "OK", None, None, None, ago(hours=3)),
        ("1", "", ago(hours=1), 1, 1.0, "OK", None, None, None, same)])
    linked = freshness.link_run_snapshot(runs, companies_df(spark, [(1, "pro", "A", "p", True)]))
    latest = freshness.latest_run_per_endpoint(linked).collect()
    assert len(latest) == 1 and latest[0].actual_rows == 20


# ---------------------------------------------------------------- status

def test_three_row_counts(spark):
    companies = companies_df(spark, [(1, "pro", "A", "p", True)])
    bronze = spark.createDataFrame([("p", "t", ago(hours=1)), ("p", "t", ago(hours=2)),
                                    ("p", "t", None)], schemas.BRONZE_STAMPS)
    resolved = spark.createDataFrame([(1, "t", "p", "pro"), (1, "empty", "p", "pro")],
                                     "company_id bigint, table_name string, project_id string, "
                                     "environment string")
    a2 = {r.table_name: (r.max_sync is None, r.row_count)
          for r in status.sync_stats(resolved, bronze).collect()}
    assert a2 == {"t": (False, 2), "empty": (True, 0)}
    assert [r.row_count for r in status.project_sync_stats(companies, bronze, "p", "t").collect()] == [2]
    assert status.project_sync_stats(companies, bronze, "p", "empty").count() == 0
    sync = spark.createDataFrame([(1, "t", None, None, None), (1, "empty", None, None, None),
                                  (1, "other", None, None, None)], schemas.SYNC_STATUS)
    j9 = {r.table_name: (r.max_sync is None, r.row_count) for r in
          status.dispatch_sync_stats(sync, companies, bronze, "p", ["t", "empty"]).collect()}
    assert j9 == {"t": (False, 3), "empty": (True, 0), "other": (True, None)}


def test_project_priority(spark):
    companies = companies_df(spark, [
        (1, "dev", "A", "d1", False), (1, "qua", "A", "q1", True), (1, "pro", "A", "p1", True),
        (2, "dev", "B", None, True), (2, "pro", "B", "p2", True),
        (4, "dev", "D", " ", True)])
    pairs = spark.createDataFrame([(1, "t"), (2, "t"), (3, "t"), (4, "t")],
                                  "company_id bigint, table_name string")
    resolved = {r.company_id: r.project_id for r in
                registry.resolve_projects(pairs, companies).collect()}
    assert resolved == {1: "q1", 4: " "}
    reasons = {r.company_id: r.reason for r in registry.unresolved_pairs(pairs, companies).collect()}
    assert reasons == {2: "BLANK_PROJECT", 3: "NOT_ACTIVE"}


def test_merge_is_update_only(spark):
    old = ago(days=3)
    table = spark.createDataFrame([(1, "a", old, 5, old), (2, "b", old, 6, old),
                                   (2, "b", old, 6, old)], schemas.SYNC_STATUS)
    stats = spark.createDataFrame([(1, "a", None, None), (9, "z", ago(hours=1), 1)],
                                  "company_id bigint, table_name string, max_sync timestamp, "
                                  "row_count bigint")
    merged = sorted(status.merge_sync_status(table, stats, AS_OF).collect())
    assert len(merged) == 3
    assert tuple(merged[0]) == (1, "a", None, None, AS_OF.replace(tzinfo=None))
    assert all(tuple(r)[2:4] == (old.replace(tzinfo=None), 6) for r in merged[1:])
    twice = sorted(status.merge_sync_status(spark.createDataFrame(merged, schemas.SYNC_STATUS),
                                            stats, AS_OF).collect())
    assert twice == merged
    dup = stats.unionByName(stats)
    with pytest.raises(Exception, match="duplicate source key"):
        status.merge_sync_status(table, dup, AS_OF).collect()


def test_add_status_columns_is_idempotent(spark):
    bare = spark.createDataFrame([(1, "a", ago(days=1))],
                                 "company_id bigint, table_name string, updated_at timestamp")
    once = status.add_status_columns(bare)
    assert once.columns == list(status.STATUS_COLUMNS)
    assert status.add_status_columns(once).collect() == once.collect()


# ---------------------------------------------------------------- access

def test_principal_classification(spark):
    acl = spark.createDataFrame([("pro", "p", "d", [
        ("READER", "u@x.com", None, None), ("READER", None, "g@x.com", None),
        ("OWNER", "", "", "projectOwners"), (None, None, None, None), ("WRITER", "", None, "")]),
        ("pro", "p", "empty", []), ("pro", "p", "null", None)], schemas.DATASET_ACL)
    entries = access.explode_acl(acl)
    assert entries.count() == 5
    typed = sorted((r.principal_email, r.principal_type) for r in
                   access.classify_principals(entries).collect())
    assert typed == [("projectOwners", "SPECIAL"), ("u@x.com", "USER")]
    with_groups = access.classify_principals(entries, include_groups=True)
    assert ("g@x.com", "GROUP") in [(r.principal_email, r.principal_type)
                                    for r in with_groups.collect()]
    detail = sorted((r.principal, r.role, r.user_email, r.group_email)
                    for r in access.access_detail(entries).collect())
    assert ("Unknown", "Inherited", "-", "-") in detail
    assert ("Unknown", "WRITER", "-", "-") in detail
    assert ("g@x.com", "READER", "-", "g@x.com") in detail


def test_matrix_columns_follow_display_order(spark):
    acl = spark.createDataFrame([
        ("pro", "p", "d1", [("READER", "ana@x.com", None, None),
                            ("READER", "robot@gserviceaccount.com", None, None),
                            ("READER", "job@p.iam.gserviceaccount.com", None, None)]),
        ("pro", "p", "d2", [("OWNER", "bob@x.com", None, None)]),
        ("pro", "p", "d3", [("READER", "ana@x.com", None, None), ("WRITER", "bob@x.com", None, None),
                            ("OWNER", None, None, "projectOwners")])], schemas.DATASET_ACL)
    grants = access.selected_grants(acl, "p")
    order = [r.principal for r in access.ordered_principals(grants).orderBy("position").collect()]
    # The default suffix only knows addresses ending in '@gserviceaccount.com'.
    assert order == ["robot@gserviceaccount.com", "ana@x.com", "bob@x.com",
                     "job@p.iam.gserviceaccount.com", "projectOwners"]
    wider = [r.principal for r in access.ordered_principals(grants, ".gserviceaccount.com")
             .orderBy("position").collect()]
    assert wider[0] == "job@p.iam.gserviceaccount.com"
    cells = access.access_matrix_cells(grants, acl, "p")
    wide = access.access_matrix(cells, order).collect()
    assert [tuple(r) for r in wide] == [("d1", "✓", "✓", "", "✓", ""),
                                        ("d2", "", "", "✓", "", ""),
                                        ("d3", "", "✓", "✓", "", "✓")]
    labels = {r.principal: r.label for r in access.label_principals(grants).collect()}
    assert labels["robot@gserviceaccount.com"] == "🤖 robot@gserviceaccount.com"
    assert labels["job@p.iam.gserviceaccount.com"].startswith("👤 ")
    assert labels["projectOwners"] == "🔗 projectOwners"
    stats = access.access_stats(grants, acl, "p").first()
    assert tuple(stats) == (3, 5, 1, 3)


def test_matrix_keeps_datasets_without_grants_and_is_empty_without_any(spark):
    acl = spark.createDataFrame([
        ("pro", "p", "d1", [("READER", "ana@x.com", None, None), ("READER", "ana@x.com", None, None)]),
        ("pro", "p", "d2", []),
        ("pro", "p", "d3", None),
        ("pro", "q", "d9", [("OWNER", "zed@x.com", None, None)])], schemas.DATASET_ACL)
    grants = access.selected_grants(acl, "p")
    cells = sorted((r.dataset_id, r.principal, r.principal_order, r.mark)
                   for r in access.access_matrix_cells(grants, acl, "p").collect())
    assert cells == [("d1", "ana@x.com", 1, "✓"), ("d2", "ana@x.com", 1, ""),
                     ("d3", "ana@x.com", 1, "")]
    empty_acl = acl.filter(F.col("dataset_id") != "d1")
    none = access.selected_grants(empty_acl, "p")
    assert access.access_matrix_cells(none, empty_acl, "p").count() == 0


def _snapshot(spark, rows):
    """Capture rows: (capture time, principal, role)."""
    return spark.createDataFrame(
        [(t.date(), t, "pro", "p", "d", who, "USER", role, None, None, 1, t) for t, who, role in rows],
        schemas.ACCESS_SNAPSHOT)


def test_changes_between_captures(spark):
    older, newer = ago(days=1, hours=22), ago(hours=22)
    snap = _snapshot(spark, [(older, "gone@x.com", "READER"),
                             (older, "nullrole@x.com", None), (newer, "nullrole@x.com", "READER"),
                             (older, "same@x.com", "READER"), (newer, "same@x.com", "READER"),
                             (newer, "same@x.com", "READER")])
    j12 = {r.principal_email: r.change_type for r in
           access.access_snapshot_diff(snap, "pro", AS_OF).collect()}
    assert j12 == {"gone@x.com": "REMOVED", "nullrole@x.com": "MODIFIED"}
    j11 = {r.principal_email: r.change_type for r in
           access.access_role_changes(snap, "pro", AS_OF).collect()}
    assert j11 == {"gone@x.com": "ADDED"}
    first = {r.change_type for r in access.access_snapshot_diff(
        snap.filter(F.col("snapshot_timestamp") == F.lit(older)), "pro", AS_OF).collect()}
    assert first == {"ADDED"}
    all_gone = access.access_snapshot_diff(snap, "pro", AS_OF, current_ts=AS_OF).collect()
    assert {r.change_type for r in all_gone} == {"REMOVED"} and len(all_gone) == 2


# ---------------------------------------------------------------- audit

def call(spark_rows, when, who="u@x.com", method="jobservice.insert", code=None,
         dataset="ds", service="bigquery.googleapis.com", insert_id=None):
    spark_rows.append((insert_id or str(len(spark_rows)), when, when, service,
                       ("p", dataset), ((dataset,),),
                       (method, (who,), None if code is None else (code, "x"), None, "r")))


def audit_df(spark, rows):
    return spark.createDataFrame(rows, schemas.AUDIT_LOG)


def test_service_account_patterns(spark):
    df = spark.createDataFrame([("x@p.iam.gserviceaccount.com",), ("a-functions@appspot.gserviceaccount.com",),
                                ("p@appspot.gserviceaccount.com",), ("cloud-sql-1@cloudservices.gserviceaccount.com",),
                                ("b@cloudbuild.gserviceaccount.com",), ("c@iam.gserviceaccount.com",)], "email string")
    kinds = {r.principal_email: r.sa_type for r in audit.classify_service_accounts(df, AS_OF).collect()}
    assert kinds == {"x@p.iam.gserviceaccount.com": "Other Service Account",
                     "a-functions@appspot.gserviceaccount.com": "App Engine",
                     "p@appspot.gserviceaccount.com": "App Engine",
                     "cloud-sql-1@cloudservices.gserviceaccount.com": "Cloud SQL",
                     "b@cloudbuild.gserviceaccount.com": "Cloud Build",
                     "c@iam.gserviceaccount.com": "Service Account"}


def test_inactivity_thresholds(spark):
    rows = []
    for days in [6, 7, 29, 30, 90, 91]:
        call(rows, ago(days=days) + dt.timedelta(hours=12), who=f"d{days}@x.com", code=7)
    got = {r.user_email: r.status for r in
           audit.principal_inactivity(audit_df(spark, rows), AS_OF).collect()}
    assert got == {"d6@x.com": "Activo", "d7@x.com": "Poco Activo", "d29@x.com": "Poco Activo",
                   "d30@x.com": "Inactivo", "d90@x.com": "Inactivo"}


def test_daily_rank_ties_and_gaps(spark):
    rows = []
    day = ago(days=2) + dt.timedelta(hours=3)
    for who, n in [("a@x.com", 5), ("b@x.com", 5), ("c@x.com", 2)]:
        for _ in range(n):
            call(rows, day, who=who)
    for _ in range(9):
        call(rows, day, who="d@x.com", code=0)
    ranks = {r.principal_email: r.daily_rank for r in
             audit.daily_operation_rank(audit_df(spark, rows), AS_OF).collect()}
    assert ranks == {"a@x.com": 1, "b@x.com": 1, "c@x.com": 3}


def test_anomalies_are_exact(spark):
    rows = []
    base = ago(days=3)
    for hour, n in enumerate([1, 1, 1, 1, 11]):
        for _ in range(n):
            call(rows, base + dt.timedelta(hours=hour), who="tie@x.com")
    for hour, n in enumerate([1, 1, 1, 1, 1, 13]):
        for _ in range(n):
            call(rows, base + dt.timedelta(hours=hour), who="spike@x.com")
    call(rows, base, who=None)
    got = [(r.principal_email, r.access_hour, r.access_count) for r in
           audit.hourly_access_anomalies(audit_df(spark, rows), AS_OF).collect()]
    assert got == [("spike@x.com", 5, 13)]


def test_policy_change_kinds(spark):
    rows = []
    for method in ["tables.patch", "tables.update", "tables.delete", "datasets.patch"]:
        call(rows, ago(days=1), method=method, code=5)
    kinds = {r.operation: r.operation_type for r in
             audit.policy_change_audit(audit_df(spark, rows), AS_OF).collect()}
    assert kinds == {"tables.patch": "MODIFIED", "tables.update": "OTHER",
                     "datasets.patch": "MODIFIED"}


def test_window_keeps_later_rows_and_code_zero_fails(spark):
    rows = []
    call(rows, AS_OF + dt.timedelta(days=1))
    call(rows, ago(days=30))
    call(rows, ago(days=31))
    call(rows, ago(days=1), code=0)
    call(rows, ago(days=1), service="BigQuery.googleapis.com")
    window = audit.audit_window(audit_df(spark, rows), AS_OF, 30)
    assert window.count() == 3
    assert audit.audit_window(audit_df(spark, rows), AS_OF, 30, success_only=True).count() == 2


def test_monthly_rounding_is_exact(spark):
    rows = []
    for day, n in [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (7, 1), (8, 2)]:
        for _ in range(n):
            call(rows, dt.datetime(2026, 9, day, 5, tzinfo=UTC))
    got = audit.monthly_usage(audit_df(spark, rows), AS_OF).first()
    assert (got.active_days, got.total_queries, got.avg_queries_per_day) == (8, 9, 1.13)


# ---------------------------------------------------------------- comparison

def test_row_count_percentages(spark):
    bronze = spark.createDataFrame(
        [("p", "big", None)] * 150 + [("p", "small", None)] * 100 + [("p", "five", None)] * 5,
        schemas.BRONZE_STAMPS)
    pairs = spark.createDataFrame([(1, "p.bronze.big", "p.bronze.small"),
                                   (2, "p.bronze.small", "p.bronze.big"),
                                   (3, "p.bronze.five", "p.bronze.none"),
                                   (4, "p.silver.big", "p.bronze.big")], schemas.COMPARE_PAIRS)
    got = {r.pair_id: (r.left_rows, r.right_rows, r.row_diff_pct)
           for r in drift.row_count_diff(pairs, bronze).collect()}
    assert got == {1: (150, 100, 50.0), 2: (100, 150, 50.0), 3: (5, 0, 0.0), 4: (0, 150, 0.0)}


def test_struct_against_array_of_struct(spark):
    inner = {"type": "struct", "fields": [{"name": "x", "type": "long", "nullable": True,
                                           "metadata": {}}]}

    def schema(field_type):
        return json.dumps({"type": "struct", "fields": [
            {"name": "s", "type": field_type, "nullable": True, "metadata": {}},
            {"name": "e", "type": {"type": "struct", "fields": []}, "nullable": True,
             "metadata": {}}]})
    stored = spark.createDataFrame([
        ("t.d.struct", schema(inner)),
        ("t.d.array", schema({"type": "array", "elementType": inner, "containsNull": True})),
        ("t.d.scalar", schema("string")),
        ("t.d.scalars", schema({"type": "array", "elementType": "string", "containsNull": True})),
        ("t.d.none", None)], schemas.TABLE_SCHEMAS)
    columns = drift.flatten_schemas(stored)
    assert sorted(tuple(r) for r in columns.collect()) == sorted([
        ("t.d.struct", "s.x", "LONG"), ("t.d.array", "s.x", "LONG"),
        ("t.d.scalar", "s", "STRING"), ("t.d.scalars", "s", "STRING (REPEATED)")])
    pairs = spark.createDataFrame([(1, "t.d.struct", "t.d.array"), (2, "t.d.scalar", "t.d.scalars"),
                                   (3, "t.d.none", "t.d.scalar")], schemas.COMPARE_PAIRS)
    paired = drift.paired_fields(pairs, columns)
    assert [r.pair_id for r in drift.schema_type_drift(paired).collect()] == [2]
    summary = {r.pair_id: tuple(r)[1:7] for r in
               drift.field_counts(pairs, paired).select(
                   "pair_id", "left_fields", "right_fields", "common", "only_left",
                   "only_right", "retyped").collect()}
    assert summary == {1: (1, 1, 1, 0, 0, 0), 2: (1, 1, 1, 0, 0, 1), 3: (0, 1, 0, 0, 1, 0)}
