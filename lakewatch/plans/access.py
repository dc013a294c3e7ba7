"""Access jobs: access lists, grants of a project, captures, diffs and history.

Project-level reports take a ``project_id``; when none is given they report on
the project with the most access entries. Principal lookups default to the
principal with the most captured grants.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.functions import as_utc, day_start, ts_lit
from lakewatch.operators import access as ops
from lakewatch.plans.common import (
    AS_OF_DATE_SQL, AS_OF_SQL, AUDITED_SERVICE, DEFAULT_AS_OF, DEFAULT_ENVIRONMENT, load,
)
from lakewatch.session import new_run_dir
from lakewatch.sinks import (
    append_partitioned, create_database, exports, overwrite_partitions, path_exists, read_table,
    require_not_null,
)


LOG = logging.getLogger(__name__)


def busiest_project(dataset_acl: DataFrame) -> str | None:
    """The project with the most access entries (ties: smallest id)."""
    row = (ops.explode_acl(dataset_acl).groupBy("project_id").count()
           .orderBy(F.col("count").desc(), "project_id").first())
    return None if row is None else row.project_id


def busiest_principal(access_snapshot: DataFrame) -> str | None:
    """The principal with the most captured grants (ties: smallest text)."""
    row = (access_snapshot.groupBy("principal_email").count()
           .orderBy(F.col("count").desc(), "principal_email").first())
    return None if row is None else row.principal_email


PROJECT_SQL = """(SELECT project_id FROM (SELECT project_id, unnest(access_entries) AS e
                  FROM dataset_acl) GROUP BY project_id
                  ORDER BY count(*) DESC, project_id LIMIT 1)"""
PRINCIPAL_SQL = """(SELECT principal_email FROM access_snapshot GROUP BY principal_email
                    ORDER BY count(*) DESC, principal_email LIMIT 1)"""


def _acl_and_project(spark: SparkSession, root: str, project_id: str | None):
    (acl,) = load(spark, root, "dataset_acl")
    return acl, project_id if project_id is not None else busiest_project(acl)


def _grants(spark: SparkSession, root: str, project_id: str | None,
            datasets: Sequence[str] | None):
    acl, project = _acl_and_project(spark, root, project_id)
    return acl, project, ops.selected_grants(acl, project, datasets)


# ---------------------------------------------------------------- access lists

def explode_acl(spark: SparkSession, root: str) -> DataFrame:
    """One row per access entry of every dataset."""
    (acl,) = load(spark, root, "dataset_acl")
    return ops.explode_acl(acl)


ENTRIES_SQL = """
SELECT environment, project_id, dataset_id, e.role AS role, e.user_by_email AS user_by_email,
       e.group_by_email AS group_by_email, e.special_group AS special_group
FROM (SELECT environment, project_id, dataset_id, unnest(access_entries) AS e FROM dataset_acl)
"""

EXPLODE_ACL_SQL = ENTRIES_SQL


def classify_principals(spark: SparkSession, root: str, include_groups: bool = False) -> DataFrame:
    """Typed principals of every access entry, as a capture stores them."""
    (acl,) = load(spark, root, "dataset_acl")
    return ops.classify_principals(ops.explode_acl(acl), include_groups)


CLASSIFIED_SQL = f"""
SELECT * FROM (
  SELECT environment, project_id, dataset_id,
         coalesce(nullif(user_by_email, ''), nullif(special_group, '')) AS principal_email,
         CASE WHEN nullif(user_by_email, '') IS NOT NULL THEN 'USER'
              WHEN nullif(group_by_email, '') IS NOT NULL THEN 'GROUP'
              ELSE 'SPECIAL' END AS principal_type,
         role, special_group
  FROM ({ENTRIES_SQL}))
WHERE principal_email IS NOT NULL
"""

CLASSIFY_PRINCIPALS_SQL = CLASSIFIED_SQL


def access_detail(spark: SparkSession, root: str) -> DataFrame:
    """A readable detail line per access entry."""
    (acl,) = load(spark, root, "dataset_acl")
    return ops.access_detail(ops.explode_acl(acl))


DETAIL_SQL = f"""
SELECT environment, project_id, dataset_id,
       coalesce(nullif(role, ''), 'Inherited') AS role,
       coalesce(nullif(user_by_email, ''), nullif(group_by_email, ''),
                nullif(special_group, ''), 'Unknown') AS principal,
       coalesce(nullif(user_by_email, ''), '-') AS user_email,
       coalesce(nullif(group_by_email, ''), '-') AS group_email
FROM ({ENTRIES_SQL})
"""

ACCESS_DETAIL_SQL = DETAIL_SQL


def selected_grants(spark: SparkSession, root: str, project_id: str | None = None,
                    datasets: Sequence[str] | None = None) -> DataFrame:
    """(dataset, role, principal) of the chosen datasets of a project."""
    return _grants(spark, root, project_id, datasets)[2]


GRANTS_SQL = f"""
SELECT dataset_id, role, principal FROM ({DETAIL_SQL})
WHERE project_id = {PROJECT_SQL} AND principal <> 'Unknown'
"""

SELECTED_GRANTS_SQL = GRANTS_SQL


def catalog_inventory(spark: SparkSession, root: str, project_id: str | None = None) -> DataFrame:
    """A project's datasets with their tables, keeping datasets with none."""
    acl, project = _acl_and_project(spark, root, project_id)
    (catalog,) = load(spark, root, "catalog_tables")
    return ops.catalog_inventory(acl, catalog, project)


INVENTORY_SQL = f"""
SELECT d.project_id, d.dataset_id, t.table_id
FROM (SELECT DISTINCT project_id, dataset_id FROM dataset_acl
      WHERE project_id = {PROJECT_SQL}) d
LEFT JOIN catalog_tables t ON t.project_id = d.project_id AND t.dataset_id = d.dataset_id
"""

CATALOG_INVENTORY_SQL = INVENTORY_SQL


def dataset_table_counts(spark: SparkSession, root: str, project_id: str | None = None) -> DataFrame:
    """Number of tables in each of a project's datasets, zero for empty ones."""
    return ops.dataset_table_counts(catalog_inventory(spark, root, project_id))


DATASET_TABLE_COUNTS_SQL = f"""
SELECT project_id, dataset_id, count(table_id) AS table_count
FROM ({INVENTORY_SQL}) GROUP BY project_id, dataset_id
"""


def dataset_role_members(spark: SparkSession, root: str, project_id: str | None = None,
                         datasets: Sequence[str] | None = None) -> DataFrame:
    """Who holds each role on each chosen dataset of a project."""
    return ops.dataset_role_members(_grants(spark, root, project_id, datasets)[2])


DATASET_ROLE_MEMBERS_SQL = f"""
SELECT dataset_id, role, list_sort(list(principal)) AS members
FROM ({GRANTS_SQL}) GROUP BY dataset_id, role
"""


def access_stats(spark: SparkSession, root: str, project_id: str | None = None,
                 datasets: Sequence[str] | None = None,
                 suffix: str = ops.SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """Headline counts of a project's chosen datasets."""
    acl, project, grants = _grants(spark, root, project_id, datasets)
    return ops.access_stats(grants, acl, project, datasets, suffix)


ACCESS_STATS_SQL = f"""
SELECT d.n AS datasets, g.principals, g.service_accounts, d.n AS resources
FROM (SELECT count(DISTINCT dataset_id) AS n FROM dataset_acl WHERE project_id = {PROJECT_SQL}) d,
     (SELECT count(DISTINCT principal) AS principals,
             count(DISTINCT principal) FILTER (WHERE suffix(principal, '@gserviceaccount.com'))
               AS service_accounts
      FROM ({GRANTS_SQL})) g
"""


def label_principals(spark: SparkSession, root: str, project_id: str | None = None,
                     datasets: Sequence[str] | None = None,
                     suffix: str = ops.SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """Kind and display label of each principal of a project's grants."""
    return ops.label_principals(_grants(spark, root, project_id, datasets)[2], suffix)


_KIND_SQL = """CASE WHEN suffix(principal, '@gserviceaccount.com') THEN 'service_account'
                    WHEN contains(principal, '@') THEN 'user' ELSE 'other' END"""
_LABEL_SQL = """CASE WHEN suffix(principal, '@gserviceaccount.com') THEN '🤖'
                     WHEN contains(principal, '@') THEN '👤' ELSE '🔗' END || ' ' || principal"""

LABEL_PRINCIPALS_SQL = f"""
SELECT principal, {_KIND_SQL} AS kind, {_LABEL_SQL} AS label
FROM (SELECT DISTINCT principal FROM ({GRANTS_SQL}))
"""


def ordered_principals(spark: SparkSession, root: str, project_id: str | None = None,
                       datasets: Sequence[str] | None = None,
                       suffix: str = ops.SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """Distinct principals of a project's grants in display order."""
    return ops.ordered_principals(_grants(spark, root, project_id, datasets)[2], suffix)


ORDERED_SQL = f"""
SELECT principal, suffix(principal, '@gserviceaccount.com') AS is_service_account,
       CAST(row_number() OVER (ORDER BY suffix(principal, '@gserviceaccount.com') DESC,
                                        principal) AS INTEGER) AS position
FROM (SELECT DISTINCT principal FROM ({GRANTS_SQL}))
"""

ORDERED_PRINCIPALS_SQL = ORDERED_SQL


def access_matrix(spark: SparkSession, root: str, project_id: str | None = None,
                  datasets: Sequence[str] | None = None) -> DataFrame:
    """Datasets by principals of one project: a tick where any role is held."""
    acl, project, grants = _grants(spark, root, project_id, datasets)
    order = ops.matrix_principals(grants)
    cells = ops.access_matrix_cells(grants, acl, project, datasets)
    return ops.access_matrix(cells, order)


MATRIX_CELLS_SQL = f"""
SELECT d.dataset_id, p.principal, p.position AS principal_order,
       {_LABEL_SQL.replace("principal", "p.principal")} AS label,
       CASE WHEN h.dataset_id IS NOT NULL THEN '✓' ELSE '' END AS mark
FROM (SELECT DISTINCT dataset_id FROM dataset_acl WHERE project_id = {PROJECT_SQL}) d
CROSS JOIN ({ORDERED_SQL}) p
LEFT JOIN (SELECT DISTINCT dataset_id, principal FROM ({GRANTS_SQL})) h
  ON h.dataset_id = d.dataset_id AND h.principal = p.principal
"""


# ---------------------------------------------------------------- captures

def capture_access_snapshot(spark: SparkSession, root: str,
                            environment: str = DEFAULT_ENVIRONMENT,
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The capture rows of one environment's current access entries."""
    acl, catalog = load(spark, root, "dataset_acl", "catalog_tables")
    return ops.capture_access_snapshot(acl, catalog, [environment], as_of)


def capture_sql(environment_filter: str) -> str:
    return f"""
SELECT {AS_OF_DATE_SQL} AS snapshot_date, {AS_OF_SQL} AS snapshot_timestamp, c.environment,
       c.project_id AS source_project_id, c.dataset_id, c.principal_email, c.principal_type,
       c.role, CAST(NULL AS VARCHAR) AS access_type, c.special_group,
       coalesce(t.n, 0) AS table_count, {AS_OF_SQL} AS last_modified
FROM ({CLASSIFIED_SQL}) c
LEFT JOIN (SELECT project_id, dataset_id, count(*) AS n FROM catalog_tables
           GROUP BY project_id, dataset_id) t
  ON t.project_id = c.project_id AND t.dataset_id = c.dataset_id
WHERE {environment_filter}
"""


CAPTURE_ACCESS_SNAPSHOT_SQL = capture_sql("c.environment = 'pro'")


def latest_two_grants(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                      as_of: datetime = DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """The two newest capture rows of every grant key within the look-back."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.latest_two_grants(snapshot, environment, as_of, days)


_SINCE_2 = f"DATE '{day_start(DEFAULT_AS_OF, 2).date().isoformat()}'"

LATEST_TWO_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY source_project_id, dataset_id, principal_email
                                    ORDER BY snapshot_timestamp DESC, role ASC NULLS LAST)
                 AS INTEGER) AS rn
  FROM access_snapshot WHERE environment = 'pro' AND snapshot_date >= {_SINCE_2})
WHERE rn <= 2
"""

LATEST_TWO_GRANTS_SQL = f"""
SELECT source_project_id, dataset_id, principal_email, snapshot_timestamp, role, rn
FROM ({LATEST_TWO_SQL})
"""


def access_role_changes(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                        as_of: datetime = DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """New grants and role changes between each grant key's two newest rows."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.access_role_changes(snapshot, environment, as_of, days)


def _side_json_sql(alias: str) -> str:
    return (f"CASE WHEN {alias}.rn IS NOT NULL THEN CAST(to_json(struct_pack("
            f"snapshot_timestamp := strftime(timezone('UTC', {alias}.snapshot_timestamp), "
            f"'%Y-%m-%d %H:%M:%S'), role := {alias}.role, "
            f"principal_type := {alias}.principal_type, special_group := {alias}.special_group, "
            f"table_count := {alias}.table_count)) AS VARCHAR) END")


ACCESS_ROLE_CHANGES_SQL = f"""
WITH t AS ({LATEST_TWO_SQL})
SELECT n.environment, n.source_project_id, n.dataset_id, n.principal_email,
       CASE WHEN o.rn IS NULL THEN 'ADDED' ELSE 'MODIFIED' END AS change_type,
       o.role AS previous_role, n.role AS new_role,
       {_side_json_sql("o")} AS previous_value, {_side_json_sql("n")} AS new_value
FROM (SELECT * FROM t WHERE rn = 1) n
LEFT JOIN (SELECT * FROM t WHERE rn = 2) o
  ON o.source_project_id = n.source_project_id AND o.dataset_id = n.dataset_id
 AND o.principal_email = n.principal_email
WHERE o.rn IS NULL OR (o.role IS NOT NULL AND n.role IS NOT NULL AND o.role <> n.role)
"""


def access_snapshot_diff(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                         as_of: datetime = DEFAULT_AS_OF,
                         current_ts: datetime | None = None) -> DataFrame:
    """Grants added, removed or changed between the environment's two latest captures."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.access_snapshot_diff(snapshot, environment, as_of, current_ts)


_EMPTY_ROLES = "CAST([] AS VARCHAR[])"

DIFF_SETS_SQL = f"""
WITH caps AS (SELECT DISTINCT snapshot_timestamp AS ts FROM access_snapshot
              WHERE environment = 'pro' AND snapshot_timestamp <= {AS_OF_SQL}),
newer AS (SELECT max(ts) AS ts FROM caps),
older AS (SELECT max(ts) AS ts FROM caps WHERE ts < (SELECT ts FROM newer)),
r AS (SELECT *, snapshot_timestamp = (SELECT ts FROM newer) AS is_new FROM access_snapshot
      WHERE environment = 'pro' AND (snapshot_timestamp = (SELECT ts FROM newer)
                                     OR snapshot_timestamp = (SELECT ts FROM older)))
SELECT source_project_id, dataset_id, principal_email,
       bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old,
       coalesce(list_sort(list_distinct(list(role) FILTER (WHERE is_new))), {_EMPTY_ROLES})
         AS new_roles,
       coalesce(list_sort(list_distinct(list(role) FILTER (WHERE NOT is_new))), {_EMPTY_ROLES})
         AS old_roles,
       (SELECT ts FROM newer) AS newer_ts
FROM r GROUP BY source_project_id, dataset_id, principal_email
"""

ACCESS_SNAPSHOT_DIFF_SQL = f"""
SELECT 'pro' AS environment, newer_ts AS snapshot_timestamp, source_project_id, dataset_id,
       principal_email, change_type,
       CASE WHEN in_old THEN old_roles END AS previous_roles,
       CASE WHEN in_new THEN new_roles END AS new_roles
FROM (SELECT *, CASE WHEN in_new AND NOT in_old THEN 'ADDED'
                     WHEN in_old AND NOT in_new THEN 'REMOVED'
                     WHEN new_roles <> old_roles THEN 'MODIFIED' END AS change_type
      FROM ({DIFF_SETS_SQL}))
WHERE change_type IS NOT NULL
"""

BACKFILL_ACCESS_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM access_snapshot WHERE snapshot_timestamp <= {AS_OF_SQL}),
sets AS (SELECT environment, source_project_id, dataset_id, principal_email, snapshot_timestamp,
                coalesce(list_sort(list_distinct(list(role))), {_EMPTY_ROLES}) AS roles
         FROM r GROUP BY ALL),
caps AS (SELECT environment, snapshot_timestamp,
                lag(snapshot_timestamp) OVER w AS prev_capture,
                lead(snapshot_timestamp) OVER w AS next_capture
         FROM (SELECT DISTINCT environment, snapshot_timestamp FROM r)
         WINDOW w AS (PARTITION BY environment ORDER BY snapshot_timestamp)),
seen AS (SELECT s.*, c.prev_capture, c.next_capture,
                lag(s.snapshot_timestamp) OVER k AS prev_seen, lag(s.roles) OVER k AS prev_roles,
                lead(s.snapshot_timestamp) OVER k AS next_seen
         FROM sets s JOIN caps c
           ON c.environment = s.environment AND c.snapshot_timestamp = s.snapshot_timestamp
         WINDOW k AS (PARTITION BY s.environment, s.source_project_id, s.dataset_id,
                                   s.principal_email ORDER BY s.snapshot_timestamp)),
flagged AS (SELECT *, coalesce(prev_seen = prev_capture, false) AS continued FROM seen)
SELECT environment, snapshot_timestamp, source_project_id, dataset_id, principal_email,
       CASE WHEN continued THEN 'MODIFIED' ELSE 'ADDED' END AS change_type,
       CASE WHEN continued THEN prev_roles END AS previous_roles, roles AS new_roles
FROM flagged WHERE NOT continued OR prev_roles <> roles
UNION ALL
SELECT environment, next_capture, source_project_id, dataset_id, principal_email, 'REMOVED',
       roles, CAST(NULL AS VARCHAR[])
FROM flagged
WHERE next_capture IS NOT NULL AND (next_seen IS NULL OR next_seen <> next_capture)
"""


def access_change_trend(spark: SparkSession, root: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per environment and capture, grants added, removed and modified since the one before."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.access_change_trend(ops.backfill_access_history(snapshot, as_of))


ACCESS_CHANGE_TREND_SQL = f"""
SELECT environment, snapshot_timestamp,
       count(*) FILTER (WHERE change_type = 'ADDED') AS added,
       count(*) FILTER (WHERE change_type = 'REMOVED') AS removed,
       count(*) FILTER (WHERE change_type = 'MODIFIED') AS modified,
       count(*) AS changes
FROM ({BACKFILL_ACCESS_HISTORY_SQL})
GROUP BY environment, snapshot_timestamp
"""


# ---------------------------------------------------------------- capture reports

def environment_access_report(spark: SparkSession, root: str,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per environment, distinct users and datasets in the capture of the day before."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.environment_access_report(snapshot, as_of)


ENVIRONMENT_ACCESS_REPORT_SQL = f"""
SELECT environment, count(DISTINCT principal_email) AS total_users,
       count(DISTINCT dataset_id) AS total_datasets
FROM access_snapshot WHERE snapshot_date = {AS_OF_DATE_SQL} - 1
GROUP BY environment
"""


def principal_access(spark: SparkSession, root: str, email: str | None = None,
                     on_date: date | None = None) -> DataFrame:
    """Every captured access of one principal, or its datasets on one date."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.principal_access(snapshot, email or busiest_principal(snapshot), on_date)


PRINCIPAL_ACCESS_SQL = f"SELECT * FROM access_snapshot WHERE principal_email = {PRINCIPAL_SQL}"


def principal_offboarding_report(spark: SparkSession, root: str, email: str | None = None,
                                 as_of: datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """What a departing principal can reach now, and its last successful call there."""
    snapshot, audit_log = load(spark, root, "access_snapshot", "audit_log")
    return ops.principal_offboarding_report(
        snapshot, audit_log, email or busiest_principal(snapshot), as_of, days)


_LATEST_CAPTURE_SQL = f"""
SELECT a.* FROM access_snapshot a
JOIN (SELECT environment, max(snapshot_timestamp) AS ts FROM access_snapshot
      WHERE snapshot_timestamp <= {AS_OF_SQL} GROUP BY environment) l
  ON l.environment = a.environment AND l.ts = a.snapshot_timestamp
"""


def _success_calls_sql(days: int) -> str:
    since = day_start(DEFAULT_AS_OF, days).strftime("%Y-%m-%d %H:%M:%S+00")
    return (f"SELECT * FROM audit_log WHERE serviceName = '{AUDITED_SERVICE}' "
            f"AND \"timestamp\" >= TIMESTAMPTZ '{since}' AND protoPayload.status.code IS NULL")


PRINCIPAL_OFFBOARDING_REPORT_SQL = f"""
SELECT g.environment, g.source_project_id, g.dataset_id, g.roles, c.last_call
FROM (SELECT environment, source_project_id, dataset_id,
             coalesce(list_sort(list_distinct(list(role))), {_EMPTY_ROLES}) AS roles
      FROM ({_LATEST_CAPTURE_SQL})
      WHERE lower(principal_email) = lower({PRINCIPAL_SQL})
      GROUP BY ALL) g
LEFT JOIN (SELECT referenced_dataset.project_id AS p, referenced_dataset.dataset_id AS d,
                  max("timestamp") AS last_call
           FROM ({_success_calls_sql(90)})
           WHERE lower(protoPayload.authenticationInfo.principalEmail) = lower({PRINCIPAL_SQL})
           GROUP BY 1, 2) c
  ON c.p = g.source_project_id AND c.d = g.dataset_id
"""


def unused_grants(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  days: int = 90) -> DataFrame:
    """Granted users with no successful call on the dataset in the look-back window."""
    snapshot, audit_log = load(spark, root, "access_snapshot", "audit_log")
    return ops.unused_grants(snapshot, audit_log, as_of, days)


UNUSED_GRANTS_SQL = f"""
SELECT g.* FROM (
  SELECT environment, source_project_id, dataset_id, principal_email,
         coalesce(list_sort(list_distinct(list(role))), {_EMPTY_ROLES}) AS roles
  FROM ({_LATEST_CAPTURE_SQL}) WHERE principal_type = 'USER' GROUP BY ALL) g
WHERE NOT EXISTS (
  SELECT 1 FROM ({_success_calls_sql(90)}) c
  WHERE c.referenced_dataset.project_id = g.source_project_id
    AND c.referenced_dataset.dataset_id = g.dataset_id
    AND lower(c.protoPayload.authenticationInfo.principalEmail) = lower(g.principal_email))
"""


# ---------------------------------------------------------------- matrix reports

@dataclass
class AccessMatrixReport:
    """The access matrix of a project: long form, headline counts and the CSV written."""

    cells: DataFrame
    stats: DataFrame
    header: list[str]
    path: str


def run_access_matrix_report(acl: DataFrame, project_id: str, path: str,
                             datasets: Sequence[str] | None = None) -> AccessMatrixReport:
    """Build the matrix of one project, export it as CSV and count its grants."""
    grants = ops.selected_grants(acl, project_id, datasets)
    cells = ops.access_matrix_cells(grants, acl, project_id, datasets)
    header = exports.export_access_matrix(cells, path)
    return AccessMatrixReport(cells=cells, stats=ops.access_stats(grants, acl, project_id, datasets),
                              header=header, path=path)


def access_matrix_report(spark: SparkSession, root: str, project_id: str | None = None,
                         datasets: Sequence[str] | None = None,
                         target: str | None = None) -> DataFrame:
    """Access matrix of one project in long form; the CSV is written beside it."""
    acl, project = _acl_and_project(spark, root, project_id)
    path = f"{target or new_run_dir(spark, 'access_matrix')}/matrix_csv"
    return run_access_matrix_report(acl, project, path, datasets).cells


ACCESS_MATRIX_REPORT_SQL = MATRIX_CELLS_SQL


def export_access_matrix(spark: SparkSession, root: str, project_id: str | None = None,
                         datasets: Sequence[str] | None = None,
                         target: str | None = None) -> DataFrame:
    """Write a project's access matrix as CSV and read the file back."""
    acl, project = _acl_and_project(spark, root, project_id)
    path = f"{target or new_run_dir(spark, 'access_matrix')}/matrix_csv"
    run_access_matrix_report(acl, project, path, datasets)
    return exports.read_access_matrix(spark, path)


# ---------------------------------------------------------------- capture tables

def append_access_snapshot(spark: SparkSession, records: DataFrame, table_path: str,
                           dry_run: bool = False) -> DataFrame:
    """Append a capture to the day-partitioned capture table and return the table.

    The table is created when absent (its database folder must exist). New rows
    with NULL in a required column fail the write; a capture already stored
    for the same environment and time is not appended again. A dry run counts
    the rows and writes nothing.
    """
    if dry_run:
        LOG.info("dry run: %d capture rows, nothing written", records.count())
        if path_exists(spark, table_path):
            return read_table(spark, table_path, schemas.ACCESS_SNAPSHOT)
        return spark.createDataFrame([], schemas.ACCESS_SNAPSHOT)
    return append_partitioned(spark, records, table_path, schemas.ACCESS_SNAPSHOT,
                              "snapshot_date", ["environment", "snapshot_timestamp"],
                              schemas.SNAPSHOT_REQUIRED)


def append_history(spark: SparkSession, changes: DataFrame, history_path: str) -> DataFrame:
    """Append history rows (15 columns) to the day-partitioned history table."""
    return append_partitioned(spark, changes, history_path, schemas.ACCESS_HISTORY,
                              "snapshot_date", ["environment", "snapshot_timestamp"],
                              schemas.HISTORY_REQUIRED)


def append_access_history(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                          as_of: datetime = DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Store the changes between the two latest captures in the history table.

    Returns the rows written (read back from the table).
    """
    (snapshot,) = load(spark, root, "access_snapshot")
    database = target or new_run_dir(spark, "warehouse")
    create_database(spark, database)
    newer, older = ops.capture_times(snapshot, environment, as_of)
    if newer is None:
        rows = spark.createDataFrame([], schemas.ACCESS_HISTORY)
    else:
        rows = ops.history_rows_between(snapshot, environment, newer, older)
    stored = append_history(spark, rows, f"{database}/access_history")
    if newer is None:
        return stored.limit(0)
    return stored.filter((F.col("environment") == environment)
                         & (F.col("snapshot_timestamp") == ts_lit(newer)))


_HISTORY_SIDE_SQL = """CASE WHEN {present} THEN CAST(to_json(struct_pack(roles := {roles},
    principal_type := {rep}.principal_type, special_group := {rep}.special_group,
    table_count := {rep}.table_count)) AS VARCHAR) END"""

APPEND_ACCESS_HISTORY_SQL = f"""
WITH d AS (
  SELECT *, CASE WHEN in_new AND NOT in_old THEN 'ADDED'
                 WHEN in_old AND NOT in_new THEN 'REMOVED'
                 WHEN new_roles <> old_roles THEN 'MODIFIED' END AS change_type
  FROM (SELECT s.*,
               (SELECT {{'principal_type': max(principal_type), 'access_type': max(access_type),
                         'special_group': max(special_group), 'table_count': max(table_count),
                         'last_modified': max(last_modified)}}
                FROM access_snapshot a WHERE a.environment = 'pro'
                  AND a.snapshot_timestamp = s.newer_ts
                  AND a.source_project_id = s.source_project_id
                  AND a.dataset_id = s.dataset_id AND a.principal_email = s.principal_email)
                 AS new_rep,
               (SELECT {{'principal_type': max(principal_type), 'access_type': max(access_type),
                         'special_group': max(special_group), 'table_count': max(table_count),
                         'last_modified': max(last_modified)}}
                FROM access_snapshot a WHERE a.environment = 'pro'
                  AND a.snapshot_timestamp = (SELECT max(snapshot_timestamp) FROM access_snapshot
                                              WHERE environment = 'pro'
                                                AND snapshot_timestamp < s.newer_ts)
                  AND a.source_project_id = s.source_project_id
                  AND a.dataset_id = s.dataset_id AND a.principal_email = s.principal_email)
                 AS old_rep
        FROM ({DIFF_SETS_SQL}) s))
SELECT CAST(timezone('UTC', newer_ts) AS DATE) AS snapshot_date, newer_ts AS snapshot_timestamp,
       'pro' AS environment, source_project_id, dataset_id, principal_email,
       (CASE WHEN change_type = 'REMOVED' THEN old_rep ELSE new_rep END).principal_type
         AS principal_type,
       array_to_string(CASE WHEN change_type = 'REMOVED' THEN old_roles ELSE new_roles END, ',')
         AS role,
       (CASE WHEN change_type = 'REMOVED' THEN old_rep ELSE new_rep END).access_type AS access_type,
       (CASE WHEN change_type = 'REMOVED' THEN old_rep ELSE new_rep END).special_group
         AS special_group,
       (CASE WHEN change_type = 'REMOVED' THEN old_rep ELSE new_rep END).table_count AS table_count,
       (CASE WHEN change_type = 'REMOVED' THEN old_rep ELSE new_rep END).last_modified
         AS last_modified,
       change_type,
       {_HISTORY_SIDE_SQL.format(present="in_old", roles="old_roles", rep="old_rep")}
         AS previous_value,
       {_HISTORY_SIDE_SQL.format(present="in_new", roles="new_roles", rep="new_rep")}
         AS new_value
FROM d WHERE change_type IS NOT NULL
"""


def backfill_access_history(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                            target: str | None = None) -> DataFrame:
    """Rebuild every environment's change history and store it by capture date.

    Days are replaced whole, up to the end of the day of ``as_of``, so a rerun
    stores no change twice and loses none. Returns the changes up to ``as_of``.
    """
    (snapshot,) = load(spark, root, "access_snapshot")
    path = f"{target or new_run_dir(spark, 'access_history_backfill')}/changes"
    day_end = datetime.combine(as_utc(as_of).date(), time.max, timezone.utc)
    changes = ops.backfill_access_history(snapshot, day_end)
    overwrite_partitions(changes.withColumn("snapshot_date", F.to_date("snapshot_timestamp")),
                         path, "snapshot_date")
    stored = spark.read.schema(
        ops.DIFF_SCHEMA + ", snapshot_date date").parquet(path)
    return stored.filter(F.col("snapshot_timestamp") <= ts_lit(as_of)).select(*ops.DIFF_COLUMNS)


@dataclass
class AccessAuditRun:
    """Outcome of one access capture run."""

    capture: DataFrame
    captured_rows: int | None
    written: bool
    changes: DataFrame | None


def run_access_audit_job(spark: SparkSession, dataset_acl: DataFrame, catalog_tables: DataFrame,
                         database: str, as_of: datetime,
                         environments: Sequence[str] | None = None, dry_run: bool = False,
                         compare: bool = False,
                         earlier: DataFrame | None = None) -> AccessAuditRun:
    """Daily job: capture all chosen environments under one time, append, compare.

    The capture is validated (no NULL in the seven required columns) and
    appended to ``<database>/access_snapshot``; with ``compare`` the changes
    against each environment's previous capture are appended to
    ``<database>/access_history``. Reruns for the same capture time append
    nothing twice. A dry run only counts. ``earlier`` holds captures that are
    kept outside ``database``.
    """
    capture = require_not_null(
        ops.capture_access_snapshot(dataset_acl, catalog_tables, environments, as_of),
        schemas.SNAPSHOT_REQUIRED, "access capture")
    if dry_run:
        return AccessAuditRun(capture=capture, captured_rows=capture.count(), written=False,
                              changes=None)
    snapshot_path = f"{database}/access_snapshot"
    table = append_access_snapshot(spark, capture, snapshot_path)
    changes = None
    if compare:
        known = table if earlier is None else table.unionByName(earlier)
        rows = ops.history_rows_at(known, as_of, environments)
        changes = append_history(spark, rows, f"{database}/access_history").filter(
            F.col("snapshot_timestamp") == ts_lit(as_of))
    captured = table.filter(F.col("snapshot_timestamp") == ts_lit(as_of))
    if environments is not None:
        captured = captured.filter(F.col("environment").isin(list(environments)))
    return AccessAuditRun(capture=captured, captured_rows=None, written=True, changes=changes)


def run_access_audit(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                     environments: Sequence[str] | None = None, dry_run: bool = False,
                     compare: bool = True, target: str | None = None) -> DataFrame:
    """Capture every dataset's access entries, append them and record changes.

    Returns the captured rows.
    """
    acl, catalog, earlier = load(spark, root, "dataset_acl", "catalog_tables", "access_snapshot")
    database = target or new_run_dir(spark, "warehouse")
    create_database(spark, database)
    run = run_access_audit_job(spark, acl, catalog, database, as_of, environments, dry_run,
                               compare, earlier.filter(F.col("snapshot_timestamp") < ts_lit(as_of)))
    return run.capture


RUN_ACCESS_AUDIT_SQL = capture_sql("TRUE")


def stale_grant_owners(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                       idle_days: int = 30, days: int = 90) -> DataFrame:
    """Dataset owners in the latest captures with no recent call, for access reviews."""
    snapshot, audit_log = load(spark, root, "access_snapshot", "audit_log")
    return ops.stale_grant_owners(snapshot, audit_log, as_of, idle_days, days)


def _all_calls_sql(days: int) -> str:
    since = day_start(DEFAULT_AS_OF, days).strftime("%Y-%m-%d %H:%M:%S+00")
    return (f"SELECT * FROM audit_log WHERE serviceName = '{AUDITED_SERVICE}' "
            f"AND \"timestamp\" >= TIMESTAMPTZ '{since}'")


STALE_GRANT_OWNERS_SQL = f"""
WITH owners AS (
  SELECT DISTINCT environment, source_project_id, dataset_id, principal_email
  FROM ({_LATEST_CAPTURE_SQL})
  WHERE principal_type = 'USER' AND role IN ('OWNER', 'roles/bigquery.dataOwner')),
last AS (
  SELECT lower(protoPayload.authenticationInfo.principalEmail) AS caller,
         CAST(timezone('UTC', max("timestamp")) AS DATE) AS last_activity_date
  FROM ({_all_calls_sql(90)})
  WHERE protoPayload.authenticationInfo.principalEmail IS NOT NULL
  GROUP BY 1),
j AS (
  SELECT o.*, l.last_activity_date,
         CAST({AS_OF_DATE_SQL} - l.last_activity_date AS INTEGER) AS days_inactive
  FROM owners o LEFT JOIN last l ON l.caller = lower(o.principal_email))
SELECT environment, source_project_id, dataset_id, principal_email, last_activity_date,
       days_inactive,
       CASE WHEN last_activity_date IS NULL THEN 'NO_ACTIVITY' ELSE 'IDLE' END AS status
FROM j
WHERE last_activity_date IS NULL OR days_inactive >= 30
"""


def principal_reach(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Projects, datasets and owned datasets of every principal in the latest captures."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.principal_reach(snapshot, as_of)


PRINCIPAL_REACH_SQL = f"""
SELECT environment, lower(principal_email) AS principal, max(principal_type) AS principal_type,
       count(DISTINCT source_project_id) AS projects,
       count(DISTINCT [source_project_id, dataset_id]) AS datasets,
       count(DISTINCT CASE WHEN role IN ('OWNER', 'roles/bigquery.dataOwner')
                           THEN [source_project_id, dataset_id] END) AS owned_datasets
FROM ({_LATEST_CAPTURE_SQL})
GROUP BY 1, 2
"""


def grant_tenure(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every current grant with the time it has been held without a break."""
    (snapshot,) = load(spark, root, "access_snapshot")
    return ops.grant_tenure(snapshot, as_of)


GRANT_TENURE_SQL = f"""
WITH cur AS (
  SELECT environment, source_project_id, dataset_id, principal_email,
         coalesce(list_sort(list_distinct(list(role))), {_EMPTY_ROLES}) AS roles
  FROM ({_LATEST_CAPTURE_SQL}) GROUP BY ALL),
since AS (
  SELECT environment, source_project_id, dataset_id, principal_email,
         max(snapshot_timestamp) AS held_since
  FROM ({BACKFILL_ACCESS_HISTORY_SQL}) WHERE change_type = 'ADDED' GROUP BY ALL)
SELECT c.*, s.held_since,
       CAST({AS_OF_DATE_SQL} - CAST(timezone('UTC', s.held_since) AS DATE) AS INTEGER) AS days_held
FROM cur c LEFT JOIN since s
  ON s.environment = c.environment AND s.source_project_id = c.source_project_id
 AND s.dataset_id = c.dataset_id AND s.principal_email = c.principal_email
"""


def ungranted_callers(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Principals calling captured datasets they hold no grant on."""
    snapshot, audit_log = load(spark, root, "access_snapshot", "audit_log")
    return ops.ungranted_callers(snapshot, audit_log, as_of, days)


UNGRANTED_CALLERS_SQL = f"""
WITH latest AS ({_LATEST_CAPTURE_SQL}),
calls AS (
  SELECT referenced_dataset.project_id AS source_project_id,
         referenced_dataset.dataset_id AS dataset_id,
         lower(protoPayload.authenticationInfo.principalEmail) AS principal,
         count(*) AS calls, max("timestamp") AS last_call
  FROM ({_success_calls_sql(30)})
  WHERE protoPayload.authenticationInfo.principalEmail IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT c.* FROM calls c
WHERE EXISTS (SELECT 1 FROM latest l WHERE l.source_project_id = c.source_project_id
                                       AND l.dataset_id = c.dataset_id)
  AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.source_project_id = c.source_project_id
                                           AND l.dataset_id = c.dataset_id
                                           AND lower(l.principal_email) = c.principal)
"""
