"""Access review jobs over captured grants and the audit log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.functions import as_utc, ts_lit
from lakewatch.operators import access
from lakewatch.operators import reviews as ops
from lakewatch.plans.access import (
    _EMPTY_ROLES, _LATEST_CAPTURE_SQL, BACKFILL_ACCESS_HISTORY_SQL, RUN_ACCESS_AUDIT_SQL,
    _success_calls_sql, append_history,
)
from lakewatch.plans.common import AS_OF_SQL, AUDITED_SERVICE, DEFAULT_AS_OF, load
from lakewatch.session import new_run_dir
from lakewatch.sinks import append_missing, append_partitioned, create_database

ALERTS = T.StructType([
    T.StructField("alert_date", T.DateType()), T.StructField("as_of", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in ops.ALERT_COLUMNS[:-1]],
    T.StructField("access_hour", T.IntegerType())])


def compare_new_capture(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        environments: Sequence[str] | None = None,
                        target: str | None = None) -> DataFrame:
    """Grants added, removed or changed since each environment's last stored capture.

    The changes are also appended to ``<target>/access_history``, once per ``as_of``.
    """
    acl, catalog, snapshot = load(spark, root, "dataset_acl", "catalog_tables", "access_snapshot")
    if environments is not None:
        acl = acl.filter(F.col("environment").isin(list(environments)))
    capture = access.capture_access_snapshot(acl, catalog, None, as_of)
    sides = ops.capture_sides(capture, snapshot, acl.select("environment").distinct(), as_of)
    database = target or new_run_dir(spark, "warehouse")
    create_database(spark, database)
    append_history(spark, access.history_rows(sides, as_utc(as_of)), f"{database}/access_history")
    return access.changed_grants(sides, as_of)


_ROLE_SETS_SQL = f"""SELECT environment, source_project_id, dataset_id, principal_email,
    coalesce(list_sort(list_distinct(list(role))), {_EMPTY_ROLES}) AS roles"""

COMPARE_NEW_CAPTURE_SQL = f"""
WITH n AS ({_ROLE_SETS_SQL} FROM ({RUN_ACCESS_AUDIT_SQL}) GROUP BY ALL),
o AS ({_ROLE_SETS_SQL} FROM access_snapshot a
      WHERE environment IN (SELECT environment FROM dataset_acl)
        AND snapshot_timestamp = (SELECT max(snapshot_timestamp) FROM access_snapshot b
                                  WHERE b.environment = a.environment
                                    AND b.snapshot_timestamp < {AS_OF_SQL})
      GROUP BY ALL)
SELECT environment, {AS_OF_SQL} AS snapshot_timestamp, source_project_id, dataset_id,
       principal_email, CASE WHEN o.roles IS NULL THEN 'ADDED' WHEN n.roles IS NULL THEN 'REMOVED'
                             ELSE 'MODIFIED' END AS change_type,
       o.roles AS previous_roles, n.roles AS new_roles
FROM n FULL JOIN o USING (environment, source_project_id, dataset_id, principal_email)
WHERE n.roles IS DISTINCT FROM o.roles
"""


def calls_after_revocation(spark: SparkSession, root: str,
                           as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Successful calls by users whose grant on the dataset was revoked at the time."""
    return ops.calls_after_revocation(*load(spark, root, "access_snapshot", "audit_log"), as_of)


CALLS_AFTER_REVOCATION_SQL = f"""
WITH s AS (SELECT *, lower(principal_email) AS who FROM access_snapshot
           WHERE snapshot_timestamp <= {AS_OF_SQL}),
held AS (SELECT DISTINCT environment, source_project_id, dataset_id, who, snapshot_timestamp AS at
         FROM s WHERE principal_type = 'USER'),
lost AS (
  SELECT h.environment, h.source_project_id, h.dataset_id, h.who,
         (SELECT min(snapshot_timestamp) FROM s WHERE s.environment = h.environment
            AND s.snapshot_timestamp > h.at) AS revoked_at,
         lead(h.at) OVER (PARTITION BY h.environment, h.source_project_id, h.dataset_id, h.who
                          ORDER BY h.at) AS restored_at
  FROM held h)
SELECT environment, source_project_id, l.dataset_id, who AS principal_email, revoked_at,
       restored_at, count(DISTINCT insert_id) AS calls, min("timestamp") AS first_call,
       max("timestamp") AS last_call
FROM lost l JOIN audit_log c
  ON c.serviceName = '{AUDITED_SERVICE}' AND c.protoPayload.status.code IS NULL
 AND c.referenced_dataset.project_id = source_project_id
 AND c.referenced_dataset.dataset_id = l.dataset_id
 AND lower(c.protoPayload.authenticationInfo.principalEmail) = who
 AND "timestamp" >= revoked_at AND "timestamp" <= {AS_OF_SQL}
 AND (restored_at IS NULL OR "timestamp" < restored_at)
WHERE restored_at IS DISTINCT FROM revoked_at
GROUP BY ALL
"""


def overprivileged_grants(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                          days: int = 90) -> DataFrame:
    """Users with a writing role on a dataset that they only read."""
    return ops.overprivileged_grants(*load(spark, root, "access_snapshot", "audit_log"), as_of,
                                     days)


OVERPRIVILEGED_GRANTS_SQL = f"""
WITH g AS (
  SELECT environment, source_project_id, dataset_id, lower(principal_email) AS who,
         list_sort(list_distinct(list(role))) AS roles
  FROM ({_LATEST_CAPTURE_SQL}) WHERE principal_type = 'USER' GROUP BY ALL)
SELECT environment, source_project_id, g.dataset_id, who AS principal_email, roles,
       count(DISTINCT insert_id) AS calls, max("timestamp") AS last_call
FROM g JOIN ({_success_calls_sql(90)}) c
  ON c.referenced_dataset.project_id = source_project_id
 AND c.referenced_dataset.dataset_id = g.dataset_id
 AND lower(c.protoPayload.authenticationInfo.principalEmail) = who
WHERE list_has_any(roles, {list(ops.WRITING_ROLES)})
GROUP BY ALL
HAVING bool_and(coalesce(regexp_matches(lower(c.protoPayload.methodName),
                                        '(^|[.])(get|list|query|getqueryresults)$'), false))
"""


def access_alerts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  sensitive_datasets: Sequence[str] = ops.SENSITIVE_DATASETS,
                  target: str | None = None) -> DataFrame:
    """The day's access alerts, stored in ``<target>/access_alerts`` once per ``as_of``."""
    tables = load(spark, root, "access_snapshot", "service_accounts", "audit_log")
    alerts = ops.access_alerts(*tables, as_of, sensitive_datasets)
    database = target or new_run_dir(spark, "warehouse")
    create_database(spark, database)
    dated = alerts.withColumns({"alert_date": F.lit(as_utc(as_of).date()), "as_of": ts_lit(as_of)})
    stored = append_partitioned(spark, dated, f"{database}/access_alerts", ALERTS, "alert_date",
                                ["as_of"], ["alert_type"])
    return stored.filter(F.col("as_of") == ts_lit(as_of)).select(*ops.ALERT_COLUMNS)


def learned_access_anomalies(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                             days: int = 7) -> DataFrame:
    """Recent days on which a principal departs from its learned habits."""
    return ops.learned_access_anomalies(*load(spark, root, "audit_log"), as_of, days)


def access_sessions(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30,
                    pause_minutes: int = 30) -> DataFrame:
    """Each principal's audited calls grouped into sittings."""
    return ops.access_sessions(*load(spark, root, "audit_log"), as_of, days, pause_minutes)


ACCESS_SESSIONS_SQL = f"""
WITH c AS (
  SELECT DISTINCT insert_id, lower(protoPayload.authenticationInfo.principalEmail) AS who,
         "timestamp" AS made, protoPayload.status.code AS code, referenced_dataset.project_id AS p,
         referenced_dataset.dataset_id AS d
  FROM audit_log
  WHERE serviceName = '{AUDITED_SERVICE}' AND "timestamp" <= {AS_OF_SQL}
    AND "timestamp" >= {AS_OF_SQL} - INTERVAL 30 DAY
    AND protoPayload.authenticationInfo.principalEmail IS NOT NULL),
s AS (SELECT *, coalesce(made - lag(made) OVER w >= INTERVAL 30 MINUTE, true) AS starts
      FROM c WINDOW w AS (PARTITION BY who ORDER BY made)),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY who ORDER BY made
                                                     ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT who AS principal_email, min(made) AS session_start, max(made) AS session_end, count(*) AS calls,
       count(code) AS failed_calls,
       count(DISTINCT (p, d)) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL) AS datasets,
       count(DISTINCT p) AS projects
FROM n GROUP BY who, session
"""

CALL_TRAIL = T.StructType([
    T.StructField("insert_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in (
        "principal_email", "method", "project_id", "dataset_id", "standing")],
    T.StructField("roles", T.ArrayType(T.StringType())), T.StructField("call_date", T.DateType())])


def role_at_call(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                 target: str | None = None) -> DataFrame:
    """Every successful call up to ``as_of`` with the roles its caller held at the time.

    The trail is kept in ``<target>/role_at_call`` by call date; a rerun stores no
    call twice.
    """
    trail = ops.role_at_call(*load(spark, root, "access_snapshot", "audit_log"), as_of)
    database = target or new_run_dir(spark, "warehouse")
    create_database(spark, database)
    stored = append_missing(spark, trail.withColumn("call_date", F.to_date("timestamp")),
                            f"{database}/role_at_call", CALL_TRAIL, "call_date", "insert_id")
    return stored.filter(F.col("timestamp") <= ts_lit(as_of)).drop("call_date")


ROLE_AT_CALL_SQL = f"""
WITH s AS (SELECT * FROM access_snapshot WHERE snapshot_timestamp <= {AS_OF_SQL}),
t AS (SELECT DISTINCT environment, snapshot_timestamp AS at FROM s),
c AS (SELECT DISTINCT insert_id, "timestamp", protoPayload.authenticationInfo.principalEmail AS who,
             protoPayload.methodName AS method, referenced_dataset.project_id AS p,
             referenced_dataset.dataset_id AS d
      FROM audit_log
      WHERE serviceName = '{AUDITED_SERVICE}' AND protoPayload.status.code IS NULL
        AND "timestamp" <= {AS_OF_SQL} AND who IS NOT NULL AND p IS NOT NULL AND d IS NOT NULL),
e AS (SELECT DISTINCT environment, source_project_id AS p, dataset_id AS d FROM s),
k AS (SELECT insert_id, e.environment, max(t.at) AS at
      FROM c JOIN e USING (p, d) JOIN t ON t.environment = e.environment AND t.at <= c."timestamp"
      GROUP BY ALL)
SELECT c.insert_id, c."timestamp", who AS principal_email, method, p AS project_id, d AS dataset_id,
       CASE WHEN count(k.at) = 0 THEN 'UNKNOWN' WHEN count(s.principal_email) > 0 THEN 'GRANTED'
            ELSE 'NOT_GRANTED' END AS standing,
       coalesce(list_sort(list(DISTINCT s.role) FILTER (WHERE s.role IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS roles
FROM c LEFT JOIN k USING (insert_id)
LEFT JOIN s ON s.environment = k.environment AND s.snapshot_timestamp = k.at
 AND s.source_project_id = p AND s.dataset_id = d AND s.principal_type = 'USER'
 AND lower(s.principal_email) = lower(who)
GROUP BY ALL
"""


def access_change_authors(spark: SparkSession, root: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Who changed each grant, by the audited permission changes between two captures."""
    return ops.access_change_authors(*load(spark, root, "access_snapshot", "audit_log"), as_of)


ACCESS_CHANGE_AUTHORS_SQL = f"""
WITH t AS (SELECT environment, snapshot_timestamp,
                  lag(snapshot_timestamp) OVER (PARTITION BY environment
                                                ORDER BY snapshot_timestamp) AS previous
           FROM (SELECT DISTINCT environment, snapshot_timestamp FROM access_snapshot
                 WHERE snapshot_timestamp <= {AS_OF_SQL})),
h AS (SELECT * FROM ({BACKFILL_ACCESS_HISTORY_SQL}) JOIN t USING (environment, snapshot_timestamp)
      WHERE previous IS NOT NULL)
SELECT environment, snapshot_timestamp, source_project_id, h.dataset_id, principal_email, change_type,
       lower(a.protoPayload.authenticationInfo.principalEmail) AS changed_by,
       count(DISTINCT insert_id) AS calls, max("timestamp") AS last_call,
       coalesce(changed_by = lower(principal_email), false) AS own_access
FROM h LEFT JOIN audit_log a
  ON a.serviceName = '{AUDITED_SERVICE}' AND a.protoPayload.status.code IS NULL
 AND a.protoPayload.methodName IN ('datasets.patch', 'datasets.update')
 AND a.referenced_dataset.project_id = source_project_id
 AND a.referenced_dataset.dataset_id = h.dataset_id
 AND "timestamp" > previous AND "timestamp" <= snapshot_timestamp
GROUP BY ALL
"""


def unusual_grants(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                   max_share: float = 0.1) -> DataFrame:
    """Grants that users with otherwise similar access don't have, for access reviews."""
    return ops.unusual_grants(*load(spark, root, "access_snapshot"), as_of, max_share)


UNUSUAL_GRANTS_SQL = f"""
WITH g AS (SELECT DISTINCT environment, source_project_id, dataset_id,
                  lower(principal_email) AS who
           FROM ({_LATEST_CAPTURE_SQL}) WHERE principal_type = 'USER'),
o AS (SELECT a.*, b.source_project_id AS p, b.dataset_id AS d
      FROM g a JOIN g b ON b.environment = a.environment AND b.who = a.who
       AND (b.source_project_id, b.dataset_id) <> (a.source_project_id, a.dataset_id)),
s AS (SELECT o.environment, o.source_project_id, o.dataset_id, o.who, o.p, o.d,
             avg(CASE WHEN h.who IS NULL THEN 0.0 ELSE 1.0 END) AS share
      FROM o JOIN g v ON v.environment = o.environment AND v.source_project_id = o.p
                     AND v.dataset_id = o.d AND v.who <> o.who
      LEFT JOIN g h ON h.environment = o.environment AND h.who = v.who
       AND h.source_project_id = o.source_project_id AND h.dataset_id = o.dataset_id
      GROUP BY ALL)
SELECT environment, source_project_id, dataset_id, who AS principal_email,
       count(*) AS other_datasets, avg(share) AS peer_share
FROM s GROUP BY ALL HAVING avg(share) <= 0.1 AND count(*) >= 3
"""
