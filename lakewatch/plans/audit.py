"""Audit-log jobs: usage, inactivity, ranks, anomalies, policy changes, service accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewatch.functions import day_start
from lakewatch.operators import audit as ops
from lakewatch.plans.common import AS_OF_DATE_SQL, AS_OF_SQL, AUDITED_SERVICE, DEFAULT_AS_OF, load
from lakewatch.sources import table_path


def _since_sql(days: int) -> str:
    start = day_start(DEFAULT_AS_OF, days).strftime("%Y-%m-%d %H:%M:%S+00")
    return f"TIMESTAMPTZ '{start}'"


def _calls_sql(days: int, methods: Sequence[str] | None = None, success_only: bool = False) -> str:
    where = [f"serviceName = '{AUDITED_SERVICE}'", f'"timestamp" >= {_since_sql(days)}']
    if methods is not None:
        where.append("protoPayload.methodName IN (" + ", ".join(f"'{m}'" for m in methods) + ")")
    if success_only:
        where.append("protoPayload.status.code IS NULL")
    return "SELECT * FROM audit_log WHERE " + " AND ".join(where)


_PRINCIPAL = "protoPayload.authenticationInfo.principalEmail"
_UTC_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"


def audit_window(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                 days: int = 30, service: str = AUDITED_SERVICE,
                 methods: Sequence[str] | None = None, success_only: bool = False) -> DataFrame:
    """The shared audit-log filter with its fields flattened."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.audit_window(audit_log, as_of, days, service, methods, success_only)


AUDIT_WINDOW_SQL = f"""
SELECT insert_id, "timestamp", {_PRINCIPAL} AS principal_email,
       protoPayload.methodName AS method, protoPayload.status.code AS status_code,
       referenced_dataset.project_id AS project_id, referenced_dataset.dataset_id AS dataset_id
FROM ({_calls_sql(30)})
"""


def recent_table_creation(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                          days: int = 90) -> DataFrame:
    """Recently created tables per project and dataset."""
    (catalog,) = load(spark, root, "catalog_tables")
    return ops.recent_table_creation(catalog, as_of, days)


RECENT_TABLE_CREATION_SQL = f"""
SELECT project_id, dataset_id, {AS_OF_DATE_SQL} AS analysis_date,
       count(*) AS accessed_tables, min(table_schema) AS first_dataset_access,
       epoch_ms(max(creation_time)) AS latest_table_creation
FROM catalog_tables
WHERE creation_time >= {int(day_start(DEFAULT_AS_OF, 90).timestamp() * 1000)}
GROUP BY project_id, dataset_id
ORDER BY project_id, dataset_id
"""


def dataset_usage(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    """Successful calls per referenced dataset and user over the window."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.dataset_usage(audit_log, as_of, days)


DATASET_USAGE_SQL = f"""
SELECT referenced_dataset.project_id AS project_id, referenced_dataset.dataset_id AS dataset_id,
       coalesce({_PRINCIPAL}, protoPayload.request.destinationDataset.projectId) AS user_email,
       count(*) AS access_count, min("timestamp") AS first_access, max("timestamp") AS last_access,
       CAST(hour(timezone('UTC', max("timestamp"))) AS INTEGER) AS last_access_hour
FROM ({_calls_sql(30, success_only=True)})
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def principal_inactivity(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                         days: int = 90) -> DataFrame:
    """Last activity, idle days and activity label of every principal seen in the window."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.principal_inactivity(audit_log, as_of, days)


PRINCIPAL_INACTIVITY_SQL = f"""
SELECT user_email, last_activity_date, days_inactive,
       CASE WHEN days_inactive >= 30 THEN 'Inactivo'
            WHEN days_inactive >= 7 THEN 'Poco Activo' ELSE 'Activo' END AS status
FROM (
  SELECT {_PRINCIPAL} AS user_email,
         CAST(timezone('UTC', max("timestamp")) AS DATE) AS last_activity_date,
         CAST({AS_OF_DATE_SQL} - CAST(timezone('UTC', max("timestamp")) AS DATE)
              AS INTEGER) AS days_inactive
  FROM ({_calls_sql(90)})
  GROUP BY 1)
ORDER BY last_activity_date
"""


def monthly_usage(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    """Successful calls per month, principal and dataset, with calls per active day."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.monthly_usage(audit_log, as_of, days)


MONTHLY_USAGE_SQL = f"""
SELECT month, principal_email, coalesce(label_dataset, request_dataset) AS dataset_id,
       active_days, total_queries,
       floor((total_queries * 200 + active_days) / (active_days * 2)) / 100.0
         AS avg_queries_per_day
FROM (
  SELECT CAST(date_trunc('month', {_UTC_DATE}) AS DATE) AS month,
         {_PRINCIPAL} AS principal_email,
         resource.labels.dataset_id AS label_dataset,
         protoPayload.request.dataset.datasetReference.datasetId AS request_dataset,
         count(DISTINCT {_UTC_DATE}) AS active_days, count(*) AS total_queries
  FROM ({_calls_sql(30, success_only=True)})
  WHERE {_PRINCIPAL} IS NOT NULL
  GROUP BY 1, 2, 3, 4)
ORDER BY month DESC, total_queries DESC
"""


def policy_change_audit(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        days: int = 90) -> DataFrame:
    """Dataset and table patch/update calls counted per date, actor, dataset and request."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.policy_change_audit(audit_log, as_of, days)


POLICY_CHANGE_AUDIT_SQL = f"""
SELECT {_UTC_DATE} AS change_date, {_PRINCIPAL} AS changed_by,
       resource.labels.dataset_id AS dataset_id, protoPayload.methodName AS operation,
       CASE WHEN contains(protoPayload.methodName, 'patch') THEN 'MODIFIED'
            WHEN contains(protoPayload.methodName, '.insert') THEN 'CREATED'
            WHEN contains(protoPayload.methodName, 'delete') THEN 'DELETED'
            ELSE 'OTHER' END AS operation_type,
       CAST(to_json(protoPayload.request) AS VARCHAR) AS request_detail,
       count(*) AS change_count
FROM ({_calls_sql(90, ops.POLICY_METHODS)})
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY change_date DESC
"""


def daily_operation_rank(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                         days: int = 7) -> DataFrame:
    """Each day's successful operations ranked by count per principal and dataset."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.daily_operation_rank(audit_log, as_of, days)


DAILY_OPERATION_RANK_SQL = f"""
SELECT activity_date, principal_email, operation, dataset_id, operation_count,
       'SUCCESS' AS status,
       CAST(rank() OVER (PARTITION BY activity_date ORDER BY operation_count DESC) AS INTEGER)
         AS daily_rank
FROM (
  SELECT {_UTC_DATE} AS activity_date,
         coalesce({_PRINCIPAL}, 'unknown-user') AS principal_email,
         protoPayload.methodName AS operation, resource.labels.dataset_id AS dataset_id,
         count(*) AS operation_count
  FROM ({_calls_sql(7, ops.RANKED_METHODS, success_only=True)})
  GROUP BY 1, 2, 3, 4)
ORDER BY activity_date DESC, operation_count DESC
"""


def hourly_access_anomalies(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                            days: int = 7, sigma: float = 2) -> DataFrame:
    """Hours of the day with abnormally many calls per principal and dataset."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.hourly_access_anomalies(audit_log, as_of, days, sigma)


HOURLY_ACCESS_ANOMALIES_SQL = f"""
WITH h AS (
  SELECT {_PRINCIPAL} AS principal_email, resource.labels.dataset_id AS dataset_id,
         CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS access_hour,
         count(*) AS c
  FROM ({_calls_sql(7)})
  WHERE {_PRINCIPAL} IS NOT NULL AND resource.labels.dataset_id IS NOT NULL
  GROUP BY 1, 2, 3),
s AS (
  SELECT principal_email, dataset_id, count(*) AS n, sum(c) AS s, sum(c * c) AS s2
  FROM h GROUP BY 1, 2)
SELECT h.principal_email, h.dataset_id, h.access_hour, h.c AS access_count,
       s.s / s.n AS avg_access_count,
       sqrt(CAST(s.n * s.s2 - s.s * s.s AS DOUBLE)) / s.n AS stddev_access_count,
       'ANOMALY' AS pattern_status
FROM h JOIN s ON h.principal_email = s.principal_email AND h.dataset_id = s.dataset_id
WHERE s.n * h.c - s.s > 0
  AND CAST(s.n * h.c - s.s AS HUGEINT) * (s.n * h.c - s.s)
      > 4 * (CAST(s.n AS HUGEINT) * s.s2 - CAST(s.s AS HUGEINT) * s.s)
ORDER BY principal_email, access_hour
"""


def approx_dataset_principals(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                              days: int = 30) -> DataFrame:
    """Approximate distinct callers and exact call counts per referenced dataset."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.approx_dataset_principals(audit_log, as_of, days)


# Exact form of the estimate above, for accuracy checks.
EXACT_DATASET_PRINCIPALS_SQL = f"""
SELECT referenced_dataset.project_id AS project_id, referenced_dataset.dataset_id AS dataset_id,
       count(DISTINCT {_PRINCIPAL}) AS principals, count(*) AS calls
FROM ({_calls_sql(30, success_only=True)})
WHERE referenced_dataset.project_id IS NOT NULL AND referenced_dataset.dataset_id IS NOT NULL
GROUP BY 1, 2
"""


def classify_service_accounts(spark: SparkSession, root: str,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Kind of every service-account address."""
    (accounts,) = load(spark, root, "service_accounts")
    return ops.classify_service_accounts(accounts, as_of)


CLASSIFY_SERVICE_ACCOUNTS_SQL = f"""
SELECT 'service-account' AS principal_type, email AS principal_email,
       {AS_OF_SQL} AS last_checked,
       CASE {" ".join(f"WHEN email LIKE '{p}' THEN '{k}'" for p, k in ops.SERVICE_ACCOUNT_PATTERNS)}
            ELSE '{ops.OTHER_SERVICE_ACCOUNT}' END AS sa_type
FROM service_accounts
ORDER BY sa_type, principal_email
"""


def audit_delivery_health(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                          days: int = 30, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day: delivered rows, distinct calls, repeats, late deliveries, largest delay."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.audit_delivery_health(audit_log, as_of, days, late_after_seconds)


AUDIT_DELIVERY_HEALTH_SQL = f"""
SELECT event_date, sum(copies) AS delivered_rows, count(*) AS distinct_calls,
       sum(copies - 1) AS repeated_deliveries, sum(late) AS late_deliveries,
       max(max_lag) / 1000000.0 AS max_lag_seconds
FROM (
  SELECT {_UTC_DATE} AS event_date, insert_id, count(*) AS copies,
         count(*) FILTER (WHERE epoch_us(receive_timestamp) - epoch_us("timestamp")
                                > 3600000000) AS late,
         max(epoch_us(receive_timestamp) - epoch_us("timestamp")) AS max_lag
  FROM audit_log WHERE "timestamp" >= {_since_sql(30)}
  GROUP BY 1, 2)
GROUP BY event_date
ORDER BY event_date
"""


def call_failure_rates(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                       days: int = 7) -> DataFrame:
    """Principals and methods whose calls failed in the last week, with their failure rate."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.call_failure_rates(audit_log, as_of, days)


CALL_FAILURE_RATES_SQL = f"""
SELECT {_PRINCIPAL} AS principal_email, protoPayload.methodName AS method,
       count(*) AS calls,
       count(*) FILTER (WHERE protoPayload.status.code IS NOT NULL) AS failed_calls,
       CAST(count(*) FILTER (WHERE protoPayload.status.code IS NOT NULL) AS DOUBLE) / count(*)
         AS failure_rate,
       max("timestamp") FILTER (WHERE protoPayload.status.code IS NOT NULL) AS last_failure
FROM ({_calls_sql(7)})
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE protoPayload.status.code IS NOT NULL) > 0
"""


def table_creation_trend(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                         months: int = 12) -> DataFrame:
    """Tables created per project, dataset and month over the last year of the catalog."""
    (catalog_tables,) = load(spark, root, "catalog_tables")
    return ops.table_creation_trend(catalog_tables, as_of, months)


# The window of the default: twelve months ending with the month of the default as_of.
TABLE_CREATION_TREND_SQL = """
SELECT project_id, dataset_id,
       CAST(date_trunc('month', timezone('UTC', epoch_ms(creation_time))) AS DATE) AS month,
       count(DISTINCT table_id) AS tables_created, epoch_ms(max(creation_time)) AS latest_creation
FROM catalog_tables
WHERE creation_time >= epoch_ms(TIMESTAMPTZ '2025-11-01 00:00:00+00')
GROUP BY 1, 2, 3
"""


def dataset_daily_usage(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    """Successful calls and distinct callers per day and dataset over the window."""
    (audit_log,) = load(spark, root, "audit_log")
    return ops.dataset_daily_usage(audit_log, as_of, days)


DATASET_DAILY_USAGE_SQL = f"""
SELECT {_UTC_DATE} AS usage_date, referenced_dataset.project_id AS project_id,
       referenced_dataset.dataset_id AS dataset_id, count(*) AS calls,
       count(DISTINCT {_PRINCIPAL}) AS callers
FROM ({_calls_sql(30, success_only=True)})
WHERE referenced_dataset.project_id IS NOT NULL AND referenced_dataset.dataset_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_daily_usage(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Distinct successful calls per day and dataset, maintained by a stream over audit files.

    The stream reads the audit files of ``root``, processes everything
    available, stops, and the maintained result is read back.
    """
    from lakewatch.session import new_run_dir, use_utc
    from lakewatch.streaming import read_daily_usage, start_daily_usage_stream
    use_utc(spark)
    out = target or new_run_dir(spark, "stream_daily_usage")
    query = start_daily_usage_stream(spark, table_path(root, "audit_log"), f"{out}/result",
                                     f"{out}/checkpoint")
    query.awaitTermination()
    return read_daily_usage(spark, f"{out}/result")


STREAM_DAILY_USAGE_SQL = f"""
SELECT {_UTC_DATE} AS usage_date, referenced_dataset.project_id AS project_id,
       referenced_dataset.dataset_id AS dataset_id, count(DISTINCT insert_id) AS calls
FROM audit_log
WHERE serviceName = '{AUDITED_SERVICE}' AND protoPayload.status.code IS NULL
  AND referenced_dataset.project_id IS NOT NULL AND referenced_dataset.dataset_id IS NOT NULL
GROUP BY 1, 2, 3
"""


def usage_change_points(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        days: int = 90) -> DataFrame:
    """Days on which the use of a dataset changed its level."""
    return ops.usage_change_points(*load(spark, root, "audit_log"), as_of, days)
