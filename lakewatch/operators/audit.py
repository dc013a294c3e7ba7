"""Audit-log analysis: usage, inactivity, operation ranks, hourly anomalies, policy changes.

The audit log is the largest input. Every report starts from ``audit_calls``,
whose time filter is a plain range on ``timestamp`` so Parquet row groups (or
date partitions) outside the window are skipped. Every report then reduces
with a partial (map-side) aggregate before its first shuffle, so a principal
that makes a large share of all calls never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import as_utc, day_start, ts_lit, utc_date

AUDITED_SERVICE = "bigquery.googleapis.com"



def principal() -> Column:
    return F.col("protoPayload.authenticationInfo.principalEmail")


def method() -> Column:
    return F.col("protoPayload.methodName")


def status_code() -> Column:
    return F.col("protoPayload.status.code")


def label_dataset() -> Column:
    return F.col("resource.labels.dataset_id")


def ref_project() -> Column:
    return F.col("referenced_dataset.project_id")


def ref_dataset() -> Column:
    return F.col("referenced_dataset.dataset_id")


# Methods counted by the daily operation rank: reads and dataset patches.
RANKED_METHODS = ("jobservice.insert", "jobservice.get", "datasets.get", "tables.get",
                  "datasets.patch")

# Methods audited as policy changes.
POLICY_METHODS = ("datasets.patch", "datasets.update", "tables.patch", "tables.update")

# Service-account kinds by address pattern (SQL LIKE, case-sensitive), first
# match wins; the second can never match because the first covers it.
SERVICE_ACCOUNT_PATTERNS = (
    ("%@appspot.gserviceaccount.com", "App Engine"),
    ("%functions@appspot.gserviceaccount.com", "Cloud Functions"),
    ("%@iam.gserviceaccount.com", "Service Account"),
    ("cloud-sql-%@cloudservices.gserviceaccount.com", "Cloud SQL"),
    ("%@cloudbuild.gserviceaccount.com", "Cloud Build"),
)
OTHER_SERVICE_ACCOUNT = "Other Service Account"


def succeeded() -> Column:
    """A call succeeded when its status code is NULL; code 0 counts as a failure."""
    return status_code().isNull()


def audit_calls(audit_log: DataFrame, as_of: datetime, days: int,
                service: str = AUDITED_SERVICE, methods: Sequence[str] | None = None,
                success_only: bool = False) -> DataFrame:
    """Calls of one service from ``days`` whole UTC days before ``as_of`` on, unflattened.

    The window has no upper bound: anything later than ``as_of`` is kept.
    """
    calls = audit_log.filter((F.col("serviceName") == service)
                             & (F.col("timestamp") >= ts_lit(day_start(as_of, days))))
    if methods is not None:
        calls = calls.filter(method().isin(list(methods)))
    if success_only:
        calls = calls.filter(succeeded())
    return calls


def audit_window(audit_log: DataFrame, as_of: datetime, days: int,
                 service: str = AUDITED_SERVICE, methods: Sequence[str] | None = None,
                 success_only: bool = False) -> DataFrame:
    """The shared audit filter, with the fields the reports use flattened."""
    return audit_calls(audit_log, as_of, days, service, methods, success_only).select(
        "insert_id", "timestamp", principal().alias("principal_email"), method().alias("method"),
        status_code().alias("status_code"), ref_project().alias("project_id"),
        ref_dataset().alias("dataset_id"))


def recent_table_creation(catalog_tables: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Per project and dataset: tables created on or after the window start.

    The creation time is epoch milliseconds; the filter compares it as a number
    so it reaches the scan.
    """
    start_ms = int(day_start(as_of, days).timestamp() * 1000)
    return (catalog_tables.filter(F.col("creation_time") >= start_ms)
            .groupBy("project_id", "dataset_id")
            .agg(F.count("*").alias("accessed_tables"),
                 F.min("table_schema").alias("first_dataset_access"),
                 F.max("creation_time").alias("latest_ms"))
            .select("project_id", "dataset_id",
                    F.lit(as_utc(as_of).date()).alias("analysis_date"),
                    "accessed_tables", "first_dataset_access",
                    F.timestamp_millis("latest_ms").alias("latest_table_creation"))
            .orderBy("project_id", "dataset_id"))


def table_creation_trend(catalog_tables: DataFrame, as_of: datetime,
                         months: int = 12) -> DataFrame:
    """Tables created per project, dataset and UTC month, over the last ``months`` months.

    The window starts on the first day of the month ``months - 1`` before the
    month of ``as_of`` and has no upper bound. Repeated catalog rows of one
    table count once. The filter compares epoch milliseconds as a number, so it
    reaches the scan.
    """
    first = as_utc(as_of).date().replace(day=1)
    index = first.year * 12 + first.month - 1 - (months - 1)
    start = datetime(index // 12, index % 12 + 1, 1, tzinfo=as_utc(as_of).tzinfo)
    created = F.timestamp_millis("creation_time")
    return (catalog_tables.filter(F.col("creation_time") >= int(start.timestamp() * 1000))
            .groupBy("project_id", "dataset_id", F.trunc(F.to_date(created), "month").alias("month"))
            .agg(F.count_distinct("table_id").alias("tables_created"),
                 F.max(created).alias("latest_creation"))
            .orderBy("project_id", "dataset_id", "month"))


def dataset_usage(audit_log: DataFrame, as_of: datetime, days: int = 30,
                  service: str = AUDITED_SERVICE) -> DataFrame:
    """Successful calls per referenced dataset and user, with first and last access."""
    calls = audit_calls(audit_log, as_of, days, service, success_only=True)
    user = F.coalesce(principal(), F.col("protoPayload.request.destinationDataset.projectId"))
    return (calls.groupBy(ref_project().alias("project_id"), ref_dataset().alias("dataset_id"),
                          user.alias("user_email"))
            .agg(F.count("*").alias("access_count"),
                 F.min("timestamp").alias("first_access"),
                 F.max("timestamp").alias("last_access"))
            .withColumn("last_access_hour", F.hour("last_access"))
            .orderBy("project_id", "dataset_id", "user_email"))


def dataset_daily_usage(audit_log: DataFrame, as_of: datetime, days: int = 30,
                        service: str = AUDITED_SERVICE) -> DataFrame:
    """Successful calls and distinct callers per UTC day and referenced dataset.

    Rows without a referenced project or dataset are left out; callers are
    exact text and a NULL caller is not counted. Distinct callers are counted
    in two grouping steps, each with a partial aggregate.
    """
    calls = audit_calls(audit_log, as_of, days, service, success_only=True).filter(
        ref_project().isNotNull() & ref_dataset().isNotNull())
    keys = [utc_date(F.col("timestamp")).alias("usage_date"),
            ref_project().alias("project_id"), ref_dataset().alias("dataset_id")]
    per_caller = (calls.groupBy(*keys, principal().alias("caller"))
                  .agg(F.count("*").alias("calls")))
    return (per_caller.groupBy("usage_date", "project_id", "dataset_id")
            .agg(F.sum("calls").alias("calls"), F.count("caller").alias("callers"))
            .orderBy("usage_date", "project_id", "dataset_id"))


def principal_inactivity(audit_log: DataFrame, as_of: datetime, days: int = 90,
                         service: str = AUDITED_SERVICE) -> DataFrame:
    """Last activity date of every principal seen in the window, days idle and a label."""
    calls = audit_calls(audit_log, as_of, days, service)
    last = (calls.groupBy(principal().alias("user_email"))
            .agg(utc_date(F.max("timestamp")).alias("last_activity_date")))
    idle = F.datediff(F.lit(as_utc(as_of).date()), F.col("last_activity_date"))
    return (last.select("user_email", "last_activity_date", idle.alias("days_inactive"))
            .withColumn("status",
                        F.when(F.col("days_inactive") >= 30, "Inactivo")
                        .when(F.col("days_inactive") >= 7, "Poco Activo")
                        .otherwise("Activo"))
            .orderBy("last_activity_date"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to two places, halves away from zero, exactly.

    Both are non-negative integers; the rounding is done in integers so it does
    not depend on the binary value of the quotient.
    """
    hundredths = F.floor((numerator * 200 + denominator) / (denominator * 2))
    return F.when(denominator > 0, hundredths / F.lit(100.0))


def monthly_usage(audit_log: DataFrame, as_of: datetime, days: int = 30,
                  service: str = AUDITED_SERVICE) -> DataFrame:
    """Successful calls per month, principal and dataset: active days and calls per day.

    Groups keep both dataset columns and merge them afterwards, so a dataset
    can appear twice for one principal and month. Distinct days are counted in
    two grouping steps, each with a partial aggregate.
    """
    calls = audit_calls(audit_log, as_of, days, service, success_only=True).filter(
        principal().isNotNull())
    day = utc_date(F.col("timestamp"))
    keys = [F.trunc(day, "month").alias("month"), principal().alias("principal_email"),
            label_dataset().alias("label_dataset"),
            F.col("protoPayload.request.dataset.datasetReference.datasetId")
            .alias("request_dataset")]
    per_day = calls.groupBy(*keys, day.alias("day")).agg(F.count("*").alias("calls"))
    per_group = (per_day.groupBy("month", "principal_email", "label_dataset", "request_dataset")
                 .agg(F.count("*").alias("active_days"), F.sum("calls").alias("total_queries")))
    return (per_group.select(
                "month", "principal_email",
                F.coalesce("label_dataset", "request_dataset").alias("dataset_id"),
                "active_days", "total_queries",
                rounded_ratio(F.col("total_queries"), F.col("active_days"))
                .alias("avg_queries_per_day"))
            .orderBy(F.col("month").desc(), F.col("total_queries").desc()))


def operation_type(method: Column) -> Column:
    """Kind of a change call by its method name, first match."""
    return (F.when(method.contains("patch"), "MODIFIED")
            .when(method.contains(".insert"), "CREATED")
            .when(method.contains("delete"), "DELETED")
            .otherwise("OTHER"))


def policy_change_audit(audit_log: DataFrame, as_of: datetime, days: int = 90,
                        methods: Sequence[str] = POLICY_METHODS,
                        service: str = AUDITED_SERVICE) -> DataFrame:
    """Patch and update calls on datasets and tables, failed ones too, counted per request."""
    calls = audit_calls(audit_log, as_of, days, service, methods=methods)
    request = F.to_json(F.col("protoPayload.request"), {"ignoreNullFields": "false"})
    return (calls.groupBy(utc_date(F.col("timestamp")).alias("change_date"),
                          principal().alias("changed_by"), label_dataset().alias("dataset_id"),
                          method().alias("operation"), operation_type(method()).alias("operation_type"),
                          request.alias("request_detail"))
            .agg(F.count("*").alias("change_count"))
            .orderBy(F.col("change_date").desc()))


def daily_operation_rank(audit_log: DataFrame, as_of: datetime, days: int = 7,
                         methods: Sequence[str] = RANKED_METHODS,
                         service: str = AUDITED_SERVICE) -> DataFrame:
    """Rank each day's successful operations by how often a principal ran them on a dataset.

    The rank is 1 + the number of groups of the same date with a larger count
    (ties share a rank, gaps follow). It is computed from a per-date histogram
    of counts instead of sorting all groups of a date in one window partition;
    the groups then pick their rank up with a broadcast join. The histogram is
    provably small: k distinct counts on one date need at least k(k+1)/2 calls,
    so a date with N calls has fewer than sqrt(2N) rows (about 45,000 for a
    billion calls a day). Broadcasting it also keeps the many groups that share
    a small count from meeting in one task of a shuffled join.
    """
    calls = audit_calls(audit_log, as_of, days, service, methods=methods, success_only=True)
    groups = (calls.groupBy(utc_date(F.col("timestamp")).alias("activity_date"),
                            F.coalesce(principal(), F.lit("unknown-user")).alias("principal_email"),
                            method().alias("operation"), label_dataset().alias("dataset_id"))
              .agg(F.count("*").alias("operation_count")))
    histogram = groups.groupBy("activity_date", "operation_count").agg(F.count("*").alias("n"))
    above = (Window.partitionBy("activity_date").orderBy(F.col("operation_count").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = histogram.select(
        "activity_date", "operation_count",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("daily_rank"))
    return (groups.join(F.broadcast(ranks), ["activity_date", "operation_count"])
            .select("activity_date", "principal_email", "operation", "dataset_id",
                    "operation_count", F.lit("SUCCESS").alias("status"), "daily_rank")
            .orderBy(F.col("activity_date").desc(), F.col("operation_count").desc()))


def hourly_access_anomalies(audit_log: DataFrame, as_of: datetime, days: int = 7,
                            sigma: float = 2, service: str = AUDITED_SERVICE) -> DataFrame:
    """Hours of the day whose call count exceeds mean + sigma population deviations.

    One grouping per (principal, dataset) builds the 24 hourly counts with a
    partial aggregate, so the whole report needs a single shuffle. Only hours
    with calls take part. The test is decided exactly in integers: with
    d = n*c - sum(c), flag when d > 0 and d^2 > sigma^2 * (n*sum(c^2) - sum(c)^2).
    """
    calls = audit_calls(audit_log, as_of, days, service).filter(
        principal().isNotNull() & label_dataset().isNotNull())
    hour = F.hour("timestamp")
    per_pair = calls.groupBy(principal().alias("principal_email"),
                             label_dataset().alias("dataset_id")).agg(
        *[F.count_if(hour == h).alias(f"h{h}") for h in range(24)])
    counts = F.array(*[F.col(f"h{h}") for h in range(24)])
    busy = F.filter(counts, lambda c: c > 0)
    stats = per_pair.select(
        "principal_email", "dataset_id", counts.alias("counts"),
        F.size(busy).cast("bigint").alias("n"),
        F.aggregate(busy, F.lit(0).cast("bigint"), lambda acc, c: acc + c).alias("s"),
        F.aggregate(busy, F.lit(0).cast("bigint"), lambda acc, c: acc + c * c).alias("s2"))
    hours = stats.select("principal_email", "dataset_id", "n", "s", "s2",
                         F.posexplode("counts").alias("access_hour", "access_count"))
    sq = Fraction(str(sigma)) ** 2
    big = "decimal(38,0)"
    d = (F.col("n") * F.col("access_count") - F.col("s")).cast(big)
    spread = (F.col("n").cast(big) * F.col("s2").cast(big) - F.col("s").cast(big) * F.col("s").cast(big))
    flagged = (d > 0) & (d * d * F.lit(sq.denominator).cast(big)
                         > F.lit(sq.numerator).cast(big) * spread)
    return (hours.filter((F.col("access_count") > 0) & flagged)
            .select("principal_email", "dataset_id", F.col("access_hour").cast("int"),
                    "access_count",
                    (F.col("s") / F.col("n")).alias("avg_access_count"),
                    (F.sqrt(spread.cast("double")) / F.col("n")).alias("stddev_access_count"),
                    F.lit("ANOMALY").alias("pattern_status"))
            .orderBy("principal_email", "access_hour"))


def call_failure_rates(audit_log: DataFrame, as_of: datetime, days: int = 7,
                       service: str = AUDITED_SERVICE) -> DataFrame:
    """Per principal and method with failed calls: calls, failures, rate and last failure.

    A call fails when its status code is set (code 0 included, as everywhere in
    these reports). Principals are exact text and NULL is one group. One
    grouping with a partial aggregate, so a principal with a large share of
    the log is reduced per task before the shuffle. Highest rate first.
    """
    calls = audit_calls(audit_log, as_of, days, service)
    failed = ~succeeded()
    return (calls.groupBy(principal().alias("principal_email"), method().alias("method"))
            .agg(F.count("*").alias("calls"),
                 F.count_if(failed).alias("failed_calls"),
                 F.max(F.when(failed, F.col("timestamp"))).alias("last_failure"))
            .filter(F.col("failed_calls") > 0)
            .select("principal_email", "method", "calls", "failed_calls",
                    (F.col("failed_calls") / F.col("calls")).alias("failure_rate"),
                    "last_failure")
            .orderBy(F.col("failure_rate").desc(), F.col("calls").desc(),
                     F.col("principal_email").asc_nulls_last(), "method"))


def approx_dataset_principals(audit_log: DataFrame, as_of: datetime, days: int = 30,
                              service: str = AUDITED_SERVICE, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers per dataset (HyperLogLog++), exact call counts.

    The sketch keeps a fixed-size state per dataset, so memory does not grow
    with the number of principals; ``rsd`` 0.01 keeps 95 % of estimates within
    about 2 %.
    """
    calls = audit_calls(audit_log, as_of, days, service, success_only=True).filter(
        ref_project().isNotNull() & ref_dataset().isNotNull())
    return (calls.groupBy(ref_project().alias("project_id"), ref_dataset().alias("dataset_id"))
            .agg(F.approx_count_distinct(principal(), rsd).alias("principals"),
                 F.count("*").alias("calls")))


def classify_service_accounts(service_accounts: DataFrame, as_of: datetime,
                              patterns: Sequence[tuple[str, str]] = SERVICE_ACCOUNT_PATTERNS,
                              ) -> DataFrame:
    """Kind of every service-account address by ordered LIKE patterns."""
    kind = F.lit(OTHER_SERVICE_ACCOUNT)
    for pattern, label in reversed(list(patterns)):
        kind = F.when(F.col("email").like(pattern), F.lit(label)).otherwise(kind)
    return (service_accounts.select(
                F.lit("service-account").alias("principal_type"),
                F.col("email").alias("principal_email"),
                ts_lit(as_of).alias("last_checked"),
                kind.alias("sa_type"))
            .orderBy("sa_type", "principal_email"))


def audit_delivery_health(audit_log: DataFrame, as_of: datetime, days: int = 30,
                          late_after_seconds: int = 3600) -> DataFrame:
    """Health of the audit export itself, per UTC event day, over every service.

    ``delivered_rows`` counts rows as delivered; ``distinct_calls`` counts
    insert ids; ``repeated_deliveries`` is their difference; ``late_deliveries``
    counts rows received more than ``late_after_seconds`` after the event;
    ``max_lag_seconds`` is the largest delay. Distinct ids are counted in two
    grouping steps, each with a partial aggregate.
    """
    lag_micros = F.unix_micros("receive_timestamp") - F.unix_micros("timestamp")
    rows = audit_log.filter(F.col("timestamp") >= ts_lit(day_start(as_of, days)))
    per_call = (rows.groupBy(utc_date(F.col("timestamp")).alias("event_date"), "insert_id")
                .agg(F.count("*").alias("copies"),
                     F.count_if(lag_micros > late_after_seconds * 1_000_000).alias("late"),
                     F.max(lag_micros).alias("max_lag")))
    return (per_call.groupBy("event_date")
            .agg(F.sum("copies").alias("delivered_rows"),
                 F.count("*").alias("distinct_calls"),
                 F.sum(F.col("copies") - 1).alias("repeated_deliveries"),
                 F.sum("late").alias("late_deliveries"),
                 (F.max("max_lag") / F.lit(1_000_000.0)).alias("max_lag_seconds"))
            .orderBy("event_date"))


def level_changes(counts: np.ndarray, least: int = 7, price: float = 0.1) -> list[int]:
    """Where the cheapest split of a series into periods of at least ``least`` values changes period.

    A split costs the squared distances to the periods' means and, per further
    period, the share ``price`` of the distances to the mean of the whole series. Of equally
    cheap splits one with the fewest periods is taken.
    """
    size = len(counts)
    sums = np.concatenate([[0.0], np.cumsum(counts)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(counts, dtype=float))])

    def spread(start, stop):
        return squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start)

    whole = spread(0, size)
    cost, periods, before = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.zeros(size + 1, int)
    cost[0] = -price * whole
    for stop in range(least, size + 1):
        starts = np.arange(0, stop - least + 1)
        total = cost[starts] + spread(starts, stop) + price * whole
        cheapest = np.flatnonzero(total <= total.min() + 1e-9 * (whole + 1))
        start = cheapest[np.argmin(periods[cheapest])]
        cost[stop], periods[stop], before[stop] = total[start], periods[start] + 1, start
    cuts, at = [], before[size]
    while at > 0:
        cuts.append(int(at))
        at = before[at]
    return cuts[::-1]


def usage_change_points(audit_log: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Days on which the daily calls of a dataset changed their level.

    Calls are counted per day first, so a dataset's series has ``days`` values however
    many calls it gets. Days without calls count as zero.
    """
    first = day_start(as_of, days).date()
    daily = (audit_calls(audit_log, as_of, days, success_only=True)
             .filter((F.col("timestamp") < ts_lit(day_start(as_of)))
                     & ref_project().isNotNull() & ref_dataset().isNotNull())
             .groupBy(ref_project().alias("project_id"), ref_dataset().alias("dataset_id"),
                      F.datediff(utc_date(F.col("timestamp")), F.lit(first)).alias("day"))
             .agg(F.count_distinct("insert_id").alias("calls")))

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[series["day"].to_numpy()] = series["calls"].to_numpy()
        edges = [0, *level_changes(counts), days]
        means = [float(counts[a:b].mean()) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame(
            [(series["project_id"].iloc[0], series["dataset_id"].iloc[0],
              first + timedelta(days=at), old, new)
             for at, old, new in zip(edges[1:-1], means, means[1:])],
            columns=["project_id", "dataset_id", "changed_on", "mean_before", "mean_after"])

    return daily.groupBy("project_id", "dataset_id").applyInPandas(
        changes, "project_id string, dataset_id string, changed_on date, mean_before double, "
                 "mean_after double")
