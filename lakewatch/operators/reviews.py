"""Access reviews: what captured grants and audited calls say about each other.

Calls are always reduced per caller and dataset inside each task before they are
shuffled, so an account with a large share of the audit log costs few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import as_utc, day_start, ts_lit, utc_date
from lakewatch.operators import access, audit

DATASET = ["source_project_id", "dataset_id"]
WRITING_ROLES = ("OWNER", "WRITER", "roles/bigquery.dataOwner", "roles/bigquery.dataEditor")
READING_METHODS = ("get", "list", "query", "getqueryresults")
SENSITIVE_DATASETS = ("finance_mart", "ops_reports")
ALERT_COLUMNS = ["alert_type", "environment", "project_id", "dataset_id", "principal_email",
                 "access_hour"]
CALLS_PER_TASK = 250_000


def _caller(email: Column) -> Column:
    return F.lower(email).alias("principal_email")


def tasks_for(calls: DataFrame) -> int:
    """Partitions that hold about ``CALLS_PER_TASK`` calls each, however long the log is."""
    return calls.count() // CALLS_PER_TASK + 1


def capture_sides(capture: DataFrame, access_snapshot: DataFrame,
                  environments: DataFrame, as_of: datetime) -> DataFrame:
    """A new capture and each environment's last one before it, told apart by ``is_new``.

    ``environments`` lists those to compare, one row each.
    """
    earlier = access_snapshot.filter(F.col("snapshot_timestamp") < ts_lit(as_of)).join(
        F.broadcast(environments), "environment", "left_semi")
    last = earlier.groupBy("environment").agg(
        F.max("snapshot_timestamp").alias("snapshot_timestamp"))
    before = earlier.join(F.broadcast(last), ["environment", "snapshot_timestamp"])
    return capture.withColumn("is_new", F.lit(True)).unionByName(
        before.withColumn("is_new", F.lit(False)))


def revoked_grants(access_snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Every time a user's grant was missing from the capture after one that held it.

    ``restored_at`` is the next capture that holds the grant again, if any.
    """
    rows = access_snapshot.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
    captures = rows.select("environment", "snapshot_timestamp").distinct().withColumn(
        "revoked_at", F.lead("snapshot_timestamp").over(
            Window.partitionBy("environment").orderBy("snapshot_timestamp")))
    grant = ["environment", *DATASET, "principal_email"]
    held = (rows.filter(F.col("principal_type") == "USER")
            .select("environment", *DATASET, _caller(F.col("principal_email")),
                    "snapshot_timestamp").distinct()
            .withColumn("restored_at", F.lead("snapshot_timestamp").over(
                Window.partitionBy(*grant).orderBy("snapshot_timestamp"))))
    lost = F.col("restored_at").isNull() | (F.col("restored_at") > F.col("revoked_at"))
    return (held.join(captures, ["environment", "snapshot_timestamp"])
            .filter(F.col("revoked_at").isNotNull() & lost)
            .select(*grant, "revoked_at", "restored_at"))


def calls_after_revocation(access_snapshot: DataFrame, audit_log: DataFrame,
                           as_of: datetime) -> DataFrame:
    """Successful calls on a dataset while the caller's grant there was revoked.

    Calls before the first revocation, and those of callers who never lost a
    grant, are left out before the join; repeated deliveries count once.
    """
    revoked = revoked_grants(access_snapshot, as_of)
    first = revoked.agg(F.unix_micros(F.min("revoked_at"))).first()[0]
    since = F.timestamp_micros(F.lit(first).cast("long"))
    calls = (audit_log.filter((F.col("serviceName") == audit.AUDITED_SERVICE) & audit.succeeded()
                              & (F.col("timestamp") >= since) & (F.col("timestamp") <= ts_lit(as_of)))
             .select(audit.ref_project().alias("source_project_id"),
                     audit.ref_dataset().alias("dataset_id"), _caller(audit.principal()),
                     "insert_id", "timestamp")
             .join(revoked, [*DATASET, "principal_email"], "left_semi").distinct())
    during = (F.col("timestamp") >= F.col("revoked_at")) & (
        F.col("restored_at").isNull() | (F.col("timestamp") < F.col("restored_at")))
    return (revoked.join(calls, [*DATASET, "principal_email"]).filter(during)
            .groupBy("environment", *DATASET, "principal_email", "revoked_at", "restored_at")
            .agg(F.count_distinct("insert_id").alias("calls"),
                 F.min("timestamp").alias("first_call"), F.max("timestamp").alias("last_call")))


def overprivileged_grants(access_snapshot: DataFrame, audit_log: DataFrame, as_of: datetime,
                          days: int = 90) -> DataFrame:
    """Users who hold a writing role on a dataset but only read it.

    A call whose method is unknown may have written.
    """
    writes = F.max(F.coalesce(F.col("role").isin(*WRITING_ROLES), F.lit(False)))
    grants = (access.latest_capture_rows(access_snapshot, as_of)
              .filter(F.col("principal_type") == "USER")
              .groupBy("environment", *DATASET, _caller(F.col("principal_email")))
              .agg(F.array_sort(F.collect_set("role")).alias("roles"), writes.alias("writes"))
              .filter("writes"))
    action = F.lower(F.substring_index("method", ".", -1))
    calls = (audit.audit_window(audit_log, as_of, days, success_only=True)
             .groupBy(F.col("project_id").alias("source_project_id"), "dataset_id",
                      _caller(F.col("principal_email")))
             .agg(F.count_distinct("insert_id").alias("calls"),
                  F.max("timestamp").alias("last_call"),
                  F.min(F.coalesce(action.isin(*READING_METHODS), F.lit(False))).alias("reads")))
    return grants.join(calls.filter("reads"), [*DATASET, "principal_email"]).select(
        "environment", *DATASET, "principal_email", "roles", "calls", "last_call")


def access_alerts(access_snapshot: DataFrame, service_accounts: DataFrame, audit_log: DataFrame,
                  as_of: datetime, sensitive_datasets: Sequence[str] = SENSITIVE_DATASETS,
                  idle_days: int = 30) -> DataFrame:
    """New access to sensitive datasets, idle service accounts and unusual hours, in one list."""
    recent = Window.partitionBy("environment").orderBy(F.desc("snapshot_timestamp"))
    captures = (access_snapshot.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
                .select("environment", "snapshot_timestamp").distinct()
                .withColumn("age", F.row_number().over(recent)).filter("age <= 2")
                .select("environment", "snapshot_timestamp", (F.col("age") == 1).alias("is_new")))
    # Two rows per environment.
    sides = (access_snapshot.filter(F.col("dataset_id").isin(*sensitive_datasets))
             .join(F.broadcast(captures), ["environment", "snapshot_timestamp"]))
    added = access.changed_grants(sides, as_of).filter("change_type = 'ADDED'").select(
        F.lit("NEW_SENSITIVE_ACCESS").alias("alert_type"), "environment",
        F.col("source_project_id").alias("project_id"), "dataset_id", "principal_email")

    last_call = (audit_log.filter(F.col("serviceName") == audit.AUDITED_SERVICE)
                 .groupBy(_caller(audit.principal())).agg(F.max("timestamp").alias("last_call")))
    idle = F.datediff(F.lit(as_utc(as_of).date()), utc_date(F.col("last_call")))
    quiet = (service_accounts.select(_caller(F.col("email"))).distinct()
             .join(last_call, "principal_email", "left")
             .filter(F.col("last_call").isNull() | (idle >= idle_days))
             .select(F.lit("IDLE_SERVICE_ACCOUNT").alias("alert_type"), "principal_email"))
    unusual = audit.hourly_access_anomalies(audit_log, as_of).select(
        F.lit("ACCESS_ANOMALY").alias("alert_type"), "dataset_id", "principal_email",
        "access_hour")
    return (added.unionByName(quiet, allowMissingColumns=True)
            .unionByName(unusual, allowMissingColumns=True).select(*ALERT_COLUMNS))


def learned_access_anomalies(audit_log: DataFrame, as_of: datetime, days: int = 7,
                             learn_days: int = 60, min_days: int = 10,
                             sigma: float = 3.0) -> DataFrame:
    """Recent days on which a principal departs from what it usually does.

    Four traits of a day are scored: how rarely the principal used that day's
    datasets, methods and hours before (mean negative log frequency, each
    learned day judged by the other days only), and its volume (log of calls).
    A recent day is reported for each trait whose score lies more than ``sigma``
    deviations above the mean of the learned days. Principals with fewer than
    ``min_days`` learned days are left out.
    """
    recent = F.col("day") >= F.lit(day_start(as_of, days).date())
    calls = (audit.audit_calls(audit_log, as_of, days + learn_days)
             .filter(audit.principal().isNotNull() & (F.col("timestamp") < ts_lit(as_of)))
             .select(_caller(audit.principal()), utc_date(F.col("timestamp")).alias("day"),
                     audit.ref_dataset().alias("dataset"), audit.method().alias("method"),
                     F.hour("timestamp").cast("string").alias("hour"), "insert_id"))
    traits = F.explode(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value"))
                                 for t in ("dataset", "method", "hour")]))
    # Days are dealt out before anything is counted: single calls hardly repeat, so that
    # counting them where they are read would only fill memory.
    values = (calls.repartition(tasks_for(calls), "principal_email", "day").distinct()
              .select("principal_email", "day", traits.alias("t"))
              .groupBy("principal_email", "day", "t.trait", "t.value")
              .agg(F.count(F.lit(1)).alias("calls")))

    def learned_elsewhere(*keys: str) -> Column:
        """Calls of the learned days under the same keys, without those of the row's own day."""
        past = F.when(recent, 0).otherwise(F.col("calls"))
        return F.sum(past).over(Window.partitionBy(*keys)) - past

    usual = F.log(learned_elsewhere("principal_email", "trait", "value") + 1)
    scored = (values.withColumn("usual", usual)
              .groupBy("principal_email", "trait", "day")
              .agg(F.sum("calls").alias("calls"), F.sum(F.col("calls") * F.col("usual")).alias("s"))
              .withColumn("score", F.log(learned_elsewhere("principal_email", "trait") + 1)
                          - F.col("s") / F.col("calls")).drop("s"))
    # Every call has one hour, so that a day's calls by hour are its volume.
    same = F.struct("trait", "score")
    volume = F.struct(F.lit("volume").alias("trait"), F.log1p("calls").alias("score"))
    judged = scored.select("principal_email", "day", "calls", F.inline(
        F.when(F.col("trait") == "hour", F.array(same, volume)).otherwise(F.array(same))))
    own = Window.partitionBy("principal_email", "trait")
    past_score = F.when(~recent, F.col("score"))
    return (judged
            .withColumns({"usual_score": F.avg(past_score).over(own),
                          "deviation": F.stddev_pop(past_score).over(own),
                          "learned_days": F.count(past_score).over(own)})
            .filter(recent & (F.col("learned_days") >= min_days)
                    & (F.col("score") > F.col("usual_score")
                       + sigma * F.greatest("deviation", F.lit(0.05))))
            .select("principal_email", F.col("day").alias("activity_date"), "trait", "calls",
                    "score", "usual_score", "deviation", "learned_days"))


def access_sessions(audit_log: DataFrame, as_of: datetime, days: int = 30,
                    pause_minutes: int = 30) -> DataFrame:
    """Each principal's audited calls, grouped into sittings without a pause that long.

    Calls in one time slot as long as the pause always belong together. Only one row
    per principal and slot is put in order, so that even the busiest account has few.
    What a sitting used is then counted over the calls themselves: an account that
    never rests has one sitting, with a large share of the log in it.
    """
    micros = pause_minutes * 60_000_000
    calls = (audit.audit_window(audit_log, as_of, days)
             .filter(F.col("principal_email").isNotNull() & (F.col("timestamp") <= ts_lit(as_of)))
             .withColumns({"principal_email": F.lower("principal_email"),
                           "slot": F.floor(F.unix_micros("timestamp") / micros)}))
    order = Window.partitionBy("principal_email").orderBy("slot")
    rest = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    slots = (calls.groupBy("principal_email", "slot")
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
             .withColumn("start", F.when(F.coalesce(rest >= micros, F.lit(True)), F.col("first")))
             .select("principal_email", "slot", F.max("start").over(order).alias("session_start")))
    tasks = tasks_for(calls)
    session = ["principal_email", "session_start"]
    return (calls.repartition(tasks, "principal_email", "slot")
            .dropDuplicates(["principal_email", "slot", "insert_id"])
            .join(slots, ["principal_email", "slot"])
            .repartition(tasks, *session, "project_id", "dataset_id")
            .groupBy(*session, "project_id")
            .agg(F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("calls"),
                 F.count("status_code").alias("failed"),
                 F.count_distinct("dataset_id").alias("datasets"))
            .groupBy(*session)
            .agg(F.max("last").alias("session_end"), F.sum("calls").alias("calls"),
                 F.sum("failed").alias("failed_calls"),
                 F.sum(F.when(F.col("project_id").isNull(), 0).otherwise(F.col("datasets")))
                 .alias("datasets"),
                 F.count("project_id").alias("projects")))


def role_at_call(access_snapshot: DataFrame, audit_log: DataFrame, as_of: datetime) -> DataFrame:
    """Every successful call with the roles that its caller held on the dataset at that time.

    A captured grant holds until its environment's next capture. All grants of one
    user on one dataset form one row with their periods, so that a call meets one
    row however many captures there are.
    """
    rows = access_snapshot.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
    captures = rows.select("environment", "snapshot_timestamp").distinct().withColumns({
        "until": F.lead("snapshot_timestamp").over(
            Window.partitionBy("environment").orderBy("snapshot_timestamp")),
        "first": F.min("snapshot_timestamp").over(Window.partitionBy("environment"))})
    dated = rows.join(captures, ["environment", "snapshot_timestamp"]).withColumnRenamed(
        "source_project_id", "project_id")
    known = dated.groupBy("project_id", "dataset_id").agg(F.min("first").alias("known_from"))
    grants = (dated.filter(F.col("principal_type") == "USER")
              .groupBy("project_id", "dataset_id", F.lower("principal_email").alias("who"))
              .agg(F.collect_set(F.struct("snapshot_timestamp", "until", "role")).alias("periods")))
    calls = (audit_log.filter((F.col("serviceName") == audit.AUDITED_SERVICE) & audit.succeeded()
                              & (F.col("timestamp") <= ts_lit(as_of)) & audit.principal().isNotNull()
                              & audit.ref_project().isNotNull() & audit.ref_dataset().isNotNull())
             .select("insert_id", "timestamp", audit.principal().alias("principal_email"),
                     audit.method().alias("method"), audit.ref_project().alias("project_id"),
                     audit.ref_dataset().alias("dataset_id"))
             .dropDuplicates(["insert_id"]).withColumn("who", F.lower("principal_email")))
    held = F.coalesce(F.filter("periods", lambda p: (p["snapshot_timestamp"] <= F.col("timestamp")) & (
        p["until"].isNull() | (F.col("timestamp") < p["until"]))),
        F.array().cast("array<struct<snapshot_timestamp:timestamp,until:timestamp,role:string>>"))
    standing = (F.when(F.coalesce(F.col("timestamp") < F.col("known_from"), F.lit(True)), "UNKNOWN")
                .when(F.size("held") > 0, "GRANTED").otherwise("NOT_GRANTED"))
    return (calls.join(known, ["project_id", "dataset_id"], "left")
            .join(grants, ["project_id", "dataset_id", "who"], "left").withColumn("held", held)
            .select("insert_id", "timestamp", "principal_email", "method", "project_id",
                    "dataset_id", standing.alias("standing"),
                    F.array_sort(F.array_distinct(F.array_compact(F.col("held.role")))).alias("roles")))


CHANGING_METHODS = ("datasets.patch", "datasets.update")


def access_change_authors(access_snapshot: DataFrame, audit_log: DataFrame,
                          as_of: datetime) -> DataFrame:
    """Callers who altered a dataset's permissions between the captures that show a grant's change.

    A change that no audited call explains stays, without an author.
    """
    earlier = (access_snapshot.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
               .select("environment", "snapshot_timestamp").distinct()
               .withColumn("previous", F.lag("snapshot_timestamp").over(
                   Window.partitionBy("environment").orderBy("snapshot_timestamp"))))
    change = ["environment", "snapshot_timestamp", *DATASET, "principal_email", "change_type"]
    changes = (access.backfill_access_history(access_snapshot, as_of).select(*change)
               .join(earlier.filter("previous is not null"), ["environment", "snapshot_timestamp"]))
    calls = (audit_log.filter((F.col("serviceName") == audit.AUDITED_SERVICE) & audit.succeeded()
                              & audit.method().isin(*CHANGING_METHODS))
             .select(audit.ref_project().alias("source_project_id"),
                     audit.ref_dataset().alias("dataset_id"),
                     F.lower(audit.principal()).alias("changed_by"), "insert_id",
                     F.col("timestamp").alias("called_at")).distinct())
    between = [changes[name] == calls[name] for name in DATASET] + [
        calls["called_at"] > changes["previous"], calls["called_at"] <= changes["snapshot_timestamp"]]
    return (changes.join(calls, between, "left")
            .groupBy(*[changes[name] for name in change], "changed_by")
            .agg(F.count_distinct("insert_id").alias("calls"), F.max("called_at").alias("last_call"))
            .withColumn("own_access", F.coalesce(
                F.col("changed_by") == F.lower("principal_email"), F.lit(False)))
            .select(*change, "changed_by", "calls", "last_call", "own_access"))


def unusual_grants(access_snapshot: DataFrame, as_of: datetime, max_share: float = 0.1,
                   min_others: int = 3) -> DataFrame:
    """Grants in the latest captures that users with otherwise similar access don't have.

    A user's peers are the other holders of each of its other datasets.
    ``peer_share`` is the share of them who hold the dataset too, on average over
    those ``other_datasets``. Users with equal access are judged once, together.
    """
    held = (access.latest_capture_rows(access_snapshot, as_of)
            .filter(F.col("principal_type") == "USER")
            .groupBy("environment", _caller(F.col("principal_email")))
            .agg(F.array_sort(F.collect_set(F.struct(*DATASET))).alias("datasets")))
    patterns = held.groupBy("environment", "datasets").agg(F.count(F.lit(1)).alias("users"))
    each = patterns.withColumn("dataset", F.explode("datasets"))
    pairs = each.withColumn("other", F.explode("datasets")).filter("dataset != other")
    holders = each.groupBy("environment", F.col("dataset").alias("other")).agg(
        F.sum("users").alias("holders"))
    shares = (pairs.groupBy("environment", "dataset", "other").agg(F.sum("users").alias("both"))
              .join(holders.filter("holders > 1"), ["environment", "other"])
              .withColumn("share", (F.col("both") - 1) / (F.col("holders") - 1)))
    judged = (pairs.join(shares, ["environment", "dataset", "other"])
              .groupBy("environment", "datasets", "dataset")
              .agg(F.avg("share").alias("peer_share"), F.count(F.lit(1)).alias("other_datasets"))
              .filter((F.col("peer_share") <= max_share) & (F.col("other_datasets") >= min_others)))
    return held.join(judged, ["environment", "datasets"]).select(
        "environment", "dataset.*", "principal_email", "other_datasets", "peer_share")
