"""Dataset access: access lists, captures, capture diffs, history and the access matrix.

Access lists are exploded once into one row per entry. Captures are compared
by role *sets* per grant key, built with ``collect_set`` (deduplicated in the
partial aggregate), so repeated appends and repeated entries never inflate a
group. The capture times to compare are found with a small aggregate over the
distinct capture timestamps and collected as one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.functions import as_utc, blank_to_null, day_start, ends_with, ts_lit
from lakewatch.functions.text import distinct_headers
from lakewatch.operators import audit

SERVICE_ACCOUNT_SUFFIX = "@gserviceaccount.com"
GRANT_KEY = ["source_project_id", "dataset_id", "principal_email"]
TICK = "✓"

# Display icons of principal kinds.
KIND_ICONS = {"service_account": "🤖", "user": "👤", "other": "🔗"}


# ---------------------------------------------------------------- access lists

def explode_acl(dataset_acl: DataFrame) -> DataFrame:
    """One row per access entry; a NULL or empty list gives none."""
    return (dataset_acl
            .select("environment", "project_id", "dataset_id",
                    F.explode("access_entries").alias("entry"))
            .select("environment", "project_id", "dataset_id", "entry.role",
                    "entry.user_by_email", "entry.group_by_email", "entry.special_group"))


def classify_principals(entries: DataFrame, include_groups: bool = False) -> DataFrame:
    """Typed principals as a capture stores them; group grants dropped unless asked for.

    Type is USER when a user email is set, else GROUP when a group is set, else
    SPECIAL. The principal is the user email, else (with ``include_groups``)
    the group, else the special group; entries with none are dropped.
    """
    user, group, special = (blank_to_null(F.col(c)) for c in
                            ["user_by_email", "group_by_email", "special_group"])
    kind = F.when(user.isNotNull(), "USER").when(group.isNotNull(), "GROUP").otherwise("SPECIAL")
    principal = F.coalesce(user, group, special) if include_groups else F.coalesce(user, special)
    return (entries
            .select("environment", "project_id", "dataset_id",
                    principal.alias("principal_email"), kind.alias("principal_type"),
                    "role", "special_group")
            .filter(F.col("principal_email").isNotNull()))


def access_detail(entries: DataFrame) -> DataFrame:
    """A readable line per entry: role or 'Inherited', principal or 'Unknown', user, group."""
    user, group, special = (blank_to_null(F.col(c)) for c in
                            ["user_by_email", "group_by_email", "special_group"])
    return entries.select(
        "environment", "project_id", "dataset_id",
        F.coalesce(blank_to_null(F.col("role")), F.lit("Inherited")).alias("role"),
        F.coalesce(user, group, special, F.lit("Unknown")).alias("principal"),
        F.coalesce(user, F.lit("-")).alias("user_email"),
        F.coalesce(group, F.lit("-")).alias("group_email"))


def chosen_datasets(dataset_acl: DataFrame, project_id: str,
                    datasets: Sequence[str] | None = None) -> DataFrame:
    """The datasets of a project to report on (all of them by default)."""
    rows = dataset_acl.filter(F.col("project_id") == project_id)
    if datasets is not None:
        rows = rows.filter(F.col("dataset_id").isin(list(datasets)))
    return rows


def selected_grants(dataset_acl: DataFrame, project_id: str,
                    datasets: Sequence[str] | None = None) -> DataFrame:
    """(dataset, role, principal) of the chosen datasets; groups kept, unknowns dropped."""
    detail = access_detail(explode_acl(chosen_datasets(dataset_acl, project_id, datasets)))
    return (detail.filter(F.col("principal") != "Unknown")
            .select("dataset_id", "role", "principal"))


def catalog_inventory(dataset_acl: DataFrame, catalog_tables: DataFrame,
                      project_id: str) -> DataFrame:
    """A project's datasets with their tables; datasets without tables keep one row."""
    datasets = (dataset_acl.filter(F.col("project_id") == project_id)
                .select("project_id", "dataset_id").distinct())
    tables = (catalog_tables.filter(F.col("project_id") == project_id)
              .select("project_id", "dataset_id", "table_id"))
    return datasets.join(tables, ["project_id", "dataset_id"], "left")


def dataset_table_counts(inventory: DataFrame) -> DataFrame:
    """Tables per dataset of an inventory; 0 for a dataset with none."""
    return (inventory.groupBy("project_id", "dataset_id")
            .agg(F.count("table_id").alias("table_count")))


def dataset_role_members(grants: DataFrame) -> DataFrame:
    """Principals holding each role on each dataset, sorted, repeats kept.

    A member list is bounded by the size of one dataset's access list.
    """
    return (grants.groupBy("dataset_id", "role")
            .agg(F.sort_array(F.collect_list("principal")).alias("members")))


def access_stats(grants: DataFrame, dataset_acl: DataFrame, project_id: str,
                 datasets: Sequence[str] | None = None,
                 suffix: str = SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """Headline counts: datasets, distinct principals, service accounts and resources."""
    chosen = chosen_datasets(dataset_acl, project_id, datasets).select(
        F.col("dataset_id").alias("chosen"), F.lit(None).cast("string").alias("principal"))
    rows = chosen.unionByName(
        grants.select(F.lit(None).cast("string").alias("chosen"), "principal"))
    counts = rows.agg(
        F.count_distinct("chosen").alias("datasets"),
        F.count_distinct("principal").alias("principals"),
        F.count_distinct(F.when(ends_with(F.col("principal"), suffix), F.col("principal")))
        .alias("service_accounts"))
    return counts.select("datasets", "principals", "service_accounts",
                         F.col("datasets").alias("resources"))


def principal_kind(principal: Column, suffix: str = SERVICE_ACCOUNT_SUFFIX) -> Column:
    return (F.when(ends_with(principal, suffix), "service_account")
            .when(principal.contains("@"), "user")
            .otherwise("other"))


def principal_label(principal: Column, suffix: str = SERVICE_ACCOUNT_SUFFIX) -> Column:
    kind = principal_kind(principal, suffix)
    icon = F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in KIND_ICONS.items()])
    return F.concat(icon, F.lit(" "), principal)


def label_principals(grants: DataFrame, suffix: str = SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """Kind and display label of each distinct principal."""
    principals = grants.select("principal").distinct()
    return principals.select("principal", principal_kind(F.col("principal"), suffix).alias("kind"),
                             principal_label(F.col("principal"), suffix).alias("label"))


def ordered_principals(grants: DataFrame, suffix: str = SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """Distinct principals in display order: service accounts first, then by name.

    The list is one project's principals, bounded by its access lists, so a
    single ordered window over it is cheap.
    """
    principals = (grants.select("principal").distinct()
                  .withColumn("is_service_account", ends_with(F.col("principal"), suffix)))
    order = Window.orderBy(F.col("is_service_account").desc(), F.col("principal"))
    return principals.withColumn("position", F.row_number().over(order))


def matrix_principals(grants: DataFrame, suffix: str = SERVICE_ACCOUNT_SUFFIX) -> list[str]:
    """The principals of one project's matrix in display order, as its headers."""
    return [row.principal for row in ordered_principals(grants, suffix).orderBy("position").collect()]


def access_matrix_cells(grants: DataFrame, dataset_acl: DataFrame, project_id: str,
                        datasets: Sequence[str] | None = None,
                        suffix: str = SERVICE_ACCOUNT_SUFFIX) -> DataFrame:
    """The access matrix in long form: chosen datasets by granted principals.

    One row per chosen dataset and principal with its display order, label and
    a tick when any role is held; no rows when there are no grants at all. The
    matrix is the product of one project's datasets and principals; only the
    held pairs are joined back.
    """
    chosen = (chosen_datasets(dataset_acl, project_id, datasets)
              .select("dataset_id").distinct())
    held = grants.select("dataset_id", "principal").distinct().withColumn("held", F.lit(True))
    return (chosen.crossJoin(ordered_principals(grants, suffix).select("principal", "position"))
            .join(held, ["dataset_id", "principal"], "left")
            .select("dataset_id", "principal", F.col("position").alias("principal_order"),
                    principal_label(F.col("principal"), suffix).alias("label"),
                    F.when(F.col("held"), F.lit(TICK)).otherwise(F.lit("")).alias("mark")))


def access_matrix(cells: DataFrame, principals_in_order: Sequence[str]) -> DataFrame:
    """Datasets as rows and principals (display order) as columns, ticks as values.

    Principals that differ only in case get a number after the first.
    """
    principals = list(principals_in_order)
    wide = (cells.groupBy("dataset_id").pivot("principal", principals)
            .agg(F.first("mark")).orderBy("dataset_id"))
    return wide.toDF("dataset_id", *distinct_headers(principals))


# ---------------------------------------------------------------- captures

def capture_access_snapshot(dataset_acl: DataFrame, catalog_tables: DataFrame,
                            environments: Sequence[str] | None, as_of: datetime) -> DataFrame:
    """The twelve capture columns of the current access entries, at one capture time.

    ``environments`` None captures all. Table counts come from one aggregate
    over the catalog, joined to the entries.
    """
    acl = dataset_acl
    if environments is not None:
        acl = acl.filter(F.col("environment").isin(list(environments)))
    typed = classify_principals(explode_acl(acl), include_groups=False)
    counts = catalog_tables.groupBy("project_id", "dataset_id").agg(
        F.count("*").alias("table_count"))
    moment = ts_lit(as_of)
    return (typed.join(counts, ["project_id", "dataset_id"], "left")
            .select(F.lit(as_utc(as_of).date()).alias("snapshot_date"),
                    moment.alias("snapshot_timestamp"), "environment",
                    F.col("project_id").alias("source_project_id"), "dataset_id",
                    "principal_email", "principal_type", "role",
                    F.lit(None).cast("string").alias("access_type"), "special_group",
                    F.coalesce("table_count", F.lit(0)).alias("table_count"),
                    moment.alias("last_modified")))


def latest_two_grants(access_snapshot: DataFrame, environment: str, as_of: datetime,
                      days: int = 2, keep_all_columns: bool = False) -> DataFrame:
    """The two newest capture rows per grant key within the look-back, numbered ``rn``.

    The date filter is on ``snapshot_date``, the partition column of a stored
    capture table, so only the look-back's partitions are read.
    """
    since = day_start(as_of, days).date()
    rows = access_snapshot.filter((F.col("environment") == environment)
                                  & (F.col("snapshot_date") >= F.lit(since)))
    order = Window.partitionBy(*GRANT_KEY).orderBy(F.col("snapshot_timestamp").desc(),
                                                   F.col("role").asc_nulls_last())
    numbered = rows.withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= 2)
    if keep_all_columns:
        return numbered
    return numbered.select(*GRANT_KEY, "snapshot_timestamp", "role", "rn")


def side_json(side: Column) -> Column:
    """JSON text of one capture row of a grant (NULL when absent)."""
    body = F.struct(
        F.date_format(side["snapshot_timestamp"], "yyyy-MM-dd HH:mm:ss").alias("snapshot_timestamp"),
        side["role"].alias("role"), side["principal_type"].alias("principal_type"),
        side["special_group"].alias("special_group"), side["table_count"].alias("table_count"))
    return F.when(side.isNotNull(), F.to_json(body, {"ignoreNullFields": "false"}))


def access_role_changes(access_snapshot: DataFrame, environment: str, as_of: datetime,
                        days: int = 2) -> DataFrame:
    """Compare each grant key's two newest rows: new grants and role changes.

    ADDED when only one row exists; MODIFIED when both roles are set and
    differ. A change to or from NULL is not seen, and two roles in one capture
    look like a change.
    """
    numbered = latest_two_grants(access_snapshot, environment, as_of, days, keep_all_columns=True)
    row = F.struct(*[F.col(c) for c in schemas.ACCESS_SNAPSHOT.fieldNames()])
    pairs = numbered.groupBy(*GRANT_KEY).agg(
        F.first(F.when(F.col("rn") == 1, row), ignorenulls=True).alias("new"),
        F.first(F.when(F.col("rn") == 2, row), ignorenulls=True).alias("old"))
    change = (F.when(F.col("old").isNull(), "ADDED")
              .when(F.col("old.role").isNotNull() & F.col("new.role").isNotNull()
                    & (F.col("old.role") != F.col("new.role")), "MODIFIED"))
    return (pairs.withColumn("change_type", change)
            .filter(F.col("change_type").isNotNull())
            .select(F.col("new.environment").alias("environment"), *GRANT_KEY, "change_type",
                    F.col("old.role").alias("previous_role"), F.col("new.role").alias("new_role"),
                    side_json(F.col("old")).alias("previous_value"),
                    side_json(F.col("new")).alias("new_value")))


def capture_times(access_snapshot: DataFrame, environment: str, as_of: datetime,
                  current_ts: datetime | None = None) -> tuple[datetime | None, datetime | None]:
    """The newer and older capture times to compare (at most two values collected).

    Newer: ``current_ts``, else the latest capture at or before ``as_of``;
    older: the latest capture before the newer one.
    """
    times = access_snapshot.filter(F.col("environment") == environment).select(
        "snapshot_timestamp").distinct()
    if current_ts is None:
        # A distributed top-2: each task keeps its two latest times.
        top = [row.snapshot_timestamp for row in
               times.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
               .orderBy(F.col("snapshot_timestamp").desc()).limit(2).collect()]
        top += [None] * (2 - len(top))
        return _aware(top[0]), _aware(top[1])
    row = (times.filter(F.col("snapshot_timestamp") < ts_lit(current_ts))
           .agg(F.max("snapshot_timestamp").alias("older")).first())
    return as_utc(current_ts), _aware(row.older)


def _aware(value: datetime | None) -> datetime | None:
    return None if value is None else as_utc(value)


def _side_rows(access_snapshot: DataFrame, environment: str, newer: datetime,
               older: datetime | None) -> DataFrame:
    """Capture rows of the two compared captures, tagged ``is_new``.

    A capture is told by its time alone; its stored date may differ.
    """
    moments = [newer] + ([older] if older is not None else [])
    rows = access_snapshot.filter((F.col("environment") == environment)
                                  & F.col("snapshot_timestamp").isin(moments))
    return rows.withColumn("is_new", F.col("snapshot_timestamp") == ts_lit(newer))


REP_COLUMNS = ["principal_type", "access_type", "special_group", "table_count", "last_modified"]


def _side_attributes(side: Column) -> Column:
    """Capture attributes of one side of a grant: each its largest non-NULL value."""
    return F.struct(*[F.max(F.when(side, F.col(c))).alias(c) for c in REP_COLUMNS])


def _role_sets(rows: DataFrame) -> DataFrame:
    """Per environment and grant key: presence, sorted role set and the capture attributes of each side."""
    return rows.groupBy("environment", *GRANT_KEY).agg(
        F.max(F.col("is_new").cast("int")).alias("in_new"),
        F.max((~F.col("is_new")).cast("int")).alias("in_old"),
        F.array_sort(F.collect_set(F.when(F.col("is_new"), F.col("role")))).alias("new_roles"),
        F.array_sort(F.collect_set(F.when(~F.col("is_new"), F.col("role")))).alias("old_roles"),
        _side_attributes(F.col("is_new")).alias("new_rep"),
        _side_attributes(~F.col("is_new")).alias("old_rep"))


def _change_type() -> Column:
    return (F.when((F.col("in_new") == 1) & (F.col("in_old") == 0), "ADDED")
            .when((F.col("in_new") == 0) & (F.col("in_old") == 1), "REMOVED")
            .when(F.col("new_roles") != F.col("old_roles"), "MODIFIED"))


def _empty_diff(access_snapshot: DataFrame) -> DataFrame:
    spark = access_snapshot.sparkSession
    return spark.createDataFrame([], DIFF_SCHEMA)


DIFF_COLUMNS = ["environment", "snapshot_timestamp", *GRANT_KEY, "change_type",
                "previous_roles", "new_roles"]
DIFF_SCHEMA = ("environment string, snapshot_timestamp timestamp, source_project_id string, "
               "dataset_id string, principal_email string, change_type string, "
               "previous_roles array<string>, new_roles array<string>")


def access_snapshot_diff(access_snapshot: DataFrame, environment: str, as_of: datetime,
                         current_ts: datetime | None = None) -> DataFrame:
    """Grants added, removed or changed between the environment's two latest captures.

    Role sets are sorted distinct non-NULL roles; a key whose roles are all
    NULL has an empty set. A first capture gives only ADDED rows, and a
    ``current_ts`` with no rows shows every older grant as REMOVED.
    """
    newer, older = capture_times(access_snapshot, environment, as_of, current_ts)
    if newer is None:
        return _empty_diff(access_snapshot)
    return changed_grants(_side_rows(access_snapshot, environment, newer, older), newer)


def changed_grants(rows: DataFrame, moment: datetime) -> DataFrame:
    """Grants whose role sets differ between the two sides of ``rows``, told by ``is_new``.

    An absent side has no role set. ``moment`` is the time the changes are reported for.
    """
    return (_role_sets(rows).withColumn("change_type", _change_type())
            .filter(F.col("change_type").isNotNull())
            .select("environment",
                    ts_lit(moment).alias("snapshot_timestamp"), *GRANT_KEY, "change_type",
                    F.when(F.col("in_old") == 1, F.col("old_roles")).alias("previous_roles"),
                    F.when(F.col("in_new") == 1, F.col("new_roles")).alias("new_roles")))


def _history_side_json(roles: Column, rep: Column, present: Column) -> Column:
    body = F.struct(roles.alias("roles"), rep["principal_type"].alias("principal_type"),
                    rep["special_group"].alias("special_group"),
                    rep["table_count"].alias("table_count"))
    return F.when(present == 1, F.to_json(body, {"ignoreNullFields": "false"}))


def history_rows_at(access_snapshot: DataFrame, current_ts: datetime,
                    environments: Sequence[str] | None = None) -> DataFrame:
    """The history rows of every environment's capture at one time, in one plan.

    Each is compared with the environment's latest earlier capture. Without
    ``environments``, those captured at that time are compared; a listed one
    that has no rows now lost all its grants.
    """
    ts, moment = F.col("snapshot_timestamp"), ts_lit(current_ts)
    known = (access_snapshot.filter(ts <= moment).groupBy("environment")
             .agg(F.max(F.when(ts < moment, ts)).alias("older"), F.max(ts == moment).alias("now")))
    wanted = F.col("now")
    if environments is not None:
        wanted = wanted | F.col("environment").isin(list(environments))
    # One row per environment.
    rows = access_snapshot.join(F.broadcast(known.filter(wanted)), "environment").filter(
        (ts == moment) | (ts == F.col("older")))
    return history_rows(rows.withColumn("is_new", ts == moment), current_ts)


def history_rows_between(access_snapshot: DataFrame, environment: str, newer: datetime,
                         older: datetime | None) -> DataFrame:
    """The history rows of one environment between two known capture times."""
    return history_rows(_side_rows(access_snapshot, environment, newer, older), newer)


def history_rows(rows: DataFrame, newer: datetime) -> DataFrame:
    """The history rows of two sides of captured grants, told by ``is_new``."""
    sets = _role_sets(rows)
    removed = F.col("change_type") == "REMOVED"
    rep = F.when(removed, F.col("old_rep")).otherwise(F.col("new_rep"))
    roles = F.when(removed, F.col("old_roles")).otherwise(F.col("new_roles"))
    return (sets.withColumn("change_type", _change_type())
            .filter(F.col("change_type").isNotNull())
            .withColumn("rep", rep)
            .select(F.lit(newer.date()).alias("snapshot_date"),
                    ts_lit(newer).alias("snapshot_timestamp"), "environment", *GRANT_KEY,
                    F.col("rep.principal_type").alias("principal_type"),
                    F.array_join(roles, ",").alias("role"),
                    F.col("rep.access_type").alias("access_type"),
                    F.col("rep.special_group").alias("special_group"),
                    F.col("rep.table_count").alias("table_count"),
                    F.col("rep.last_modified").alias("last_modified"),
                    "change_type",
                    _history_side_json(F.col("old_roles"), F.col("old_rep"), F.col("in_old"))
                    .alias("previous_value"),
                    _history_side_json(F.col("new_roles"), F.col("new_rep"), F.col("in_new"))
                    .alias("new_value")))


def backfill_access_history(access_snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Every environment's change history: each capture against the one before it.

    Role sets are built per (environment, key, capture) with a partial
    aggregate, so repeated appends of a capture collapse inside each task
    before the shuffle; the per-key window that finds the key's previous and
    next appearance then works on one row per key and capture. A key absent
    from the next capture of its environment yields a REMOVED row at that
    capture. Work per key grows with the number of captures it appears in,
    never with a group of keys or of copies.
    """
    env_key = ["environment", *GRANT_KEY]
    rows = access_snapshot.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
    sets = (rows.groupBy(*env_key, "snapshot_timestamp")
            .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    captures = (rows.select("environment", "snapshot_timestamp").distinct()
                .withColumn("prev_capture", F.lag("snapshot_timestamp").over(
                    Window.partitionBy("environment").orderBy("snapshot_timestamp")))
                .withColumn("next_capture", F.lead("snapshot_timestamp").over(
                    Window.partitionBy("environment").orderBy("snapshot_timestamp"))))
    by_key = Window.partitionBy(*env_key).orderBy("snapshot_timestamp")
    seen = (sets.withColumn("prev_seen", F.lag("snapshot_timestamp").over(by_key))
            .withColumn("prev_roles", F.lag("roles").over(by_key))
            .withColumn("next_seen", F.lead("snapshot_timestamp").over(by_key))
            .join(captures, ["environment", "snapshot_timestamp"]))
    continued = F.col("prev_seen").isNotNull() & (F.col("prev_seen") == F.col("prev_capture"))
    arrived = F.struct(
        F.col("snapshot_timestamp").alias("at"),
        F.when(continued, F.when(F.col("roles") != F.col("prev_roles"), F.lit("MODIFIED")))
        .otherwise(F.lit("ADDED")).alias("change_type"),
        F.when(continued, F.col("prev_roles")).alias("previous_roles"),
        F.col("roles").alias("new_roles"))
    gone = F.col("next_capture").isNotNull() & (
        F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_capture")))
    left = F.struct(
        F.col("next_capture").alias("at"),
        F.when(gone, F.lit("REMOVED")).alias("change_type"),
        F.col("roles").alias("previous_roles"),
        F.lit(None).cast("array<string>").alias("new_roles"))
    return (seen.select(*env_key, F.explode(F.array(arrived, left)).alias("change"))
            .filter(F.col("change.change_type").isNotNull())
            .select("environment", F.col("change.at").alias("snapshot_timestamp"), *GRANT_KEY,
                    "change.change_type", "change.previous_roles", "change.new_roles"))


def access_change_trend(changes: DataFrame) -> DataFrame:
    """Per environment and capture: how many grants were added, removed and modified.

    ``changes`` is a change history in the layout of ``backfill_access_history``.
    One grouping with a partial aggregate; a capture with no change has no row.
    """
    kind = F.col("change_type")
    return (changes.groupBy("environment", "snapshot_timestamp")
            .agg(F.count_if(kind == "ADDED").alias("added"),
                 F.count_if(kind == "REMOVED").alias("removed"),
                 F.count_if(kind == "MODIFIED").alias("modified"),
                 F.count("*").alias("changes"))
            .orderBy("environment", "snapshot_timestamp"))


# ---------------------------------------------------------------- capture reports

def latest_captures(access_snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Each environment's latest capture time at or before ``as_of``."""
    return (access_snapshot.filter(F.col("snapshot_timestamp") <= ts_lit(as_of))
            .groupBy("environment").agg(F.max("snapshot_timestamp").alias("snapshot_timestamp")))


def latest_capture_rows(access_snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of each environment's latest capture (one capture time per environment)."""
    return access_snapshot.join(F.broadcast(latest_captures(access_snapshot, as_of)),
                                ["environment", "snapshot_timestamp"])


def environment_access_report(access_snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Per environment, distinct users and datasets captured the day before ``as_of``."""
    day_before = day_start(as_of, 1).date()
    return (access_snapshot.filter(F.col("snapshot_date") == F.lit(day_before))
            .groupBy("environment")
            .agg(F.count_distinct("principal_email").alias("total_users"),
                 F.count_distinct("dataset_id").alias("total_datasets")))


def principal_access(access_snapshot: DataFrame, email: str,
                     on_date: date | None = None) -> DataFrame:
    """Every captured access of one principal (exact text), or on one capture date."""
    rows = access_snapshot.filter(F.col("principal_email") == email)
    if on_date is not None:
        rows = rows.filter(F.col("snapshot_date") == F.lit(on_date))
    return rows


def principal_offboarding_report(access_snapshot: DataFrame, audit_log: DataFrame, email: str,
                                 as_of: datetime, days: int = 90,
                                 service: str = audit.AUDITED_SERVICE) -> DataFrame:
    """Datasets a departing principal can reach now, its roles and last successful call."""
    wanted = F.lower(F.lit(email))
    grants = (latest_capture_rows(access_snapshot, as_of)
              .filter(F.lower("principal_email") == wanted)
              .groupBy("environment", "source_project_id", "dataset_id")
              .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    calls = (audit.audit_calls(audit_log, as_of, days, service, success_only=True)
             .filter(F.lower(audit.principal()) == wanted)
             .groupBy(audit.ref_project().alias("source_project_id"),
                      audit.ref_dataset().alias("dataset_id"))
             .agg(F.max("timestamp").alias("last_call")))
    return grants.join(calls, ["source_project_id", "dataset_id"], "left").select(
        "environment", "source_project_id", "dataset_id", "roles", "last_call")


def unused_grants(access_snapshot: DataFrame, audit_log: DataFrame, as_of: datetime,
                  days: int = 90, service: str = audit.AUDITED_SERVICE) -> DataFrame:
    """Granted users with no successful call on the dataset in the look-back window.

    Calls are reduced to distinct (project, dataset, lower-cased principal)
    with a partial aggregate before they meet the grants.
    """
    grants = (latest_capture_rows(access_snapshot, as_of)
              .filter(F.col("principal_type") == "USER")
              .groupBy("environment", "source_project_id", "dataset_id", "principal_email")
              .agg(F.array_sort(F.collect_set("role")).alias("roles"))
              .withColumn("caller", F.lower("principal_email")))
    callers = (audit.audit_calls(audit_log, as_of, days, service, success_only=True)
               .select(audit.ref_project().alias("source_project_id"),
                       audit.ref_dataset().alias("dataset_id"),
                       F.lower(audit.principal()).alias("caller"))
               .distinct())
    return (grants.join(callers, ["source_project_id", "dataset_id", "caller"], "left_anti")
            .select("environment", "source_project_id", "dataset_id", "principal_email", "roles"))


# Roles that make a principal an owner of a dataset: the legacy dataset role
# and its IAM equivalent.
OWNER_ROLES = ("OWNER", "roles/bigquery.dataOwner")


def stale_grant_owners(access_snapshot: DataFrame, audit_log: DataFrame, as_of: datetime,
                       idle_days: int = 30, days: int = 90,
                       owner_roles: Sequence[str] = OWNER_ROLES,
                       service: str = audit.AUDITED_SERVICE) -> DataFrame:
    """Dataset owners of each environment's latest capture who have gone quiet.

    Activity is any call of the audited service in the ``days`` look-back
    window, failed calls included, matched on the lower-cased address. An
    owner with no call in the window is ``NO_ACTIVITY``; one whose last call
    fell ``idle_days`` or more calendar days before ``as_of`` is ``IDLE``.
    Calls are reduced to one row per caller with a partial aggregate before
    they meet the owners, so a caller with a large share of the log costs one
    row per task.
    """
    owners = (latest_capture_rows(access_snapshot, as_of)
              .filter((F.col("principal_type") == "USER")
                      & F.col("role").isin(list(owner_roles)))
              .select("environment", "source_project_id", "dataset_id", "principal_email")
              .distinct()
              .withColumn("caller", F.lower("principal_email")))
    last = (audit.audit_calls(audit_log, as_of, days, service)
            .filter(audit.principal().isNotNull())
            .groupBy(F.lower(audit.principal()).alias("caller"))
            .agg(F.to_date(F.max("timestamp")).alias("last_activity_date")))
    idle = F.datediff(F.lit(as_utc(as_of).date()), F.col("last_activity_date"))
    status = (F.when(F.col("last_activity_date").isNull(), F.lit("NO_ACTIVITY"))
              .when(F.col("days_inactive") >= idle_days, F.lit("IDLE")))
    return (owners.join(last, "caller", "left")
            .withColumn("days_inactive", idle)
            .withColumn("status", status)
            .filter(F.col("status").isNotNull())
            .select("environment", "source_project_id", "dataset_id", "principal_email",
                    "last_activity_date", "days_inactive", "status")
            .orderBy("environment", "source_project_id", "dataset_id", "principal_email"))


def principal_reach(access_snapshot: DataFrame, as_of: datetime,
                    owner_roles: Sequence[str] = OWNER_ROLES) -> DataFrame:
    """How far each principal reaches in its environment's latest capture.

    Per environment and lower-cased principal: projects and datasets it holds
    any role on, and datasets it owns, widest reach first, for spotting
    over-broad access. Distinct counts are planned by Spark as two partial
    aggregates, so a principal present on a large share of all grants is
    reduced per task before each shuffle.
    """
    rows = latest_capture_rows(access_snapshot, as_of)
    owner = F.col("role").isin(list(owner_roles))
    return (rows.groupBy("environment", F.lower("principal_email").alias("principal"))
            .agg(F.max("principal_type").alias("principal_type"),
                 F.count_distinct("source_project_id").alias("projects"),
                 F.count_distinct("source_project_id", "dataset_id").alias("datasets"),
                 F.count_distinct(F.when(owner, F.col("source_project_id")), F.col("dataset_id"))
                 .alias("owned_datasets"))
            .orderBy(F.col("datasets").desc(), "environment", "principal"))


def grant_tenure(access_snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """How long each grant of the latest captures has been held without a break.

    ``held_since`` is the capture at which the grant key last appeared after
    being absent (its latest ADDED change in the rebuilt history); a key present
    since the first stored capture gets that capture's time, so it reads "at
    least since". ``days_held`` counts calendar days from that date to
    ``as_of``. Both sides are one row per key, joined on the grant key.
    """
    env_key = ["environment", *GRANT_KEY]
    current = (latest_capture_rows(access_snapshot, as_of)
               .groupBy(*env_key)
               .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    since = (backfill_access_history(access_snapshot, as_of)
             .filter(F.col("change_type") == "ADDED")
             .groupBy(*env_key)
             .agg(F.max("snapshot_timestamp").alias("held_since")))
    days = F.datediff(F.lit(as_utc(as_of).date()), F.to_date("held_since"))
    return (current.join(since, env_key, "left")
            .select(*env_key, "roles", "held_since", days.alias("days_held"))
            .orderBy(F.col("days_held").desc_nulls_last(), *env_key))


def ungranted_callers(access_snapshot: DataFrame, audit_log: DataFrame, as_of: datetime,
                      days: int = 30, service: str = audit.AUDITED_SERVICE) -> DataFrame:
    """Callers of a captured dataset who hold no grant on it in the latest captures.

    The mirror of ``unused_grants``: successful calls in the look-back window
    by a principal (lower-cased) on a dataset the latest captures list, when
    that principal has no grant row on the dataset, point at access through
    inherited project roles or another unexpected path. Calls are reduced to
    one row per (project, dataset, caller) with a partial aggregate before
    they meet the grants.
    """
    latest = latest_capture_rows(access_snapshot, as_of)
    granted = latest.select("source_project_id", "dataset_id",
                            F.lower("principal_email").alias("caller")).distinct()
    captured = latest.select("source_project_id", "dataset_id").distinct()
    calls = (audit.audit_calls(audit_log, as_of, days, service, success_only=True)
             .filter(audit.principal().isNotNull())
             .groupBy(audit.ref_project().alias("source_project_id"),
                      audit.ref_dataset().alias("dataset_id"),
                      F.lower(audit.principal()).alias("caller"))
             .agg(F.count("*").alias("calls"), F.max("timestamp").alias("last_call")))
    return (calls.join(captured, ["source_project_id", "dataset_id"], "left_semi")
            .join(granted, ["source_project_id", "dataset_id", "caller"], "left_anti")
            .select("source_project_id", "dataset_id", F.col("caller").alias("principal"),
                    "calls", "last_call")
            .orderBy(F.col("calls").desc(), "source_project_id", "dataset_id", "principal"))
