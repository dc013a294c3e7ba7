"""Load statistics of company tables and the update-only merge into the status table.

Three row counts exist on purpose: ``sync_stats`` counts stamped rows and gives
0 for an empty table; ``project_sync_stats`` counts stamped rows and gives no
row at all for an empty table (so the stored status survives); and
``dispatch_sync_stats`` counts all rows. Every statistic is one aggregate over
the bronze rows, partial per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.functions import ts_lit
from lakewatch.operators import registry

STATUS_KEY = ["company_id", "table_name"]
STATUS_COLUMNS = {"company_id": "bigint", "table_name": "string", "last_etl_synced": "timestamp",
                  "row_count": "bigint", "updated_at": "timestamp"}


def add_status_columns(sync_status: DataFrame) -> DataFrame:
    """Give the status table nullable ``last_etl_synced`` and ``row_count`` when absent.

    Existing values are kept, so applying it twice changes nothing.
    """
    present = set(sync_status.columns)
    cols = [F.col(name) if name in present else F.lit(None).cast(dtype).alias(name)
            for name, dtype in STATUS_COLUMNS.items()]
    return sync_status.select(*cols)


def stamp_stats(bronze: DataFrame) -> DataFrame:
    """Per (project_id, table_name): latest stamp and number of stamped rows."""
    return bronze.groupBy("project_id", "table_name").agg(
        F.max("_etl_synced").alias("max_sync"), F.count("_etl_synced").alias("row_count"))


def sync_stats(resolved: DataFrame, bronze: DataFrame) -> DataFrame:
    """Latest stamp and stamped row count per resolved pair; NULL and 0 when none.

    The few tracked table names are looked up first, so that the bronze scan
    skips all other tables.
    """
    names = [row.table_name for row in resolved.select("table_name").distinct().collect()]
    tracked = bronze.filter(F.col("table_name").isin(names))
    return (resolved.join(stamp_stats(tracked), ["project_id", "table_name"], "left")
            .select("company_id", "table_name", "project_id", "max_sync",
                    F.coalesce("row_count", F.lit(0)).alias("row_count")))


def _project_companies(companies: DataFrame, project_id: str) -> DataFrame:
    return (companies.filter((F.col("company_project_id") == project_id)
                             & F.col("company_fivetran_status"))
            .select("company_id", "company_project_id"))


def stacked_sync_stats(companies: DataFrame, bronze: DataFrame, project_id: str,
                       tables: Sequence[str]) -> DataFrame:
    """Per-table stats of one project's active companies, stacked as one merge source.

    Tables with no stamped row give no rows. The stats meet the companies on
    the project key, one row per table and company.
    """
    stats = (bronze.filter((F.col("project_id") == project_id)
                           & F.col("table_name").isin(sorted(set(tables))))
             .groupBy("table_name")
             .agg(F.max("_etl_synced").alias("max_sync"),
                  F.count("_etl_synced").alias("row_count"))
             .filter(F.col("row_count") > 0)
             .withColumn("company_project_id", F.lit(project_id)))
    return (_project_companies(companies, project_id)
            .join(stats, "company_project_id")
            .select("company_id", "table_name", "max_sync", "row_count"))


def project_sync_stats(companies: DataFrame, bronze: DataFrame, project_id: str,
                       table_name: str) -> DataFrame:
    """One table's stats for the active companies of one project; empty when unstamped."""
    return stacked_sync_stats(companies, bronze, project_id, [table_name])


def dispatch_sync_stats(sync_status: DataFrame, companies: DataFrame, bronze: DataFrame,
                        project_id: str, tables: Sequence[str]) -> DataFrame:
    """Stats for the status rows of one project's active companies.

    Listed tables are measured over all their rows (NULL stamps included) and
    get NULL and 0 when empty; other tables get NULL and NULL.
    """
    listed = sorted(set(tables))
    rows = sync_status.select(*STATUS_KEY).join(
        _project_companies(companies, project_id).select("company_id"), "company_id")
    stats = (bronze.filter((F.col("project_id") == project_id)
                           & F.col("table_name").isin(listed))
             .groupBy("table_name")
             .agg(F.max("_etl_synced").alias("stat_max"), F.count("*").alias("stat_rows")))
    is_listed = F.col("table_name").isin(listed)
    return (rows.join(stats, "table_name", "left")
            .select("company_id", "table_name",
                    F.when(is_listed, F.col("stat_max")).alias("max_sync"),
                    F.when(is_listed, F.coalesce("stat_rows", F.lit(0))).alias("row_count")))


def merge_sync_status(sync_status: DataFrame, stats: DataFrame, as_of: datetime) -> DataFrame:
    """Update-only merge of measured stats into the status table on (company_id, table_name).

    Matched rows take the source's ``max_sync`` and ``row_count`` even when NULL
    and get ``updated_at = as_of``; other rows are unchanged; source keys absent
    from the table are ignored. A duplicate source key fails the job, checked
    inside the same plan.
    """
    source = (stats.groupBy(*STATUS_KEY)
              .agg(F.count("*").alias("source_rows"),
                   F.first("max_sync").alias("new_max_sync"),
                   F.first("row_count").alias("new_row_count"))
              .filter(F.assert_true(F.col("source_rows") == 1,
                                    "duplicate source key in status merge").isNull())
              .withColumn("matched", F.lit(True)))
    status = add_status_columns(sync_status)
    merged = status.join(source, STATUS_KEY, "left")
    hit = F.coalesce(F.col("matched"), F.lit(False))
    return merged.select(
        "company_id", "table_name",
        F.when(hit, F.col("new_max_sync")).otherwise(F.col("last_etl_synced")).alias("last_etl_synced"),
        F.when(hit, F.col("new_row_count")).otherwise(F.col("row_count")).alias("row_count"),
        F.when(hit, ts_lit(as_of)).otherwise(F.col("updated_at")).alias("updated_at"))


def unreadable_tables(catalog_tables: DataFrame) -> DataFrame:
    """Bronze tables the catalog marks unreadable, as (project_id, table_name)."""
    return (catalog_tables.filter((F.col("dataset_id") == "bronze") & ~F.col("readable"))
            .select("project_id", F.col("table_id").alias("table_name")).distinct())


def refreshed_status(sync_status: DataFrame, companies: DataFrame, table_metadata: DataFrame,
                     catalog_tables: DataFrame, bronze: DataFrame, as_of: datetime,
                     limit: int = 11) -> dict[str, DataFrame]:
    """The status job as one plan: the new table and the pair lists behind it.

    Returns ``table`` (every status row, updated where measured), ``updated``,
    ``failed`` (unreadable tables keep their values) and ``unresolved`` pairs.
    """
    status = add_status_columns(sync_status)
    pairs = registry.tracked_pairs(status, table_metadata, limit)
    measurable, failed = _split_pairs(pairs, companies, catalog_tables)
    table = merge_sync_status(status, sync_stats(measurable, bronze), as_of)
    return {"table": table, "updated": measurable.select(*STATUS_KEY),
            "failed": failed.select(*STATUS_KEY),
            "unresolved": registry.unresolved_pairs(pairs, companies)}


def _split_pairs(pairs: DataFrame, companies: DataFrame,
                 catalog_tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolved pairs the refresh can measure, and those whose table is unreadable."""
    resolved = registry.pair_projects(pairs, companies)
    blocked = unreadable_tables(catalog_tables)
    return (resolved.join(blocked, ["project_id", "table_name"], "left_anti"),
            resolved.join(blocked, ["project_id", "table_name"], "left_semi"))


def sync_status_drift(sync_status: DataFrame, companies: DataFrame, table_metadata: DataFrame,
                      catalog_tables: DataFrame, bronze: DataFrame,
                      limit: int = 11) -> DataFrame:
    """Status rows whose stored load time or row count differs from a fresh measurement.

    It measures exactly what the scheduled refresh would (tracked, resolved and
    readable pairs, stamped rows only) without writing anything, so a team can
    see what the next run will change. NULL equals NULL; a stored value next to
    a NULL measurement is a change. ``change`` is LOAD_TIME, ROW_COUNT or BOTH.
    """
    status = add_status_columns(sync_status)
    pairs = registry.tracked_pairs(status, table_metadata, limit)
    measurable, _ = _split_pairs(pairs, companies, catalog_tables)
    fresh = sync_stats(measurable, bronze)
    time_moved = ~F.col("last_etl_synced").eqNullSafe(F.col("max_sync"))
    count_moved = ~F.col("row_count").eqNullSafe(F.col("new_row_count"))
    change = (F.when(time_moved & count_moved, F.lit("BOTH"))
              .when(time_moved, F.lit("LOAD_TIME"))
              .when(count_moved, F.lit("ROW_COUNT")))
    return (status.join(fresh.withColumnRenamed("row_count", "new_row_count"), STATUS_KEY)
            .withColumn("change", change)
            .filter(F.col("change").isNotNull())
            .select("company_id", "table_name", "project_id",
                    F.col("last_etl_synced").alias("stored_last_etl_synced"),
                    F.col("max_sync").alias("new_last_etl_synced"),
                    F.col("row_count").alias("stored_row_count"), "new_row_count", "change"))


MICROS_PER_HOUR = 3_600_000_000


def overdue_status_rows(sync_status: DataFrame, table_metadata: DataFrame, as_of: datetime,
                        max_age_hours: int = 12, limit: int = 11) -> DataFrame:
    """Status rows of tracked tables that the scheduled refresh has not touched lately.

    The refresh runs several times a day and stamps ``updated_at`` on every row
    it measures, so a tracked row never stamped (NEVER_UPDATED) or stamped
    ``max_age_hours`` or more whole hours before ``as_of`` (OVERDUE) points at
    a failing or skipped pair. The tracked-table list is at most ``limit``
    rows, so it is broadcast.
    """
    status = add_status_columns(sync_status)
    tracked = registry.capped_bronze_tables(table_metadata, limit)
    hours = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("updated_at")))
                    / F.lit(MICROS_PER_HOUR)).cast("bigint")
    reason = (F.when(F.col("updated_at").isNull(), F.lit("NEVER_UPDATED"))
              .when(F.col("hours_since_update") >= max_age_hours, F.lit("OVERDUE")))
    return (status.join(F.broadcast(tracked), "table_name", "left_semi")
            .withColumn("hours_since_update", hours)
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("company_id", "table_name", "updated_at", "hours_since_update", "reason")
            .orderBy("company_id", "table_name"))


def refresh_blockers(sync_status: DataFrame, companies: DataFrame, table_metadata: DataFrame,
                     catalog_tables: DataFrame, limit: int = 11) -> DataFrame:
    """Tracked pairs the scheduled refresh cannot update, and why.

    ``UNREADABLE``: the company's bronze table is marked unreadable in the
    catalog, so its stored values are kept; ``NOT_ACTIVE``: the company is
    active in no environment; ``BLANK_PROJECT``: its first active environment
    has no project. The refresh reports only counts of these; this lists them.
    """
    status = add_status_columns(sync_status)
    pairs = registry.tracked_pairs(status, table_metadata, limit)
    _, failed = _split_pairs(pairs, companies, catalog_tables)
    unreadable = failed.select("company_id", "table_name", "project_id",
                               F.lit("UNREADABLE").alias("reason"))
    unresolved = registry.unresolved_pairs(pairs, companies).select(
        "company_id", "table_name", F.lit(None).cast("string").alias("project_id"), "reason")
    return unreadable.unionByName(unresolved).orderBy("company_id", "table_name")
