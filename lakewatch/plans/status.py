"""Status-table jobs: load statistics, the update-only merge and the scheduled refresh.

Jobs that change the status table write a new committed version under a
target folder and return it read back; the table being read is never
overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.operators import registry
from lakewatch.operators import status as ops
from lakewatch.plans.common import AS_OF_SQL, DEFAULT_AS_OF, load
from lakewatch.plans.freshness import _bronze
from lakewatch.plans.registry import (
    RESOLVE_PROJECTS_SQL, TRACKED_TABLES_SQL, UNRESOLVED_PAIRS_SQL,
)
from lakewatch.session import new_run_dir
from lakewatch.sinks import read_version, write_version


def widest_project(companies: DataFrame, catalog_tables: DataFrame) -> str | None:
    """The active companies' project with the most readable tables in the catalog."""
    projects = (companies.filter(F.col("company_fivetran_status"))
                .select(F.col("company_project_id").alias("project_id")).distinct())
    row = (catalog_tables.filter("readable").join(projects, "project_id", "left_semi")
           .groupBy("project_id").agg(F.countDistinct("table_id").alias("tables"))
           .orderBy(F.col("tables").desc(), "project_id").first())
    return None if row is None else row.project_id


def busiest_table(bronze: DataFrame, project_id: str) -> str | None:
    """The table with the most stamped rows of one project; only that project is read."""
    row = (bronze.filter((F.col("project_id") == project_id) & F.col("_etl_synced").isNotNull())
           .groupBy("table_name").count().orderBy(F.col("count").desc(), "table_name").first())
    return None if row is None else row.table_name


WIDEST_PROJECT_SQL = """
SELECT project_id FROM catalog_tables
WHERE readable
  AND project_id IN (SELECT company_project_id FROM companies WHERE company_fivetran_status)
GROUP BY project_id ORDER BY count(DISTINCT table_id) DESC, project_id LIMIT 1
"""

BUSY_TABLE_SQL = f"""
SELECT project_id, table_name FROM bronze_rows
WHERE _etl_synced IS NOT NULL AND project_id = ({WIDEST_PROJECT_SQL})
GROUP BY project_id, table_name
ORDER BY count(*) DESC, table_name LIMIT 1
"""


def add_status_columns(spark: SparkSession, root: str) -> DataFrame:
    """The status table with its load columns present (added as NULL when absent)."""
    (sync_status,) = load(spark, root, "sync_status")
    return ops.add_status_columns(sync_status)


ADD_STATUS_COLUMNS_SQL = """
SELECT company_id, table_name, last_etl_synced, row_count, updated_at FROM sync_status
"""


def _resolved(spark: SparkSession, root: str):
    sync_status, table_metadata, companies = load(
        spark, root, "sync_status", "table_metadata", "companies")
    pairs = registry.tracked_pairs(sync_status, table_metadata)
    return registry.pair_projects(pairs, companies)


def sync_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest stamp and stamped row count of every resolved company table pair."""
    return ops.sync_stats(_resolved(spark, root), _bronze(spark, root))


_STAMP_STATS_SQL = """
SELECT project_id, table_name, max(_etl_synced) AS max_sync, count(_etl_synced) AS n
FROM bronze_rows GROUP BY project_id, table_name
"""

SYNC_STATS_SQL = f"""
SELECT r.company_id, r.table_name, r.project_id, s.max_sync, coalesce(s.n, 0) AS row_count
FROM ({RESOLVE_PROJECTS_SQL}) r
LEFT JOIN ({_STAMP_STATS_SQL}) s ON s.project_id = r.project_id AND s.table_name = r.table_name
"""


def _project(spark: SparkSession, root: str, project_id: str | None):
    """The companies, the bronze stamps and the project to report on (the widest by default)."""
    companies, catalog = load(spark, root, "companies", "catalog_tables")
    if project_id is None:
        project_id = widest_project(companies, catalog) or ""
    return companies, _bronze(spark, root), project_id


def project_sync_stats(spark: SparkSession, root: str, project_id: str | None = None,
                       table_name: str | None = None) -> DataFrame:
    """One table's stats for the active companies of one project (its busiest by default)."""
    companies, bronze, project = _project(spark, root, project_id)
    table = table_name or busiest_table(bronze, project) or ""
    return ops.project_sync_stats(companies, bronze, project, table)


PROJECT_SYNC_STATS_SQL = f"""
WITH p AS ({BUSY_TABLE_SQL}),
s AS (SELECT max(_etl_synced) AS max_sync, count(_etl_synced) AS n FROM bronze_rows
      WHERE project_id = (SELECT project_id FROM p) AND table_name = (SELECT table_name FROM p))
SELECT c.company_id, (SELECT table_name FROM p) AS table_name, s.max_sync, s.n AS row_count
FROM companies c, s
WHERE c.company_project_id = (SELECT project_id FROM p) AND c.company_fivetran_status
  AND s.n > 0
"""


def _bronze_table_names(spark: SparkSession, root: str) -> list[str]:
    (table_metadata,) = load(spark, root, "table_metadata")
    return registry.monitored_table_names(table_metadata, "bronze_tables")


_BRONZE_NAMES_SQL = """
SELECT DISTINCT table_name FROM table_metadata
WHERE endpoint IS NOT NULL AND active AND silver_use_bronze
"""


def stacked_sync_stats(spark: SparkSession, root: str, project_id: str | None = None,
                       tables: Sequence[str] | None = None) -> DataFrame:
    """Stats of one project's active companies for many tables (bronze-fed ones by default)."""
    companies, bronze, project = _project(spark, root, project_id)
    names = list(tables) if tables is not None else _bronze_table_names(spark, root)
    return ops.stacked_sync_stats(companies, bronze, project, names)


STACKED_SYNC_STATS_SQL = f"""
WITH p AS ({BUSY_TABLE_SQL}),
s AS (SELECT table_name, max(_etl_synced) AS max_sync, count(_etl_synced) AS n FROM bronze_rows
      WHERE project_id = (SELECT project_id FROM p)
        AND table_name IN ({_BRONZE_NAMES_SQL})
      GROUP BY table_name HAVING count(_etl_synced) > 0)
SELECT c.company_id, s.table_name, s.max_sync, s.n AS row_count
FROM companies c, s
WHERE c.company_project_id = (SELECT project_id FROM p) AND c.company_fivetran_status
"""


def dispatch_sync_stats(spark: SparkSession, root: str, project_id: str | None = None,
                        tables: Sequence[str] | None = None) -> DataFrame:
    """Stats for the status rows of one project's active companies."""
    companies, bronze, project = _project(spark, root, project_id)
    (sync_status,) = load(spark, root, "sync_status")
    names = list(tables) if tables is not None else _bronze_table_names(spark, root)
    return ops.dispatch_sync_stats(sync_status, companies, bronze, project, names)


DISPATCH_SYNC_STATS_SQL = f"""
WITH p AS ({BUSY_TABLE_SQL}),
s AS (SELECT table_name, max(_etl_synced) AS max_sync, count(*) AS n FROM bronze_rows
      WHERE project_id = (SELECT project_id FROM p) AND table_name IN ({_BRONZE_NAMES_SQL})
      GROUP BY table_name)
SELECT r.company_id, r.table_name,
       CASE WHEN r.table_name IN ({_BRONZE_NAMES_SQL}) THEN s.max_sync END AS max_sync,
       CASE WHEN r.table_name IN ({_BRONZE_NAMES_SQL}) THEN coalesce(s.n, 0) END AS row_count
FROM (SELECT st.company_id, st.table_name FROM sync_status st
      JOIN companies c ON c.company_id = st.company_id
      WHERE c.company_project_id = (SELECT project_id FROM p) AND c.company_fivetran_status) r
LEFT JOIN s ON s.table_name = r.table_name
"""


def _write_and_read(spark: SparkSession, table: DataFrame, target_root: str | None):
    target = target_root or new_run_dir(spark, "sync_status")
    number, _ = write_version(spark, table, target)
    return read_version(spark, target, schemas.SYNC_STATUS, number)


def merge_sync_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      target_root: str | None = None) -> DataFrame:
    """Merge measured stats of every resolved pair into the status table, as a new version."""
    (sync_status,) = load(spark, root, "sync_status")
    stats = ops.sync_stats(_resolved(spark, root), _bronze(spark, root))
    return _write_and_read(spark, ops.merge_sync_status(sync_status, stats, as_of), target_root)


def _merge_sql(source: str) -> str:
    return f"""
SELECT s.company_id, s.table_name,
       CASE WHEN m.company_id IS NOT NULL THEN m.max_sync ELSE s.last_etl_synced END
         AS last_etl_synced,
       CASE WHEN m.company_id IS NOT NULL THEN m.row_count ELSE s.row_count END AS row_count,
       CASE WHEN m.company_id IS NOT NULL THEN {AS_OF_SQL} ELSE s.updated_at END AS updated_at
FROM sync_status s
LEFT JOIN ({source}) m ON m.company_id = s.company_id AND m.table_name = s.table_name
"""


MERGE_SYNC_STATUS_SQL = _merge_sql(SYNC_STATS_SQL)


@dataclass
class RefreshRun:
    """Outcome of one status refresh."""

    table: DataFrame
    version: int
    path: str
    updated_pairs: int
    failed_pairs: int
    unresolved: DataFrame


def run_refresh(spark: SparkSession, sync_status: DataFrame, companies: DataFrame,
                table_metadata: DataFrame, catalog_tables: DataFrame, bronze: DataFrame,
                as_of: datetime, target_root: str, limit: int = 11) -> RefreshRun:
    """The scheduled status job: one plan, one bronze scan, one atomic versioned write.

    Pair counts are collected from the pair lists (small); the table itself is
    written once and read back.
    """
    parts = ops.refreshed_status(sync_status, companies, table_metadata, catalog_tables,
                                 bronze, as_of, limit)
    number, path = write_version(spark, parts["table"], target_root)
    counts = (parts["updated"].select(F.lit("updated").alias("kind"))
              .unionByName(parts["failed"].select(F.lit("failed").alias("kind")))
              .groupBy("kind").count().collect())
    by_kind = {row.kind: row["count"] for row in counts}
    return RefreshRun(table=read_version(spark, target_root, schemas.SYNC_STATUS, number),
                      version=number, path=path, updated_pairs=by_kind.get("updated", 0),
                      failed_pairs=by_kind.get("failed", 0), unresolved=parts["unresolved"])


def refresh_sync_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        target_root: str | None = None) -> DataFrame:
    """Measure tracked company tables and write the updated status table as a new version."""
    sync_status, companies, table_metadata, catalog = load(
        spark, root, "sync_status", "companies", "table_metadata", "catalog_tables")
    run = run_refresh(spark, sync_status, companies, table_metadata, catalog,
                      _bronze(spark, root), as_of, target_root or new_run_dir(spark, "sync_status"))
    return run.table


REFRESH_SYNC_STATUS_SQL = _merge_sql(f"""
SELECT m.* FROM ({SYNC_STATS_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM catalog_tables c
                  WHERE c.project_id = m.project_id AND c.dataset_id = 'bronze'
                    AND c.table_id = m.table_name AND NOT c.readable)
""")


def sync_status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Status rows the next refresh would change, measured without writing anything."""
    sync_status, companies, table_metadata, catalog = load(
        spark, root, "sync_status", "companies", "table_metadata", "catalog_tables")
    return ops.sync_status_drift(sync_status, companies, table_metadata, catalog,
                                 _bronze(spark, root))


SYNC_STATUS_DRIFT_SQL = f"""
WITH m AS (SELECT m.* FROM ({SYNC_STATS_SQL}) m
           WHERE NOT EXISTS (SELECT 1 FROM catalog_tables c
                             WHERE c.project_id = m.project_id AND c.dataset_id = 'bronze'
                               AND c.table_id = m.table_name AND NOT c.readable)),
d AS (SELECT s.company_id, s.table_name, m.project_id,
             s.last_etl_synced AS stored_last_etl_synced, m.max_sync AS new_last_etl_synced,
             s.row_count AS stored_row_count, m.row_count AS new_row_count,
             s.last_etl_synced IS DISTINCT FROM m.max_sync AS time_moved,
             s.row_count IS DISTINCT FROM m.row_count AS count_moved
      FROM sync_status s
      JOIN m ON m.company_id = s.company_id AND m.table_name = s.table_name)
SELECT company_id, table_name, project_id, stored_last_etl_synced, new_last_etl_synced,
       stored_row_count, new_row_count,
       CASE WHEN time_moved AND count_moved THEN 'BOTH'
            WHEN time_moved THEN 'LOAD_TIME' ELSE 'ROW_COUNT' END AS change
FROM d WHERE time_moved OR count_moved
"""


def overdue_status_rows(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        max_age_hours: int = 12) -> DataFrame:
    """Tracked status rows the refresh has not stamped within ``max_age_hours``."""
    sync_status, table_metadata = load(spark, root, "sync_status", "table_metadata")
    return ops.overdue_status_rows(sync_status, table_metadata, as_of, max_age_hours)


OVERDUE_STATUS_ROWS_SQL = f"""
SELECT company_id, table_name, updated_at, hours_since_update,
       CASE WHEN updated_at IS NULL THEN 'NEVER_UPDATED' ELSE 'OVERDUE' END AS reason
FROM (SELECT company_id, table_name, updated_at,
             CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us(updated_at)) / 3600000000.0) AS BIGINT)
               AS hours_since_update
      FROM sync_status
      WHERE table_name IN (SELECT table_name FROM ({TRACKED_TABLES_SQL})))
WHERE updated_at IS NULL OR hours_since_update >= 12
"""


def refresh_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Tracked status pairs the refresh cannot update: unreadable table, inactive or blank project."""
    sync_status, companies, table_metadata, catalog = load(
        spark, root, "sync_status", "companies", "table_metadata", "catalog_tables")
    return ops.refresh_blockers(sync_status, companies, table_metadata, catalog)


REFRESH_BLOCKERS_SQL = f"""
SELECT r.company_id, r.table_name, r.project_id, 'UNREADABLE' AS reason
FROM ({RESOLVE_PROJECTS_SQL}) r
WHERE EXISTS (SELECT 1 FROM catalog_tables c
              WHERE c.project_id = r.project_id AND c.dataset_id = 'bronze'
                AND c.table_id = r.table_name AND NOT c.readable)
UNION ALL
SELECT company_id, table_name, CAST(NULL AS VARCHAR) AS project_id, reason
FROM ({UNRESOLVED_PAIRS_SQL})
"""
