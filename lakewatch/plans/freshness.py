"""Freshness jobs: load stamps, run records, status, text cells, boards and matrices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.functions.text import WHITESPACE_CLASS
from lakewatch.operators import freshness as ops
from lakewatch.operators import registry
from lakewatch.plans.common import AS_OF_SQL, DEFAULT_AS_OF, DEFAULT_ENVIRONMENT, load
from lakewatch.plans.registry import GRID_SQL
from lakewatch.session import use_utc
from lakewatch.sources import scan_bronze_fleet as read_bronze_stamps
from lakewatch.sources import scan_run_snapshot as read_run_snapshot
from lakewatch.sources import table_path


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_bronze_stamps(spark, table_path(root, "bronze_rows"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_run_snapshot(spark, table_path(root, "run_snapshot"))


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _days_sql(col: str) -> str:
    return f"CAST(floor((epoch_us({AS_OF_SQL}) - epoch_us({col})) / 86400000000.0) AS BIGINT)"


# ---------------------------------------------------------------- scans

def scan_bronze_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Load stamp of every loaded record, read with a narrow declared schema."""
    return _bronze(spark, root)


SCAN_BRONZE_FLEET_SQL = "SELECT project_id, table_name, _etl_synced FROM bronze_rows"


def scan_run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The loader's run records; empty and typed when they cannot be read."""
    return _runs(spark, root)


SCAN_RUN_SNAPSHOT_SQL = """
SELECT CAST(company_id AS VARCHAR) AS company_id, endpoint_name, max_sync, actual_rows,
       actual_duration, actual_status, last_rows, last_duration, last_status, updated_at
FROM run_snapshot
"""


# ---------------------------------------------------------------- live path

def last_sync(spark: SparkSession, root: str) -> DataFrame:
    """Latest load stamp of every project and bronze table that has rows."""
    return ops.last_sync(_bronze(spark, root))


LAST_SYNC_SQL = """
SELECT project_id, table_name, max(_etl_synced) AS max_sync
FROM bronze_rows GROUP BY project_id, table_name
"""


def _live_cells(spark: SparkSession, root: str, environment: str, listing: str) -> DataFrame:
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    grid = registry.expected_grid(companies, table_metadata, environment, listing)
    return ops.live_freshness(grid, _bronze(spark, root))


def live_freshness(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                   listing: str = "endpoints") -> DataFrame:
    """Latest bronze load time of every expected company table cell."""
    return _live_cells(spark, root, environment, listing)


LIVE_CELLS_SQL = f"""
SELECT g.company_id, g.company_name, g.company_project_id, g.table_name, s.max_sync
FROM ({GRID_SQL}) g
LEFT JOIN ({LAST_SYNC_SQL}) s
  ON s.project_id = g.company_project_id AND s.table_name = g.table_name
"""

LIVE_FRESHNESS_SQL = LIVE_CELLS_SQL


def probe_diagnostics(spark: SparkSession, root: str,
                      environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Why each expected cell has, or lacks, a load time."""
    companies, table_metadata, catalog = load(
        spark, root, "companies", "table_metadata", "catalog_tables")
    grid = registry.expected_grid(companies, table_metadata, environment)
    return ops.probe_diagnostics(grid, catalog, _bronze(spark, root))


PROBE_DIAGNOSTICS_SQL = f"""
SELECT company_id, table_name, company_project_id, code,
       CASE WHEN code = 'OK' THEN max_sync END AS max_sync
FROM (
  SELECT g.company_id, g.table_name, g.company_project_id, s.max_sync,
         CASE WHEN coalesce(g.company_project_id, '') = '' OR coalesce(g.table_name, '') = ''
                THEN 'INVALID_PARAMS'
              WHEN c.readable IS NULL THEN 'NOT_FOUND'
              WHEN NOT c.readable THEN 'ERROR'
              WHEN s.max_sync IS NULL THEN 'NULL_MAX'
              ELSE 'OK' END AS code
  FROM ({GRID_SQL}) g
  LEFT JOIN (SELECT project_id, table_id, bool_and(readable) AS readable FROM catalog_tables
             WHERE dataset_id = 'bronze' GROUP BY project_id, table_id) c
    ON c.project_id = g.company_project_id AND c.table_id = g.table_name
  LEFT JOIN ({LAST_SYNC_SQL}) s
    ON s.project_id = g.company_project_id AND s.table_name = g.table_name)
"""


def localize_sync_times(spark: SparkSession, root: str, tz: str = ops.REPORT_ZONE,
                        environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Each live cell's load time as wall-clock time in the report's zone."""
    return ops.localize_sync_times(_live_cells(spark, root, environment, "endpoints"), tz)


LOCALIZE_SYNC_TIMES_SQL = f"""
SELECT company_id, table_name, max_sync,
       timezone('America/Mexico_City', max_sync) AS max_sync_local
FROM ({LIVE_CELLS_SQL})
"""


def freshness_tier(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                   environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Older age-only tier of each live cell with its short text."""
    return ops.freshness_tier(_live_cells(spark, root, environment, "endpoints"), as_of)


def _tier_sql(source: str, columns: str) -> str:
    days = _days_sql("max_sync")
    return f"""
SELECT {columns},
       CASE WHEN max_sync IS NULL THEN 'MISSING' WHEN {days} > 7 THEN 'RED'
            WHEN {days} > 1 THEN 'YELLOW' ELSE 'GREEN' END AS tier,
       CASE WHEN max_sync IS NULL THEN NULL
            WHEN {days} > 7 THEN strftime(timezone('UTC', max_sync), '%Y-%m-%d')
            ELSE strftime(timezone('UTC', max_sync), '%m-%d %H:%M') END AS shown
FROM ({source})
"""


FRESHNESS_TIER_SQL = _tier_sql(LIVE_CELLS_SQL, "company_id, table_name, max_sync")


def freshness_board_by_table(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                             environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Older board: bronze-fed tables against active companies, with tier and text."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    return ops.freshness_board_by_table(companies, table_metadata, _bronze(spark, root),
                                        as_of, environment)


FRESHNESS_BOARD_BY_TABLE_SQL = _tier_sql(f"""
SELECT g.table_name, g.company_id, g.company_name, s.max_sync
FROM (SELECT c.company_id, c.company_name, c.company_project_id, t.table_name
      FROM companies c,
           (SELECT DISTINCT table_name FROM table_metadata
            WHERE endpoint IS NOT NULL AND active AND silver_use_bronze) t
      WHERE c.environment = 'pro' AND c.company_fivetran_status) g
LEFT JOIN ({LAST_SYNC_SQL}) s
  ON s.project_id = g.company_project_id AND s.table_name = g.table_name
""", "table_name, company_id, company_name, max_sync")


# ---------------------------------------------------------------- run records

def normalize_run_keys(spark: SparkSession, root: str) -> DataFrame:
    """Run records with cleaned company id and endpoint keys."""
    return ops.normalize_run_keys(_runs(spark, root))


_RUN_COLUMNS = ("max_sync, actual_rows, actual_duration, actual_status, "
                "last_rows, last_duration, last_status, updated_at")

NORMALIZE_RUN_KEYS_SQL = f"""
SELECT {_strip_sql("CASE WHEN suffix(CAST(company_id AS VARCHAR), '.0') "
                   "THEN left(CAST(company_id AS VARCHAR), length(CAST(company_id AS VARCHAR)) - 2) "
                   "ELSE CAST(company_id AS VARCHAR) END")} AS company_id,
       {_strip_sql("lower(endpoint_name)")} AS endpoint_name,
       {_RUN_COLUMNS}
FROM run_snapshot
"""


def link_run_snapshot(spark: SparkSession, root: str,
                      environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Run records that link to an active company of the environment."""
    (companies,) = load(spark, root, "companies")
    return ops.link_run_snapshot(_runs(spark, root), companies, environment)


LINK_RUN_SNAPSHOT_SQL = f"""
SELECT c.company_id, c.company_name, r.endpoint_name, {", ".join("r." + c.strip() for c in _RUN_COLUMNS.split(","))}
FROM ({NORMALIZE_RUN_KEYS_SQL}) r
JOIN (SELECT company_id, company_name FROM companies
      WHERE environment = 'pro' AND company_fivetran_status) c
  ON r.company_id = CAST(c.company_id AS VARCHAR)
"""


def _latest(spark: SparkSession, root: str, environment: str) -> DataFrame:
    (companies,) = load(spark, root, "companies")
    return ops.latest_run_per_endpoint(
        ops.link_run_snapshot(_runs(spark, root), companies, environment))


def latest_run_per_endpoint(spark: SparkSession, root: str,
                            environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """One run record per linked company and endpoint: the most recently updated."""
    return _latest(spark, root, environment)


LATEST_RUNS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY company_id, endpoint_name
      ORDER BY updated_at DESC NULLS LAST, max_sync DESC NULLS LAST,
               actual_rows ASC NULLS LAST, actual_duration ASC NULLS LAST,
               actual_status ASC NULLS LAST, last_rows ASC NULLS LAST,
               last_duration ASC NULLS LAST, last_status ASC NULLS LAST) AS rn
  FROM ({LINK_RUN_SNAPSHOT_SQL})
  WHERE endpoint_name IS NOT NULL AND endpoint_name <> '')
WHERE rn = 1
"""

LATEST_RUN_PER_ENDPOINT_SQL = LATEST_RUNS_SQL


def endpoint_universe(spark: SparkSession, root: str,
                      environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Endpoint names a snapshot board shows."""
    (table_metadata,) = load(spark, root, "table_metadata")
    return ops.endpoint_universe(table_metadata, _latest(spark, root, environment))


UNIVERSE_SQL = f"""
SELECT DISTINCT endpoint FROM (
  SELECT {_strip_sql("lower(endpoint.name)")} AS endpoint FROM table_metadata
  WHERE active AND endpoint.name IS NOT NULL
  UNION ALL
  SELECT endpoint_name FROM ({LATEST_RUNS_SQL}))
WHERE endpoint IS NOT NULL AND endpoint <> ''
"""

ENDPOINT_UNIVERSE_SQL = UNIVERSE_SQL


def _status_sql(max_sync: str, run_status: str) -> str:
    days = _days_sql(max_sync)
    return f"""CASE WHEN {max_sync} IS NULL THEN 'MISSING'
            WHEN upper({run_status}) = 'SUCCESS' THEN 'GREEN'
            WHEN upper({run_status}) = 'FAILED' THEN 'RED'
            WHEN {days} >= 2 THEN 'RED'
            WHEN {days} >= 1 THEN 'YELLOW' ELSE 'GREEN' END"""


def freshness_status(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                     environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Traffic-light status of each latest run cell."""
    return ops.freshness_status(_latest(spark, root, environment), as_of)


FRESHNESS_STATUS_SQL = f"""
SELECT company_id, endpoint_name, max_sync, actual_status,
       {_days_sql("max_sync")} AS age_days,
       {_status_sql("max_sync", "actual_status")} AS status
FROM ({LATEST_RUNS_SQL})
"""


def run_deltas(spark: SparkSession, root: str,
               environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Row and duration change of each latest run cell against its previous run."""
    return ops.run_deltas(_latest(spark, root, environment))


RUN_DELTAS_SQL = f"""
SELECT company_id, endpoint_name, actual_rows - last_rows AS row_delta,
       last_duration - actual_duration AS duration_gain
FROM ({LATEST_RUNS_SQL})
"""


def status_cells(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                 environment: str = DEFAULT_ENVIRONMENT, tz: str = ops.REPORT_ZONE,
                 show_rows: bool = True, show_duration: bool = True,
                 show_delta: bool = True) -> DataFrame:
    """Report text of each latest run cell."""
    return ops.status_cells(_latest(spark, root, environment), as_of, tz,
                            show_rows, show_duration, show_delta)


STATUS_CELLS_SQL = f"""
SELECT company_id, endpoint_name, status,
  CASE WHEN status = 'MISSING' THEN '❌'
       ELSE line1 || CASE WHEN line2 = '' THEN '' ELSE chr(10) || line2 END END AS cell_text
FROM (
  SELECT company_id, endpoint_name, status,
    CASE status WHEN 'GREEN' THEN '🟢' WHEN 'YELLOW' THEN '🟡' ELSE '🔴' END || ' ' ||
      coalesce(strftime(timezone('America/Mexico_City', max_sync), '%m-%d %H:%M'), '') AS line1,
    concat_ws(' | ',
      CASE WHEN actual_rows IS NULL THEN NULL
           WHEN last_rows IS NOT NULL THEN 'Δ:' || CASE WHEN actual_rows - last_rows >= 0
                THEN '+' ELSE '' END || CAST(actual_rows - last_rows AS VARCHAR)
           ELSE 'R:' || CAST(actual_rows AS VARCHAR) END,
      CASE WHEN actual_duration IS NULL THEN NULL
           WHEN last_duration IS NOT NULL THEN
             CASE WHEN last_duration - actual_duration >= 0
                  THEN 'τ:+' || printf('%.1f', last_duration - actual_duration) || 's'
                  ELSE '⚠️' || printf('%.1f', last_duration - actual_duration) || 's' END
           ELSE 'τ:' || printf('%.1f', actual_duration) || 's' END) AS line2
  FROM (SELECT *, {_status_sql("max_sync", "actual_status")} AS status FROM ({LATEST_RUNS_SQL})))
"""


def run_snapshot_sample(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Sorted sample of run records with the number of missing load times in it."""
    return ops.run_snapshot_sample(_runs(spark, root), n)


RUN_SNAPSHOT_SAMPLE_SQL = """
SELECT *, count(*) FILTER (WHERE max_sync IS NULL) OVER () AS null_in_sample FROM (
  SELECT company_id, endpoint_name, max_sync, actual_status FROM run_snapshot
  ORDER BY company_id NULLS LAST, endpoint_name NULLS LAST, max_sync NULLS LAST,
           actual_status NULLS LAST
  LIMIT 20)
"""


# ---------------------------------------------------------------- boards

def freshness_board(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                    environment: str = DEFAULT_ENVIRONMENT, mode: str = "snapshot") -> DataFrame:
    """Load-status board of every active company and monitored endpoint."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    return ops.freshness_board(companies, table_metadata, _runs(spark, root),
                               _bronze(spark, root), as_of, environment, mode)


BOARD_SQL = f"""
WITH latest AS ({LATEST_RUNS_SQL}),
snap AS (
  SELECT l.company_id, l.company_name, u.endpoint, r.max_sync, r.actual_status
  FROM (SELECT DISTINCT company_id, company_name FROM latest) l
  CROSS JOIN ({UNIVERSE_SQL}) u
  LEFT JOIN latest r ON r.company_id = l.company_id AND r.endpoint_name = u.endpoint),
live AS (
  SELECT company_id, company_name, table_name AS endpoint, max_sync,
         CAST(NULL AS VARCHAR) AS actual_status
  FROM ({LIVE_CELLS_SQL})),
cells AS (
  SELECT *, 'snapshot' AS source FROM snap WHERE (SELECT count(*) FROM latest) > 0
  UNION ALL
  SELECT *, 'live' AS source FROM live WHERE (SELECT count(*) FROM latest) = 0)
SELECT company_id, company_name, endpoint, max_sync,
       {_status_sql("max_sync", "actual_status")} AS status, source
FROM cells
"""

FRESHNESS_BOARD_SQL = BOARD_SQL


def coverage_kpis(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  environment: str = DEFAULT_ENVIRONMENT, mode: str = "snapshot") -> DataFrame:
    """Headline counts of the board: expected, synced, recent and missing cells."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    board = ops.freshness_board(companies, table_metadata, _runs(spark, root),
                                _bronze(spark, root), as_of, environment, mode)
    return ops.coverage_kpis(board, companies, table_metadata, as_of, environment)


COVERAGE_KPIS_SQL = f"""
SELECT total_cells, synced_cells, recent_syncs, total_cells - synced_cells AS missing_cells
FROM (
  SELECT (SELECT count(*) FROM companies
          WHERE environment = 'pro' AND company_fivetran_status)
       * (SELECT count(*) FROM table_metadata WHERE active AND endpoint.name IS NOT NULL)
           AS total_cells,
         count(*) FILTER (WHERE max_sync IS NOT NULL) AS synced_cells,
         count(*) FILTER (WHERE max_sync IS NOT NULL AND {_days_sql("max_sync")} <= 1)
           AS recent_syncs
  FROM ({BOARD_SQL}))
"""


def table_freshness_slo(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        environment: str = DEFAULT_ENVIRONMENT, within_hours: int = 24) -> DataFrame:
    """Per monitored table, how fresh its loads are across the active companies (live board)."""
    return ops.table_freshness_slo(_live_cells(spark, root, environment, "endpoints"), as_of,
                                   within_hours)


TABLE_FRESHNESS_SLO_SQL = f"""
SELECT table_name, count(*) AS cells, count(max_sync) AS stamped_cells,
       count(*) FILTER (WHERE age_hours < 24) AS fresh_cells,
       CAST(count(*) FILTER (WHERE age_hours < 24) AS DOUBLE) / count(*) AS fresh_share,
       quantile_cont(age_hours, 0.5) AS median_age_hours,
       quantile_cont(age_hours, 0.9) AS p90_age_hours,
       max(age_hours) AS max_age_hours
FROM (SELECT table_name, max_sync,
             (epoch_us({AS_OF_SQL}) - epoch_us(max_sync)) / 3600000000.0 AS age_hours
      FROM ({LIVE_CELLS_SQL}))
GROUP BY table_name
"""


def repeated_run_failures(spark: SparkSession, root: str,
                          environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Linked endpoints whose current and previous load runs both failed."""
    return ops.repeated_run_failures(_latest(spark, root, environment))


REPEATED_RUN_FAILURES_SQL = f"""
SELECT company_id, company_name, endpoint_name, max_sync, actual_status, last_status, updated_at
FROM ({LATEST_RUNS_SQL})
WHERE upper({_strip_sql("actual_status")}) = 'FAILED'
  AND upper({_strip_sql("last_status")}) = 'FAILED'
"""


def company_health(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                   environment: str = DEFAULT_ENVIRONMENT, mode: str = "snapshot") -> DataFrame:
    """Per company of the board: cells that are GREEN, YELLOW, RED and MISSING."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    board = ops.freshness_board(companies, table_metadata, _runs(spark, root),
                                _bronze(spark, root), as_of, environment, mode)
    return ops.company_health(board)


COMPANY_HEALTH_SQL = f"""
SELECT company_id, company_name, count(*) AS cells,
       count(*) FILTER (WHERE status = 'GREEN') AS green,
       count(*) FILTER (WHERE status = 'YELLOW') AS yellow,
       count(*) FILTER (WHERE status = 'RED') AS red,
       count(*) FILTER (WHERE status = 'MISSING') AS missing
FROM ({BOARD_SQL})
GROUP BY company_id, company_name
"""


# ---------------------------------------------------------------- matrices

def sync_matrix(spark: SparkSession, root: str,
                environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Live matrix: companies by id as rows, monitored tables sorted as columns."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    tables = registry.monitored_table_names(table_metadata, "endpoints")
    grid = registry.expected_grid(companies, table_metadata, environment, "endpoints")
    return ops.sync_matrix(ops.live_freshness(grid, _bronze(spark, root)), tables)


def sync_matrix_by_table(spark: SparkSession, root: str,
                         environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Older matrix: bronze-fed tables as rows, active companies by name as columns."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    active = registry.environment_companies(companies, environment)
    columns = [(row.company_id, row.company_name) for row in
               active.groupBy("company_id").agg(F.max("company_name").alias("company_name")).collect()]
    grid = registry.expected_grid(companies, table_metadata, environment, "bronze_tables")
    return ops.sync_matrix_by_table(ops.live_freshness(grid, _bronze(spark, root)), columns)


def run_matrix(spark: SparkSession, root: str,
               environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Snapshot matrix: linked companies by endpoints, each cell a run's figures."""
    (table_metadata,) = load(spark, root, "table_metadata")
    latest = _latest(spark, root, environment)
    universe = ops.endpoint_universe(table_metadata, latest)
    return ops.run_matrix(latest, [row.endpoint for row in universe.collect()])


# ---------------------------------------------------------------- streaming

def stream_last_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest load stamp per project and table, maintained by a stream over bronze files.

    The stream reads the bronze files of ``root``, processes everything
    available, stops, and the maintained result is read back.
    """
    from lakewatch.session import new_run_dir
    from lakewatch.streaming import read_stream_result, start_last_sync_stream
    use_utc(spark)
    out = target or new_run_dir(spark, "stream_last_sync")
    query = start_last_sync_stream(spark, table_path(root, "bronze_rows"), f"{out}/result",
                                   f"{out}/checkpoint")
    query.awaitTermination()
    return read_stream_result(spark, f"{out}/result")


STREAM_LAST_SYNC_SQL = """
SELECT project_id, table_name, max(_etl_synced) AS max_sync, count(_etl_synced) AS rows
FROM bronze_rows GROUP BY project_id, table_name
"""


# ---------------------------------------------------------------- load quality

def bronze_load_quality(spark: SparkSession, root: str,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per company table: loaded rows, exact copies, unstamped rows, future stamps."""
    (bronze_rows,) = load(spark, root, "bronze_rows")
    return ops.bronze_load_quality(bronze_rows, as_of)


BRONZE_LOAD_QUALITY_SQL = f"""
SELECT project_id, table_name, sum(n) AS loaded_rows, sum(n - 1) AS copied_rows,
       coalesce(sum(n) FILTER (WHERE _etl_synced IS NULL), 0) AS unstamped_rows,
       coalesce(sum(n) FILTER (WHERE _etl_synced > {AS_OF_SQL}), 0) AS future_stamps
FROM (SELECT project_id, table_name, record_id, _etl_synced, payload, count(*) AS n
      FROM bronze_rows GROUP BY ALL)
GROUP BY project_id, table_name
"""


def load_outages(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                 environment: str = DEFAULT_ENVIRONMENT, days: int = 2) -> DataFrame:
    """Every period in which an active company's monitored table went days without a load."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    grid = registry.expected_grid(companies, table_metadata, environment)
    return ops.load_outages(grid, _bronze(spark, root), as_of, days)


LOAD_OUTAGES_SQL = f"""
WITH loads AS (
  SELECT *, lead(last_load) OVER (PARTITION BY project_id, table_name ORDER BY last_load)
              AS next_load
  FROM (SELECT DISTINCT project_id, table_name, _etl_synced AS last_load FROM bronze_rows
        WHERE _etl_synced <= {AS_OF_SQL})),
gaps AS (SELECT *, epoch_us(coalesce(next_load, {AS_OF_SQL})) - epoch_us(last_load) AS gap
         FROM loads)
SELECT g.company_id, g.company_name, g.company_project_id, g.table_name, last_load, next_load,
       gap // 3600000000 AS outage_hours
FROM ({GRID_SQL}) g
JOIN gaps ON gaps.project_id = g.company_project_id AND gaps.table_name = g.table_name
WHERE gap >= 172800000000
"""


def shared_outages(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                   as_of: datetime = DEFAULT_AS_OF, share: float = 0.5) -> DataFrame:
    """Periods in which many companies' loads of one table were out at once."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    grid = registry.expected_grid(companies, table_metadata, environment)
    return ops.shared_outages(grid, _bronze(spark, root), as_of, share)


SHARED_OUTAGES_SQL = f"""
WITH o AS (SELECT DISTINCT table_name, company_id, last_load, next_load FROM ({LOAD_OUTAGES_SQL})),
c AS (SELECT g.table_name, count(DISTINCT company_id) AS companies FROM ({GRID_SQL}) g
      JOIN bronze_rows b ON b.project_id = g.company_project_id AND b.table_name = g.table_name
       AND _etl_synced <= {AS_OF_SQL} GROUP BY ALL),
m AS (SELECT table_name, last_load AS moment FROM o
      UNION SELECT table_name, next_load FROM o WHERE next_load IS NOT NULL),
hit AS (SELECT table_name, moment, companies,
               (SELECT count(*) FROM o WHERE o.table_name = m.table_name AND last_load <= moment
                  AND (next_load IS NULL OR next_load > moment)) AS n
        FROM m JOIN c USING (table_name)),
p AS (SELECT *, (SELECT min(moment) FROM hit e WHERE e.table_name = h.table_name
                   AND e.moment > h.moment AND (e.n < 2 OR e.n < 0.5 * companies)) AS ended_at
      FROM hit h WHERE n >= 2 AND n >= 0.5 * companies)
SELECT table_name, min(moment) AS started_at, ended_at,
       (SELECT count(DISTINCT company_id) FROM o WHERE o.table_name = p.table_name
          AND (ended_at IS NULL OR last_load < ended_at)
          AND (next_load IS NULL OR next_load > min(p.moment))) AS companies_hit,
       max(n) AS peak, companies
FROM p GROUP BY table_name, ended_at, companies
"""


def late_loads_by_rhythm(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                         as_of: datetime = DEFAULT_AS_OF, share: float = 0.95) -> DataFrame:
    """Company tables that are late by their own usual time between loads."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    grid = registry.expected_grid(companies, table_metadata, environment)
    return ops.late_loads_by_rhythm(grid, _bronze(spark, root), as_of, share)


LATE_LOADS_BY_RHYTHM_SQL = f"""
WITH l AS (SELECT DISTINCT project_id, table_name, _etl_synced AS loaded FROM bronze_rows
           WHERE _etl_synced <= {AS_OF_SQL}),
g AS (SELECT *, epoch_us(loaded) - epoch_us(lag(loaded) OVER (
                  PARTITION BY project_id, table_name ORDER BY loaded)) AS gap FROM l),
r AS (SELECT project_id, table_name, gap,
             count(*) OVER (PARTITION BY project_id, table_name ORDER BY gap) AS no_longer,
             count(*) OVER (PARTITION BY project_id, table_name) AS gaps
      FROM g WHERE gap >= 600000000),
u AS (SELECT project_id, table_name, gaps, min(gap) AS usual FROM r
      WHERE no_longer * 100 >= gaps * 95 GROUP BY ALL),
w AS (SELECT project_id, table_name, max(loaded) AS last_load,
             epoch_us({AS_OF_SQL}) - epoch_us(max(loaded)) AS waiting FROM l GROUP BY ALL)
SELECT DISTINCT company_id, company_name, company_project_id, x.table_name, last_load,
       waiting // 1000000 AS waiting_seconds, usual // 1000000 AS usual_gap_seconds, gaps
FROM ({GRID_SQL}) x
JOIN u ON u.project_id = company_project_id AND u.table_name = x.table_name
JOIN w ON w.project_id = company_project_id AND w.table_name = x.table_name
WHERE waiting > usual
"""
