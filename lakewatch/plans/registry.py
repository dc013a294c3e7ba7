"""Jobs over the company registry and the monitored-table catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import registry as ops
from lakewatch.plans.common import DEFAULT_ENVIRONMENT, load


def active_companies(spark: SparkSession, root: str) -> DataFrame:
    """Active companies of every environment, by environment and id."""
    (companies,) = load(spark, root, "companies")
    return ops.active_companies(companies)


ACTIVE_COMPANIES_SQL = """
SELECT environment, company_id, company_name, company_project_id
FROM companies WHERE company_fivetran_status
ORDER BY environment, company_id
"""


def active_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint names of the active monitored tables, sorted, duplicates kept."""
    (table_metadata,) = load(spark, root, "table_metadata")
    return ops.active_endpoints(table_metadata)


ACTIVE_ENDPOINTS_SQL = """
SELECT endpoint.name AS endpoint FROM table_metadata
WHERE active AND endpoint IS NOT NULL AND endpoint.name IS NOT NULL
ORDER BY endpoint
"""


def bronze_tables(spark: SparkSession, root: str) -> DataFrame:
    """Monitored tables fed from bronze."""
    (table_metadata,) = load(spark, root, "table_metadata")
    return ops.bronze_tables(table_metadata)


BRONZE_TABLES_SQL = """
SELECT table_name FROM table_metadata
WHERE endpoint IS NOT NULL AND active AND silver_use_bronze
ORDER BY table_name
"""


def capped_bronze_tables(spark: SparkSession, root: str, limit: int = 11) -> DataFrame:
    """The bronze-fed tables the status job tracks: the first ``limit`` by name."""
    (table_metadata,) = load(spark, root, "table_metadata")
    return ops.capped_bronze_tables(table_metadata, limit)


TRACKED_TABLES_SQL = """
SELECT DISTINCT table_name FROM table_metadata
WHERE endpoint IS NOT NULL AND active AND silver_use_bronze
ORDER BY table_name LIMIT 11
"""

CAPPED_BRONZE_TABLES_SQL = TRACKED_TABLES_SQL


def expected_grid(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT,
                  listing: str = "endpoints") -> DataFrame:
    """Every active company of the environment with every monitored table."""
    companies, table_metadata = load(spark, root, "companies", "table_metadata")
    return ops.expected_grid(companies, table_metadata, environment, listing)


GRID_SQL = """
SELECT c.company_id, c.company_name, c.company_project_id, t.table_name
FROM companies c,
     (SELECT DISTINCT endpoint.name AS table_name FROM table_metadata
      WHERE active AND endpoint.name IS NOT NULL) t
WHERE c.environment = 'pro' AND c.company_fivetran_status
"""

EXPECTED_GRID_SQL = GRID_SQL


def tracked_pairs(spark: SparkSession, root: str, limit: int = 11) -> DataFrame:
    """Company/table pairs of the status table among the tracked tables."""
    sync_status, table_metadata = load(spark, root, "sync_status", "table_metadata")
    return ops.tracked_pairs(sync_status, table_metadata, limit)


PAIRS_SQL = f"""
SELECT DISTINCT company_id, table_name FROM sync_status
WHERE table_name IN (SELECT table_name FROM ({TRACKED_TABLES_SQL}))
"""

TRACKED_PAIRS_SQL = PAIRS_SQL

FIRST_ACTIVE_SQL = """
SELECT company_id, environment, company_project_id AS project_id FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY
           CASE environment WHEN 'dev' THEN 0 WHEN 'qua' THEN 1 ELSE 2 END) AS rn
  FROM companies
  WHERE company_fivetran_status AND environment IN ('dev', 'qua', 'pro'))
WHERE rn = 1
"""


def resolve_projects(spark: SparkSession, root: str) -> DataFrame:
    """Tracked pairs with the project of the company's first active environment."""
    sync_status, table_metadata, companies = load(
        spark, root, "sync_status", "table_metadata", "companies")
    return ops.resolve_projects(ops.tracked_pairs(sync_status, table_metadata), companies)


RESOLVE_PROJECTS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), first AS ({FIRST_ACTIVE_SQL})
SELECT p.company_id, p.table_name, f.project_id, f.environment
FROM pairs p JOIN first f ON f.company_id = p.company_id
WHERE f.project_id IS NOT NULL AND f.project_id <> ''
ORDER BY 1, 2
"""


def unresolved_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Tracked pairs the status job cannot measure, with the reason."""
    sync_status, table_metadata, companies = load(
        spark, root, "sync_status", "table_metadata", "companies")
    return ops.unresolved_pairs(ops.tracked_pairs(sync_status, table_metadata), companies)


UNRESOLVED_PAIRS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), first AS ({FIRST_ACTIVE_SQL})
SELECT p.company_id, p.table_name,
       CASE WHEN f.environment IS NULL THEN 'NOT_ACTIVE' ELSE 'BLANK_PROJECT' END AS reason
FROM pairs p LEFT JOIN first f ON f.company_id = p.company_id
WHERE f.project_id IS NULL OR f.project_id = ''
"""
