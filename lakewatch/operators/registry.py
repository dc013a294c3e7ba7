"""Company registry and monitored-table catalog.

``table_metadata`` is a configuration table (tens of rows), so its table lists
are small; everything that grows with the warehouse stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVIRONMENT_PRIORITY = ("dev", "qua", "pro")


def active_companies(companies: DataFrame) -> DataFrame:
    """Companies whose load flag is true, per environment; NULL flags are inactive."""
    return (companies
            .filter(F.col("company_fivetran_status"))
            .select("environment", "company_id", "company_name", "company_project_id")
            .orderBy("environment", "company_id"))


def environment_companies(companies: DataFrame, environment: str) -> DataFrame:
    """Active companies of one environment (unordered)."""
    return (companies
            .filter((F.col("environment") == environment) & F.col("company_fivetran_status"))
            .select("company_id", "company_name", "company_project_id"))


def endpoint_rows(table_metadata: DataFrame) -> DataFrame:
    """Endpoint names of active monitored tables, duplicates kept (unordered)."""
    return (table_metadata
            .filter(F.col("active") & F.col("endpoint").isNotNull()
                    & F.col("endpoint.name").isNotNull())
            .select(F.col("endpoint.name").alias("endpoint")))


def active_endpoints(table_metadata: DataFrame) -> DataFrame:
    """Endpoint names of active monitored tables, sorted, duplicates kept."""
    return endpoint_rows(table_metadata).orderBy("endpoint")


def bronze_table_rows(table_metadata: DataFrame) -> DataFrame:
    """Monitored tables fed from bronze (unordered)."""
    return (table_metadata
            .filter(F.col("endpoint").isNotNull() & F.col("active") & F.col("silver_use_bronze"))
            .select("table_name"))


def bronze_tables(table_metadata: DataFrame) -> DataFrame:
    """Monitored tables fed from bronze: endpoint present, active and bronze-fed."""
    return bronze_table_rows(table_metadata).orderBy("table_name")


def capped_bronze_tables(table_metadata: DataFrame, limit: int = 11) -> DataFrame:
    """The first ``limit`` bronze-fed tables by name: the tables the status job tracks."""
    return (bronze_table_rows(table_metadata).distinct()
            .orderBy("table_name").limit(limit))


def monitored_tables(table_metadata: DataFrame, listing: str = "endpoints") -> DataFrame:
    """Distinct ``table_name`` of the monitored tables (unordered)."""
    if listing == "endpoints":
        names = endpoint_rows(table_metadata).select(F.col("endpoint").alias("table_name"))
    elif listing == "bronze_tables":
        names = bronze_table_rows(table_metadata)
    else:
        raise ValueError(f"unknown table list {listing!r}")
    return names.distinct()


def monitored_table_names(table_metadata: DataFrame, listing: str = "endpoints") -> list[str]:
    """The monitored tables' names, sorted, as the headers of a wide matrix."""
    return [row.table_name for row in
            monitored_tables(table_metadata, listing).orderBy("table_name").collect()]


def expected_grid(companies: DataFrame, table_metadata: DataFrame, environment: str = "pro",
                  listing: str = "endpoints") -> DataFrame:
    """Every active company of the environment with every monitored table.

    The grid is the product of two registry lists, so a cross join is its definition.
    """
    return environment_companies(companies, environment).crossJoin(
        monitored_tables(table_metadata, listing))


def tracked_pairs(sync_status: DataFrame, table_metadata: DataFrame, limit: int = 11) -> DataFrame:
    """Distinct (company_id, table_name) of the status table among the tracked tables."""
    tracked = capped_bronze_tables(table_metadata, limit)
    return (sync_status.select("company_id", "table_name")
            .join(F.broadcast(tracked), "table_name", "left_semi")
            .distinct()
            .select("company_id", "table_name"))


def first_active_environment(companies: DataFrame,
                             priority: Sequence[str] = ENVIRONMENT_PRIORITY) -> DataFrame:
    """Per company, its first active environment in priority order and that project."""
    rank = F.lit(None).cast("int")
    for position, env in reversed(list(enumerate(priority))):
        rank = F.when(F.col("environment") == env, F.lit(position)).otherwise(rank)
    return (companies
            .filter(F.col("company_fivetran_status") & F.col("environment").isin(list(priority)))
            .groupBy("company_id")
            .agg(F.min(F.struct(rank.alias("rank"), F.col("environment"),
                                F.col("company_project_id").alias("project_id"))).alias("first"))
            .select("company_id", "first.environment", "first.project_id"))


def pair_projects(pairs: DataFrame, companies: DataFrame,
                  priority: Sequence[str] = ENVIRONMENT_PRIORITY) -> DataFrame:
    """Each pair with the project of its company's first active environment (unordered).

    A blank project drops the pair; later environments are not tried.
    """
    first = first_active_environment(companies, priority)
    return (pairs.join(first, "company_id")
            .filter(F.col("project_id").isNotNull() & (F.col("project_id") != ""))
            .select("company_id", "table_name", "project_id", "environment"))


def resolve_projects(pairs: DataFrame, companies: DataFrame,
                     priority: Sequence[str] = ENVIRONMENT_PRIORITY) -> DataFrame:
    """Resolved pairs in report order (company, table)."""
    return pair_projects(pairs, companies, priority).orderBy("company_id", "table_name")


def unresolved_pairs(pairs: DataFrame, companies: DataFrame,
                     priority: Sequence[str] = ENVIRONMENT_PRIORITY) -> DataFrame:
    """Tracked pairs that get no project, with the reason."""
    first = first_active_environment(companies, priority)
    joined = pairs.join(first, "company_id", "left")
    return (joined
            .filter(F.col("project_id").isNull() | (F.col("project_id") == ""))
            .select("company_id", "table_name",
                    F.when(F.col("environment").isNull(), F.lit("NOT_ACTIVE"))
                    .otherwise(F.lit("BLANK_PROJECT")).alias("reason")))

