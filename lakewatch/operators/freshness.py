"""Load freshness of every company table: stamps, run records, status and boards.

The only work that grows with the bronze data is one scan with a partial
(map-side) aggregate per (project_id, table_name); a hot table or project is
reduced to one row per task before the shuffle. Everything after it works on
one row per company table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewatch.functions import (
    format_one_decimal, signed_int_text, strip_whitespace, ts_lit, whole_days_between,
)
from lakewatch.functions.text import distinct_headers
from lakewatch.operators import registry

REPORT_ZONE = "America/Mexico_City"


RUN_COLUMNS = ["max_sync", "actual_rows", "actual_duration", "actual_status",
               "last_rows", "last_duration", "last_status", "updated_at"]


# ---------------------------------------------------------------- load stamps

def last_sync(bronze: DataFrame) -> DataFrame:
    """Latest non-NULL load stamp per (project_id, table_name) that has rows.

    Free of sorts and actions so that it also runs on a stream.
    """
    return (bronze.groupBy("project_id", "table_name")
            .agg(F.max("_etl_synced").alias("max_sync")))


def live_freshness(grid: DataFrame, bronze: DataFrame) -> DataFrame:
    """The latest load stamp of every expected cell; NULL when none is stamped."""
    stamps = last_sync(bronze).withColumnRenamed("project_id", "company_project_id")
    return (grid.join(stamps, ["company_project_id", "table_name"], "left")
            .select("company_id", "company_name", "company_project_id", "table_name", "max_sync"))


def probe_diagnostics(grid: DataFrame, catalog_tables: DataFrame, bronze: DataFrame) -> DataFrame:
    """Why each expected cell has, or has no, load time.

    Codes, first match: INVALID_PARAMS (blank project or table), NOT_FOUND (no
    catalog entry in dataset ``bronze``), ERROR (unreadable), NULL_MAX (no
    stamped row), OK.
    """
    catalog = (catalog_tables.filter(F.col("dataset_id") == "bronze")
               .groupBy(F.col("project_id").alias("company_project_id"),
                        F.col("table_id").alias("table_name"))
               .agg(F.bool_and("readable").alias("readable")))
    stamps = last_sync(bronze).withColumnRenamed("project_id", "company_project_id")
    cells = (grid.join(catalog, ["company_project_id", "table_name"], "left")
             .join(stamps, ["company_project_id", "table_name"], "left"))
    blank = (F.col("company_project_id").isNull() | (F.col("company_project_id") == "")
             | F.col("table_name").isNull() | (F.col("table_name") == ""))
    code = (F.when(blank, "INVALID_PARAMS")
            .when(F.col("readable").isNull(), "NOT_FOUND")
            .when(~F.col("readable"), "ERROR")
            .when(F.col("max_sync").isNull(), "NULL_MAX")
            .otherwise("OK"))
    return cells.select("company_id", "table_name", "company_project_id", code.alias("code"),
                        F.when(code == "OK", F.col("max_sync")).alias("max_sync"))


# ---------------------------------------------------------------- run records

def normalize_run_keys(run_snapshot: DataFrame) -> DataFrame:
    """Clean run keys: id without one final '.0', then stripped; endpoint lower-cased, stripped."""
    company = F.regexp_replace(F.col("company_id").cast("string"), r"\.0\z", "")
    return run_snapshot.select(
        strip_whitespace(company).alias("company_id"),
        strip_whitespace(F.lower("endpoint_name")).alias("endpoint_name"),
        *RUN_COLUMNS)


def link_run_snapshot(run_snapshot: DataFrame, companies: DataFrame,
                      environment: str = "pro") -> DataFrame:
    """Run rows whose cleaned id is an active company of the environment, with its name."""
    runs = normalize_run_keys(run_snapshot).withColumnRenamed("company_id", "company_key")
    active = (registry.environment_companies(companies, environment)
              .select(F.col("company_id").cast("string").alias("company_key"),
                      "company_id", "company_name"))
    return (runs.join(active, "company_key")
            .select("company_id", "company_name", "endpoint_name", *RUN_COLUMNS))


def latest_run_per_endpoint(linked: DataFrame) -> DataFrame:
    """The most recently updated run record per company and cleaned endpoint.

    Ties on ``updated_at`` go to the latest ``max_sync``, then to the smallest
    remaining values, so the result does not depend on row order. Spark plans
    the ``rn = 1`` filter as a window group limit, so each task keeps only its
    local best row per key before the shuffle.
    """
    order = [F.col("updated_at").desc_nulls_last(), F.col("max_sync").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in
              ["actual_rows", "actual_duration", "actual_status",
               "last_rows", "last_duration", "last_status"]]
    window = Window.partitionBy("company_id", "endpoint_name").orderBy(*order)
    return (linked.filter(F.col("endpoint_name").isNotNull() & (F.col("endpoint_name") != ""))
            .withColumn("rn", F.row_number().over(window))
            .filter(F.col("rn") == 1)
            .drop("rn"))


def endpoint_universe(table_metadata: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Listed endpoints (lower-cased, stripped) plus endpoints found only in run records."""
    listed = registry.endpoint_rows(table_metadata).select(
        strip_whitespace(F.lower("endpoint")).alias("endpoint"))
    seen = latest_runs.select(F.col("endpoint_name").alias("endpoint"))
    return (listed.unionByName(seen)
            .filter(F.col("endpoint").isNotNull() & (F.col("endpoint") != ""))
            .distinct())


def run_snapshot_sample(run_snapshot: DataFrame, n: int = 20) -> DataFrame:
    """A sorted sample of ``n`` run records and how many of them have no load time."""
    sample = (run_snapshot
              .select("company_id", "endpoint_name", "max_sync", "actual_status")
              .orderBy(*[F.col(c).asc_nulls_last() for c in
                         ["company_id", "endpoint_name", "max_sync", "actual_status"]])
              .limit(n))
    return sample.withColumn(
        "null_in_sample", F.count_if(F.col("max_sync").isNull()).over(Window.partitionBy()))


# ---------------------------------------------------------------- status rules

def status_rule(max_sync: Column, run_status: Column, as_of: datetime) -> Column:
    """Traffic light, first match: MISSING, SUCCESS green, FAILED red, then by age.

    Age is whole elapsed days: 2 or more is RED, 1 is YELLOW, else GREEN (future
    times too). The run status is upper-cased but not stripped.
    """
    age = whole_days_between(ts_lit(as_of), max_sync)
    upper = F.upper(run_status)
    return (F.when(max_sync.isNull(), "MISSING")
            .when(upper == "SUCCESS", "GREEN")
            .when(upper == "FAILED", "RED")
            .when(age >= 2, "RED")
            .when(age >= 1, "YELLOW")
            .otherwise("GREEN"))


def freshness_status(latest_runs: DataFrame, as_of: datetime) -> DataFrame:
    """Status of each latest run cell from its run status and the age of its load."""
    return latest_runs.select(
        "company_id", "endpoint_name", "max_sync", "actual_status",
        whole_days_between(ts_lit(as_of), F.col("max_sync")).alias("age_days"),
        status_rule(F.col("max_sync"), F.col("actual_status"), as_of).alias("status"))


def tier_rule(max_sync: Column, as_of: datetime) -> tuple[Column, Column]:
    """The older age-only tier and its short display text (UTC)."""
    days = whole_days_between(ts_lit(as_of), max_sync)
    tier = (F.when(max_sync.isNull(), "MISSING")
            .when(days > 7, "RED")
            .when(days > 1, "YELLOW")
            .otherwise("GREEN"))
    shown = (F.when(max_sync.isNull(), F.lit(None).cast("string"))
             .when(days > 7, F.date_format(max_sync, "yyyy-MM-dd"))
             .otherwise(F.date_format(max_sync, "MM-dd HH:mm")))
    return tier, shown


def freshness_tier(cells: DataFrame, as_of: datetime) -> DataFrame:
    """Older tier of each live cell: yellow from 48 hours, red from 8 days."""
    tier, shown = tier_rule(F.col("max_sync"), as_of)
    return cells.select("company_id", "table_name", "max_sync",
                        tier.alias("tier"), shown.alias("shown"))


def local_time(col: Column, tz: str = REPORT_ZONE) -> Column:
    """Wall-clock time in ``tz`` at the instant ``col`` (a TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col.cast("timestamp_ntz"))


def localize_sync_times(cells: DataFrame, tz: str = REPORT_ZONE) -> DataFrame:
    """Each cell's load time as local wall-clock time in the report's zone."""
    return cells.select("company_id", "table_name", "max_sync",
                        local_time(F.col("max_sync"), tz).alias("max_sync_local"))


def run_deltas(runs: DataFrame) -> DataFrame:
    """Row change and duration gain (positive means faster) against the previous run."""
    return runs.select(
        "company_id", "endpoint_name",
        (F.col("actual_rows") - F.col("last_rows")).alias("row_delta"),
        (F.col("last_duration") - F.col("actual_duration")).alias("duration_gain"))


STATUS_ICONS = {"GREEN": "🟢", "YELLOW": "🟡", "RED": "🔴"}
MISSING_ICON = "❌"


def cell_text(status: Column, max_sync: Column, actual_rows: Column, last_rows: Column,
              actual_duration: Column, last_duration: Column, tz: str = REPORT_ZONE,
              show_rows: bool = True, show_duration: bool = True,
              show_delta: bool = True) -> Column:
    """The two-line report text of a run cell."""
    icon = F.coalesce(*[F.when(status == k, F.lit(v)) for k, v in STATUS_ICONS.items()])
    line1 = F.concat(icon, F.lit(" "), F.date_format(local_time(max_sync, tz), "MM-dd HH:mm"))
    parts = []
    if show_rows:
        rows = F.concat(F.lit("R:"), actual_rows.cast("string"))
        if show_delta:
            rows = F.when(last_rows.isNotNull(),
                          F.concat(F.lit("Δ:"), signed_int_text(actual_rows - last_rows))
                          ).otherwise(rows)
        parts.append(F.when(actual_rows.isNotNull(), rows))
    if show_duration:
        plain = F.concat(F.lit("τ:"), format_one_decimal(actual_duration), F.lit("s"))
        if show_delta:
            gain = last_duration - actual_duration
            faster = F.concat(F.lit("τ:+"), format_one_decimal(gain), F.lit("s"))
            slower = F.concat(F.lit("⚠️"), format_one_decimal(gain), F.lit("s"))
            plain = F.when(last_duration.isNotNull(),
                           F.when(gain >= 0, faster).otherwise(slower)).otherwise(plain)
        parts.append(F.when(actual_duration.isNotNull(), plain))
    line2 = F.concat_ws(" | ", *parts) if parts else F.lit("")
    text = F.when(line2 == "", line1).otherwise(F.concat(line1, F.lit("\n"), line2))
    return F.when(status == "MISSING", F.lit(MISSING_ICON)).otherwise(text)


def status_cells(latest_runs: DataFrame, as_of: datetime, tz: str = REPORT_ZONE,
                 show_rows: bool = True, show_duration: bool = True,
                 show_delta: bool = True) -> DataFrame:
    """Status and report text of each latest run cell."""
    status = status_rule(F.col("max_sync"), F.col("actual_status"), as_of)
    rows = latest_runs.withColumn("status", status)
    return rows.select(
        "company_id", "endpoint_name", "status",
        cell_text(F.col("status"), F.col("max_sync"), F.col("actual_rows"), F.col("last_rows"),
                  F.col("actual_duration"), F.col("last_duration"), tz,
                  show_rows, show_duration, show_delta).alias("cell_text"))


# ---------------------------------------------------------------- boards

def freshness_board(companies: DataFrame, table_metadata: DataFrame, run_snapshot: DataFrame,
                    bronze: DataFrame, as_of: datetime, environment: str = "pro",
                    mode: str = "snapshot") -> DataFrame:
    """Load status of every active company and monitored endpoint.

    The run records are used when ``mode`` is ``snapshot`` and at least one of
    them links to an active company; otherwise the board is computed live from
    the bronze load stamps. The choice is made once for the whole board.
    """
    latest = latest_run_per_endpoint(link_run_snapshot(run_snapshot, companies, environment))
    if mode == "snapshot" and not latest.isEmpty():
        # One grouping per linked company gathers its runs by endpoint (a map
        # bounded by the endpoint list); each company row then meets the
        # endpoint list and looks its run up, with no join back.
        runs = latest.groupBy("company_id", "company_name").agg(F.map_from_entries(
            F.collect_list(F.struct("endpoint_name", F.struct("max_sync", "actual_status"))))
            .alias("runs"))
        cell = F.element_at(F.col("runs"), F.col("endpoint"))
        board = (runs.crossJoin(endpoint_universe(table_metadata, latest))
                 .select("company_id", "company_name", "endpoint",
                         cell["max_sync"].alias("max_sync"),
                         cell["actual_status"].alias("actual_status")))
        source = "snapshot"
    else:
        grid = registry.expected_grid(companies, table_metadata, environment, "endpoints")
        board = (live_freshness(grid, bronze)
                 .withColumnRenamed("table_name", "endpoint")
                 .withColumn("actual_status", F.lit(None).cast("string")))
        source = "live"
    return board.select(
        "company_id", "company_name", "endpoint", "max_sync",
        status_rule(F.col("max_sync"), F.col("actual_status"), as_of).alias("status"),
        F.lit(source).alias("source"))


def coverage_kpis(board: DataFrame, companies: DataFrame, table_metadata: DataFrame,
                  as_of: datetime, environment: str = "pro", recent_max_days: int = 1) -> DataFrame:
    """Headline counts of a board, computed in one aggregate over a tagged union.

    ``total_cells`` counts listed endpoints with duplicates, while synced cells
    may include endpoints seen only in run records, so ``missing_cells`` can be
    negative on a snapshot board.
    """
    tagged = (
        registry.environment_companies(companies, environment)
        .select(F.lit("company").alias("kind"), F.lit(None).cast("timestamp").alias("max_sync"))
        .unionByName(registry.endpoint_rows(table_metadata)
                     .select(F.lit("endpoint").alias("kind"),
                             F.lit(None).cast("timestamp").alias("max_sync")))
        .unionByName(board.select(F.lit("cell").alias("kind"), "max_sync")))
    synced = (F.col("kind") == "cell") & F.col("max_sync").isNotNull()
    recent = synced & (whole_days_between(ts_lit(as_of), F.col("max_sync")) <= recent_max_days)
    counts = tagged.agg(
        (F.count_if(F.col("kind") == "company") * F.count_if(F.col("kind") == "endpoint"))
        .alias("total_cells"),
        F.count_if(synced).alias("synced_cells"),
        F.count_if(recent).alias("recent_syncs"))
    return counts.withColumn("missing_cells", F.col("total_cells") - F.col("synced_cells"))


def table_freshness_slo(cells: DataFrame, as_of: datetime, within_hours: int = 24) -> DataFrame:
    """Per monitored table across companies: how fresh its loads are.

    ``cells`` holds one row per company and table with ``max_sync`` (the live
    board). Per table: expected cells, stamped cells, stamped cells loaded
    less than ``within_hours`` before ``as_of`` (future stamps count as fresh)
    and their share of all cells, and the median, 90th percentile and largest
    age in hours of the stamped cells (exact, interpolated percentiles; a
    table's group is bounded by the company registry).
    """
    age = ((F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("max_sync")))
           / F.lit(3_600_000_000.0))
    aged = cells.withColumn("age_hours", age)
    fresh = F.col("age_hours") < within_hours
    return (aged.groupBy("table_name")
            .agg(F.count("*").alias("cells"),
                 F.count("max_sync").alias("stamped_cells"),
                 F.count_if(fresh).alias("fresh_cells"),
                 F.percentile("age_hours", 0.5).alias("median_age_hours"),
                 F.percentile("age_hours", 0.9).alias("p90_age_hours"),
                 F.max("age_hours").alias("max_age_hours"))
            .withColumn("fresh_share", F.col("fresh_cells") / F.col("cells"))
            .select("table_name", "cells", "stamped_cells", "fresh_cells", "fresh_share",
                    "median_age_hours", "p90_age_hours", "max_age_hours")
            .orderBy(F.col("fresh_share").asc(), "table_name"))


def repeated_run_failures(latest_runs: DataFrame) -> DataFrame:
    """Latest run cells whose current and previous runs both failed.

    A loader endpoint that fails twice in a row needs more than a retry. The
    status text is compared stripped and upper-cased, so ``' failed'`` counts.
    The input is one row per company and endpoint, so this is a plain filter.
    """
    def failed(name: str) -> Column:
        return F.upper(strip_whitespace(F.col(name))) == "FAILED"

    return (latest_runs.filter(failed("actual_status") & failed("last_status"))
            .select("company_id", "company_name", "endpoint_name", "max_sync",
                    "actual_status", "last_status", "updated_at")
            .orderBy("company_id", "endpoint_name"))


def company_health(board: DataFrame) -> DataFrame:
    """Per company of a board: its cells by status, worst company first.

    One grouping with a partial aggregate over the board's cells (one row per
    company and endpoint), so the cost follows the board, not the bronze data.
    Order: most RED, then most MISSING, then most YELLOW cells, then company id.
    """
    status = F.col("status")
    return (board.groupBy("company_id", "company_name")
            .agg(F.count("*").alias("cells"),
                 F.count_if(status == "GREEN").alias("green"),
                 F.count_if(status == "YELLOW").alias("yellow"),
                 F.count_if(status == "RED").alias("red"),
                 F.count_if(status == "MISSING").alias("missing"))
            .orderBy(F.col("red").desc(), F.col("missing").desc(), F.col("yellow").desc(),
                     "company_id"))


def freshness_board_by_table(companies: DataFrame, table_metadata: DataFrame, bronze: DataFrame,
                             as_of: datetime, environment: str = "pro") -> DataFrame:
    """Older board: bronze-fed tables against active companies, with tier and text."""
    grid = registry.expected_grid(companies, table_metadata, environment, "bronze_tables")
    cells = live_freshness(grid, bronze)
    tier, shown = tier_rule(F.col("max_sync"), as_of)
    return cells.select("table_name", "company_id", "company_name", "max_sync",
                        tier.alias("tier"), shown.alias("shown"))


# ---------------------------------------------------------------- matrices

def _named_columns(wide: DataFrame, keys: int, headers: Sequence[str]) -> DataFrame:
    """Give the pivoted columns after the first ``keys`` their headers."""
    return wide.toDF(*wide.columns[:keys], *headers)


def sync_matrix(cells: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Companies (by id) as rows, monitored tables (sorted) as columns, load time as value.

    Tables whose names differ only in case get a number after the first.
    """
    ordered = sorted(tables)
    wide = (cells.groupBy("company_id", "company_name").pivot("table_name", ordered)
            .agg(F.max("max_sync")).orderBy("company_id"))
    return _named_columns(wide, 2, distinct_headers(ordered))


def sync_matrix_by_table(cells: DataFrame, companies: Sequence[tuple[int, str | None]]) -> DataFrame:
    """Tables as rows and companies as columns, in order of name and id.

    ``companies`` holds ids and names. A name that several companies share, or
    that is missing, is followed by the company's id.
    """
    ordered = sorted(companies, key=lambda c: (c[1] or "", c[0]))
    shared = Counter((name or "").lower() for _, name in ordered)
    headers = [name if name and shared[name.lower()] == 1 else f"{name or ''} ({number})".strip()
               for number, name in ordered]
    wide = (cells.groupBy("table_name").pivot("company_id", [number for number, _ in ordered])
            .agg(F.max("max_sync")).orderBy("table_name"))
    return _named_columns(wide, 1, distinct_headers(headers))


def run_matrix(latest_runs: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Linked companies by endpoints; a cell holds the run's figures and status."""
    cell = F.struct("max_sync", "actual_rows", "last_rows", "actual_duration",
                    "last_duration", "actual_status")
    return (latest_runs.groupBy("company_id", "company_name")
            .pivot("endpoint_name", sorted(endpoints))
            .agg(F.first(cell))
            .orderBy("company_id"))


# ---------------------------------------------------------------- load quality

def bronze_load_quality(bronze_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Per company table: loaded rows, exact copies, unstamped rows and future stamps.

    Two rows are copies when record id, load stamp and payload are equal. The
    payload is compared through its length and 64-bit hash, so only a few
    bytes per row are shuffled however long the payloads are; two different
    payloads would have to share record id, stamp, length and hash to be
    mistaken for copies.
    """
    payload_key = [F.xxhash64("payload").alias("payload_hash"),
                   F.length("payload").alias("payload_length")]
    copies = (bronze_rows.groupBy("project_id", "table_name", "record_id", "_etl_synced",
                                  *payload_key)
              .agg(F.count("*").alias("n")))
    return (copies.groupBy("project_id", "table_name")
            .agg(F.sum("n").alias("loaded_rows"),
                 F.sum(F.col("n") - 1).alias("copied_rows"),
                 F.coalesce(F.sum(F.when(F.col("_etl_synced").isNull(), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("unstamped_rows"),
                 F.coalesce(F.sum(F.when(F.col("_etl_synced") > ts_lit(as_of), F.col("n"))),
                            F.lit(0)).cast("bigint").alias("future_stamps")))


def load_outages(grid: DataFrame, bronze: DataFrame, as_of: datetime, days: int = 2) -> DataFrame:
    """Periods of ``days`` days or more in which an expected table got no load.

    A gap that long cannot lie inside a span of ``days`` days, only between two
    of them. The loads are therefore first reduced to the earliest and latest of
    each span, which leaves few rows of even the busiest table to be ordered.
    An outage without a next load is still going on at ``as_of``.
    """
    micros, stamp = days * 86_400_000_000, F.col("_etl_synced")
    spans = (bronze.filter(stamp <= ts_lit(as_of))
             .groupBy(F.col("project_id").alias("company_project_id"), "table_name",
                      F.floor(F.unix_micros(stamp) / micros).alias("span"))
             .agg(F.min(stamp).alias("first_load"), F.max(stamp).alias("last_load")))
    order = Window.partitionBy("company_project_id", "table_name").orderBy("span")
    gaps = spans.withColumn("next_load", F.lead("first_load").over(order)).withColumn(
        "gap", F.unix_micros(F.coalesce("next_load", ts_lit(as_of))) - F.unix_micros("last_load"))
    return (grid.join(gaps.filter(F.col("gap") >= micros), ["company_project_id", "table_name"])
            .select("company_id", "company_name", "company_project_id", "table_name", "last_load",
                    "next_load", F.floor(F.col("gap") / 3_600_000_000).alias("outage_hours")))


def shared_outages(grid: DataFrame, bronze: DataFrame, as_of: datetime,
                   share: float = 0.5) -> DataFrame:
    """Periods in which at least ``share`` of a table's companies, and two, had a load outage.

    Starts and ends of outages are added up in order of time. Outages are few
    compared with loads, which are reduced before anything is put in order.
    """
    loaded = bronze.filter(F.col("_etl_synced") <= ts_lit(as_of)).select(
        F.col("project_id").alias("company_project_id"), "table_name").distinct()
    companies = (grid.join(loaded, ["company_project_id", "table_name"], "left_semi")
                 .groupBy("table_name").agg(F.count_distinct("company_id").alias("companies")))
    outages = load_outages(grid, bronze, as_of).select(
        "table_name", "company_id", "last_load", "next_load").distinct()
    changes = outages.select("table_name", F.inline(F.array(
        F.struct(F.col("last_load").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("next_load").alias("at"), F.lit(-1).alias("change"))))).filter("at is not null")
    order = Window.partitionBy("table_name").orderBy("at")
    needed = F.greatest(F.lit(2), F.col("companies") * F.lit(share))
    levels = (changes.groupBy("table_name", "at").agg(F.sum("change").alias("change"))
              .withColumn("hit", F.sum("change").over(order)).join(companies, "table_name")
              .withColumn("shared", F.col("hit") >= needed)
              .withColumn("turns", F.col("shared") != F.coalesce(F.lag("shared").over(order),
                                                                 F.lit(False)))
              .withColumn("period", F.sum(F.col("turns").cast("int")).over(order)))
    spans = levels.groupBy("table_name", "period", "shared", "companies").agg(
        F.min("at").alias("started_at"), F.max("hit").alias("peak")).withColumn(
        "ended_at", F.lead("started_at").over(Window.partitionBy("table_name").orderBy("period")))
    periods = spans.filter("shared")
    during = ((F.col("ended_at").isNull() | (F.col("last_load") < F.col("ended_at")))
              & (F.col("next_load").isNull() | (F.col("next_load") > F.col("started_at"))))
    return (periods.join(outages, "table_name").filter(during)
            .groupBy("table_name", "started_at", "ended_at", "peak", "companies")
            .agg(F.count_distinct("company_id").alias("companies_hit"))
            .select("table_name", "started_at", "ended_at", "companies_hit", "peak", "companies"))


def late_loads_by_rhythm(grid: DataFrame, bronze: DataFrame, as_of: datetime, share: float = 0.95,
                         run_minutes: int = 10) -> DataFrame:
    """Cells that wait longer for a load than ``share`` of their own gaps between loads lasted.

    Gaps shorter than ``run_minutes`` lie within one load run. Loads are therefore
    reduced to the first and last of each such span before they are put in order.
    """
    micros, stamp = run_minutes * 60_000_000, F.col("_etl_synced")
    cell = ["company_project_id", "table_name"]
    spans = (bronze.filter(stamp <= ts_lit(as_of))
             .groupBy(F.col("project_id").alias("company_project_id"), "table_name",
                      F.floor(F.unix_micros(stamp) / micros).alias("span"))
             .agg(F.min(stamp).alias("first"), F.max(stamp).alias("last")))
    order = Window.partitionBy(*cell).orderBy("span")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    rhythm = (spans.withColumn("gap", gap).groupBy(*cell)
              .agg(F.max("last").alias("last_load"),
                   F.sort_array(F.collect_list(F.when(F.col("gap") >= micros, F.col("gap"))))
                   .alias("sorted")).filter(F.size("sorted") > 0))
    place = F.ceil(F.lit(Decimal(str(share))) * F.size("sorted")).cast("int")
    waiting = F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_load")
    late = rhythm.withColumns({
        "usual": F.element_at("sorted", F.greatest(F.lit(1), place)), "waiting": waiting,
    }).filter("waiting > usual")
    return grid.distinct().join(late, cell).select(
        "company_id", "company_name", *cell, "last_load",
        F.floor(F.col("waiting") / 1_000_000).alias("waiting_seconds"),
        F.floor(F.col("usual") / 1_000_000).alias("usual_gap_seconds"),
        F.size("sorted").cast("long").alias("gaps"))
