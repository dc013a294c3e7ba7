"""Freshness and registry jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from lakewatch.plans import freshness, registry
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (registry.active_companies, registry.ACTIVE_COMPANIES_SQL),
    (registry.active_endpoints, registry.ACTIVE_ENDPOINTS_SQL),
    (registry.bronze_tables, registry.BRONZE_TABLES_SQL),
    (registry.capped_bronze_tables, registry.CAPPED_BRONZE_TABLES_SQL),
    (registry.expected_grid, registry.EXPECTED_GRID_SQL),
    (registry.tracked_pairs, registry.TRACKED_PAIRS_SQL),
    (registry.resolve_projects, registry.RESOLVE_PROJECTS_SQL),
    (registry.unresolved_pairs, registry.UNRESOLVED_PAIRS_SQL),
    (freshness.scan_bronze_fleet, freshness.SCAN_BRONZE_FLEET_SQL),
    (freshness.scan_run_snapshot, freshness.SCAN_RUN_SNAPSHOT_SQL),
    (freshness.last_sync, freshness.LAST_SYNC_SQL),
    (freshness.live_freshness, freshness.LIVE_FRESHNESS_SQL),
    (freshness.probe_diagnostics, freshness.PROBE_DIAGNOSTICS_SQL),
    (freshness.localize_sync_times, freshness.LOCALIZE_SYNC_TIMES_SQL),
    (freshness.freshness_tier, freshness.FRESHNESS_TIER_SQL),
    (freshness.freshness_board_by_table, freshness.FRESHNESS_BOARD_BY_TABLE_SQL),
    (freshness.normalize_run_keys, freshness.NORMALIZE_RUN_KEYS_SQL),
    (freshness.link_run_snapshot, freshness.LINK_RUN_SNAPSHOT_SQL),
    (freshness.latest_run_per_endpoint, freshness.LATEST_RUN_PER_ENDPOINT_SQL),
    (freshness.endpoint_universe, freshness.ENDPOINT_UNIVERSE_SQL),
    (freshness.freshness_status, freshness.FRESHNESS_STATUS_SQL),
    (freshness.run_deltas, freshness.RUN_DELTAS_SQL),
    (freshness.status_cells, freshness.STATUS_CELLS_SQL),
    (freshness.run_snapshot_sample, freshness.RUN_SNAPSHOT_SAMPLE_SQL),
    (freshness.freshness_board, freshness.FRESHNESS_BOARD_SQL),
    (freshness.coverage_kpis, freshness.COVERAGE_KPIS_SQL),
    (freshness.company_health, freshness.COMPANY_HEALTH_SQL),
    (freshness.repeated_run_failures, freshness.REPEATED_RUN_FAILURES_SQL),
    (freshness.table_freshness_slo, freshness.TABLE_FRESHNESS_SLO_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)
