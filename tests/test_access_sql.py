"""Access jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from lakewatch.plans import access
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (access.explode_acl, access.EXPLODE_ACL_SQL),
    (access.classify_principals, access.CLASSIFY_PRINCIPALS_SQL),
    (access.access_detail, access.ACCESS_DETAIL_SQL),
    (access.selected_grants, access.SELECTED_GRANTS_SQL),
    (access.catalog_inventory, access.CATALOG_INVENTORY_SQL),
    (access.dataset_table_counts, access.DATASET_TABLE_COUNTS_SQL),
    (access.dataset_role_members, access.DATASET_ROLE_MEMBERS_SQL),
    (access.access_stats, access.ACCESS_STATS_SQL),
    (access.label_principals, access.LABEL_PRINCIPALS_SQL),
    (access.ordered_principals, access.ORDERED_PRINCIPALS_SQL),
    (access.capture_access_snapshot, access.CAPTURE_ACCESS_SNAPSHOT_SQL),
    (access.latest_two_grants, access.LATEST_TWO_GRANTS_SQL),
    (access.access_role_changes, access.ACCESS_ROLE_CHANGES_SQL),
    (access.access_snapshot_diff, access.ACCESS_SNAPSHOT_DIFF_SQL),
    (access.environment_access_report, access.ENVIRONMENT_ACCESS_REPORT_SQL),
    (access.principal_access, access.PRINCIPAL_ACCESS_SQL),
    (access.principal_offboarding_report, access.PRINCIPAL_OFFBOARDING_REPORT_SQL),
    (access.unused_grants, access.UNUSED_GRANTS_SQL),
    (access.principal_reach, access.PRINCIPAL_REACH_SQL),
    (access.grant_tenure, access.GRANT_TENURE_SQL),
    (access.ungranted_callers, access.UNGRANTED_CALLERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, scale):
    from lakewatch.operators import access as ops
    from lakewatch.plans.common import DEFAULT_AS_OF, load
    root = data_root(scale)
    (snapshot,) = load(spark, root, "access_snapshot")
    assert_same(ops.backfill_access_history(snapshot, DEFAULT_AS_OF), duck_for(root),
                access.BACKFILL_ACCESS_HISTORY_SQL)
