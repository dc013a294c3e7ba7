"""Status-table jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from lakewatch.plans import status
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (status.add_status_columns, status.ADD_STATUS_COLUMNS_SQL),
    (status.sync_stats, status.SYNC_STATS_SQL),
    (status.project_sync_stats, status.PROJECT_SYNC_STATS_SQL),
    (status.stacked_sync_stats, status.STACKED_SYNC_STATS_SQL),
    (status.dispatch_sync_stats, status.DISPATCH_SYNC_STATS_SQL),
    (status.merge_sync_status, status.MERGE_SYNC_STATUS_SQL),
    (status.refresh_sync_status, status.REFRESH_SYNC_STATUS_SQL),
    (status.overdue_status_rows, status.OVERDUE_STATUS_ROWS_SQL),
    (status.refresh_blockers, status.REFRESH_BLOCKERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)
