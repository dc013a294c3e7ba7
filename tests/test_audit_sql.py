"""Audit-log jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from lakewatch.plans import audit
from tests.compare import assert_same, duck_rows
from tests.conftest import data_root, duck_for

CASES = [
    (audit.audit_window, audit.AUDIT_WINDOW_SQL),
    (audit.recent_table_creation, audit.RECENT_TABLE_CREATION_SQL),
    (audit.dataset_usage, audit.DATASET_USAGE_SQL),
    (audit.principal_inactivity, audit.PRINCIPAL_INACTIVITY_SQL),
    (audit.monthly_usage, audit.MONTHLY_USAGE_SQL),
    (audit.policy_change_audit, audit.POLICY_CHANGE_AUDIT_SQL),
    (audit.daily_operation_rank, audit.DAILY_OPERATION_RANK_SQL),
    (audit.hourly_access_anomalies, audit.HOURLY_ACCESS_ANOMALIES_SQL),
    (audit.classify_service_accounts, audit.CLASSIFY_SERVICE_ACCOUNTS_SQL),
    (audit.call_failure_rates, audit.CALL_FAILURE_RATES_SQL),
    (audit.table_creation_trend, audit.TABLE_CREATION_TREND_SQL),
    (audit.dataset_daily_usage, audit.DATASET_DAILY_USAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_principals_close_to_exact(spark, scale):
    root = data_root(scale)
    got = {(r.project_id, r.dataset_id): (r.principals, r.calls)
           for r in audit.approx_dataset_principals(spark, root).collect()}
    _, rows = duck_rows(duck_for(root), audit.EXACT_DATASET_PRINCIPALS_SQL)
    con = duck_for(root)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(audit.EXACT_DATASET_PRINCIPALS_SQL).fetchall()}
    assert set(got) == set(exact)
    close = sum(1 for k, (p, c) in got.items()
                if c == exact[k][1] and p >= 0 and abs(p - exact[k][0]) <= 0.05 * exact[k][0])
    assert close >= 0.95 * len(exact)
