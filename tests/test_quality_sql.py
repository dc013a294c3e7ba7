"""Load-quality and audit-delivery reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from lakewatch.plans import audit, freshness
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (audit.audit_delivery_health, audit.AUDIT_DELIVERY_HEALTH_SQL),
    (freshness.bronze_load_quality, freshness.BRONZE_LOAD_QUALITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


def test_reports_see_the_dirt(spark):
    root = data_root("odd")
    health = audit.audit_delivery_health(spark, root).collect()
    assert sum(r.repeated_deliveries for r in health) > 0
    assert sum(r.late_deliveries for r in health) > 0
    quality = freshness.bronze_load_quality(spark, root).collect()
    assert sum(r.copied_rows for r in quality) > 0
    assert sum(r.unstamped_rows for r in quality) > 0
