"""Sessions, role trails, the clean layer, shared outages and fleet drift against their SQL."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from lakewatch.operators.audit import level_changes
from lakewatch.plans import audit, drift, freshness, records, reviews
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (reviews.access_sessions, reviews.ACCESS_SESSIONS_SQL),
    (reviews.role_at_call, reviews.ROLE_AT_CALL_SQL),
    (records.silver_records, records.SILVER_RECORDS_SQL),
    (freshness.shared_outages, freshness.SHARED_OUTAGES_SQL),
    (freshness.late_loads_by_rhythm, freshness.LATE_LOADS_BY_RHYTHM_SQL),
    (reviews.access_change_authors, reviews.ACCESS_CHANGE_AUTHORS_SQL),
    (reviews.unusual_grants, reviews.UNUSUAL_GRANTS_SQL),
    (drift.fleet_schema_drift, drift.FLEET_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


def test_a_rerun_of_the_trail_stores_no_call_twice(spark, tmp_path):
    root = data_root("sf0.001")
    first = reviews.role_at_call(spark, root, target=str(tmp_path)).count()
    assert first and reviews.role_at_call(spark, root, target=str(tmp_path)).count() == first


def test_unusable_rows_are_set_aside(spark, tmp_path):
    root = data_root("odd")
    records.silver_records(spark, root, str(tmp_path))
    reasons = {r.reason: r["count"] for r in spark.read.parquet(str(tmp_path / "quarantined_rows"))
               .groupBy("reason").count().collect()}
    assert reasons and set(reasons) <= {"NO_LOAD_STAMP", "NO_PAYLOAD"}


def split_cost(counts, cuts):
    edges = [0, *cuts, len(counts)]
    return (sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
            + 0.1 * len(cuts) * ((counts - counts.mean()) ** 2).sum())


def test_level_changes_are_the_cheapest_split():
    rng = np.random.default_rng(4)
    for _ in range(60):
        counts = np.repeat(rng.integers(0, 6, 4), 4) + rng.integers(0, 2, 16)
        splits = [cuts for n in range(4) for cuts in itertools.combinations(range(3, 14), n)
                  if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, 16)))]
        least = min(split_cost(counts, cuts) for cuts in splits)
        got = level_changes(counts, 3)
        assert split_cost(counts, got) <= least + 1e-6
        assert len(got) == min(len(c) for c in splits if split_cost(counts, c) <= least + 1e-9)
    assert level_changes(np.full(90, 4.0)) == [] == level_changes(np.zeros(90))


def test_usage_changes_follow_the_daily_counts(spark):
    root = data_root("sf0.01")
    got = audit.usage_change_points(spark, root).collect()
    daily = duck_for(root).execute("""
        SELECT referenced_dataset.project_id, referenced_dataset.dataset_id,
               CAST(timezone('UTC', "timestamp") AS DATE) - DATE '2026-07-03' AS day,
               count(DISTINCT insert_id)
        FROM audit_log WHERE serviceName = 'bigquery.googleapis.com'
          AND protoPayload.status.code IS NULL AND referenced_dataset.project_id IS NOT NULL
          AND referenced_dataset.dataset_id IS NOT NULL AND day BETWEEN 0 AND 89 GROUP BY ALL""").fetchall()
    series = {}
    for project, dataset, day, calls in daily:
        series.setdefault((project, dataset), np.zeros(90))[day] = calls
    expected = {(*key, cut) for key, counts in series.items() for cut in level_changes(counts)}
    start = np.datetime64("2026-07-03")
    assert {(r.project_id, r.dataset_id, int((np.datetime64(r.changed_on) - start).astype(int)))
            for r in got} == expected
