"""Randomized checks against brute-force versions computed in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewatch import schemas
from lakewatch.operators import access, audit

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 1, tzinfo=UTC)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

PRINCIPALS = ["a@x.com", "b@x.com", "c@x.com", None]
DATASETS = ["d1", "d2", None]


def _calls(spark, rows):
    """Audit calls: (time, principal, dataset, status code)."""
    return spark.createDataFrame(
        [(str(i), t, t, "bigquery.googleapis.com", ("p", ds), ((ds,),),
          ("jobservice.insert", (who,), None if code is None else (code, "x"), None, "r"))
         for i, (t, who, ds, code) in enumerate(rows)], schemas.AUDIT_LOG)


call_rows = st.lists(st.tuples(st.integers(0, 9), st.sampled_from(PRINCIPALS),
                               st.sampled_from(DATASETS), st.sampled_from([None, None, 0, 7]),
                               st.integers(1, 4)), min_size=1, max_size=25)


@SETTINGS
@given(call_rows)
def test_daily_rank_equals_brute_force(spark, spec):
    rows = []
    for day, who, ds, code, copies in spec:
        moment = AS_OF - dt.timedelta(days=day, hours=-3)
        rows += [(moment, who, ds, code)] * copies
    got = {(r.activity_date, r.principal_email, r.dataset_id): (r.operation_count, r.daily_rank)
           for r in audit.daily_operation_rank(_calls(spark, rows), AS_OF).collect()}
    since = (AS_OF - dt.timedelta(days=7)).date()
    counts = Counter((t.date(), who or "unknown-user", ds) for t, who, ds, code in rows
                     if code is None and t.date() >= since)
    expected = {}
    for key, n in counts.items():
        same_day = [m for k, m in counts.items() if k[0] == key[0]]
        expected[key] = (n, 1 + sum(1 for m in same_day if m > n))
    assert got == expected


def _capture(spark, rows):
    """Capture rows: (capture time, principal, role)."""
    return spark.createDataFrame(
        [(t.date(), t, "pro", "p", "d", who, "USER", role, None, None, 1, t) for t, who, role in rows],
        schemas.ACCESS_SNAPSHOT)


capture_rows = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a@x.com", "b@x.com", "c@x.com"]),
                                  st.sampled_from(["READER", "WRITER", None]), st.integers(1, 3)),
                        min_size=1, max_size=15)


@SETTINGS
@given(capture_rows)
def test_history_equals_pairwise_diffs(spark, spec):
    moments = [AS_OF - dt.timedelta(days=d, hours=22) for d in range(4)]
    rows = []
    for index, who, role, copies in spec:
        rows += [(moments[index], who, role)] * copies
    snap = _capture(spark, rows)
    history = sorted((r.snapshot_timestamp, r.principal_email, r.change_type,
                      tuple(r.previous_roles or ()), tuple(r.new_roles or ()))
                     for r in access.backfill_access_history(snap, AS_OF).collect())
    expected = []
    for moment in sorted({t for t, _, _ in rows}):
        diff = access.access_snapshot_diff(
            snap.filter(F.col("snapshot_timestamp") <= F.lit(moment)), "pro", AS_OF).collect()
        expected += [(r.snapshot_timestamp, r.principal_email, r.change_type,
                      tuple(r.previous_roles or ()), tuple(r.new_roles or ())) for r in diff]
    assert history == sorted(expected)
