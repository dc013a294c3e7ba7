"""Wide matrices rebuilt cell by cell in plain Python from the long rows they pivot."""

from __future__ import annotations

import pytest

from lakewatch.plans import freshness
from tests.conftest import data_root


def _value(cell):
    return tuple(cell) if cell is not None and hasattr(cell, "__fields__") else cell


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_matrix_equals_its_cells(spark, scale):
    root = data_root(scale)
    cells = freshness.live_freshness(spark, root).collect()
    wide = freshness.sync_matrix(spark, root)
    tables = sorted({c.table_name for c in cells})
    assert wide.columns == ["company_id", "company_name", *tables]
    expected = {}
    for c in cells:
        row = expected.setdefault((c.company_id, c.company_name), dict.fromkeys(tables))
        if c.max_sync is not None and (row[c.table_name] is None or c.max_sync > row[c.table_name]):
            row[c.table_name] = c.max_sync
    rows = wide.collect()
    assert [r.company_id for r in rows] == sorted(r.company_id for r in rows)
    assert {(r[0], r[1]): dict(zip(tables, r[2:])) for r in rows} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matrix_by_table_equals_its_cells(spark, scale):
    root = data_root(scale)
    cells = [c for c in freshness.live_freshness(spark, root, listing="bronze_tables").collect()]
    wide = freshness.sync_matrix_by_table(spark, root)
    companies = sorted({(c.company_name or "", c.company_id) for c in cells})
    names = [name.lower() for name, _ in companies]
    headers = [name if name and names.count(name.lower()) == 1 else f"{name} ({number})".strip()
               for name, number in companies]
    assert wide.columns == ["table_name", *headers]
    at = {number: place for place, (_, number) in enumerate(companies)}
    expected = {}
    for c in cells:
        row = expected.setdefault(c.table_name, [None] * len(companies))
        row[at[c.company_id]] = max(filter(None, [row[at[c.company_id]], c.max_sync]), default=None)
    assert {r[0]: list(r[1:]) for r in wide.collect()} == expected


def test_companies_with_one_name_have_columns_of_their_own(spark):
    from lakewatch.operators.freshness import sync_matrix, sync_matrix_by_table
    rows = [(1, "Acme", "a", None), (2, "acme", "a", None), (3, None, "a", None), (4, "B", "A", None)]
    cells = spark.createDataFrame(
        rows, "company_id long, company_name string, table_name string, max_sync timestamp")
    wide = sync_matrix_by_table(cells, [(r[0], r[1]) for r in rows])
    assert wide.columns == ["table_name", "(3)", "Acme (1)", "B", "acme (2)"]
    assert sync_matrix(cells, ["a", "A"]).columns == ["company_id", "company_name", "A", "a (2)"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_matrix_equals_latest_runs(spark, scale):
    root = data_root(scale)
    latest = freshness.latest_run_per_endpoint(spark, root).collect()
    wide = freshness.run_matrix(spark, root)
    endpoints = wide.columns[2:]
    assert endpoints == sorted(endpoints)
    assert {r.endpoint_name for r in latest} <= set(endpoints)
    expected = {}
    for r in latest:
        row = expected.setdefault((r.company_id, r.company_name), dict.fromkeys(endpoints))
        row[r.endpoint_name] = (r.max_sync, r.actual_rows, r.last_rows, r.actual_duration,
                                r.last_duration, r.actual_status)
    got = {(r[0], r[1]): {e: _value(v) for e, v in zip(endpoints, r[2:])} for r in wide.collect()}
    assert got == expected
