"""Comparison jobs agree with their SQL statements; flattening agrees with Spark's parser."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from lakewatch.plans import drift
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

CASES = [
    (drift.flatten_schemas, drift.FLATTEN_SCHEMAS_SQL),
    (drift.common_fields, drift.COMMON_FIELDS_SQL),
    (drift.exclusive_fields, drift.EXCLUSIVE_FIELDS_SQL),
    (drift.schema_type_drift, drift.SCHEMA_TYPE_DRIFT_SQL),
    (drift.row_count_diff, drift.ROW_COUNT_DIFF_SQL),
    (drift.comparison_summary, drift.COMPARISON_SUMMARY_SQL),
    (drift.compare_tables, drift.COMPARE_TABLES_SQL),
    (drift.export_comparison_csv, drift.EXPORT_COMPARISON_CSV_SQL),
    (drift.export_comparison_json, drift.EXPORT_COMPARISON_JSON_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck_for(root), sql)


def _walk(fields, prefix=""):
    """Leaves of a parsed StructType: an independent reading of the same rules."""
    for f in fields:
        path = prefix + f.name
        dt = f.dataType
        if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
            dt = dt.elementType
        if isinstance(dt, T.StructType):
            yield from _walk(dt.fields, path + ".")
        elif isinstance(dt, T.ArrayType):
            yield path, dt.elementType.typeName().upper() + " (REPEATED)"
        else:
            yield path, dt.typeName().upper() + ("" if f.nullable else " (REQUIRED)")


def test_flatten_matches_spark_parser(spark):
    root = data_root("sf0.01")
    rows = duck_for(root).execute("SELECT table_ref, schema_json FROM table_schemas").fetchall()
    expected = sorted((ref, p, t) for ref, s in rows if s is not None
                      for p, t in _walk(T.StructType.fromJson(json.loads(s)).fields))
    got = sorted(tuple(r) for r in drift.flatten_schemas(spark, root).collect())
    assert got == expected
