"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.10g}"))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("f", float(value))
    return value


def _key(row):
    return repr(row)


def spark_rows(df):
    return sorted((normalize(r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=_key)
    return names, rows


def assert_same(df, con, sql, check_names=True):
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_names:
        assert df.columns == names, (df.columns, names)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
