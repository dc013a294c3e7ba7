"""Intermediate tables that cut a job's lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.session import new_run_dir

# Largest side, in rows and array items, that a join broadcasts after counting it. The
# broadcast tables here have at most three short columns, so this is under 10 MB.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read files instead of repeating the work, also when an
    executor is lost.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, array: str | None = None) -> DataFrame:
    """Hint a broadcast of a stored table when its counted rows allow it.

    The items of an ``array`` column count as rows too. A larger table is left to
    an ordinary join, whose skewed keys adaptive execution splits.
    """
    size = F.lit(1) if array is None else 1 + F.size(array)
    rows = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
