"""Line statistics shared by the line-based filters.

Copies of a page must not make its own prose look like a template, so a line is
counted by the distinct documents that hold it. Edited copies differ and count
each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised_hash(line: Column) -> Column:
    """Hash of a line with its case, numbers and outer spaces levelled."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\d+", "0"))))


def distinct_lines(documents: DataFrame, host: str, text: str, keys: list[str]) -> DataFrame:
    """One row per document and distinct non-blank line: ``keys``, host, line."""
    hashed = F.array_distinct(F.array_remove(
        F.transform(F.split(F.col(text), "\n"), normalised_hash), F.xxhash64(F.lit(""))))
    return documents.select(*keys, F.col(host).alias("host"), F.explode(hashed).alias("line"))


def line_frequencies(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per host and line: the distinct ``documents``, told apart by ``keys``, that hold it.

    Both groupings reduce inside each task first, so a line or host with a large
    share of all rows sends few rows to any one task.
    """
    return (lines.select("host", "line", *keys).distinct()
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")))
