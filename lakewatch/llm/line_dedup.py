"""Removal of boilerplate lines by their share of a host's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.lines import distinct_lines, line_frequencies, normalised_hash
from lakewatch.llm.tables import broadcast_if_small, stored

BOILERPLATE_RATIO = 0.05
MIN_PAGES = 5


def drop_boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text",
                           ratio: float = BOILERPLATE_RATIO,
                           min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop the lines that stand on more than ``ratio`` of their host's pages.

    Every input row and column is kept; ``text`` loses its boilerplate lines and
    ``n_lines`` and ``n_dropped_lines`` are added. Exact copies of a page count
    once on both sides of the ratio, and a line on fewer than ``min_pages`` pages
    always stays. Blank lines stay, a null text stays null with zero lines, and
    rows without a host form one host.

    A page has few lines, so at most its mean number of lines divided by
    ``ratio`` can exceed the ratio on one host: the list joined to each page is
    bounded whatever the size of the host.
    """
    hosted = pages.withColumns({
        "__host": F.coalesce(F.col(host), F.lit("")), "__page": F.xxhash64(text)})
    totals = (hosted.filter(F.col(text).isNotNull())
              .select("__host", "__page").distinct()
              .groupBy(F.col("__host").alias("host")).agg(F.count(F.lit(1)).alias("pages")))
    common = (line_frequencies(distinct_lines(hosted, "__host", text, ["__page"]), ["__page"])
              .filter(F.col("documents") >= min_pages))
    boilerplate = (common.join(totals, "host")
                   .filter(F.col("documents") > ratio * F.col("pages"))
                   .groupBy(F.col("host").alias("__host"))
                   .agg(F.collect_set("line").alias("__boilerplate")))
    boilerplate = broadcast_if_small(stored(boilerplate, "boilerplate-lines"), "__boilerplate")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda x: F.coalesce(
        ~F.array_contains("__boilerplate", normalised_hash(x)), F.lit(True)))
    joined = hosted.join(boilerplate, "__host", "left").withColumn(
        "__kept", F.when(F.col("__boilerplate").isNull(), lines).otherwise(kept))
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_dropped_lines": F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).cast("long"),
        text: F.array_join("__kept", "\n"),
    }).drop("__host", "__page", "__boilerplate", "__kept")
