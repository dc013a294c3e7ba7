"""Schema and row-count comparison of table pairs.

Stored schemas are flattened once into ``(table_ref, field_path, field_type)``.
Both sides of every pair then meet in one full outer join on
``(pair_id, field_path)``, from which common, exclusive and retyped fields and
the per-pair summary are all derived. Row counts come from one aggregate over
the bronze rows, partial per task before the shuffle.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The schema walk below runs in Python workers. Its code travels with the task
# (by value), so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELD_SCHEMA = "table_ref string, field_path string, field_type string"
REF_PATTERN = r"^([^.]*)\.([^.]*)\.(.*)$"


def _type_name(dtype) -> str:
    """Upper-case type name without parameters: decimal(18,2) -> DECIMAL, map -> MAP."""
    if isinstance(dtype, str):
        return dtype.split("(", 1)[0].strip().upper()
    return str(dtype.get("type", "")).upper()


def _leaf_fields(fields: list, prefix: str) -> Iterator[tuple[str, str]]:
    """(dotted path, label) of every leaf under a struct's field list.

    Structs and arrays of structs are entered (their own mode is dropped); an
    empty struct yields nothing; arrays of non-structs are leaves labelled with
    the element's name and ``(REPEATED)``; other non-nullable leaves get
    ``(REQUIRED)``.
    """
    for field in fields:
        path = prefix + str(field.get("name"))
        dtype = field.get("type")
        if isinstance(dtype, dict) and dtype.get("type") == "struct":
            yield from _leaf_fields(dtype.get("fields") or [], path + ".")
        elif isinstance(dtype, dict) and dtype.get("type") == "array":
            element = dtype.get("elementType")
            if isinstance(element, dict) and element.get("type") == "struct":
                yield from _leaf_fields(element.get("fields") or [], path + ".")
            else:
                yield path, f"{_type_name(element)} (REPEATED)"
        else:
            label = _type_name(dtype)
            if field.get("nullable", True) is False:
                label += " (REQUIRED)"
            yield path, label


def _flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        refs, paths, labels = [], [], []
        for ref, text in zip(batch["table_ref"], batch["schema_json"]):
            if text is None or (isinstance(text, float) and pd.isna(text)):
                continue
            root = json.loads(text)
            for path, label in _leaf_fields(root.get("fields") or [], ""):
                refs.append(ref)
                paths.append(path)
                labels.append(label)
        yield pd.DataFrame({"table_ref": refs, "field_path": paths, "field_type": labels},
                           columns=["table_ref", "field_path", "field_type"])


def flatten_schemas(table_schemas: DataFrame) -> DataFrame:
    """One row per leaf field of every stored schema, with its dotted path and type label.

    Schemas nest to any depth, which fixed built-in expressions cannot follow,
    so each partition of the schema table is walked by a small Arrow-batched
    Python step; no schema is ever gathered in one place.
    """
    return table_schemas.select("table_ref", "schema_json").mapInPandas(
        _flatten_batches, FIELD_SCHEMA)


def paired_fields(pairs: DataFrame, columns: DataFrame) -> DataFrame:
    """Both sides of every pair side by side: (pair_id, field_path, left_type, right_type).

    Each pair is turned into two (pair, side, table_ref) rows that meet the
    flattened fields in a single join; one grouping per (pair, path) then puts
    the two sides' labels next to each other. The fields are read once, and a
    table that takes part in many pairs is joined once per pair side only.
    """
    sides = pairs.select("pair_id", F.explode(F.array(
        F.struct(F.lit("left").alias("side"), F.col("left_ref").alias("table_ref")),
        F.struct(F.lit("right").alias("side"), F.col("right_ref").alias("table_ref"))
    )).alias("s")).select("pair_id", "s.side", "s.table_ref")
    return (sides.join(columns, "table_ref")
            .groupBy("pair_id", "field_path")
            .agg(F.max(F.when(F.col("side") == "left", F.col("field_type"))).alias("left_type"),
                 F.max(F.when(F.col("side") == "right", F.col("field_type"))).alias("right_type")))


def common_fields(paired: DataFrame) -> DataFrame:
    """Field paths present on both sides of each pair (case-sensitive)."""
    return (paired.filter(F.col("left_type").isNotNull() & F.col("right_type").isNotNull())
            .select("pair_id", "field_path"))


def exclusive_fields(paired: DataFrame) -> DataFrame:
    """Field paths found on one side only, with the side and its type label."""
    side = F.when(F.col("right_type").isNull(), "left").otherwise("right")
    return (paired.filter(F.col("left_type").isNull() | F.col("right_type").isNull())
            .select("pair_id", side.alias("side"), "field_path",
                    F.coalesce("left_type", "right_type").alias("field_type")))


def schema_type_drift(paired: DataFrame) -> DataFrame:
    """Common fields whose type label (mode suffix included) differs between the sides."""
    return (paired.filter(F.col("left_type") != F.col("right_type"))
            .select("pair_id", "field_path", "left_type", "right_type"))


def _ref_part(ref: Column, index: int) -> Column:
    return F.regexp_extract(ref, REF_PATTERN, index)


def ref_row_counts(pairs: DataFrame, bronze: DataFrame, dataset: str = "bronze") -> DataFrame:
    """Row counts of both sides of each pair; 0 for no rows or another dataset."""
    counts = bronze.groupBy("project_id", "table_name").agg(F.count("*").alias("rows"))

    def side(ref: str, label: str) -> DataFrame:
        keyed = pairs.select(
            "pair_id",
            _ref_part(F.col(ref), 1).alias("project_id"),
            _ref_part(F.col(ref), 3).alias("table_name"),
            (_ref_part(F.col(ref), 2) == dataset).alias("is_bronze"))
        return (keyed.join(counts, ["project_id", "table_name"], "left")
                .select("pair_id", F.when(F.col("is_bronze"), F.coalesce("rows", F.lit(0)))
                        .otherwise(F.lit(0)).cast("bigint").alias(label)))
    return side("left_ref", "left_rows").join(side("right_ref", "right_rows"), "pair_id")


def row_count_diff(pairs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Row counts, their absolute difference and its percentage of the smaller count."""
    counts = ref_row_counts(pairs, bronze)
    diff = F.abs(F.col("left_rows") - F.col("right_rows"))
    smaller = F.least("left_rows", "right_rows")
    pct = F.when(smaller == 0, F.lit(0.0)).otherwise(diff.cast("double") * 100.0 / smaller)
    return counts.select("pair_id", "left_rows", "right_rows", diff.alias("row_diff"),
                         pct.alias("row_diff_pct"))


def field_counts(pairs: DataFrame, paired: DataFrame) -> DataFrame:
    """Per pair: field totals and common, exclusive and retyped counts (0 when none)."""
    counts = paired.groupBy("pair_id").agg(
        F.count("left_type").alias("left_fields"),
        F.count("right_type").alias("right_fields"),
        F.count_if(F.col("left_type").isNotNull() & F.col("right_type").isNotNull()).alias("common"),
        F.count_if(F.col("right_type").isNull()).alias("only_left"),
        F.count_if(F.col("left_type").isNull()).alias("only_right"),
        F.count_if(F.col("left_type") != F.col("right_type")).alias("retyped"))
    zero = F.lit(0).cast("bigint")
    return (pairs.select("pair_id", "left_ref", "right_ref").join(counts, "pair_id", "left")
            .select("pair_id", "left_ref", "right_ref",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ["left_fields", "right_fields", "common", "only_left", "only_right",
                       "retyped"]]))


def compare_tables(pairs: DataFrame, paired: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per pair: field counts, row counts and their difference, and whether nothing differs."""
    rows = row_count_diff(pairs, bronze)
    same = ((F.col("only_left") == 0) & (F.col("only_right") == 0) & (F.col("retyped") == 0)
            & (F.col("row_diff") == 0))
    return (field_counts(pairs, paired).join(rows, "pair_id")
            .select("pair_id", "left_ref", "right_ref", "left_fields", "right_fields", "common",
                    "only_left", "only_right", "retyped", "left_rows", "right_rows", "row_diff",
                    "row_diff_pct", same.alias("all_match")))


def comparison_summary(pairs: DataFrame, paired: DataFrame, bronze: DataFrame) -> DataFrame:
    """The per-pair summary without references and file outputs."""
    return compare_tables(pairs, paired, bronze).select(
        "pair_id", "left_fields", "right_fields", "common", "only_left", "only_right", "retyped",
        "left_rows", "right_rows", "all_match")


def comparison_documents(summary: DataFrame, paired: DataFrame) -> DataFrame:
    """One document per pair of ``compare_tables``: counts, exclusive fields and type differences.

    Field lists are bounded by the width of one table's schema.
    """
    lists = paired.groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("right_type").isNull(), F.col("field_path"))))
        .alias("only_left_fields"),
        F.sort_array(F.collect_list(F.when(F.col("left_type").isNull(), F.col("field_path"))))
        .alias("only_right_fields"),
        F.sort_array(F.collect_list(F.when(
            F.col("left_type") != F.col("right_type"),
            F.struct("field_path", "left_type", "right_type")))).alias("type_differences"))
    empty_paths = F.array().cast("array<string>")
    empty_diffs = F.array().cast("array<struct<field_path:string,left_type:string,right_type:string>>")
    return (summary.join(lists, "pair_id", "left")
            .select("pair_id", "left_ref", "right_ref", "left_fields", "right_fields", "common",
                    "only_left", "only_right", "retyped",
                    F.coalesce("only_left_fields", empty_paths).alias("only_left_fields"),
                    F.coalesce("only_right_fields", empty_paths).alias("only_right_fields"),
                    F.coalesce("type_differences", empty_diffs).alias("type_differences")))


def compare_table_records(pairs: DataFrame, bronze: DataFrame,
                          dataset: str = "bronze") -> DataFrame:
    """Records that are missing on one side of a pair, or whose payloads differ.

    A record's content is its set of distinct payloads (NULL is one of them),
    compared through their SHA-256. Loaded copies collapse before the pairs are
    joined, so a table with many rows sends one row per record and payload.
    """
    def side(name: str) -> Column:
        ref = F.col(f"{name}_ref")
        return F.struct(F.lit(name).alias("side"), _ref_part(ref, 1).alias("project_id"),
                        _ref_part(ref, 2).alias("dataset"), _ref_part(ref, 3).alias("table_name"))

    # A table has no differences from itself.
    sides = (pairs.filter("left_ref != right_ref")
             .select("pair_id", F.explode(F.array(side("left"), side("right"))).alias("s"))
             .select("pair_id", "s.*").filter(F.col("dataset") == dataset))
    contents = bronze.select("project_id", "table_name", "record_id",
                             F.sha2("payload", 256).alias("content")).distinct()
    left = F.max(F.col("side") == "left")
    right = F.max(F.col("side") == "right")
    shared = (contents.join(sides, ["project_id", "table_name"])
              .groupBy("pair_id", "record_id", "content")
              .agg(left.alias("left"), right.alias("right")))
    records = shared.groupBy("pair_id", "record_id").agg(
        F.max("left").alias("left"), F.max("right").alias("right"),
        F.max(F.col("left") != F.col("right")).alias("differs"))
    difference = (F.when(~F.col("right"), "ONLY_LEFT").when(~F.col("left"), "ONLY_RIGHT")
                  .otherwise("CHANGED"))
    return records.filter("differs").select("pair_id", "record_id", difference.alias("difference"))


def fleet_schema_drift(table_schemas: DataFrame) -> DataFrame:
    """Fields in which a table departs from most projects' copies of the same table.

    A field is standard if more than half of the copies have it; its standard type
    is the most frequent one, the first in letter order among equals.
    """
    kind = F.expr("substring(table_ref, locate('.', table_ref) + 1)")
    tables = table_schemas.filter("schema_json is not null").select("table_ref", kind.alias("kind"))
    copies = tables.groupBy("kind").agg(F.count(F.lit(1)).alias("copies"))
    fields = flatten_schemas(table_schemas).withColumn("kind", kind)
    types = fields.groupBy("kind", "field_path", "field_type").agg(F.count(F.lit(1)).alias("n"))
    usual = (types.groupBy("kind", "field_path")
             .agg(F.sum("n").alias("copies_with_field"),
                  F.min(F.struct((-F.col("n")).alias("rank"), "field_type")).alias("most"))
             .join(copies, "kind")
             .withColumn("standard_type", F.when(F.col("copies_with_field") * 2 > F.col("copies"),
                                                 F.col("most.field_type"))).drop("most"))
    present = fields.join(usual, ["kind", "field_path"]).withColumn(
        "difference", F.when(F.col("standard_type").isNull(), "EXTRA")
        .when(F.col("standard_type") != F.col("field_type"), "RETYPED")).filter("difference is not null")
    missing = (tables.join(usual.filter("standard_type is not null"), "kind")
               .join(fields, ["table_ref", "field_path"], "left_anti")
               .withColumns({"difference": F.lit("MISSING"), "field_type": F.lit(None).cast("string")}))
    columns = ["table_ref", "field_path", "difference", "field_type", "standard_type",
               "copies_with_field", "copies"]
    return present.select(*columns).unionByName(missing.select(*columns))
