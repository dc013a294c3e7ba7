"""Schema-comparison jobs over stored table schemas and the bronze row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import drift as ops
from lakewatch.plans.common import load
from lakewatch.plans.freshness import _bronze
from lakewatch.session import new_run_dir
from lakewatch.sinks import exports


def _paired(spark: SparkSession, root: str):
    schemas_df, pairs = load(spark, root, "table_schemas", "compare_pairs")
    return pairs, ops.paired_fields(pairs, ops.flatten_schemas(schemas_df))


def flatten_schemas(spark: SparkSession, root: str) -> DataFrame:
    """One row per leaf field of every stored table schema."""
    (schemas_df,) = load(spark, root, "table_schemas")
    return ops.flatten_schemas(schemas_df)


# A field whose type is a struct or an array of structs is entered, not listed.
_CONTAINER_SQL = """coalesce(((f -> 'type') ->> 'type') = 'struct'
           OR (((f -> 'type') ->> 'type') = 'array'
               AND (((f -> 'type') -> 'elementType') ->> 'type') = 'struct'), false)"""

# Recursive walk of the schema JSON: structs and arrays of structs are entered.
FLATTEN_SCHEMAS_SQL = f"""
WITH RECURSIVE walk(table_ref, prefix, f) AS (
  SELECT table_ref, '', unnest(json_extract(schema_json, '$.fields[*]'))
  FROM table_schemas WHERE schema_json IS NOT NULL
  UNION ALL
  SELECT table_ref, prefix || (f ->> 'name') || '.',
         unnest(json_extract(CASE WHEN ((f -> 'type') ->> 'type') = 'struct' THEN f -> 'type'
                                  ELSE (f -> 'type') -> 'elementType' END, '$.fields[*]'))
  FROM walk
  WHERE {_CONTAINER_SQL})
SELECT table_ref, prefix || (f ->> 'name') AS field_path,
  CASE WHEN ((f -> 'type') ->> 'type') = 'array' THEN
         upper(trim(CASE WHEN json_type((f -> 'type') -> 'elementType') = 'VARCHAR'
                         THEN split_part((f -> 'type') ->> 'elementType', '(', 1)
                         ELSE ((f -> 'type') -> 'elementType') ->> 'type' END)) || ' (REPEATED)'
       ELSE upper(trim(CASE WHEN json_type(f -> 'type') = 'VARCHAR'
                            THEN split_part(f ->> 'type', '(', 1)
                            ELSE (f -> 'type') ->> 'type' END))
            || CASE WHEN (f ->> 'nullable') = 'false' THEN ' (REQUIRED)' ELSE '' END
  END AS field_type
FROM walk
WHERE NOT {_CONTAINER_SQL}
"""

PAIRED_SQL = f"""
WITH cols AS ({FLATTEN_SCHEMAS_SQL}),
l AS (SELECT p.pair_id, c.field_path, c.field_type AS left_type
      FROM compare_pairs p JOIN cols c ON c.table_ref = p.left_ref),
r AS (SELECT p.pair_id, c.field_path, c.field_type AS right_type
      FROM compare_pairs p JOIN cols c ON c.table_ref = p.right_ref)
SELECT coalesce(l.pair_id, r.pair_id) AS pair_id, coalesce(l.field_path, r.field_path) AS field_path,
       l.left_type, r.right_type
FROM l FULL OUTER JOIN r ON l.pair_id = r.pair_id AND l.field_path = r.field_path
"""


def common_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field paths present on both sides of each compared pair."""
    return ops.common_fields(_paired(spark, root)[1])


COMMON_FIELDS_SQL = f"""
SELECT pair_id, field_path FROM ({PAIRED_SQL})
WHERE left_type IS NOT NULL AND right_type IS NOT NULL
"""


def exclusive_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field paths on one side only of each compared pair, with their type labels."""
    return ops.exclusive_fields(_paired(spark, root)[1])


EXCLUSIVE_FIELDS_SQL = f"""
SELECT pair_id, CASE WHEN right_type IS NULL THEN 'left' ELSE 'right' END AS side, field_path,
       coalesce(left_type, right_type) AS field_type
FROM ({PAIRED_SQL}) WHERE left_type IS NULL OR right_type IS NULL
"""


def schema_type_drift(spark: SparkSession, root: str) -> DataFrame:
    """Common fields whose type label differs between the sides."""
    return ops.schema_type_drift(_paired(spark, root)[1])


SCHEMA_TYPE_DRIFT_SQL = f"""
SELECT pair_id, field_path, left_type, right_type FROM ({PAIRED_SQL})
WHERE left_type <> right_type
"""


def row_count_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both sides of each pair and their difference."""
    (pairs,) = load(spark, root, "compare_pairs")
    return ops.row_count_diff(pairs, _bronze(spark, root))


def _side_rows_sql(ref: str) -> str:
    pattern = "'^([^.]*)\\.([^.]*)\\.(.*)$'"
    return (f"CASE WHEN regexp_extract({ref}, {pattern}, 2) = 'bronze' THEN coalesce("
            f"(SELECT n FROM cnt WHERE cnt.project_id = regexp_extract({ref}, {pattern}, 1) "
            f"AND cnt.table_name = regexp_extract({ref}, {pattern}, 3)), 0) ELSE 0 END")


ROW_COUNTS_SQL = f"""
WITH cnt AS (SELECT project_id, table_name, count(*) AS n FROM bronze_rows
             GROUP BY project_id, table_name)
SELECT pair_id, left_rows, right_rows, abs(left_rows - right_rows) AS row_diff,
       CASE WHEN least(left_rows, right_rows) = 0 THEN 0.0
            ELSE CAST(abs(left_rows - right_rows) AS DOUBLE) * 100.0 / least(left_rows, right_rows)
       END AS row_diff_pct
FROM (SELECT pair_id, CAST({_side_rows_sql("left_ref")} AS BIGINT) AS left_rows,
             CAST({_side_rows_sql("right_ref")} AS BIGINT) AS right_rows
      FROM compare_pairs)
"""

ROW_COUNT_DIFF_SQL = ROW_COUNTS_SQL


def compare_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compare every listed pair and export a CSV and a JSON document per pair."""
    pairs, paired = _paired(spark, root)
    out = target or new_run_dir(spark, "compare_tables")
    ops.compare_tables(pairs, paired, _bronze(spark, root)).write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    exports.export_comparison_csv(summary, f"{out}/csv")
    exports.export_comparison_json(ops.comparison_documents(summary, paired), f"{out}/json")
    return summary


COUNTS_SQL = f"""
SELECT p.pair_id, p.left_ref, p.right_ref,
       count(x.left_type) AS left_fields, count(x.right_type) AS right_fields,
       count(*) FILTER (WHERE x.left_type IS NOT NULL AND x.right_type IS NOT NULL) AS common,
       count(*) FILTER (WHERE x.left_type IS NOT NULL AND x.right_type IS NULL) AS only_left,
       count(*) FILTER (WHERE x.right_type IS NOT NULL AND x.left_type IS NULL) AS only_right,
       count(*) FILTER (WHERE x.left_type <> x.right_type) AS retyped
FROM compare_pairs p LEFT JOIN ({PAIRED_SQL}) x ON x.pair_id = p.pair_id
GROUP BY p.pair_id, p.left_ref, p.right_ref
"""

COMPARE_TABLES_SQL = f"""
SELECT c.*, r.left_rows, r.right_rows, r.row_diff, r.row_diff_pct,
       (c.only_left = 0 AND c.only_right = 0 AND c.retyped = 0 AND r.row_diff = 0) AS all_match
FROM ({COUNTS_SQL}) c JOIN ({ROW_COUNTS_SQL}) r ON r.pair_id = c.pair_id
"""


def comparison_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: field totals, common, exclusive and retyped counts, row counts, match flag."""
    pairs, paired = _paired(spark, root)
    return ops.comparison_summary(pairs, paired, _bronze(spark, root))


COMPARISON_SUMMARY_SQL = f"""
SELECT pair_id, left_fields, right_fields, common, only_left, only_right, retyped,
       left_rows, right_rows, all_match
FROM ({COMPARE_TABLES_SQL})
"""


def export_comparison_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the nine-line comparison CSV of every pair and read it back."""
    pairs, paired = _paired(spark, root)
    path = f"{target or new_run_dir(spark, 'comparison_csv')}/csv"
    exports.export_comparison_csv(ops.compare_tables(pairs, paired, _bronze(spark, root)), path)
    return exports.read_comparison_csv(spark, path)


EXPORT_COMPARISON_CSV_SQL = f"""
SELECT pair_id, m.metric, m.value FROM (
  SELECT pair_id, unnest([
    {{'metric': 'fields_left', 'value': left_fields}},
    {{'metric': 'fields_right', 'value': right_fields}},
    {{'metric': 'fields_common', 'value': common}},
    {{'metric': 'fields_only_left', 'value': only_left}},
    {{'metric': 'fields_only_right', 'value': only_right}},
    {{'metric': 'fields_retyped', 'value': retyped}},
    {{'metric': 'rows_left', 'value': left_rows}},
    {{'metric': 'rows_right', 'value': right_rows}},
    {{'metric': 'rows_diff', 'value': row_diff}}]) AS m
  FROM ({COMPARE_TABLES_SQL}))
"""


def export_comparison_json(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per compared pair and read the documents back."""
    pairs, paired = _paired(spark, root)
    path = f"{target or new_run_dir(spark, 'comparison_json')}/json"
    summary = ops.compare_tables(pairs, paired, _bronze(spark, root))
    exports.export_comparison_json(ops.comparison_documents(summary, paired), path)
    return exports.read_comparison_json(spark, path)


EXPORT_COMPARISON_JSON_SQL = f"""
SELECT c.pair_id, c.left_ref, c.right_ref, c.left_fields, c.right_fields, c.common, c.only_left,
       c.only_right, c.retyped,
       coalesce(list_sort(list(x.field_path) FILTER (WHERE x.right_type IS NULL)),
                CAST([] AS VARCHAR[])) AS only_left_fields,
       coalesce(list_sort(list(x.field_path) FILTER (WHERE x.left_type IS NULL)),
                CAST([] AS VARCHAR[])) AS only_right_fields,
       coalesce(list_sort(list({{'field_path': x.field_path, 'left_type': x.left_type,
                                'right_type': x.right_type}})
                          FILTER (WHERE x.left_type <> x.right_type)),
                CAST([] AS STRUCT(field_path VARCHAR, left_type VARCHAR, right_type VARCHAR)[]))
         AS type_differences
FROM ({COUNTS_SQL}) c LEFT JOIN ({PAIRED_SQL}) x ON x.pair_id = c.pair_id
GROUP BY ALL
"""


def compare_table_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of a compared pair that is missing on one side or differs."""
    pairs, bronze = load(spark, root, "compare_pairs", "bronze_rows")
    return ops.compare_table_records(pairs, bronze)


COMPARE_TABLE_RECORDS_SQL = """
WITH r AS (
  SELECT project_id || '.bronze.' || table_name AS ref, record_id,
         list_sort(list(DISTINCT coalesce('=' || payload, 'NULL'))) AS content
  FROM bronze_rows GROUP BY ALL),
l AS (SELECT pair_id, record_id, content FROM compare_pairs JOIN r ON ref = left_ref),
g AS (SELECT pair_id, record_id, content FROM compare_pairs JOIN r ON ref = right_ref)
SELECT pair_id, record_id,
       CASE WHEN g.content IS NULL THEN 'ONLY_LEFT' WHEN l.content IS NULL THEN 'ONLY_RIGHT'
            ELSE 'CHANGED' END AS difference
FROM l FULL JOIN g USING (pair_id, record_id)
WHERE l.content IS DISTINCT FROM g.content
"""


def fleet_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which a table departs from most projects' copies of it."""
    return ops.fleet_schema_drift(*load(spark, root, "table_schemas"))


FLEET_SCHEMA_DRIFT_SQL = f"""
WITH t AS (SELECT table_ref, substr(table_ref, position('.' IN table_ref) + 1) AS kind
           FROM table_schemas WHERE schema_json IS NOT NULL),
n AS (SELECT kind, count(*) AS copies FROM t GROUP BY kind),
f AS (SELECT t.kind, x.* FROM ({FLATTEN_SCHEMAS_SQL}) x JOIN t USING (table_ref)),
u AS (SELECT kind, field_path, count(*) AS copies_with_field, copies,
             (SELECT field_type FROM f g WHERE g.kind = f.kind AND g.field_path = f.field_path
              GROUP BY field_type ORDER BY count(*) DESC, field_type LIMIT 1) AS usual
      FROM f JOIN n USING (kind) GROUP BY ALL)
SELECT t.table_ref, u.field_path,
       CASE WHEN f.field_path IS NULL THEN 'MISSING' WHEN 2 * copies_with_field <= copies THEN 'EXTRA'
            ELSE 'RETYPED' END AS difference,
       f.field_type, CASE WHEN 2 * copies_with_field > copies THEN usual END AS standard_type,
       copies_with_field, copies
FROM t JOIN u USING (kind)
LEFT JOIN f ON f.table_ref = t.table_ref AND f.field_path = u.field_path
WHERE (f.field_path IS NULL AND 2 * copies_with_field > copies)
   OR (f.field_path IS NOT NULL AND (2 * copies_with_field <= copies OR f.field_type <> usual))
"""
