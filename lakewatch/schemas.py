"""Declared schemas of every input and stored table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPANIES = _struct(
    ("company_id", L), ("environment", S), ("company_name", S),
    ("company_project_id", S), ("company_fivetran_status", B))

TABLE_METADATA = _struct(
    ("table_name", S), ("endpoint", _struct(("name", S))),
    ("active", B), ("silver_use_bronze", B))

# The bronze fleet is read narrow: payload columns are never needed.
BRONZE_STAMPS = _struct(("project_id", S), ("table_name", S), ("_etl_synced", TS))

BRONZE_ROWS = _struct(
    ("project_id", S), ("table_name", S), ("record_id", L),
    ("_etl_synced", TS), ("payload", S))

SYNC_STATUS = _struct(
    ("company_id", L), ("table_name", S), ("last_etl_synced", TS),
    ("row_count", L), ("updated_at", TS))

RUN_SNAPSHOT = _struct(
    ("company_id", S), ("endpoint_name", S), ("max_sync", TS),
    ("actual_rows", L), ("actual_duration", D), ("actual_status", S),
    ("last_rows", L), ("last_duration", D), ("last_status", S), ("updated_at", TS))

ACCESS_ENTRY = _struct(
    ("role", S), ("user_by_email", S), ("group_by_email", S), ("special_group", S))

DATASET_ACL = _struct(
    ("environment", S), ("project_id", S), ("dataset_id", S),
    ("access_entries", T.ArrayType(ACCESS_ENTRY)))

# The capture table. The first seven columns are required (NOT NULL); Parquet
# does not enforce that, so writers check it.
ACCESS_SNAPSHOT = _struct(
    ("snapshot_date", DT), ("snapshot_timestamp", TS), ("environment", S),
    ("source_project_id", S), ("dataset_id", S), ("principal_email", S),
    ("principal_type", S), ("role", S), ("access_type", S), ("special_group", S),
    ("table_count", L), ("last_modified", TS))

SNAPSHOT_REQUIRED = ["snapshot_date", "snapshot_timestamp", "environment",
                     "source_project_id", "dataset_id", "principal_email", "principal_type"]

# The change history: capture columns, then the change and both sides as JSON.
ACCESS_HISTORY = T.StructType(ACCESS_SNAPSHOT.fields + [
    T.StructField("change_type", S), T.StructField("previous_value", S),
    T.StructField("new_value", S)])

HISTORY_REQUIRED = SNAPSHOT_REQUIRED + ["change_type"]

CATALOG_TABLES = _struct(
    ("project_id", S), ("dataset_id", S), ("table_id", S), ("table_schema", S),
    ("creation_time", L), ("readable", B))

SERVICE_ACCOUNTS = _struct(("email", S))

AUDIT_LOG = _struct(
    ("insert_id", S), ("timestamp", TS), ("receive_timestamp", TS), ("serviceName", S),
    ("referenced_dataset", _struct(("project_id", S), ("dataset_id", S))),
    ("resource", _struct(("labels", _struct(("dataset_id", S))))),
    ("protoPayload", _struct(
        ("methodName", S),
        ("authenticationInfo", _struct(("principalEmail", S))),
        ("status", _struct(("code", L), ("message", S))),
        ("request", _struct(
            ("destinationDataset", _struct(("projectId", S))),
            ("dataset", _struct(("datasetReference", _struct(("datasetId", S))))))),
        ("resourceName", S))))

TABLE_SCHEMAS = _struct(("table_ref", S), ("schema_json", S))

COMPARE_PAIRS = _struct(("pair_id", L), ("left_ref", S), ("right_ref", S))

SCHEMAS = {
    "companies": COMPANIES,
    "table_metadata": TABLE_METADATA,
    "bronze_rows": BRONZE_ROWS,
    "sync_status": SYNC_STATUS,
    "run_snapshot": RUN_SNAPSHOT,
    "dataset_acl": DATASET_ACL,
    "access_snapshot": ACCESS_SNAPSHOT,
    "catalog_tables": CATALOG_TABLES,
    "service_accounts": SERVICE_ACCOUNTS,
    "audit_log": AUDIT_LOG,
    "table_schemas": TABLE_SCHEMAS,
    "compare_pairs": COMPARE_PAIRS,
}
