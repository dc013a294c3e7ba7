"""The clean-layer job over loaded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewatch.operators import records as ops
from lakewatch.plans.common import load
from lakewatch.plans.registry import BRONZE_TABLES_SQL
from lakewatch.session import new_run_dir


def silver_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every record's latest version, and the unusable rows, as two tables.

    They are ``<target>/silver_records``, which is returned, and
    ``<target>/quarantined_rows``. A rerun replaces both.
    """
    rows = ops.fed_rows(*load(spark, root, "table_metadata", "bronze_rows"))
    out = target or new_run_dir(spark, "silver")
    records = ops.silver_records(rows)
    ops.quarantined_rows(rows).write.mode("overwrite").parquet(f"{out}/quarantined_rows")
    records.write.mode("overwrite").parquet(f"{out}/silver_records")
    return spark.read.schema(records.schema).parquet(f"{out}/silver_records")


SILVER_RECORDS_SQL = f"""
SELECT project_id, table_name, record_id, _etl_synced AS synced_at, max(payload) AS payload
FROM bronze_rows b
WHERE table_name IN (SELECT table_name FROM ({BRONZE_TABLES_SQL})) AND payload IS NOT NULL
  AND _etl_synced = (SELECT max(_etl_synced) FROM bronze_rows c
                     WHERE c.project_id = b.project_id AND c.table_name = b.table_name
                       AND c.record_id = b.record_id AND c.payload IS NOT NULL)
GROUP BY ALL
"""
