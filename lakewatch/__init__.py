"""lakewatch: health and usage monitoring of a multi-tenant data warehouse on Spark.

The package is made of DataFrame-to-DataFrame operators (``lakewatch.operators``),
readers and writers (``lakewatch.sources``, ``lakewatch.sinks``), column
expressions (``lakewatch.functions``), ready-made jobs over a folder of tables
(``lakewatch.plans``) and a streaming variant of the load-stamp aggregate
(``lakewatch.streaming``).
"""

__version__ = "0.1.0"
