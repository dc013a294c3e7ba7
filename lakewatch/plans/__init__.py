"""Ready-made jobs over a folder of warehouse tables.

Each function takes ``(spark, root)`` (plus optional parameters), reads the
tables it needs from ``root`` with declared schemas and returns the result as
a DataFrame. Jobs with a DuckDB statement of the same result keep it beside
them as a ``*_SQL`` constant, over views named like the tables.
"""
