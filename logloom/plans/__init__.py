"""Named jobs: each reads a folder of tables and returns a result DataFrame.

Every job function takes ``(spark, root)`` where ``root`` is the folder that
holds the input tables as ``<name>.parquet``.  Where a job's result can be
stated in SQL, a DuckDB query over the same tables sits beside it as a
module-level constant ending in ``_SQL``; the tests compare the two.
"""
