"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that load
the fact table write it under the session's shared work folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""
