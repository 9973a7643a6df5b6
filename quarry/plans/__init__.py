"""Named reports and whole jobs.

Each report is a function ``(spark, tables_root, ...) -> DataFrame`` that
reads the Parquet tables it needs from ``tables_root`` and composes the
operators.  Whole jobs also write their intermediate tables to a run folder
under the session's shared checkpoint folder.
"""
