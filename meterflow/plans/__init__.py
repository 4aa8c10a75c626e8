"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``; see :class:`meterflow.sources.workspace.Workspace`.
Each job module has a matching ``*_sql`` module with DuckDB reference queries used by the tests.
"""
