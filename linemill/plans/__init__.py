"""Whole jobs and named queries.

Each named query is a function ``(spark, data_dir) -> DataFrame`` that
reads the tables it needs from ``data_dir`` and returns its result lazily.
Where a query's result can also be stated in plain SQL, the SQL sits next
to it as a module constant named ``<QUERY>_SQL``; it is written for DuckDB
over the same tables and serves as an independent check.
"""
