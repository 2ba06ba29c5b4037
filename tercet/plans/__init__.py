"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of Parquet tables.

Queries that write data use a new directory in the shared scratch space. The ``*_sql`` modules
define equivalent DuckDB SQL queries, and the tests compare the results of both implementations.
"""
