"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that write files use a new directory under ``spark.checkpoint.dir``. The companion
``*_sql`` modules provide reference implementations in DuckDB SQL for the tests to compare against.
"""
