"""Predefined queries over a data directory. Each is a function taking ``(spark, data_dir)``.

Queries that modify a table work on a temporary copy, so the data directory is never written to. Each query
with an exactly defined result has a DuckDB reference implementation in a constant named ``<QUERY_NAME>_SQL``.
The tests compare the results of the two.
"""
