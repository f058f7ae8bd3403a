"""Predefined queries over a directory of input tables, each called as ``query(spark, data_dir)``.

Queries never modify their inputs: those that write a table do so in a new scratch warehouse. Where
the result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a simple DuckDB
reference implementation, and the tests compare the two.
"""
