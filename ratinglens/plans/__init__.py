"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under the shared checkpoint directory, unless ``output``
is given. Each module has a matching ``<module>_sql`` module with equivalent DuckDB SQL queries,
which the tests use as a reference.
"""
