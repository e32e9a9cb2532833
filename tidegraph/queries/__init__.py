"""Predefined queries over a directory of graph tables.

Each query takes `(spark, data_dir)` and returns a DataFrame; see `sources.tables` for the directory
layout. Queries that can be expressed in plain SQL have a matching `*_SQL` constant in the DuckDB
dialect, which the tests use as a reference implementation.
"""
