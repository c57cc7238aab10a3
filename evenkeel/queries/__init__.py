"""Predefined queries over the health tables.

Each query takes a Spark session and the directory containing the tables, and returns a DataFrame.
Intermediate output is written to a new directory under ``spark.checkpoint.dir``. Where a result can
be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query.
"""
