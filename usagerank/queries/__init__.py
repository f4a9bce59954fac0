"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``NAME.parquet``. Queries that persist output write to a
new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
