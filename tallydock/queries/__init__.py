"""Predefined jobs over a directory of Parquet tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Tables are stored in a scratch warehouse scoped to the
Spark application. Jobs with output worth persisting accept a `warehouse` to use instead.

The `*_SQL` constants are unoptimized DuckDB reference queries. Tests compare their results with the jobs' output.
"""
