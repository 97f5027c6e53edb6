"""Predefined queries over a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write tables also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Streaming queries run until all available input is processed.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as an
independent reference implementation.
"""
