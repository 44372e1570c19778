"""Named queries over a data directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables also take a ``work_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries expressible in SQL have a matching ``<NAME>_SQL`` constant for
DuckDB: an unoptimised reference implementation that the tests compare results against.
"""
