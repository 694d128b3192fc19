"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns its result.

A query that wraps a job runs it to completion in a new directory under ``spark.checkpoint.dir``
and reads the result back from the tables written there. Queries expressible in plain SQL have a
DuckDB equivalent in ``sql/<query>.sql``, and the tests compare the two.
"""
