"""Batch jobs, organized by domain.

Each module has up to three kinds of function: DataFrame transformations, jobs that write a result
to a path and return an `Outcome`, and queries that take `(spark, data_dir)` and run them against a
directory of source tables.
"""
