"""Runnable jobs.

Every job takes a session and the directory of landed tables, and returns its result as a DataFrame.
Jobs that write tables also take a ``target_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``_sql`` modules define equivalent reference queries in DuckDB SQL,
and the tests compare each job's output against its query.
"""
