"""Runnable jobs, grouped by dataset.

A job is a function that takes ``(spark, input_dir, ...)`` and returns a DataFrame. Jobs that also write files accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be expressed in plain
SQL, it has a DuckDB reference query in an adjacent ``.sql`` file of the same name; the tests compare their results.
"""
