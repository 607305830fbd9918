"""Spark jobs. Each job is a function that takes ``(spark, data_dir)``, reads its tables and returns a DataFrame.

Jobs that write output accept a directory ``out``. Rerunning with the same directory overwrites, reuses
or resumes the existing output, as documented by each job. If ``out`` is omitted, the job uses a new
directory under ``spark.checkpoint.dir``.

A module ``x`` has a companion module ``x_sql`` with the DuckDB reference queries used by the tests.
"""
