"""Ready-made jobs of the warehouse. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables, or a warehouse for the jobs that only read one. Inputs
are never changed: a job that writes does so where it is told to, or else in a new folder under
``spark.checkpoint.dir``. The files in ``sql/`` state results independently, in DuckDB's SQL.
"""
