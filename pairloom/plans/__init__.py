"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB queries to verify the results independently.
"""
