"""Batch jobs that read input tables, apply operators and write outputs.

A job is called as ``job(spark, data_dir)`` and returns its main result. Jobs that write take ``out``
as the next argument and overwrite only their own subfolders there. Without ``out``, they write to a
new folder under ``spark.checkpoint.dir``. The ``sql`` folder holds equivalent DuckDB queries for the
jobs with exact results.
"""
