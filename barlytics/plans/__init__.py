"""Predefined analyses over a directory of Parquet tables.

Each plan is a function ``(spark, data_dir) -> DataFrame`` that composes operators, models and jobs with their default
settings. Unless given a ``target``, plans that write output use a new directory under ``spark.checkpoint.dir`` and log
its path. The ``*_sql`` modules provide independent DuckDB reference queries for the results that can be expressed in
SQL.
"""
