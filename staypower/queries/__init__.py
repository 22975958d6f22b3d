"""Predefined analytical queries over a directory of retail tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job create a new
directory for it under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
