"""Predefined queries that run each job and analysis on a directory of input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; see `meterlake.sources.dataset`
for the expected inputs. Queries that write data use a new lake under ``spark.checkpoint.dir``. Each
module has a ``*_sql`` counterpart with equivalent DuckDB SQL that the tests use as a reference.
"""
