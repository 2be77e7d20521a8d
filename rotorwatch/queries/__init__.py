"""Predefined queries over a directory of the fleet's Parquet tables. Each is called as ``query(spark, data_dir)``.

Queries that also write files accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
