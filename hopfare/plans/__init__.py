"""Runnable jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take an ``output`` directory. If it is omitted, tables are written to a
temporary directory that exists for the lifetime of the Spark application.

The ``*_sql`` modules contain equivalent DuckDB SQL queries that the tests use as a reference.
"""
