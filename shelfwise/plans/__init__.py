"""Predefined queries over the site's tables.

Every query takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Queries that run a job with outputs use a new scratch directory; call the job directly to choose
the directory. Each ``<topic>_sql`` module is a DuckDB SQL reference implementation of ``<topic>``,
which the tests compare with the Spark results.
"""
