"""Predefined jobs and queries.

Each query takes a SparkSession and the input data directory, and returns a DataFrame.
Queries that write output also take an output path, which defaults to a scratch directory.
Each `*_sql` module provides reference DuckDB SQL for the corresponding PySpark module.
"""
