"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

A query that writes tables or topics does so in a new directory of the shared workspace and returns
the written data. To keep that output, call the underlying job or service with your own paths.
Each module has a ``*_sql`` counterpart with equivalent DuckDB queries for independent validation.
"""
