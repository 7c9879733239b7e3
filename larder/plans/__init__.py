"""Data pipelines, with one package per business domain.

In each package, ``queries`` holds the job entry points, which take a SparkSession and the input data directory.
The other modules hold the DataFrame transformations, and ``sql`` provides DuckDB reference queries for the tests.
"""
