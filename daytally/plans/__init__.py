"""Predefined reports on a bucket snapshot (see `daytally.sources.snapshot`).

Every report takes a SparkSession and the snapshot directory and returns a DataFrame. Reports that
also write data take an `output` directory, which defaults to a temporary directory that lasts
for the lifetime of the application. Each `*_SQL` constant is the equivalent DuckDB query and
serves as the report's reference implementation in the tests.
"""
