"""Predefined queries over a data directory that holds the input tables as ``<name>.parquet``.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is never modified: a
query that runs a job creates a new workspace under ``spark.checkpoint.dir`` and returns the output
that the job wrote there.

Most queries have an accompanying ``<name>.sql`` with the equivalent DuckDB SQL, used by the tests.
"""
