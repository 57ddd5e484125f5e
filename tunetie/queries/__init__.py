"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

They are thin wrappers around the plans and jobs, which accept your own DataFrames and parameters.
Queries that write files put them under `output`, or in a scratch directory if none is given.

Each module has a companion `_sql` module with brute-force reference implementations in plain
DuckDB SQL, independent of the library. The tests compare the results of the two.
"""
