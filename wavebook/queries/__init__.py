"""Predefined queries. Each takes a Spark session and the folder containing the input tables.

Queries only connect tables to operators and jobs. Those that persist data write to a new folder
under ``spark.checkpoint.dir`` and return the data read back from it. ``sql/`` contains equivalent
DuckDB SQL for many of the queries, and the tests compare the results.
"""
