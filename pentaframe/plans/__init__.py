"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that also write tables or models accept ``output_dir``, which defaults to a new subdirectory of
the cluster's shared directory. Each ``*_sql`` module holds the DuckDB reference queries for the
corresponding job module, and the tests validate the job results against them.
"""
