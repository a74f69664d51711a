"""Predefined jobs for a lender's tables.

Each job takes a SparkSession and a directory of tables stored as ``<name>.parquet``, and returns a
DataFrame. Jobs that write additional artifacts also accept an ``output`` directory, which defaults
to a new subdirectory of the session's shared directory.
"""
