"""Predefined queries and jobs that run against a data directory.

Each function takes ``(spark, data_dir)`` and returns a DataFrame with a flat schema. The directory
holds the input, lookup and store tables as ``<name>.parquet`` and is never modified: plans that
write data use a new workspace under ``spark.checkpoint.dir``.
"""
