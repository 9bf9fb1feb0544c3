"""Batch jobs, organized by subject area.

Each job has two parts: a DataFrame transformation that contains the logic, and an entry point
taking ``(spark, data_dir)`` that applies it to the Parquet tables in a directory.
"""
